"""Reading the delimited export by header name, and writing results as CSV.

All files here are written by the tests themselves with made-up records.
"""

from __future__ import annotations

import os
import random

import pytest

from incidentlens.operators.projection import MissingColumnError
from incidentlens.plans import gallery, studies
from incidentlens.schema import EXPORT_MAPPING
from incidentlens.sources.export import csv_scan, load_attack_records
from incidentlens.sources.sink import csv_read_back, csv_sink
from tests.conftest import rows
from tests.test_golden import GOLDEN, SCHEMA


def _csv_field(v) -> str:
    if v is None:
        return ""
    s = str(v)
    if any(ch in s for ch in ',"\n'):
        return '"' + s.replace('"', '""') + '"'
    return s


def _write(path: str, header: list[str], records: list[list], encoding: str = "utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(",".join(header) + "\n")
        for r in records:
            f.write(",".join(_csv_field(v) for v in r) + "\n")


def test_wide_export_is_read_by_header_name(spark, scratch):
    """The golden records under export headers, shuffled among 120 filler columns."""
    rng = random.Random(7)
    source_headers = list(EXPORT_MAPPING.values())
    fillers = [f"filler{i}" for i in range(120)]
    header = source_headers + fillers
    rng.shuffle(header)
    records = []
    for g in GOLDEN:
        by_source = dict(zip(source_headers, g))
        records.append([by_source.get(h, f"x{rng.randint(0, 9)}") for h in header])
    path = os.path.join(scratch, "export.csv")
    _write(path, header, records)
    loaded = load_attack_records(csv_scan(spark, path))
    expected = spark.createDataFrame(GOLDEN, SCHEMA)
    assert loaded.schema == expected.schema
    assert sorted(rows(loaded), key=str) == sorted(rows(expected), key=str)


def test_quoted_field_with_comma_quote_and_newline(spark, scratch):
    path = os.path.join(scratch, "q.csv")
    city = 'Old "Harbour", north\nquarter'
    _write(path, ["eventid", "city"], [[1, city], [2, "Plain"]])
    got = rows(csv_scan(spark, path).orderBy("eventid"))
    assert got == [("1", city), ("2", "Plain")]


@pytest.mark.parametrize("encoding, spark_name", [("utf-8", "UTF-8"),
                                                  ("iso-8859-1", "ISO-8859-1")])
def test_text_encodings(spark, scratch, encoding, spark_name):
    path = os.path.join(scratch, f"enc-{spark_name}.csv")
    _write(path, ["eventid", "city"], [[1, "Córdoba"]], encoding=encoding)
    assert rows(csv_scan(spark, path, encoding=spark_name)) == [("1", "Córdoba")]


def test_counts_follow_the_whole_number_rule(spark, scratch):
    path = os.path.join(scratch, "n.csv")
    values = ["3", "3.0", "2.5", "2.999", "NaN", "abc", ""]
    _write(path, ["eventid", "nkill"], [[i, v] for i, v in enumerate(values)])
    loaded = load_attack_records(csv_scan(spark, path), {"incident_id": "eventid",
                                                         "killed": "nkill"})
    got = [k for _, k in rows(loaded.orderBy("incident_id"))]
    assert got == [3, 3, 2, 3, None, None, None]


def test_empty_text_is_null_quoted_or_not(spark, scratch):
    path = os.path.join(scratch, "e.csv")
    with open(path, "w") as f:
        f.write('eventid,city\n1,""\n2,\n')
    assert [c for _, c in rows(csv_scan(spark, path).orderBy("eventid"))] == [None, None]


def test_short_row_is_kept_with_nulls(spark, scratch):
    path = os.path.join(scratch, "s.csv")
    with open(path, "w") as f:
        f.write("eventid,city,gname\n1,Lima\n")
    assert rows(csv_scan(spark, path)) == [("1", "Lima", None)]


def test_missing_mapped_header_is_named(spark, scratch):
    path = os.path.join(scratch, "m.csv")
    _write(path, ["eventid", "iyear"], [[1, 1970]])
    with pytest.raises(MissingColumnError, match="country_txt"):
        load_attack_records(csv_scan(spark, path))


def test_result_round_trip_keeps_text_exactly(spark, scratch):
    made_up = [("  padded  ", 3), ('has "quotes", and commas', 2), ("Córdoba\nline", 1)]
    result = spark.createDataFrame(made_up, "country string, attacks bigint")
    path = os.path.join(scratch, "out")
    back = gallery.export_and_read_back(spark, result, path)
    assert rows(back) == [(c, str(n)) for c, n in made_up]
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_existing_folder_is_refused_unless_overwrite(spark, scratch):
    result = spark.createDataFrame([("A", 1)], "country string, attacks bigint")
    path = os.path.join(scratch, "out")
    csv_sink(result, path)
    with pytest.raises(Exception):
        csv_sink(result, path)
    newer = spark.createDataFrame([("B", 2)], "country string, attacks bigint")
    csv_sink(newer, path, overwrite=True)
    assert rows(csv_read_back(spark, path)) == [("B", "2")]
    kept = [d for d in os.listdir(scratch) if d.startswith("out.previous-")]
    assert len(kept) == 1


def test_named_study_writes_its_rows(spark, scratch):
    golden = spark.createDataFrame(GOLDEN, SCHEMA)
    path = os.path.join(scratch, "named")
    gallery.run_named_study(golden, "top_groups_in_country", output=path,
                            country="Spain", k=2)
    assert rows(csv_read_back(spark, path)) == [("G1", "2"), ("G2", "1")]


def test_unknown_named_study_writes_nothing(spark, scratch):
    golden = spark.createDataFrame(GOLDEN, SCHEMA)
    path = os.path.join(scratch, "never")
    with pytest.raises(studies.UnknownStudyError):
        gallery.run_named_study(golden, "nope", output=path)
    assert not os.path.exists(path)


def test_refresh_writes_every_study_and_manifest(spark, scratch):
    golden = spark.createDataFrame(GOLDEN, SCHEMA)
    root = os.path.join(scratch, "gallery")
    manifest = rows(gallery.refresh_all_studies(spark, golden, root, country="Spain",
                                                city="Madrid"))
    assert [name for name, _ in manifest] == sorted(studies.STUDIES)
    for name, n in manifest:
        expected = studies.run_study(golden, name, country="Spain", city="Madrid").count()
        assert n == expected, name
        assert os.path.isdir(os.path.join(root, name))
    assert not [d for d in os.listdir(root) if d.startswith("_staging")]
    assert rows(gallery.gallery_manifest(spark, root)) == manifest


def test_chart_series_long_form(spark):
    golden = spark.createDataFrame(GOLDEN, SCHEMA)
    got = rows(gallery.victim_series(golden))
    assert got[:4] == [(1970, "killed", 1), (1970, "wounded", 2),
                       (1979, "killed", 0), (1979, "wounded", 0)]
    yearly = {y: v for y, _, _, v in rows(studies.victims_per_year(golden))}
    sums = {}
    for y, _, v in got:
        sums[y] = sums.get(y, 0) + v
    assert sums == yearly


def test_convert_export_round_trips_the_table(spark, scratch):
    from incidentlens.sources.export import convert_export
    from tests.conftest import data_dir

    original = spark.read.parquet(os.path.join(data_dir("odd"), "attacks.parquet"))
    csv_dir = os.path.join(scratch, "export-csv")
    original.write.options(header=True, quote='"', escape='"',
                           ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                           timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(csv_dir)
    converted = convert_export(spark, csv_dir, os.path.join(scratch, "attacks.parquet"))
    assert converted.schema == original.schema
    assert converted.exceptAll(original).count() == 0
    assert original.exceptAll(converted).count() == 0

