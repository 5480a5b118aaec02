"""The command line: study names, unknown names, one run, cleaned tables."""

from __future__ import annotations

import os

from incidentlens import cli
from incidentlens.plans import studies
from incidentlens.sources.sink import csv_read_back
from tests.conftest import data_dir, rows


def test_list_prints_every_study(capsys):
    assert cli.main(["list"]) == 0
    assert capsys.readouterr().out.split() == list(studies.STUDIES)


def test_unknown_study_is_rejected_and_nothing_written(spark, scratch, capsys):
    out = os.path.join(scratch, "never")
    code = cli.main(["run", "--source", data_dir("sf0.001"), "--study", "nope",
                     "--output", out])
    assert code == 2
    err = capsys.readouterr().err
    assert "attacks_per_year" in err and "victims_by_country" in err
    assert not os.path.exists(out)


def test_run_writes_the_study_csv(spark, scratch):
    out = os.path.join(scratch, "top")
    assert cli.main(["run", "--source", data_dir("sf0.01"), "--study",
                     "top_groups_in_country", "--country", "Nukemkem", "--k", "3",
                     "--output", out]) == 0
    got = rows(csv_read_back(spark, out))
    assert len(got) == 3 and got[0][0] == "Unknown"


def test_validate_command_writes_both_tables(spark, scratch):
    out = os.path.join(scratch, "validated")
    assert cli.main(["validate", "--source", data_dir("sf0.01"), "--output", out]) == 0
    assert sorted(d for d in os.listdir(out) if d.startswith("verdict=")) == [
        "verdict=clean", "verdict=quarantine"]


def test_place_study_without_place_is_rejected(spark, scratch, capsys):
    out = os.path.join(scratch, "never")
    code = cli.main(["run", "--source", data_dir("sf0.001"), "--study", "attacks_in_city",
                     "--output", out])
    assert code == 2
    assert "--city" in capsys.readouterr().err
    assert not os.path.exists(out)



def test_csv_export_to_gallery(spark, scratch):
    """The production path: the delimited export is converted once, then the
    whole gallery is refreshed from the typed copy."""
    src = data_dir("sf0.001")
    csv_dir = os.path.join(scratch, "export-csv")
    spark.read.parquet(os.path.join(src, "attacks.parquet")).write.options(
        header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(csv_dir)
    folder = os.path.join(scratch, "export")
    assert cli.main(["convert", "--csv", csv_dir,
                     "--output", os.path.join(folder, "attacks.parquet")]) == 0
    from_csv = os.path.join(scratch, "gallery-csv")
    from_parquet = os.path.join(scratch, "gallery-parquet")
    for source, out in ((folder, from_csv), (src, from_parquet)):
        assert cli.main(["refresh", "--source", source, "--country", "Nukemkem",
                         "--city", "Quvelesur", "--output", out]) == 0
    for name in studies.STUDIES:
        a = rows(csv_read_back(spark, os.path.join(from_csv, name)))
        b = rows(csv_read_back(spark, os.path.join(from_parquet, name)))
        assert a == b, name


def test_any_job_runs_by_name(spark, scratch):
    names = cli.runnable_jobs()
    assert "attacks_per_country_year" in names and "orphan_country_codes" in names
    assert "validate_export" not in names  # writes its own tables
    assert "run_named_study" not in names  # needs a study name: the run command
    out = os.path.join(scratch, "per-country-year")
    assert cli.main(["job", "--name", "top_cities_in_country", "--source", data_dir("sf0.01"),
                     "--country", "Nukemkem", "--k", "3", "--output", out]) == 0
    assert len(rows(csv_read_back(spark, out))) == 3
    arrays = os.path.join(scratch, "orphans")
    assert cli.main(["job", "--name", "orphan_country_codes", "--source", data_dir("sf0.01"),
                     "--format", "parquet", "--output", arrays]) == 0
    assert cli.main(["job", "--name", "top_cities_in_country", "--source",
                     data_dir("sf0.01"), "--output", os.path.join(scratch, "x")]) == 2

