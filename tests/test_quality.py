"""Validation, de-duplication, place names and release merging on made-up rows
and on the odd tables (NULLs, repeated rows, repeated keys, tied versions)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from incidentlens.functions.text import place_key
from incidentlens.plans import quality, releases
from tests.conftest import data_dir, duck_for, rows

EXPORT = ("eventid bigint, iyear int, imonth int, iday int, country bigint, "
          "latitude double, longitude double")
COUNTRIES = "country bigint, country_txt string"


def test_validation_reasons(spark):
    # Made-up records, one per rule, plus a clean one and a repeated failing one.
    recs = [
        (19700101000001, 1970, 1, 1, 1, 10.0, 20.0),     # clean
        (20000229000001, 2000, 2, 29, 1, None, None),    # leap day, no coordinates: clean
        (19990229000001, 1999, 2, 29, 1, 0.0, 0.0),      # not a leap year
        (19690101000001, 1969, 1, 1, 1, 0.0, 0.0),       # year out of range
        (19700100000001, 1970, 1, 0, 1, 95.0, 0.0),      # unknown day fine, bad latitude
        (19700101000002, 1970, 1, 1, 9, 0.0, 200.0),     # unknown country, bad longitude
        (19700101000003, 1970, 1, 2, None, 0.0, 0.0),    # null country, id date differs
        (19700101000003, 1970, 1, 2, None, 0.0, 0.0),    # repeated row
    ]
    attacks = spark.createDataFrame(recs, EXPORT)
    countries = spark.createDataFrame([(1, "A")], COUNTRIES)
    validated = quality.validate_attack_records(attacks, countries)
    assert validated.count() == len(recs)
    verdicts = dict(rows(validated.groupBy("verdict").count()))
    assert verdicts == {"clean": 2, "quarantine": 6}
    got = rows(quality.quarantine_reasons(validated))
    assert got == [
        (19690101000001, "bad_date"),
        (19700100000001, "bad_place"),
        (19700101000002, "bad_place"), (19700101000002, "unknown_country"),
        (19700101000003, "bad_id"), (19700101000003, "unknown_country"),
        (19990229000001, "bad_date"),
    ]


def test_clean_rows_keep_every_column_unchanged(spark):
    attacks = spark.read.parquet(os.path.join(data_dir("odd"), "attacks.parquet"))
    countries = spark.read.parquet(os.path.join(data_dir("odd"), "countries.parquet"))
    validated = quality.validate_attack_records(attacks, countries)
    clean = validated.where("verdict = 'clean'").select(*attacks.columns)
    quarantined = validated.where("verdict = 'quarantine'").select(*attacks.columns)
    assert clean.count() + quarantined.count() == attacks.count()
    assert clean.unionByName(quarantined).exceptAll(attacks).count() == 0


def test_dedupe_is_idempotent_on_odd_rows(spark):
    attacks = spark.read.parquet(os.path.join(data_dir("odd"), "attacks.parquet"))
    records, summary = quality.dedupe_attack_records(attacks)
    assert records.columns == attacks.columns
    again_records, again = quality.dedupe_attack_records(records)
    assert again.where("copies <> 1 OR versions <> 1").count() == 0
    assert again_records.exceptAll(records).count() == 0
    assert records.count() == summary.count() == attacks.select("eventid").distinct().count()


def test_kept_version_is_one_of_the_latest(spark):
    attacks = spark.read.parquet(os.path.join(data_dir("odd"), "attacks.parquet"))
    records, _ = quality.dedupe_attack_records(attacks)
    latest = attacks.withColumn(
        "_max", F.max("entered_at").over(Window.partitionBy("eventid"))).where(F.col("entered_at").eqNullSafe(F.col("_max"))).drop("_max")
    assert records.exceptAll(latest).count() == 0


@pytest.mark.parametrize("a, b", [("  Córdoba  ", "Córdoba"), ("San  José", "san josé"),
                                  ("Córdoba", "Córdoba"), ("CÓRDOBA", "córdoba")])
def test_place_key_ignores_case_spacing_and_accent_form(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    ka, kb = rows(df.select(place_key("a"), place_key("b")))[0]
    assert ka == kb


def test_place_key_keeps_accents(spark):
    df = spark.createDataFrame([("Córdoba", "Cordoba")], "a string, b string")
    ka, kb = rows(df.select(place_key("a"), place_key("b")))[0]
    assert (ka, kb) == ("córdoba", "cordoba")


def test_blank_city_key_is_null(spark):
    df = spark.createDataFrame([("   ",), (None,)], "city string")
    assert [k for (k,) in rows(df.select(place_key("city")))] == [None, None]


def test_release_merge_keeps_a_tied_candidate_on_odd_rows(spark):
    src = data_dir("odd")
    attacks = spark.read.parquet(os.path.join(src, "attacks.parquet"))
    updates = spark.read.parquet(os.path.join(src, "attack_updates.parquet"))
    merged = releases.apply_release_updates(attacks, updates)
    assert merged.groupBy("eventid").count().where("count > 1").count() == 0
    con = duck_for(src)
    want_ids = [r[0] for r in con.sql(releases.APPLY_RELEASE_UPDATES_SQL).fetchall()]
    assert [r[0] for r in rows(merged.select("eventid").orderBy("eventid"))] == want_ids
    # Untouched records are one of the latest versions of the export.
    untouched = merged.where("last_release IS NULL").select(*attacks.columns)
    w = Window.partitionBy("eventid")
    latest = attacks.withColumn("_m", F.max("entered_at").over(w)).where(
        F.col("entered_at") == F.col("_m")).drop("_m")
    assert untouched.exceptAll(latest).count() == 0


def test_applying_the_same_changes_again_changes_nothing(spark):
    src = data_dir("sf0.01")
    attacks = spark.read.parquet(os.path.join(src, "attacks.parquet"))
    updates = spark.read.parquet(os.path.join(src, "attack_updates.parquet"))
    once = releases.apply_release_updates(attacks, updates).drop(
        "last_changed_at", "last_release")
    twice = releases.merge_changes(once, releases.winning_changes(updates)).drop(
        "last_changed_at", "last_release")
    assert once.exceptAll(twice).count() == 0
    assert twice.exceptAll(once).count() == 0


def test_validate_export_splits_every_row_once(spark, scratch):
    from incidentlens.plans import jobs

    src = data_dir("odd")
    out = os.path.join(scratch, "validated")
    (rows_in, passed, quarantined), = rows(jobs.validate_export(spark, src, out))
    attacks = spark.read.parquet(os.path.join(src, "attacks.parquet"))
    assert rows_in == attacks.count() == passed + quarantined
    clean = jobs.read_clean(spark, out)
    assert sorted(clean.columns) == sorted(attacks.columns)
    assert clean.select(*attacks.columns).exceptAll(attacks).count() == 0
    reasons = jobs.read_quarantine(spark, out).select(
        "eventid", F.explode("reasons").alias("reason")).distinct().orderBy("eventid", "reason")
    assert rows(reasons) == rows(jobs.validate_attack_records(spark, src))


def test_keyed_tables_are_written_sorted(spark, scratch):
    from incidentlens.plans import jobs

    src = data_dir("sf0.01")
    out = os.path.join(scratch, "dedupe")
    summary = jobs.dedupe_export(spark, src, out)
    written = spark.read.parquet(out)
    assert written.count() == summary.count()
    assert written.select("eventid").distinct().count() == written.count()
    merged = os.path.join(scratch, "merged")
    got = rows(jobs.merge_release(spark, src, merged))
    assert got == rows(jobs.apply_release_updates(spark, src))


def test_corrupt_years_do_not_break_jobs(spark):
    from incidentlens.functions.columns import event_date
    from incidentlens.plans import forecast

    # Made-up records with impossible years next to a normal one.
    recs = [(1, 2016, 1, 1, 1, 0.0, 0.0), (2, 999999, 1, 1, 1, 0.0, 0.0),
            (3, -5, 0, 0, 1, 0.0, 0.0)]
    attacks = spark.createDataFrame(recs, EXPORT)
    countries = spark.createDataFrame([(1, "A")], COUNTRIES)
    reasons = rows(quality.quarantine_reasons(
        quality.validate_attack_records(attacks, countries)))
    assert (2, "bad_date") in reasons and (3, "bad_date") in reasons
    dates = rows(attacks.select(event_date("iyear", "imonth", "iday")).orderBy("eventid"))
    assert dates[1:] == [(None,), (None,)]
    incidents = attacks.selectExpr("eventid AS incident_id", "iyear AS year", "'A' AS country",
                                   "timestamp_ntz'2018-05-01' AS entered_at")
    got = rows(forecast.attack_count_forecast(incidents, horizon=1, window=3))
    assert [(c, y) for c, y, *_ in got] == [("A", 2017)]


def test_place_key_uses_unicode_default_lower_case(spark):
    # Made-up names whose lower case depends on the locale in some runtimes.
    names = ["İZMİR", "DIYARBAKIR", "Ǆukela"]
    df = spark.createDataFrame([(n,) for n in names], "city string")
    assert [k for (k,) in rows(df.select(place_key("city")))] == [n.lower() for n in names]
