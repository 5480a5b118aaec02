"""Surge alerts equal a direct count, whatever the order in which records arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from incidentlens.plans.alerts import SURGE_ALERTS_SQL
from incidentlens.plans.studies import render_sql
from incidentlens.streaming.alerts import live_surge_alerts
from incidentlens.streaming.tables import SnapshotTable
from tests.conftest import data_dir, duck_for, rows


@pytest.mark.parametrize("folder, minimum, factor", [
    ("sf0.01", 5, 3.0), ("sf0.01", 1, 0.5), ("odd", 2, 1.0)])
def test_alerts_equal_a_direct_count(spark, folder, minimum, factor):
    sql = render_sql(SURGE_ALERTS_SQL, minimum=minimum, factor=factor)
    expected = duck_for(data_dir(folder)).execute(sql).fetchall()
    found = live_surge_alerts(spark, data_dir(folder), minimum=minimum, factor=factor)
    assert found.columns == ["country", "country_txt", "raised_at", "recent", "usual"]
    assert rows(found) == expected and expected


def test_late_records_correct_alerts_and_a_stopped_job_resumes(spark, scratch):
    source, out, progress = (os.path.join(scratch, name) for name in ("in", "out", "progress"))
    spark.read.parquet(f"{data_dir('sf0.01')}/countries.parquet").write.parquet(
        f"{source}/countries.parquet")
    attacks = spark.read.parquet(f"{data_dir('sf0.01')}/attacks.parquet")
    early = F.year("entered_at") < 2012
    part = F.pmod(F.xxhash64("eventid"), F.lit(2))

    def arrive(rows_now):
        rows_now.coalesce(1).write.mode("append").parquet(f"{source}/attacks.parquet")
        return rows(live_surge_alerts(spark, source, out, progress, 2, 1.0))

    # Later entries come first, and one part of the records comes twice.
    first = arrive(attacks.where(~early))
    second = arrive(attacks.where(early & (part == 0)))
    last = arrive(attacks.where((part == 1) & early).union(attacks.where((part == 0) & early)))
    expected = duck_for(data_dir("sf0.01")).execute(
        render_sql(SURGE_ALERTS_SQL, minimum=2, factor=1.0)).fetchall()
    assert last == expected and first != last and second != last
    # Nothing new has arrived: no batch runs, and no alert is repeated.
    assert rows(live_surge_alerts(spark, source, out, progress, 2, 1.0)) == expected
    assert SnapshotTable(spark, out).latest_id() == 2
