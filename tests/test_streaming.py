"""Streaming jobs: any batching and arrival order gives the batch result, and a
stopped job resumes without losing or double-counting records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from incidentlens.plans import jobs, releases, studies
from incidentlens.streaming import jobs as streams
from incidentlens.streaming.tables import SnapshotTable
from tests.conftest import data_dir, rows


def _split_export(spark, scratch, parts: int, order: str):
    """Write the sf0.01 export as ``parts`` files in a shuffled arrival order."""
    src = data_dir("sf0.01")
    attacks = spark.read.parquet(os.path.join(src, "attacks.parquet"))
    folder = os.path.join(scratch, "landing")
    keyed = attacks.withColumn("_part", F.pmod(F.xxhash64(F.lit(order), "eventid", "entered_at"),
                                               F.lit(parts)))
    for i in range(parts):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode(
            "append").parquet(os.path.join(folder, "attacks.parquet"))
    return folder, attacks


def test_stream_equals_batch_in_any_batching(spark, scratch):
    folder, _ = _split_export(spark, scratch, parts=5, order="x")
    got = rows(streams.attacks_per_year_stream(
        spark, folder, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
        max_files_per_trigger=1))
    batch = rows(jobs.attacks_per_year(spark, data_dir("sf0.01")))
    assert got == batch
    table = SnapshotTable(spark, os.path.join(scratch, "out"))
    assert table.latest_id() >= 4  # five files, one micro-batch each
    assert len(table.committed()) == 2  # superseded snapshots of this run removed


def test_restart_resumes_without_double_counting(spark, scratch):
    src = data_dir("sf0.01")
    attacks = spark.read.parquet(os.path.join(src, "attacks.parquet"))
    landing = os.path.join(scratch, "landing", "attacks.parquet")
    first, second = attacks.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    folder = os.path.join(scratch, "landing")
    part1 = rows(streams.victims_per_country_stream(spark, folder, out, ckpt))
    assert len(part1) > 0
    # The job stops; more records arrive; the job runs again on the same folders.
    second.coalesce(1).write.mode("append").parquet(landing)
    part2 = rows(streams.victims_per_country_stream(spark, folder, out, ckpt))
    # Running once more with nothing new changes nothing.
    part3 = rows(streams.victims_per_country_stream(spark, folder, out, ckpt))
    full = studies.victims_by_country(jobs.load_attack_records(spark, src), 10_000)
    assert part2 == rows(full.orderBy("country"))
    assert part3 == part2


def test_replayed_batch_is_not_applied_twice(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "t"))
    one = spark.createDataFrame([(1970, 2)], "year int, attacks bigint")
    assert table.commit(0, lambda prev: one)
    assert not table.commit(0, lambda prev: one.union(one))
    assert rows(table.read()) == [(1970, 2)]


@pytest.mark.parametrize("job, batch_sql", [
    (streams.late_entries_per_year, streams.LATE_ENTRIES_PER_YEAR_SQL),
    (streams.first_seen_groups_stream, streams.FIRST_SEEN_GROUPS_STREAM_SQL),
])
def test_arrival_order_does_not_matter(spark, scratch, job, batch_sql):
    from tests.conftest import duck_for

    folder, _ = _split_export(spark, scratch, parts=4, order="y")
    got = rows(job(spark, folder, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
                   max_files_per_trigger=1))
    want = duck_for(data_dir("sf0.01")).sql(batch_sql).fetchall()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_updates_merge_ignores_older_changes_arriving_late(spark, scratch):
    # Made-up export of two records and three changes, fed newest first.
    base = spark.createDataFrame(
        [(1, 1990, "A", 1.0, 0.0, "2000-01-01 00:00:00"),
         (2, 1991, "B", 2.0, 1.0, "2000-01-01 00:00:00")],
        "eventid bigint, iyear int, gname string, nkill double, nwound double, "
        "entered_at string").withColumn("entered_at", F.to_timestamp_ntz("entered_at"))
    src = os.path.join(scratch, "src")
    base.write.parquet(os.path.join(src, "attacks.parquet"))
    changes = [
        (1, 2018, "upsert", "2018-05-01 00:00:00", 1990, "A2", 5.0, 0.0),
        (2, 2018, "delete", "2018-06-01 00:00:00", None, None, None, None),
        (1, 2017, "upsert", "2017-05-01 00:00:00", 1990, "A-old", 9.0, 9.0),
        (3, 2017, "upsert", "2017-07-01 00:00:00", 2016, "C", 0.0, 0.0),
        (3, 2017, "delete", "2017-07-01 00:00:00", None, None, None, None),
    ]
    upd = spark.createDataFrame(
        changes, "eventid bigint, release_year int, change_type string, changed_at string, "
                 "iyear int, gname string, nkill double, nwound double"
    ).withColumn("changed_at", F.to_timestamp_ntz("changed_at"))
    landing = os.path.join(src, "attack_updates.parquet")
    for row in upd.collect():
        spark.createDataFrame([row], upd.schema).coalesce(1).write.mode("append").parquet(
            landing)
    got = rows(streams.updates_stream_merge(spark, src, os.path.join(scratch, "out"),
                                            os.path.join(scratch, "ckpt"),
                                            max_files_per_trigger=1))
    assert [(e, y, g, k, w) for e, y, g, k, w, _ in got] == [(1, 1990, "A2", 5.0, 0.0)]


def test_updates_merge_resumes_after_stop(spark, scratch):
    src = data_dir("sf0.01")
    folder = os.path.join(scratch, "src")
    attacks = spark.read.parquet(os.path.join(src, "attacks.parquet"))
    attacks.write.parquet(os.path.join(folder, "attacks.parquet"))
    updates = spark.read.parquet(os.path.join(src, "attack_updates.parquet"))
    landing = os.path.join(folder, "attack_updates.parquet")
    late, early = updates.randomSplit([0.5, 0.5], seed=11)
    early.coalesce(1).write.parquet(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    streams.updates_stream_merge(spark, folder, out, ckpt)
    late.coalesce(2).write.mode("append").parquet(landing)
    got = rows(streams.updates_stream_merge(spark, folder, out, ckpt))
    assert streams.arrived_changes(spark, folder, out).count() == updates.count()
    again = rows(streams.updates_stream_merge(spark, folder, out, ckpt))
    want = rows(releases.apply_release_updates(attacks, updates).select(
        "eventid", "iyear", "gname", "nkill", "nwound", "last_changed_at").orderBy("eventid"))
    assert got == want
    assert again == got
    whole = streams.current_records(spark, folder, out)
    assert rows(whole.select("eventid", "iyear", "gname", "nkill", "nwound", "last_changed_at")
                .orderBy("eventid")) == want
    assert set(attacks.columns) < set(whole.columns)


def test_delete_is_not_revived_by_an_older_upsert(spark, scratch):
    # Made-up export of one record; its delete arrives first, an older upsert later.
    src = os.path.join(scratch, "src")
    spark.createDataFrame(
        [(1, 1990, "A", 1.0, 0.0, "2000-01-01 00:00:00")],
        "eventid bigint, iyear int, gname string, nkill double, nwound double, "
        "entered_at string").withColumn("entered_at", F.to_timestamp_ntz("entered_at")) \
        .write.parquet(os.path.join(src, "attacks.parquet"))
    schema = ("eventid bigint, release_year int, change_type string, changed_at string, "
              "iyear int, gname string, nkill double, nwound double")
    landing = os.path.join(src, "attack_updates.parquet")

    def arrive(change):
        spark.createDataFrame([change], schema).withColumn(
            "changed_at", F.to_timestamp_ntz("changed_at")).coalesce(1).write.mode(
            "append").parquet(landing)

    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    arrive((1, 2018, "delete", "2018-06-01 00:00:00", None, None, None, None))
    assert rows(streams.updates_stream_merge(spark, src, out, ckpt)) == []
    arrive((1, 2017, "upsert", "2017-06-01 00:00:00", 1990, "A-old", 9.0, 9.0))
    assert rows(streams.updates_stream_merge(spark, src, out, ckpt)) == []
    arrive((1, 2018, "upsert", "2018-07-01 00:00:00", 1990, "A-new", 2.0, 0.0))
    got = rows(streams.updates_stream_merge(spark, src, out, ckpt))
    assert [(e, g, k) for e, _, g, k, _, _ in got] == [(1, "A-new", 2.0)]


def test_long_running_form_processes_new_files(spark, scratch):
    folder, _ = _split_export(spark, scratch, parts=2, order="z")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    query = streams.start_stream_study(spark, "attacks_per_year_stream", folder, out, ckpt,
                                       every_seconds=None)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    # A catch-up run on the same folders finds nothing new and returns the table.
    got = rows(streams.attacks_per_year_stream(spark, folder, out, ckpt))
    assert got == rows(jobs.attacks_per_year(spark, data_dir("sf0.01")))


def test_first_seen_groups_are_emitted_once_across_restarts(spark, scratch):
    src = data_dir("sf0.01")
    attacks = spark.read.parquet(os.path.join(src, "attacks.parquet"))
    landing = os.path.join(scratch, "landing", "attacks.parquet")
    first, second = attacks.randomSplit([0.5, 0.5], seed=5)
    first.coalesce(1).write.parquet(landing)
    folder = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    streams.first_seen_groups_stream(spark, folder, out, ckpt)
    second.coalesce(2).write.mode("append").parquet(landing)
    table = rows(streams.first_seen_groups_stream(spark, folder, out, ckpt, 1))
    streams.first_seen_groups_stream(spark, folder, out, ckpt)
    emitted = streams.emitted_groups(spark, out)
    names = [g for (g,) in rows(emitted.select("group_name"))]
    assert len(names) == len(set(names)) == len(table)


def test_long_running_merge_takes_in_every_change_once(spark, scratch):
    src = data_dir("sf0.01")
    folder = os.path.join(scratch, "src")
    attacks = spark.read.parquet(os.path.join(src, "attacks.parquet"))
    attacks.write.parquet(os.path.join(folder, "attacks.parquet"))
    updates = spark.read.parquet(os.path.join(src, "attack_updates.parquet"))
    landing = os.path.join(folder, "attack_updates.parquet")
    for part in updates.randomSplit([0.25] * 4, seed=2):
        part.coalesce(1).write.mode("append").parquet(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    query = streams.start_stream_study(spark, "updates_stream_merge", folder, out, ckpt,
                                       every_seconds=None, max_files_per_trigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert streams.arrived_changes(spark, folder, out).count() == updates.count()
    got = rows(streams.updates_stream_merge(spark, folder, out, ckpt))
    want = rows(releases.apply_release_updates(attacks, updates).select(
        "eventid", "iyear", "gname", "nkill", "nwound", "last_changed_at").orderBy("eventid"))
    assert got == want
