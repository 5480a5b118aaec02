"""Studies kept current while records arrive (Structured Streaming).

The keyed aggregate jobs (yearly counts, victims per country, late entries,
first-seen groups) share one shape:

* a file stream of arriving export files;
* a stateful streaming aggregation keyed by the study's key.  Its state lives
  in the query's checkpoint folder (RocksDB with the library's session
  defaults), so counts survive restarts, and no watermark is set: a record
  counts however late it arrives;
* output mode ``update``: each micro-batch emits the new totals of the keys it
  touched, which ``foreachBatch`` upserts into a ``SnapshotTable``.

The release-change merge keeps no state: the stream appends the changes to a
Parquet folder, and readers merge the latest one per record into the export
(see ``updates_stream_merge``).

Restart safety: the checkpoint's offset and commit logs replay an unfinished
micro-batch with the same input, and both snapshot tables and Spark's file sink
ignore a batch id they have already committed, so every record is counted
exactly once.
Each job has a catch-up form (process what has arrived, return the table)
and a long-running form (``start_stream_study``).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.columns import count_where, event_date, sum_or_zero
from incidentlens.operators.ranking import sort_by
from incidentlens.plans.releases import (
    BASE_TIE_ORDER,
    CHANGE_TIE_ORDER,
    apply_release_updates,
    changed_key_fields,
    key_fields,
)
from incidentlens.plans.studies import ATTACKS_PER_YEAR_SQL
from incidentlens.schema import EXPORT_MAPPING, FULL_MAPPING
from incidentlens.session import scratch_path
from incidentlens.sources.export import load_attack_records, read_attacks, read_updates
from incidentlens.sources.sink import is_folder
from incidentlens.streaming.tables import SnapshotTable, upsert

# A record is late when it entered the database more than this many seconds
# after the start of its event date (365 days).
LATE_AFTER_SECONDS = 365 * 86400


# A file counts however old it is: by default, one that is a week older than the
# newest file already read would never be read.
ANY_AGE = "36500d"


# -- sources ------------------------------------------------------------------------

def stream_table(spark: SparkSession, source_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``<source_dir>/<table>.parquet`` (one file or a folder).

    Files added later are picked up by the next micro-batch; the schema is
    taken from the current files.
    """
    path = os.path.join(source_dir, f"{table}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def stream_folder(spark: SparkSession, landing_dir: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder of Parquet files with ``schema``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


# -- the runner ---------------------------------------------------------------------

# State partitions of the keyed streaming aggregations.  The count is fixed
# by a query's first run (it is stored in the checkpoint); the keys here are
# years, countries or groups, whose map-side partial aggregates are small.
STATE_PARTITIONS = 16


def run_upserts(aggregated: DataFrame, keys: list[str], table: SnapshotTable,
                checkpoint: str,
                merge: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None,
                once: bool = True, state_partitions: int = STATE_PARTITIONS,
                every_seconds: int | None = None,
                after_commit: Callable[[int], None] | None = None):
    """Run a streaming aggregation, upserting its updates into ``table``.

    With ``once`` the query processes everything available (in as many
    micro-batches as the source limits allow) and returns when done;
    otherwise the started query is returned and keeps running, with a
    micro-batch every ``every_seconds`` (as soon as data arrives if None).  The state
    store gets ``state_partitions`` partitions; the session's own shuffle
    setting is left as it was.  ``after_commit(batch_id)`` runs after each
    batch is committed (also when a replayed batch was committed before).
    """
    merge = merge or (lambda prev, changes: upsert(prev, changes, keys))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the micro-batch once (one join), so it is not cached.
        table.commit(batch_id, lambda prev: merge(prev, batch))
        if after_commit is not None:
            after_commit(batch_id)

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    elif every_seconds:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    spark = aggregated.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    # A query copies the session settings when it starts.
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    if once:
        query.awaitTermination()
        return None
    return query


def _records(stream: DataFrame, wide: bool = False) -> DataFrame:
    return load_attack_records(stream, FULL_MAPPING if wide else EXPORT_MAPPING)


# -- aggregations -------------------------------------------------------------------

def attacks_per_year_updates(records: DataFrame) -> DataFrame:
    """Running attacks per year of a stream of canonical records."""
    return (
        records.where(F.col("year").isNotNull()).groupBy("year")
        .agg(F.count(F.lit(1)).alias("attacks"))
    )


def victims_per_country_updates(records: DataFrame) -> DataFrame:
    """Running killed, wounded and victims per country."""
    k, w = sum_or_zero("killed"), sum_or_zero("wounded")
    return (
        records.where(F.col("country").isNotNull()).groupBy("country")
        .agg(k.alias("killed"), w.alias("wounded"), (k + w).alias("victims"))
    )


def late_entries_updates(records: DataFrame) -> DataFrame:
    """Running records and late records per event year.

    The event date reads an unknown month as January and an unknown day as
    the 1st; rows without a valid date or entry time are left out.
    """
    start = event_date("year", "month", "day")
    kept = records.where(F.col("year").isNotNull() & F.col("entered_at").isNotNull()
                         & start.isNotNull())
    deadline = start.cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.lit(LATE_AFTER_SECONDS))
    return kept.groupBy("year").agg(
        F.count(F.lit(1)).alias("records"),
        count_where(F.col("entered_at") > deadline).alias("late_records"))


def first_seen_updates(records: DataFrame) -> DataFrame:
    """Earliest entry of every group: time, the smallest eventid then, its year."""
    first = F.min(F.struct(F.col("entered_at").alias("at"),
                           F.col("incident_id").alias("id"), F.col("year").alias("y")))
    return (
        records.where(F.col("group_name").isNotNull() & F.col("entered_at").isNotNull())
        .groupBy("group_name").agg(first.alias("_f"))
        .select("group_name", F.col("_f.at").alias("first_entered_at"),
                F.col("_f.id").alias("first_eventid"), F.col("_f.y").alias("first_year"))
    )


# -- jobs ---------------------------------------------------------------------------

def _folders(spark: SparkSession, purpose: str, output: str | None,
             checkpoint: str | None) -> tuple[str, str]:
    """Given folders, or fresh ones under the checkpoint root for a one-off run."""
    return (output or scratch_path(spark, f"{purpose}-table"),
            checkpoint or scratch_path(spark, f"{purpose}-checkpoint"))


def _run_study_stream(spark: SparkSession, stream: DataFrame, build, keys: list[str],
                      output: str, checkpoint: str, wide: bool = False) -> DataFrame:
    table = SnapshotTable(spark, output)
    aggregated = build(_records(stream, wide))
    run_upserts(aggregated, keys, table, checkpoint)
    result = table.read()
    return result if result is not None else spark.createDataFrame([], aggregated.schema)


def attacks_per_year_stream(spark: SparkSession, source_dir: str, output: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None
                            ) -> DataFrame:
    """Bring the running attacks-per-year table up to date; return it by year."""
    output, checkpoint = _folders(spark, "attacks-per-year", output, checkpoint)
    stream = stream_table(spark, source_dir, "attacks", max_files_per_trigger)
    result = _run_study_stream(spark, stream, attacks_per_year_updates, ["year"],
                               output, checkpoint)
    return sort_by(result.select("year", "attacks"), ["year"])


def victims_per_country_stream(spark: SparkSession, source_dir: str, output: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None
                               ) -> DataFrame:
    """Bring the running victims-per-country table up to date; return it by country."""
    output, checkpoint = _folders(spark, "victims-per-country", output, checkpoint)
    stream = stream_table(spark, source_dir, "attacks", max_files_per_trigger)
    result = _run_study_stream(spark, stream, victims_per_country_updates, ["country"],
                               output, checkpoint)
    return sort_by(result.select("country", "killed", "wounded", "victims"), ["country"])


def late_entries_per_year(spark: SparkSession, source_dir: str, output: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None
                          ) -> DataFrame:
    """Bring the running late-entry counts per event year up to date."""
    output, checkpoint = _folders(spark, "late-entries", output, checkpoint)
    stream = stream_table(spark, source_dir, "attacks", max_files_per_trigger)
    result = _run_study_stream(spark, stream, late_entries_updates, ["year"],
                               output, checkpoint, wide=True)
    return sort_by(result.select("year", "records", "late_records"), ["year"])


def _emit_new_groups(table: SnapshotTable, emitted: SnapshotTable) -> Callable[[int], None]:
    """After batch N: append to ``emitted`` the groups present in snapshot N
    but not in the one before, each with the record it was first seen with."""
    def emit(batch_id: int) -> None:
        def new_groups(_prev):
            now = table.snapshot(batch_id)
            before = table.before(batch_id)
            if before is None:
                return now
            return now.join(before.select("group_name"), "group_name", "left_anti")

        emitted.commit(batch_id, new_groups)

    return emit


def first_seen_groups_stream(spark: SparkSession, source_dir: str, output: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None
                             ) -> DataFrame:
    """Keep one row per group with the record that first brought it in.

    The table under ``output`` is corrected if an earlier record of a group
    arrives later.  Each group is also emitted exactly once, in the batch
    that first brings it, to the append-only log ``output/emitted`` (read
    it with ``emitted_groups``); a replayed batch emits nothing again.
    """
    output, checkpoint = _folders(spark, "first-seen-groups", output, checkpoint)
    stream = stream_table(spark, source_dir, "attacks", max_files_per_trigger)
    table = SnapshotTable(spark, output)
    emitted = SnapshotTable(spark, os.path.join(output, "emitted"), keep=None)
    aggregated = first_seen_updates(_records(stream, wide=True))
    run_upserts(aggregated, ["group_name"], table, checkpoint,
                after_commit=_emit_new_groups(table, emitted))
    result = table.read()
    if result is None:
        result = spark.createDataFrame([], aggregated.schema)
    return sort_by(result.select("group_name", "first_entered_at", "first_eventid",
                                 "first_year"), ["group_name"])


def emitted_groups(spark: SparkSession, output: str) -> DataFrame | None:
    """Every group emitted by ``first_seen_groups_stream``, once each."""
    return SnapshotTable(spark, os.path.join(output, "emitted"), keep=None).read_all()


# -- long-running form ----------------------------------------------------------------

# The keyed aggregate streams: updates builder, key, and whether it needs the
# wide record columns.
STREAM_STUDIES = {
    "attacks_per_year_stream": (attacks_per_year_updates, ["year"], False),
    "victims_per_country_stream": (victims_per_country_updates, ["country"], False),
    "late_entries_per_year": (late_entries_updates, ["year"], True),
    "first_seen_groups_stream": (first_seen_updates, ["group_name"], True),
}


def start_stream_study(spark: SparkSession, name: str, source_dir: str, output: str,
                       checkpoint: str, every_seconds: int | None = 60,
                       max_files_per_trigger: int | None = None):
    """Start a continuously running stream job and return its ``StreamingQuery``.

    ``name`` is one of ``STREAM_STUDIES`` or ``updates_stream_merge``.  The
    same ``output`` and ``checkpoint`` as the catch-up runs may be used: the
    checkpoint decides what was already processed.
    """
    if name == "updates_stream_merge":
        return _append_changes(spark, source_dir, output, checkpoint, max_files_per_trigger,
                               {"processingTime": f"{every_seconds or 0} seconds"})
    if name not in STREAM_STUDIES:
        valid = sorted([*STREAM_STUDIES, "updates_stream_merge"])
        raise ValueError(f"unknown stream job {name!r}; valid: " + ", ".join(valid))
    build, keys, wide = STREAM_STUDIES[name]
    stream = stream_table(spark, source_dir, "attacks", max_files_per_trigger)
    table = SnapshotTable(spark, output)
    after_commit = None
    if name == "first_seen_groups_stream":
        emitted = SnapshotTable(spark, os.path.join(output, "emitted"), keep=None)
        after_commit = _emit_new_groups(table, emitted)
    return run_upserts(build(_records(stream, wide)), keys, table, checkpoint, once=False,
                       every_seconds=every_seconds, after_commit=after_commit)


# -- continuous merge of release changes ----------------------------------------------

# Fields of the merged records that the job returns.
MERGED_FIELDS = ("iyear", "gname", "nkill", "nwound")


def updates_stream_merge(spark: SparkSession, source_dir: str, output: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply arriving release changes to the current records, continuously.

    The stream appends every change to the Parquet folder ``output``, exactly
    once, so a batch costs what it carries.  The current records are the export
    with the latest change of each eventid applied, wherever it lies in the
    folder: an older change that arrives late loses, and a delete removes the
    record.  When a new export replaces the old one, begin with new folders.
    """
    output, checkpoint = _folders(spark, "updates-merge", output, checkpoint)
    _append_changes(spark, source_dir, output, checkpoint, max_files_per_trigger,
                    {"availableNow": True}).awaitTermination()
    merged = apply_release_updates(
        key_fields(read_attacks(spark, source_dir), MERGED_FIELDS),
        changed_key_fields(arrived_changes(spark, source_dir, output), MERGED_FIELDS))
    return sort_by(merged.select("eventid", *MERGED_FIELDS, "last_changed_at"), ["eventid"])


def _append_changes(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                    max_files_per_trigger: int | None, trigger: dict):
    changes = stream_table(spark, source_dir, "attack_updates", max_files_per_trigger)
    return (changes.writeStream.format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def arrived_changes(spark: SparkSession, source_dir: str, output: str) -> DataFrame:
    """Every release change that ``updates_stream_merge`` has taken in so far."""
    return spark.read.schema(read_updates(spark, source_dir).schema).parquet(output)


def current_records(spark: SparkSession, source_dir: str, output: str) -> DataFrame:
    """The merged records kept by ``updates_stream_merge``, with every export column,
    ``last_changed_at`` and ``last_release``."""
    return apply_release_updates(read_attacks(spark, source_dir),
                                 arrived_changes(spark, source_dir, output))


# Statements of the final results (after all records arrived) over the tables.
ATTACKS_PER_YEAR_STREAM_SQL = ATTACKS_PER_YEAR_SQL

VICTIMS_PER_COUNTRY_STREAM_SQL = """
SELECT country, killed, wounded, killed + wounded AS victims FROM (
  SELECT country_txt AS country,
         CAST(coalesce(sum(CAST(trunc(round(nkill, 2)) AS BIGINT)), 0) AS BIGINT) AS killed,
         CAST(coalesce(sum(CAST(trunc(round(nwound, 2)) AS BIGINT)), 0) AS BIGINT) AS wounded
  FROM attacks WHERE country_txt IS NOT NULL GROUP BY 1)
ORDER BY country
"""

LATE_ENTRIES_PER_YEAR_SQL = """
WITH dated AS (
  SELECT iyear, entered_at,
         TRY_CAST(printf('%04d-%02d-%02d', iyear,
                         CASE WHEN imonth = 0 THEN 1 ELSE imonth END,
                         CASE WHEN iday = 0 THEN 1 ELSE iday END) AS DATE) AS start
  FROM attacks WHERE iyear IS NOT NULL AND entered_at IS NOT NULL)
SELECT iyear AS year, count(*) AS records,
       count(*) FILTER (WHERE entered_at > CAST(start AS TIMESTAMP) + INTERVAL 365 DAY)
         AS late_records
FROM dated WHERE start IS NOT NULL GROUP BY 1 ORDER BY year
"""

FIRST_SEEN_GROUPS_STREAM_SQL = """
SELECT group_name, first_entered_at, first_eventid, first_year FROM (
  SELECT gname AS group_name, entered_at AS first_entered_at, eventid AS first_eventid,
         iyear AS first_year,
         row_number() OVER (PARTITION BY gname
                            ORDER BY entered_at, eventid, iyear NULLS FIRST) AS rn
  FROM attacks WHERE gname IS NOT NULL AND entered_at IS NOT NULL)
WHERE rn = 1 ORDER BY group_name
"""

UPDATES_STREAM_MERGE_SQL = f"""
WITH base AS (
  SELECT * FROM attacks
  QUALIFY row_number() OVER (PARTITION BY eventid
                             ORDER BY entered_at DESC NULLS LAST, {BASE_TIE_ORDER}) = 1),
win AS (
  SELECT * FROM attack_updates WHERE change_type IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY eventid
                             ORDER BY changed_at DESC, (change_type = 'delete') DESC,
                                      release_year DESC NULLS LAST, {CHANGE_TIE_ORDER}) = 1)
SELECT coalesce(w.eventid, b.eventid) AS eventid,
       CASE WHEN w.eventid IS NULL THEN b.iyear ELSE w.iyear END AS iyear,
       CASE WHEN w.eventid IS NULL THEN b.gname ELSE w.gname END AS gname,
       CASE WHEN w.eventid IS NULL THEN b.nkill ELSE w.nkill END AS nkill,
       CASE WHEN w.eventid IS NULL THEN b.nwound ELSE w.nwound END AS nwound,
       w.changed_at AS last_changed_at
FROM base b FULL JOIN win w ON b.eventid = w.eventid
WHERE w.change_type IS DISTINCT FROM 'delete'
ORDER BY eventid
"""
