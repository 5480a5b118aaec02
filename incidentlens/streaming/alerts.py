"""Raise alerts while records arrive, and correct them when earlier ones come late.

Every micro-batch first adds its attacks to a log, then judges the countries that it
touches anew and replaces their alerts.  A batch that is repeated after a failure finds
its attacks in the log, so it neither loses nor repeats an alert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators.ranking import sort_by
from incidentlens.plans.alerts import known_attacks, surge_alerts
from incidentlens.session import scratch_path
from incidentlens.sources.export import read_countries
from incidentlens.streaming.jobs import stream_table
from incidentlens.streaming.tables import SnapshotTable


def start_surge_alerts(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                       minimum: int = 5, factor: float = 3.0, once: bool = False,
                       every_seconds: int | None = None, max_files_per_trigger: int | None = None):
    """Start the alerts over arriving attacks; returns the running query.

    ``output`` holds the alerts after each batch, and below it the log of attacks: four
    columns a record.  A batch reads the log of the countries that it touches.  With
    ``once`` the query ends when everything that has arrived is read.
    """
    countries = read_countries(spark, source_dir)
    alerts = SnapshotTable(spark, output)
    log = SnapshotTable(spark, os.path.join(output, "attacks"), keep=None)

    def judge(batch: DataFrame, batch_id: int) -> None:
        log.commit(batch_id, lambda _: known_attacks(batch, countries))
        touched = log.snapshot(batch_id).select("country").distinct()
        known = (log.read_all().join(touched, "country", "left_semi")
                 .groupBy("country", "eventid", "day").agg(F.min("known_at").alias("known_at")))
        now = surge_alerts(known, minimum, factor)
        alerts.commit(batch_id, lambda before: now if before is None else before.join(
            touched, "country", "left_anti").unionByName(now))

    writer = (stream_table(spark, source_dir, "attacks", max_files_per_trigger)
              .select("country", "eventid", "iyear", "imonth", "iday", "entered_at")
              .writeStream.option("checkpointLocation", checkpoint).foreachBatch(judge))
    if once:
        writer = writer.trigger(availableNow=True)
    elif every_seconds:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    return writer.start()


def live_surge_alerts(spark: SparkSession, source_dir: str, output: str | None = None,
                      checkpoint: str | None = None, minimum: int = 5, factor: float = 3.0,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the surge alerts up to date with what has arrived; return them all.

    One row per alert: ``country, country_txt, raised_at, recent, usual``.
    """
    output = output or scratch_path(spark, "surge-alerts")
    start_surge_alerts(spark, source_dir, output,
                       checkpoint or scratch_path(spark, "surge-alerts-checkpoint"), minimum, factor,
                       once=True, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    found = SnapshotTable(spark, output).read()
    if found is None:
        none = spark.createDataFrame([], "country long, eventid long, day date, known_at timestamp_ntz")
        found = surge_alerts(none)
    named = found.join(read_countries(spark, source_dir).select("country", "country_txt"), "country")
    return sort_by(named.select("country", "country_txt", "raised_at", "recent", "usual"),
                   ["country", "raised_at"])
