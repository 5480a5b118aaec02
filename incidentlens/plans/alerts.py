"""Alerts for countries whose attacks have jumped, as known at any moment.

Each attack changes its country's counts at a few moments only: when it becomes
known, when it is no longer recent, and when it no longer belongs to the usual
level.  So the counts at every moment are running sums of these changes, and no
attack is compared with another.  The sums run within months first and then over
the months, so that one country's whole history is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.plans.patterns import event_date

RECENT_DAYS = 30
USUAL_DAYS = 12 * RECENT_DAYS


def known_attacks(attacks: DataFrame, countries: DataFrame) -> DataFrame:
    """Attacks of listed countries on a known day, with the time they became known."""
    return (attacks.join(countries.select("country"), "country", "left_semi")
            .select("country", "eventid", event_date().alias("day"), "entered_at")
            .where("day IS NOT NULL AND entered_at IS NOT NULL")
            .groupBy("country", "eventid", "day").agg(F.min("entered_at").alias("known_at")))


def _changes() -> Column:
    """What an attack adds to its country's counts, and when."""
    known, day = F.col("known_at"), F.col("day").cast("timestamp_ntz")
    not_recent = day + F.make_dt_interval(days=F.lit(RECENT_DAYS))
    not_usual = day + F.make_dt_interval(days=F.lit(RECENT_DAYS + USUAL_DAYS))

    def change(when: Column, at: Column, recent: int, usual: int, judged: int = 0) -> Column:
        return F.struct(F.when(when, at).alias("at"), F.lit(recent).alias("recent"),
                        F.lit(usual).alias("usual"), F.lit(judged).alias("judged"))

    return F.array(
        change(F.lit(True), known, 0, 0, judged=1),
        change(known < not_recent, F.greatest(known, day), 1, 0),
        change(known < not_recent, not_recent, -1, 1),
        change((known >= not_recent) & (known < not_usual), known, 0, 1),
        change(known < not_usual, not_usual, 0, -1))


def surge_alerts(known: DataFrame, minimum: int = 5, factor: float = 3.0) -> DataFrame:
    """``country, raised_at, recent, usual``: the moments at which a surge began.

    ``known`` has one row per attack, as ``known_attacks`` gives them.  A country is
    judged whenever one of its attacks becomes known, by what is known by then:
    ``recent`` counts the attacks of the last 30 days, ``usual`` is the average of the
    twelve periods of 30 days before.  It surges with at least ``minimum`` recent
    attacks and ``factor`` times the usual ones, and an alert is raised if it did not
    surge when it was last judged.
    """
    steps = (known.select("country", F.explode(_changes()).alias("change"))
             .select("country", "change.*").where("at IS NOT NULL")
             .groupBy("country", "at", F.date_trunc("month", "at").alias("month"))
             .agg(*(F.sum(c).alias(c) for c in ("recent", "usual", "judged"))))
    in_month = Window.partitionBy("country", "month").orderBy("at")
    months = Window.partitionBy("country").orderBy("month")
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    before = (steps.groupBy("country", "month").agg(F.sum("recent").alias("r"), F.sum("usual").alias("u"))
              .select("country", "month", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c)
                                            for c in ("r", "u"))))
    judged = (steps.select("country", "month", "at", "judged", F.sum("recent").over(in_month).alias("recent"),
                           F.sum("usual").over(in_month).alias("usual"))
              .where("judged > 0").join(before, ["country", "month"])
              .select("country", "month", "at", (F.col("recent") + F.col("r")).alias("recent"),
                      (F.col("usual") + F.col("u")).alias("usual"))
              .withColumn("surges", (F.col("recent") >= minimum)
                          & (F.col("recent") * 12 >= F.col("usual") * factor)))
    last = (judged.groupBy("country", "month").agg(F.max_by("surges", "at").alias("last"))
            .select("country", "month", F.lag("last", 1, False).over(months).alias("last")))
    return (judged.withColumn("did", F.lag("surges").over(in_month)).join(last, ["country", "month"])
            .where(F.col("surges") & ~F.coalesce("did", "last"))
            .select("country", F.col("at").alias("raised_at"), "recent",
                    (F.col("usual") / 12).alias("usual")))


SURGE_ALERTS_SQL = """
WITH known AS (
  SELECT country, eventid, day, min(entered_at) AS known_at
  FROM (SELECT *, try_cast(printf('%04d-%02d-%02d', iyear, imonth, iday) AS DATE) AS day
        FROM attacks)
  WHERE day IS NOT NULL AND country IN (SELECT country FROM countries)
  GROUP BY ALL HAVING min(entered_at) IS NOT NULL),
times AS (SELECT DISTINCT country, known_at AS moment, CAST(known_at AS DATE) AS today FROM known),
judged AS (
  SELECT t.country, t.moment, count(*) FILTER (k.day > t.today - 30) AS recent,
         count(*) FILTER (k.day <= t.today - 30) AS before
  FROM times t LEFT JOIN known k ON k.country = t.country AND k.known_at <= t.moment
    AND k.day <= t.today AND k.day > t.today - 390
  GROUP BY ALL),
surging AS (
  SELECT *, recent >= {minimum} AND recent * 12 >= before * {factor} AS surges FROM judged),
compared AS (
  SELECT *, lag(surges, 1, false) OVER (PARTITION BY country ORDER BY moment) AS did FROM surging)
SELECT country, country_txt, moment AS raised_at, recent, before / 12 AS usual
FROM compared JOIN countries USING (country)
WHERE surges AND NOT did ORDER BY country, raised_at
"""
