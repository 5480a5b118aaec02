"""How long groups last, and when a country's level of attacks changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.text import place_key
from incidentlens.operators.ranking import sort_by


def group_survival_curve(attacks: DataFrame, quiet_years: int = 5) -> DataFrame:
    """``span, at_risk, ended, still_active, survival`` of perpetrator groups.

    ``survival`` estimates the share of groups active for longer than ``span`` years
    (Kaplan and Meier's estimate).  A group has ended if it was quiet for more than
    ``quiet_years`` at the end of the records; how long the others will last is not
    known yet, so they count only up to their present span.  Spellings of a name
    that differ in case, spaces or Unicode form are one group.
    """
    names = attacks.groupBy("gname").agg(F.min("iyear").alias("first"), F.max("iyear").alias("last"))
    groups = names.groupBy(place_key("gname").alias("name")).agg(
        F.min("first").alias("first"), F.max("last").alias("last")).where("name != 'unknown'")
    active = F.col("last") >= attacks.agg(F.max("iyear")).scalar() - quiet_years
    spans = groups.groupBy((F.col("last") - F.col("first")).alias("span")).agg(
        F.count_if(~active).alias("ended"), F.count_if(active).alias("still_active"))
    # At most one row per number of years is left, so one task can order them.
    longer = Window.orderBy(F.desc("span"))
    at_risk = spans.withColumn("at_risk", F.sum(F.col("ended") + F.col("still_active")).over(longer))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("span"))
    return sort_by(at_risk.select("span", "at_risk", "ended", "still_active",
                                  survival.alias("survival")), ["span"])


GROUP_SURVIVAL_CURVE_SQL = """
WITH groups AS (
  SELECT max(iyear) - min(iyear) AS span, max(iyear) AS last FROM (
    SELECT iyear, lower(nfc_normalize(regexp_replace(regexp_replace(gname,
      '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '[\\s\\p{{Z}}]+', ' ', 'g'))) AS name FROM attacks)
  WHERE name NOT IN ('unknown', '') GROUP BY name),
spans AS (
  SELECT span, count(*) AS n,
         count(*) FILTER (last < (SELECT max(iyear) FROM attacks) - {quiet_years}) AS ended
  FROM groups GROUP BY span),
risk AS (SELECT *, CAST(sum(n) OVER (ORDER BY span DESC) AS BIGINT) AS at_risk FROM spans)
SELECT span, at_risk, ended, n - ended AS still_active,
       product(1 - ended / at_risk) OVER (ORDER BY span) AS survival
FROM risk ORDER BY span
"""


def best_periods(levels: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Cut a series so that squared deviations from each period's mean, plus the
    penalty for every period, are least; returns the periods as [start, end)."""
    sums = np.concatenate([[0], np.cumsum(levels)])
    squares = np.concatenate([[0], np.cumsum(levels ** 2)])
    cost, cut = np.zeros(len(levels) + 1), np.zeros(len(levels) + 1, int)
    for end in range(1, len(levels) + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = cost[:end] + spread + penalty
        cut[end] = total.argmin()
        cost[end] = total[cut[end]]
    periods, end = [], len(levels)
    while end:
        periods.append((int(cut[end]), end))
        end = cut[end]
    return periods[::-1]


def country_trend_breaks(attacks: DataFrame, countries: DataFrame, penalty: float = 2.0
                         ) -> DataFrame:
    """Periods with a steady level of attacks in each country.

    Levels are compared as logarithms, so a break is a lasting change in proportion.
    A greater ``penalty`` gives fewer breaks.  Years without any record worldwide
    are skipped, and repeated records count once.  Returns ``country, country_txt,
    first_year, last_year, attacks, attacks_per_year``.
    """
    names = countries.select("country", "country_txt")
    yearly = (attacks.join(names, "country", "left_semi").where("iyear IS NOT NULL")
              .groupBy("country", F.col("iyear").alias("year"))
              .agg(F.count_distinct("eventid").alias("n")))
    grid = (yearly.select("country").distinct().crossJoin(yearly.select("year").distinct())
            .join(yearly, ["country", "year"], "left").fillna(0, ["n"]))

    def split(years: pd.DataFrame) -> pd.DataFrame:
        years = years.sort_values("year")
        year, n = years["year"].to_numpy(), years["n"].to_numpy()
        found = [(years["country"].iloc[0], year[a], year[b - 1], n[a:b].sum(), n[a:b].mean())
                 for a, b in best_periods(np.log1p(n), penalty)]
        return pd.DataFrame(found)

    periods = grid.groupBy("country").applyInPandas(
        split, "country long, first_year int, last_year int, attacks long, attacks_per_year double")
    return sort_by(periods.join(names, "country").select(
        "country", "country_txt", "first_year", "last_year", "attacks", "attacks_per_year"),
        ["country", "first_year"])
