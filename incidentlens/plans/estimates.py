"""Approximate breadth and distribution statistics for very large exports.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``): both are fixed-size
aggregation buffers merged map-side, so memory per group does not grow with
the rows, and no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.columns import decade_bucket
from incidentlens.operators.ranking import sort_by

ATTACKS = "attacks"

# Size of the distinct-count sketches: 2**12 registers, a standard error of 1.6%.
# Groups of a few values are kept exactly and never lose one to a collision.
DISTINCT_LOG_SIZE = 12
# Rank accuracy of the quantile summaries: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10000


def _distinct(column: str, log_size: int) -> Column:
    sketch = F.hll_sketch_agg(column, F.lit(log_size))
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_distinct_cities_per_country(df: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Per country: exact attacks and an estimate of distinct city names."""
    agg = (
        df.where(F.col("country").isNotNull()).groupBy("country")
        .agg(F.count(F.lit(1)).alias(ATTACKS),
             _distinct("city", log_size).alias("cities"))
    )
    return sort_by(agg, ["country"])


def approx_distinct_groups_per_year(df: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Per year: exact attacks and an estimate of distinct active groups."""
    agg = (
        df.where(F.col("year").isNotNull()).groupBy("year")
        .agg(F.count(F.lit(1)).alias(ATTACKS),
             _distinct("group_name", log_size).alias("groups"))
    )
    return sort_by(agg, ["year"])


def approx_victim_quantiles_per_decade(df: DataFrame,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of victims per attack in each decade.

    Rows without a year, or with neither killed nor wounded known, are left
    out; a missing part counts 0.  The quantiles are values that occur in the
    decade, with rank error at most ``attacks / accuracy``.
    """
    kept = df.where(F.col("year").isNotNull()
                    & (F.col("killed").isNotNull() | F.col("wounded").isNotNull()))
    victims = F.coalesce(F.col("killed"), F.lit(0)) + F.coalesce(F.col("wounded"), F.lit(0))
    q = F.percentile_approx(victims, [0.5, 0.9], accuracy)
    agg = (
        kept.groupBy(decade_bucket("year").alias("decade"))
        .agg(F.count(F.lit(1)).alias(ATTACKS), q.alias("_q"))
        .select("decade", ATTACKS, F.col("_q")[0].cast("double").alias("p50"),
                F.col("_q")[1].cast("double").alias("p90"))
    )
    return sort_by(agg, ["decade"])


def perpetrators_per_attack_type(df: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of the number of perpetrators per attack type.

    Only counts of 0 or more are used (-99 and other negatives mean unknown).
    Output ``attack_type, attacks, known, p50, p90``: all attacks of the type,
    those with a known count, and quantile values that occur among them (NULL
    when none is known), with rank error at most ``known / accuracy``.
    """
    perps = F.col("perpetrators")
    known = perps.isNotNull() & (perps >= 0)
    q = F.percentile_approx(F.when(known, perps), [0.5, 0.9], accuracy)
    agg = (
        df.where(F.col("attack_type").isNotNull()).groupBy("attack_type")
        .agg(F.count(F.lit(1)).alias(ATTACKS), F.count(F.when(known, 1)).alias("known"),
             q.alias("_q"))
        .select("attack_type", ATTACKS, "known", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p90"))
    )
    return sort_by(agg, [ATTACKS, "attack_type"], [ATTACKS])


def heavy_hitter_cities(df: DataFrame, share: float = 0.01) -> DataFrame:
    """City names holding at least ``share`` of all attacks with a city.

    Counts here are exact: the grouped count is combined in every scan task
    before its shuffle, so the shuffle carries one row per distinct city per
    task.  The total is a scalar subquery over the same counts (its shuffle
    is reused), so no task or driver ever holds the list of cities.  Exact
    counts satisfy any error tolerance a sketch would be allowed.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be in (0, 1], got {share!r}")
    counts = (
        df.where(F.col("city").isNotNull()).groupBy("city")
        .agg(F.count(F.lit(1)).alias(ATTACKS))
    )
    total = counts.agg(F.sum(ATTACKS)).scalar()
    hitters = counts.where(F.col(ATTACKS) >= F.lit(share) * total)
    return sort_by(hitters, [ATTACKS, "city"], [ATTACKS])


HEAVY_HITTER_CITIES_SQL = """
SELECT city, count(*) AS attacks FROM attacks WHERE city IS NOT NULL GROUP BY city
HAVING count(*) >= {share} * (SELECT count(city) FROM attacks)
ORDER BY attacks DESC, city
"""
