"""Grouped counts, sums and per-group modes.

All of these are single hash aggregations: Spark runs a partial aggregate in
each scan task before the shuffle, so a hot key (an ``Unknown`` group holding
a third of the rows) is pre-combined map-side and never sent to one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.columns import sum_or_zero


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n",
             drop_null_keys: bool = True) -> DataFrame:
    """Rows per single or composite key; rows with a NULL key are left out."""
    keys = _keys(keys)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], measures: Sequence[str],
           drop_null_keys: bool = True) -> DataFrame:
    """Grouped (or, with no keys, global) sums; a sum over no value is 0."""
    keys = _keys(keys)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    aggs = [sum_or_zero(m).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def mode_per_group(df: DataFrame, groups: str | Sequence[str], value: str,
                   name: str = "n") -> DataFrame:
    """Each group's most frequent non-NULL value and its count.

    Ties go to the smallest value.  Implemented as two aggregations rather
    than a window: the per-(group, value) counts, then ``min`` over the struct
    ``(-count, value)``, which picks the highest count and the smallest value
    and is itself partially aggregated before its shuffle.
    """
    groups = _keys(groups)
    counts = count_by(df, [*groups, value], name="_n")
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    return (
        counts.groupBy(*groups)
        .agg(best.alias("_best"))
        .select(*groups, F.col("_best.v").alias(value),
                (-F.col("_best.neg")).alias(name))
    )
