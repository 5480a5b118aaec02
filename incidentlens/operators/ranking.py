"""Sorting, top-k and top-k per group.

``top_k``/``bottom_k`` compile to ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach the final merge, so no full sort of
the input happens.  ``top_k_per_group`` uses ``row_number`` over a window;
Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so each task
forwards at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(keys: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    return [F.desc_nulls_last(k) if k in descending else F.asc_nulls_last(k) for k in keys]


def _check_k(k: int) -> int:
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    return k


def sort_by(df: DataFrame, keys: Sequence[str], descending: Sequence[str] = ()) -> DataFrame:
    """Order a whole result; NULLs last in both directions."""
    return df.orderBy(*_order(keys, descending))


def top_k(df: DataFrame, metric: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest metric, ties broken by ``ties`` ascending."""
    _check_k(k)
    return df.orderBy(F.desc_nulls_last(metric), *_order(ties)).limit(k)


def bottom_k(df: DataFrame, metric: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the smallest metric, ties broken by ``ties`` ascending."""
    _check_k(k)
    return df.orderBy(F.asc_nulls_last(metric), *_order(ties)).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], metric: str, k: int,
                    ties: Sequence[str] = (), ascending: bool = False,
                    rank: str = "rank") -> DataFrame:
    """The k best rows of each group with a dense 1..k ``rank`` (no shared ranks).

    Best means largest metric, or smallest with ``ascending=True``; ties are
    broken by ``ties`` ascending.
    """
    _check_k(k)
    first = F.asc_nulls_last(metric) if ascending else F.desc_nulls_last(metric)
    w = Window.partitionBy(*groups).orderBy(first, *_order(ties))
    return (
        df.withColumn(rank, F.row_number().over(w))
        .where(F.col(rank) <= k)
    )
