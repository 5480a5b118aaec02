"""Conversations in order, without sending a long one through a single task.

All rows are sorted by conversation and turn over ranges, so a conversation of
any length spreads over as many partitions as it fills.  ``place`` numbers the
sorted rows: its bits from ``RANGE`` up name the range.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.session import stage

RANGE = 33
# A key with at least one in so many rows is joined apart from the others.
LARGE_SHARE = 1000


def ordered_turns(rows: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows as ``conv, turn, role, text, place``, by turn, role and text.

    NULL turns come first.  NULL roles and texts are empty, rows without a
    conversation id are left out, and other columns are ignored.
    """
    plain = rows.select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("tie")).where("conv IS NOT NULL")
    # The start and a hash of the text order it; the range bounds stay small.
    keys = ["conv", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), "tie"]
    placed = plain.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stage(placed.select("conv", "turn", "role", "text",
                               F.monotonically_increasing_id().alias("place")), "turns")[0]


def running(rows: DataFrame, **totals) -> DataFrame:
    """Add running totals over each conversation, up to and including the row.

    ``totals`` maps each new column to a function such as ``F.sum`` and the long
    column it adds up.  Each range is added up alone.  At most one conversation
    per range goes on from an earlier one, so what those bring is small.
    """
    rows = rows.withColumn("_range", F.shiftright("place", RANGE))
    within = Window.partitionBy("conv", "_range").orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    parts = rows.groupBy("conv", "_range").agg(
        *(f(c).alias(name) for name, (f, c) in totals.items()))
    before = Window.partitionBy("conv").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = parts.select(
        "conv", "_range", F.count(F.lit(1)).over(before).alias("_parts"),
        *(f(name).over(before).alias(f"_{name}") for name, (f, _) in totals.items())
    ).where("_parts > 0").drop("_parts")
    joined = rows.select("*", *(f(c).over(within).alias(name)
                                for name, (f, c) in totals.items())).join(
        F.broadcast(earlier), ["conv", "_range"], "left")
    for name, (f, _) in totals.items():
        carried = F.coalesce(f"_{name}", F.lit(0))
        total = F.col(name).bitwiseXOR(carried) if f is F.bit_xor else F.col(name) + carried
        joined = joined.withColumn(name, total).drop(f"_{name}")
    return joined.drop("_range")


def join_counted(rows: DataFrame, keyed: DataFrame, on: list[str], count: str) -> DataFrame:
    """Join rows with a table of one row per key, whose ``count`` is at least the
    number of rows with that key and adds up to about the number of all rows.

    Keys with a thousandth of all rows or more are few, whatever the data, so
    they are broadcast and their rows stay where they are.
    """
    total = keyed.agg(F.sum(count)).first()[0] or 0
    large = keyed.where(F.col(count) * LARGE_SHARE >= total)
    return rows.join(F.broadcast(large), on).unionByName(
        rows.join(F.broadcast(large.select(*on)), on, "left_anti")
        .join(keyed.where(F.col(count) * LARGE_SHARE < total), on))


def joined_sha256(rows: DataFrame, group: str, order: list[str], piece: str,
                  separator: str) -> DataFrame:
    """``group, sha256`` of each group's pieces, joined in order.

    The pieces of a group stream through one task, as the digest of a sequence
    needs, but are never held together.
    """
    def digest(stream):
        current, state, seen = None, None, False
        for batch in stream:
            groups, digests = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not seen or key != current:
                    if seen:
                        groups.append(current)
                        digests.append(state.hexdigest())
                    current, state, seen = key, hashlib.sha256(text.encode()), True
                else:
                    state.update(f"{separator}{text}".encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups, batch.schema.field(0).type), pa.array(digests, pa.string())],
                names=[group, "sha256"])
            kind = batch.schema.field(0).type
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([current], kind), pa.array([state.hexdigest()])],
                names=[group, "sha256"])

    kind = rows.schema[group].dataType.simpleString()
    ordered = rows.repartition(group).sortWithinPartitions(group, *order).select(group, piece)
    return ordered.mapInArrow(digest, f"{group} {kind}, sha256 string")
