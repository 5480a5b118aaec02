"""Bit tables of fixed size: sets of hashes that are small enough to broadcast.

A table may claim to hold a hash that it lacks, never the reverse.  Its size
does not grow with the data, so it always fits every task; on larger data more
rows merely pass it, and whatever follows must check them exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table travels in pieces of so many 64-bit words, in so many fetches.
PIECE, FETCHES = 1 << 13, 8


def slot(key: Column, bits: int, seed: int = 0) -> Column:
    """The bit that stands for a key."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits))


def masks(slots: DataFrame) -> DataFrame:
    """Rows of ``slot`` as ``word, mask``: at most one row per 64 bits."""
    return (slots.groupBy(F.floor(F.col("slot") / 64).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("mask")))


def _packed(key, words):
    piece = np.zeros(PIECE, np.uint64)
    piece[words["word"].to_numpy() % PIECE] = words["mask"].to_numpy().view(np.uint64)
    return pa.table({"piece": pa.array([key[0].as_py()], pa.int64()), "words": [piece.tobytes()]})


def collect_bits(keys: DataFrame, key: str, bits: int) -> np.ndarray:
    """Fetch the bit table of a column of 64-bit keys: ``bits`` / 8 bytes.

    Tasks write its pieces, and a few arrive at a time, so that the driver holds
    little besides the table itself.
    """
    table = np.zeros(bits // 64, np.uint64)
    pieces = (masks(keys.select(F.pmod(F.col(key), F.lit(bits)).alias("slot")))
              .groupBy(F.floor(F.col("word") / PIECE).alias("piece"))
              .applyInArrow(_packed, "piece long, words binary").coalesce(FETCHES))
    for piece, words in pieces.toLocalIterator():
        part = table[piece * PIECE:(piece + 1) * PIECE]
        part[:] = np.frombuffer(words, np.uint64)[:len(part)]
    return table


def has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set (``bits`` is a power of two)."""
    place = keys.view(np.uint64) & np.uint64(len(table) * 64 - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
