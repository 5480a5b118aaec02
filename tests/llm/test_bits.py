"""Bit tables fetched from Spark."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from incidentlens.llm.bits import collect_bits, has_bit


def test_fetching_a_bit_table_holds_little_besides_the_table(spark):
    bits = 1 << 24
    keys = spark.range(400_000).select(F.xxhash64("id").alias("key"))
    tracemalloc.start()
    table = collect_bits(keys, "key", bits)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * table.nbytes
    held = keys.toPandas()["key"].to_numpy()
    expected = np.zeros(bits, bool)
    expected[held % bits] = True
    assert (np.unpackbits(table.view(np.uint8), bitorder="little") == expected).all()


def test_small_and_empty_bit_tables(spark):
    keys = spark.createDataFrame([(-1,), (3,), (3,), (64,)], "key long")
    assert collect_bits(keys, "key", 64).tolist() == [(1 << 63) + (1 << 3) + 1]
    assert not collect_bits(keys.where("key > 99"), "key", 1024).any()
    assert has_bit(collect_bits(keys, "key", 128), np.array([-1, 3, 4, 64])).tolist() == [
        True, True, False, True]
