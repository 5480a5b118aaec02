"""Exact duplicates of texts, found with DataFrame operations alone.

First pass: every text's hash sets two bits of a table of fixed size, and only
bits hit more than once are kept.  Second pass: a text whose two bits are both
kept may have a copy; those rows alone are shuffled and grouped by their full
digest.  All other rows pass straight through, as the only one of their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.bits import masks, slot
from incidentlens.session import stage

# Most bits of the table of repeated hashes; 2**26 bits are a million rows.
MOST_BITS = 1 << 26
BITS_PER_ROW = 32

# The expected result over a table named documents.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS s
  FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY s) AS keep_id,
       count(*) OVER (PARTITION BY s) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY s) AS kept, s AS text_sha256
FROM d
"""


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     most_bits: int = MOST_BITS) -> DataFrame:
    """Name, for every row, the row of the same text that stays.

    Texts are equal if they are identical once each run of ASCII white space
    is one space.  Returns one row per input row: the id, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.  A NULL text counts as
    empty.  The smallest id stays; a NULL id stays only if its text has no
    other.  Of rows that share both id and text, one is kept.  Other input
    columns are ignored, and an empty table gives an empty result.
    """
    digest = F.sha2(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")),
                                     r"[\x20\x09-\x0D]+", " "), 256)
    hashed, _ = stage(docs.select(F.col(id_col).alias("id"), digest.alias("digest"),
                                  F.monotonically_increasing_id().alias("row")), "exact-hashes")
    wanted = 1 << max(10, (BITS_PER_ROW * hashed.count()).bit_length())
    bits = min(wanted, most_bits)
    slots = [slot(F.col("digest"), bits, seed) for seed in (0, 1)]
    repeated, _ = stage(masks(
        hashed.select(F.explode(F.array(*slots)).alias("slot"))
        .groupBy("slot").count().where("count > 1")), "exact-bits")

    probed = hashed.select("*", *(s.alias(f"slot{i}") for i, s in enumerate(slots)))
    for i in (0, 1):
        side = repeated.select(F.col("word").alias(f"word{i}"), F.col("mask").alias(f"mask{i}"))
        probed = probed.join(F.broadcast(side), F.floor(F.col(f"slot{i}") / 64)
                             == F.col(f"word{i}"), "left")
    hit = [F.coalesce(F.expr(f"getbit(mask{i}, int(slot{i} % 64))"), F.lit(0)) == 1
           for i in (0, 1)]
    probed = probed.select("id", "digest", "row", (hit[0] & hit[1]).alias("maybe"))

    alone = probed.where("NOT maybe").select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    maybe = probed.where("maybe").drop("maybe")
    groups = maybe.groupBy(F.col("digest").alias("_digest")).agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("_keep"),
        F.count(F.lit(1)).alias("group_size"))
    grouped = maybe.join(groups, F.col("digest") == F.col("_digest")).select(
        "id", "digest", F.col("_keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("_keep.row")).alias("kept"))
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.col("digest").alias("text_sha256"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a folder of tables."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
