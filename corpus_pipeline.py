"""Turn a folder's documents into training data, stage by stage.

Each stage takes all documents that the one before it kept and returns those
that it keeps.  Between stages they are written as Parquet to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.llm.decontaminate import without_test_passages
from incidentlens.llm.jaccard import similar_documents
from incidentlens.llm.language import fit_languages, identify_languages
from incidentlens.llm.line_dedup import drop_repeated_lines
from incidentlens.llm.pieces import decode_pieces, encode_texts
from incidentlens.session import stage

# Text that its best languages explain worse than chance, by this much, is in none of them.
LEAST_EVIDENCE = -10.0
# Documents go if less than this share of their text is left without repeated lines.
LEAST_LEFT = 0.1


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those in none of the labelled languages."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where((F.size("languages") > 0) & (F.col("evidence") > LEAST_EVIDENCE)).select(
        docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated lines, and documents of which nothing or next to nothing is left."""
    chars = F.char_length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", ""))
    found = drop_repeated_lines(docs.withColumn("_chars", chars))
    left = (F.size("dropped_lines") == 0) | (
        (chars > 0) & (chars >= LEAST_LEFT * F.col("_chars")))
    return found.where(F.coalesce(left, F.lit(True))).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = similar_documents(docs)
    kept = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_kept"))
    same_row = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("source")
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
            .withColumn("_row", F.row_number().over(same_row)).where("_row = 1")
            .select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return without_test_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as piece numbers, and whether those decode to the text."""
    return decode_pieces(encode_texts(docs)).select(
        "doc_id", "lang", "source", "pieces", F.size("pieces").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language", in_known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs, _ = stage(function(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
