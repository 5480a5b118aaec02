"""Drop lines that repeat an earlier line, exactly or with one word changed.

Deletion neighbourhood: two lines are within one word of each other if they
agree once a word is deleted from either or both.  Each line emits the hashes
of its variants with one word deleted; equal variants are joined, the place of
the deletions tells whether the lines are within one edit, and the earliest
line stays.

Emitting every variant of every line would multiply the corpus, and two lines
within one edit always share their first or their last half.  So the halves are
counted first, and only lines that share a half with another line emit variants,
with deletions in the other half.  Rows are compared with the earliest row of
their variant, never pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.llm.bits import collect_bits, has_bit
from incidentlens.llm.words import (
    BASE,
    Powers,
    batches,
    hash_words,
    mix,
    running,
    span_hash,
    text_bytes,
)
from incidentlens.session import stage
from incidentlens.sources.sink import remove_own_folder

# Shorter lines recur by chance and stay, unless many documents share them.
MIN_WORDS = 5
MANY_DOCUMENTS = 10
# One edit is at most a tenth of lines that may differ.
MIN_NEAR_WORDS = 10
HALF_BITS = 1 << 26

_powers = Powers(BASE ^ 0x5DEECE66C)
_SAME_LENGTH, _ONE_LONGER = np.uint64(0x1234567), np.uint64(0x7654321)


class Lines:
    """The lines of a batch of texts as hashes of their words."""

    def __init__(self, column: pa.Array):
        data, starts = text_bytes(column)
        breaks = np.flatnonzero(data == 0x0A)
        counts = 1 + np.diff(np.searchsorted(breaks, starts))
        line_starts = np.sort(np.concatenate([starts[:-1], breaks + 1]))
        words = hash_words(data, np.append(line_starts, len(data)))
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.number = np.arange(len(self.text)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.first, self.end = words.first[:-1], words.first[1:]
        self.n = self.end - self.first
        self.sums = running(words.hashes, _powers)
        self.hashes = mix(self.span(self.first, self.end) + self.n.astype(np.uint64))

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return span_hash(self.sums, start, end, _powers)

    def halves(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Hashes of the halves that a line shares with lines of its own length
        and with lines of one word less: (words less, first half, last half)."""
        found = []
        for less in (0, 1):
            base = np.maximum(self.n - less, 0)
            half, salt = base // 2, base.astype(np.uint64) * np.uint64(BASE)
            found.append((less, mix(self.span(self.first, self.first + half) + salt),
                          mix(self.span(self.end - (base - half), self.end) - salt)))
        return found

    def without(self, line: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Hashes of lines without one of their words."""
        start, at = self.first[line], self.first[line] + word
        down = _powers(len(self.sums))[1]
        return (self.span(start, at)
                + (self.sums[self.end[line]] - self.sums[at + 1]) * down[start + 1])

    def variants(self, halves: np.ndarray, least: int):
        """(key, line, whole) of lines that share a half with another line.

        Lines of equal length meet in a key of the variant and its place; a
        line meets those with one word more in its own, whole words.
        """
        for less, front, back in self.halves():
            fit = self.n - less >= least
            same_front, same_back = fit & has_bit(halves, front), fit & has_bit(halves, back)
            half = (self.n - less) // 2
            low = np.where(same_back, 0, half)
            high = np.where(same_front, self.n, self.n - (self.n - less - half))
            line = np.flatnonzero(same_front | same_back)
            count = (high - low)[line]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            each = np.repeat(line, count)
            word = place + low[each]
            size = (self.n - less).astype(np.uint64)
            if less:
                yield mix(self.without(each, word) + size[each] * _ONE_LONGER), each, False
            else:
                yield (mix(self.without(each, word) + size[each] * _SAME_LENGTH
                           + mix(word.astype(np.uint64))), each, False)
                yield (mix(self.span(self.first[line], self.end[line])
                           + size[line] * _ONE_LONGER), line, True)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS,
                   min_near_words: int = MIN_NEAR_WORDS,
                   many_documents: int = MANY_DOCUMENTS) -> DataFrame:
    """The lines to drop: ``id_col, line`` (from 0), once each.

    A line goes if an earlier one, by id and then line number, has the same
    words (A-Z in lower case, any white space between), or differs from it by
    one word replaced, added or removed.  Lines of fewer than ``min_words``
    words go only if at least ``many_documents`` documents hold them, and lines
    without words stay; a difference is allowed from ``min_near_words`` words on.
    """
    docs = docs.select(id_col, text_col)
    place = [T.StructField("id", docs.schema[id_col].dataType),
             T.StructField("line", T.IntegerType())]
    longs = lambda *names: [T.StructField(n, T.LongType()) for n in names]

    def list_lines(stream):
        for batch in batches(stream):
            lines = Lines(batch.column(1))
            take = np.flatnonzero(lines.n > 0)
            near = lines.n[take] - 1 >= min_near_words, lines.n[take] >= min_near_words
            halves = [pa.array(half[take].view(np.int64), mask=~near[1 - less])
                      for less, *pair in lines.halves() for half in pair]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(lines.text[take])),
                 pa.array(lines.number[take].astype(np.int32)), _signed(lines.hashes[take]),
                 *halves, pa.array(lines.n[take] < min_words)],
                names=["id", "line", "hash", "h0", "h1", "h2", "h3", "short"])

    lines, lines_path = stage(docs.mapInArrow(list_lines, T.StructType(
        place + longs("hash", "h0", "h1", "h2", "h3")
        + [T.StructField("short", T.BooleanType())])), "lines")
    position = F.struct("id", "line")
    distinct = lines.groupBy("hash", "h0", "h1", "h2", "h3", "short").agg(
        F.min(position).alias("first"), F.count(F.lit(1)).alias("n"))
    distinct, distinct_path = stage(distinct, "distinct-lines")
    shared = (distinct.select(F.explode(F.array("h0", "h1", "h2", "h3")).alias("half"))
              .where("half IS NOT NULL").groupBy("half").count().where("count > 1"))
    halves = docs.sparkSession.sparkContext.broadcast(collect_bits(shared, "half", HALF_BITS))

    def list_variants(stream):
        for batch in batches(stream, 256):
            lines = Lines(batch.column(1))
            for key, line, whole in lines.variants(halves.value, min_near_words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(lines.text[line])),
                     pa.array(lines.number[line].astype(np.int32)), _signed(key),
                     pa.array(np.full(len(line), whole))], names=["id", "line", "key", "whole"])

    variants = docs.mapInArrow(list_variants, T.StructType(
        place + longs("key") + [T.StructField("whole", T.BooleanType())]))
    variants, variants_path = stage(variants, "line-variants")
    earliest = (variants.groupBy("key").agg(
        F.min(position).alias("_any"), F.max(position).alias("_last"),
        F.min(F.when(F.col("whole"), position)).alias("_whole"),
        F.min(F.when(~F.col("whole"), position)).alias("_part"), F.max("whole").alias("_mixed"))
        .where(F.col("_any") < F.col("_last")).drop("_last").withColumnRenamed("key", "_key"))
    near = variants.join(earliest, F.col("key") == F.col("_key")).where(
        position > F.when(~F.col("_mixed"), F.col("_any"))
        .when(F.col("whole"), F.col("_part")).otherwise(F.col("_whole"))).select("id", "line")

    common = (lines.where("short").select("hash", "id").distinct().groupBy("hash").count()
              .where(F.col("count") >= many_documents).select("hash"))
    again = distinct.where("n > 1 AND NOT short").unionByName(
        distinct.where("n > 1 AND short").join(common, "hash", "left_semi")).select(
        F.col("hash").alias("_hash"), "first")
    same = lines.join(again, F.col("hash") == F.col("_hash")).where(
        position > F.col("first")).select("id", "line")
    found, _ = stage(same.union(near).distinct().withColumnRenamed("id", id_col),
                     "repeated-lines")
    for path in (lines_path, distinct_path, variants_path):
        remove_own_folder(docs.sparkSession, path)
    return found


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS,
                        min_near_words: int = MIN_NEAR_WORDS,
                        many_documents: int = MANY_DOCUMENTS) -> DataFrame:
    """All documents, without the lines that ``repeated_lines`` names.

    Keeps every row and column and adds ``dropped_lines``, the numbers of the
    lines that went (a column of that name is replaced).  A text whose lines all went is empty; NULL stays NULL.
    Rows that share an id count as one document: their lines at the same place
    are never copies of each other, and lose the same lines.
    """
    docs = docs.drop("dropped_lines")
    gone = repeated_lines(
        docs, id_col, text_col, min_words, min_near_words, many_documents).groupBy(
        F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list("line")).alias("lines"))
    own = {c: F.col(f"docs.`{c}`") for c in docs.columns}
    joined = docs.alias("docs").join(
        gone.alias("gone"), own[id_col].eqNullSafe(F.col("gone.id")), "left")
    gone = F.coalesce(F.col("gone.lines"), F.array().cast("array<int>"))

    def left(lines):
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(stay, lambda at: lines[at]), "\n")

    # An array of one, so that a text is split once and not for every line.
    kept = F.transform(F.array(F.split(own[text_col], "\n", -1)), left)[0]
    text = F.when(own[text_col].isNull() | (F.size(gone) == 0), own[text_col]).otherwise(kept)
    columns = [(text if c == text_col else own[c]).alias(c) for c in docs.columns]
    return joined.select(*columns, gone.alias("dropped_lines"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of tables without their repeated lines."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
