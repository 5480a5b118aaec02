"""Find and remove documents that contain passages of a test set.

Spaced seeds: each mask reads some of the next few words and ignores others,
so a replaced word does not hide a passage.  The masked hashes of documents
and test items are joined; around every hit the two texts are compared word
by word, and every stretch that agrees in at least four of five words counts as
an overlap, the longest first.  Together the masks hit every stretch of 13 words or more
in which up to a fifth of the words were replaced; shorter test items have masks
of their own that do the same from seven words on, and still shorter ones are
found where all their words agree.

The test set is the small side.  It is read in blocks of bounded size, each of
which is sent to all tasks; documents are read once per block and not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.llm.bits import has_bit
from incidentlens.llm.words import batches, mix, split_words

# 1: the word is read, 0: it is ignored.
MASKS = ("1110111", "10110010011", "11010000111")
MIN_WORDS = 13
# For test items of fewer words, down to the shortest in which one may be replaced.
SHORT_MASKS = ("11111", "111011", "1101011", "1111001")
SHORTEST = 7
# Words that must agree for each replaced one: four of five.
PER_REPLACED = 4
# Test text held by a task at once.
BLOCK_CHARS = 8_000_000

_FACTORS = mix(np.arange(101, 120, dtype=np.uint64)) | np.uint64(1)


def masked_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words that a mask reads, from each position on."""
    n = len(words) - len(mask) + 1
    total = np.zeros(max(n, 0), np.uint64)
    if n > 0:
        for at in (i for i, read in enumerate(mask) if read == "1"):
            total += words[at:at + n] * _FACTORS[at]
    return mix(total)


def seeds(words: np.ndarray, first: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Masked hashes that lie within one text, and their positions."""
    hashes = masked_hashes(words, mask)
    at = np.arange(len(hashes))
    within = at + len(mask) <= first[np.searchsorted(first, at, "right")]
    return hashes[within], at[within]


def stretches(same: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Spans of at least so many words of which enough agree.

    The longest comes first; the words before and after it are searched in turn.
    """
    spans = [(0, len(same))]
    while spans:
        low, high = spans.pop()
        inner = same[low:high]
        if len(inner) < least or (PER_REPLACED + 1) * inner.sum() < PER_REPLACED * least:
            continue
        total = np.concatenate([[0], np.cumsum(np.where(inner, 1, -PER_REPLACED))])
        # For each end, the earliest begin from which enough words agree.
        begins = np.searchsorted(-np.minimum.accumulate(total), -total)
        end = int((np.arange(len(total)) - begins).argmax())
        begin = int(begins[end])
        if end - begin >= least:
            yield low + begin, low + end
            spans += [(low, low + begin), (low + end, high)]


class TestBlock:
    """Some items of the test set with their seeds, as sorted arrays."""

    __test__ = False

    def __init__(self, ids: list, texts: list):
        words = split_words(pa.array(texts, pa.string()))
        self.ids, self.words, self.first = ids, words.hashes, words.first
        self.tables = []
        sizes = np.diff(words.first)
        short = sizes < MIN_WORDS
        for mask, fit in [*((mask, ~short) for mask in MASKS),
                          *((mask, short & (sizes >= SHORTEST)) for mask in SHORT_MASKS),
                          *(("1" * n, sizes == n) for n in range(1, SHORTEST))]:
            if not fit.any():
                continue
            hashes, at = seeds(words.hashes, words.first, mask)
            own = fit[np.searchsorted(words.first, at, "right") - 1]
            hashes, at = hashes[own], at[own]
            order = np.argsort(hashes, kind="stable")
            bits = np.zeros(1 << max(4, (len(at) // 2).bit_length()), np.uint64)
            place = hashes & np.uint64(len(bits) * 64 - 1)
            np.bitwise_or.at(bits, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
            self.tables.append((mask, bits, hashes[order], at[order]))

    def alignments(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (text, item, shift) in which a seed of both agrees."""
        found = [np.zeros((0, 3), np.int64)]
        for mask, bits, hashes, places in self.tables:
            own, at = seeds(words, first, mask)
            maybe = has_bit(bits, own)
            own, at = own[maybe], at[maybe]
            low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
            n = high - low
            at = np.repeat(at, n)
            place = places[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            text = np.searchsorted(first, at, "right") - 1
            item = np.searchsorted(self.first, place, "right") - 1
            shift = (at - first[text]) - (place - self.first[item])
            found.append(np.unique(np.stack([text, item, shift], 1), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, column: pa.Array, min_words: int) -> Iterator[tuple]:
        """(text, item, start, end, matches) of every overlap, in words of the text."""
        words, first = split_words(column)[:2]
        for text, item, shift in self.alignments(words, first).tolist():
            own = words[first[text]:first[text + 1]]
            test = self.words[self.first[item]:self.first[item + 1]]
            start = max(0, shift)
            test = test[start - shift:]
            same = own[start:start + len(test)] == test[:len(own) - start]
            least = min(min_words, int(self.first[item + 1] - self.first[item]))
            for begin, end in stretches(same, least):
                agree = start + begin + np.flatnonzero(same[begin:end])
                yield text, item, int(agree[0]), int(agree[-1]) + 1, len(agree)


def test_blocks(tests: DataFrame, id_col: str, text_col: str,
                block_chars: int) -> Iterator[TestBlock]:
    ids, texts, held = [], [], 0
    for item, text in tests.select(id_col, text_col).where(
            F.col(text_col).isNotNull()).toLocalIterator():
        ids.append(item)
        texts.append(text)
        held += len(text)
        if held >= block_chars:
            yield TestBlock(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield TestBlock(ids, texts)


def benchmark_overlaps(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", min_words: int = MIN_WORDS,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every overlap of a document with a test item.

    Returns ``id_col, item_col, start_word, end_word, matches``: the words of
    the document that overlap, from the first to the last that agrees, and how
    many of them agree.  Replaced words at the ends count towards ``min_words``.
    Items shorter than ``min_words`` must overlap whole, and those of under seven
    words without any replaced one.  NULL and
    empty texts overlap nothing, rows are judged one by one (repeated rows give
    repeated results), and other columns are ignored.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField(item_col, tests.schema[item_col].dataType),
        T.StructField("start_word", T.IntegerType()), T.StructField("end_word", T.IntegerType()),
        T.StructField("matches", T.IntegerType())])
    spark, item_type = docs.sparkSession, tests.limit(0).toArrow().schema.field(item_col).type
    found = spark.createDataFrame([], schema)
    for block in test_blocks(tests, item_col, item_text_col, block_chars):
        shared = spark.sparkContext.broadcast(block)

        def search(stream, shared=shared):
            block = shared.value
            for batch in batches(stream):
                rows = list(block.overlaps(batch.column(1), min_words))
                if not rows:
                    continue
                texts, items, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(texts, pa.int64())),
                     pa.array([block.ids[i] for i in items], item_type),
                     *(pa.array(x, pa.int32()) for x in numbers)], names=schema.names)

        found = found.union(docs.select(id_col, text_col).mapInArrow(search, schema))
    return found


def without_test_passages(docs: DataFrame, tests: DataFrame, text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text",
                          min_words: int = MIN_WORDS, min_item_words: int = SHORTEST,
                          block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that overlap no test item, with all their columns.

    Items of fewer than ``min_item_words`` are phrases that any document may use,
    so they remove none.
    """
    at = docs.columns.index(text_col)
    tests = tests.where(F.regexp_count(item_text_col, F.lit(r"[^\x20\x09-\x0D]+")) >= min_item_words)
    for block in test_blocks(tests, item_col, item_text_col, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(stream, shared=shared):
            for batch in batches(stream):
                clean = np.ones(batch.num_rows, bool)
                clean[[x[0] for x in shared.value.overlaps(batch.column(at), min_words)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps of a folder's documents with its benchmark."""
    return benchmark_overlaps(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
