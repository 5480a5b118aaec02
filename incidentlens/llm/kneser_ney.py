"""Score texts with an interpolated modified Kneser-Ney bigram model.

The model is counted over the whole corpus by Spark and stored in the shared
checkpoint folder as sorted arrays, split into shards: the hashes of all words,
and for each pair of neighbouring words a key of both their numbers.  Workers
map the files into memory and look tokens up by binary search, so a model may
be larger than a worker's memory and is read only where texts need it.

A text's tokens are its words (A-Z in lower case) and one end token.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.llm.words import batches, split_words
from incidentlens.session import scratch_path, stage

# Hashes of the marks around a text; START is a context but never a token.
END, START = np.uint64(1), np.uint64(2)
# Tokens that a task counts before it passes the counts on.
TOKENS_AT_ONCE = 2_000_000
# A pair's key holds the numbers of two words.
MOST_WORDS = 1 << 32
# Added to every count of the plain unigram score.
ADDED = 0.1

_PIECES = "shard int, a binary, b binary, n binary"


class Model(NamedTuple):
    """Where the shards lie, and the sums that probabilities need."""

    folder: str
    # First word number of each shard, and the number of all words at the end.
    firsts: np.ndarray
    tokens: int
    pairs: int
    # Discounts for counts of 0, 1, 2 and from 3 on: of pairs, of single words.
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float

    @property
    def vocabulary(self) -> int:
        return max(int(self.firsts[-1]) - 1, 0)  # START is no token


def local_folder(path: str) -> str:
    """A shared folder as a path that workers can map files from."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme != "file":
        raise ValueError(f"workers map the model from files, so spark.checkpoint.dir must be "
                         f"a mounted folder, not {scheme}:")
    return "/" + rest.lstrip("/") if colon else os.path.abspath(path)


def _save(folder: str, name: str, shard: int, values: np.ndarray) -> None:
    """Write one shard; a repeated task replaces it by the same content."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}-{shard}.npy")
    with open(f"{path}.{os.getpid()}", "wb") as file:
        np.save(file, values)
    os.replace(f"{path}.{os.getpid()}", path)


@lru_cache(4096)
def _load(folder: str, name: str, shard: int) -> np.ndarray:
    path = os.path.join(folder, f"{name}-{shard}.npy")
    return np.load(path, mmap_mode="r") if os.path.getsize(path) > 128 else np.load(path)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of START, words and END of every text, and where each text begins."""
    words, first = split_words(column)[:2]
    first = first + 2 * np.arange(len(first))
    tokens = np.empty(len(words) + 2 * len(column), np.uint64)
    marks = np.zeros(len(tokens), bool)
    marks[first[:-1]] = marks[first[1:] - 1] = True
    tokens[~marks] = np.maximum(words, np.uint64(3))
    tokens[first[:-1]], tokens[first[1:] - 1] = START, END
    return tokens, first


def _shards_of_hashes(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def word_numbers(folder: str, firsts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The number of each token's word in hash order, -1 if it is unknown."""
    own, place = np.unique(tokens, return_inverse=True)
    shards = len(firsts) - 1
    cuts = np.searchsorted(_shards_of_hashes(own, shards), np.arange(shards + 1))
    numbers = np.full(len(own), -1)
    for shard in np.flatnonzero(np.diff(cuts) * np.diff(firsts)).tolist():
        known = _load(folder, "words", shard)
        some = own[cuts[shard]:cuts[shard + 1]]
        at = np.minimum(np.searchsorted(known, some), len(known) - 1)
        numbers[cuts[shard]:cuts[shard + 1]] = np.where(known[at] == some, firsts[shard] + at, -1)
    return numbers[place]


def _in_order(keys: np.ndarray, counts: np.ndarray | None = None):
    """Distinct keys in order, with the sums of their counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[new], np.add.reduceat(counts, new) if len(keys) else counts


def _pieces(shard_of_key: np.ndarray, shards: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per shard with its part of each array (keys are in shard order)."""
    cuts = np.searchsorted(shard_of_key, np.arange(shards + 1))
    rows = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(rows.astype(np.int32)),
         *(pa.array([c[cuts[r]:cuts[r + 1]].tobytes() for r in rows], pa.binary())
           for c in columns)], names=["shard", "a", "b", "n"])


def _gather(table: pa.Table, column: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table.column(column).to_pylist()]


def _by_size(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def discounts(sizes) -> np.ndarray:
    """Modified Kneser-Ney discounts from the numbers of counts 1 to 4."""
    n1, n2, n3, n4 = (max(float(n), 0.5) for n in sizes)
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    # In tiny corpora the estimates can leave their range.
    return np.array([0.0, *(min(max(d, 0.1), i + 0.9) for i, d in enumerate(found))])


def fit_model(docs: DataFrame, text_col: str = "text") -> Model:
    """Count a model over all texts; a NULL text is an empty one."""
    spark, texts = docs.sparkSession, docs.select(text_col)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = local_folder(scratch_path(spark, "kneser-ney"))

    def chunks(stream):
        held, size = [], 0
        for batch in batches(stream):
            held.append(tokens_of(batch.column(0))[0])
            size += len(held[-1])
            if size >= TOKENS_AT_ONCE:
                yield np.concatenate(held)
                held, size = [], 0
        if held:
            yield np.concatenate(held)

    def count_words(stream):
        for tokens in chunks(stream):
            words, counts = _in_order(tokens)
            yield _pieces(_shards_of_hashes(words, shards), shards,
                          [words, words[:0], counts.astype(np.uint32)])

    def store_words(key, table):
        words, counts = _in_order(np.concatenate(_gather(table, "a", np.uint64)),
                                  np.concatenate(_gather(table, "n", np.uint32)).astype(np.int64))
        _save(folder, "words", key[0].as_py(), words)
        _save(folder, "counts", key[0].as_py(), np.where(words == START, 0, counts))
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "words": [len(words)],
                         "tokens": [int(counts[words != START].sum())]})

    stored = (texts.mapInArrow(count_words, _PIECES).groupBy("shard")
              .applyInArrow(store_words, "shard int, words long, tokens long").toPandas())
    sizes = np.zeros(shards, np.int64)
    sizes[stored["shard"]] = stored["words"]
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    if firsts[-1] > MOST_WORDS:
        raise ValueError(f"{firsts[-1]} distinct words; pairs have keys for {MOST_WORDS}")

    def count_pairs(stream):
        for tokens in chunks(stream):
            numbers = word_numbers(folder, firsts, tokens).astype(np.uint64)
            inside = tokens[1:] != START
            pairs, counts = _in_order((numbers[:-1] << np.uint64(32) | numbers[1:])[inside])
            before = (pairs >> np.uint64(32)).astype(np.uint32)
            yield _pieces(np.searchsorted(firsts, before, "right") - 1, shards,
                          [before, pairs.astype(np.uint32), counts.astype(np.uint32)])

    def store_pairs(key, table):
        shard = key[0].as_py()
        before = np.concatenate(_gather(table, "a", np.uint32)).astype(np.uint64)
        keys, counts = _in_order(before << np.uint64(32)
                                 | np.concatenate(_gather(table, "b", np.uint32)),
                                 np.concatenate(_gather(table, "n", np.uint32)).astype(np.int64))
        _save(folder, "pairs", shard, keys)
        _save(folder, "pair-counts", shard, counts.astype(np.uint32))
        # Per word as a context: its tokens, and its pairs seen once, twice and more.
        own = (keys >> np.uint64(32)).astype(np.int64) - firsts[shard]
        size = int(firsts[shard + 1] - firsts[shard])
        _save(folder, "contexts", shard, np.stack([
            np.bincount(own, counts, size),
            *(np.bincount(own, np.minimum(counts, 3) == n, size) for n in (1, 2, 3))], 1))
        words, contexts = _in_order(keys.astype(np.uint32))
        rows = _pieces(np.searchsorted(firsts, words, "right") - 1, shards,
                       [words, words[:0], contexts.astype(np.uint32)])
        totals = np.array([len(keys), *_by_size(counts)], np.int64).tobytes()
        return pa.concat_tables([pa.Table.from_batches([rows]), pa.table(
            {"shard": pa.array([-1], pa.int32()), "a": [totals], "b": [b""], "n": [b""]})])

    # What each shard saw of every word, and with shard -1 its totals.
    seen, _ = stage(texts.mapInArrow(count_pairs, _PIECES).groupBy("shard")
                    .applyInArrow(store_pairs, _PIECES), "pair-contexts")
    totals = sum(np.frombuffer(row.a, np.int64) for row in seen.where("shard = -1").toLocalIterator())

    def store_contexts(key, table):
        shard = key[0].as_py()
        words, contexts = _in_order(
            np.concatenate(_gather(table, "a", np.uint32)),
            np.concatenate(_gather(table, "n", np.uint32)).astype(np.int64))
        spread = np.zeros(int(firsts[shard + 1] - firsts[shard]), np.int64)
        spread[words.astype(np.int64) - firsts[shard]] = contexts
        _save(folder, "spread", shard, spread)
        return pa.table({"sizes": [[*_by_size(contexts), int((contexts > 2).sum())]]})

    sizes = (seen.where("shard >= 0").groupBy("shard")
             .applyInArrow(store_contexts, "sizes array<long>").toPandas()["sizes"])
    sizes = np.sum([*sizes, np.zeros(5, np.int64)], axis=0)
    totals = totals if np.ndim(totals) else np.zeros(5, np.int64)
    words = discounts(sizes[:4])
    rest = words[1:] @ [sizes[0], sizes[1], sizes[4]] / max(totals[0], 1)
    return Model(folder, firsts, int(stored["tokens"].sum()), int(totals[0]),
                 discounts(totals[1:]), words, float(rest) if totals[0] else 1.0)


def _each(model: Model, name: str, numbers: np.ndarray, width: int = 0) -> np.ndarray:
    """Values stored per word; 0 for unknown words (number -1)."""
    found = np.zeros((len(numbers), width) if width else len(numbers))
    order = np.argsort(numbers, kind="stable")
    cuts = np.searchsorted(numbers[order], model.firsts)
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        some = order[cuts[shard]:cuts[shard + 1]]
        found[some] = _load(model.folder, name, shard)[numbers[some] - model.firsts[shard]]
    return found


def _pair_counts(model: Model, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(before), np.int64)
    known = np.flatnonzero((before >= 0) & (after >= 0))
    keys = before[known].astype(np.uint64) << np.uint64(32) | after[known].astype(np.uint64)
    order = np.argsort(keys)
    keys, known = keys[order], known[order]
    cuts = np.searchsorted(before[known], model.firsts)
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        pairs = _load(model.folder, "pairs", shard)
        some = keys[cuts[shard]:cuts[shard + 1]]
        at = np.minimum(np.searchsorted(pairs, some), len(pairs) - 1)
        counts[known[cuts[shard]:cuts[shard + 1]]] = np.where(
            pairs[at] == some, _load(model.folder, "pair-counts", shard)[at], 0)
    return counts


def token_scores(model: Model, column: pa.Array):
    """Per token of a batch: text, count, plain and model log10 probability."""
    tokens, first = tokens_of(column)
    words, place = np.unique(tokens, return_inverse=True)
    numbers = word_numbers(model.folder, model.firsts, words)
    counts, spread = _each(model, "counts", numbers), _each(model, "spread", numbers)
    outcomes = model.vocabulary + 1
    plain = np.log10((counts + ADDED) / (model.tokens + ADDED * outcomes))
    alone = ((spread - model.word_discounts[np.minimum(spread, 3).astype(int)])
             / max(model.pairs, 1) + model.word_rest / outcomes)
    total, *pairs = _each(model, "contexts", numbers, 4).T
    rest = np.where(total > 0, model.pair_discounts[1:] @ np.array(pairs) / np.maximum(total, 1), 1)

    real = np.flatnonzero(tokens != START)
    after, before = place[real], place[real - 1]
    pair = _pair_counts(model, numbers[before], numbers[after])
    chance = ((pair - model.pair_discounts[np.minimum(pair, 3)]) / np.maximum(total[before], 1)
              + rest[before] * alone[after])
    text = np.searchsorted(first, real, "right") - 1
    return text, counts[after], plain[after], np.log10(chance)


def score_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens, n_known, base_score, score`` to every row.

    ``score`` is the model's log10 probability of the whole text and
    ``base_score`` that of a smoothed unigram model; perplexity is
    ``10 ** (-score / n_tokens)``.  A NULL or empty text is its end token.
    Keeps all rows and columns, but replaces columns of these four names.
    """
    names = ("n_tokens", "n_known", "base_score", "score")
    docs = docs.drop(*names)
    at, shared = docs.columns.index(text_col), docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema, *T.StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double")])

    def score(stream):
        for batch in batches(stream):
            n = batch.num_rows
            if n:
                text, counts, plain, full = token_scores(shared.value, batch.column(at))
                sums = [np.bincount(text, x, n) for x in (counts > 0, plain, full)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.bincount(text, minlength=n)),
                     pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                    names=schema.names)

    return docs.mapInArrow(score, schema)


def held_out(key: str = "doc_id") -> Column:
    """A tenth of the documents, chosen by id, that the model does not learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder with a model of those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_model(docs.where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
