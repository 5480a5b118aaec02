"""Identify the languages of texts, also of those that mix several.

Each language is a distribution of byte trigrams, counted from labelled texts.
A text is a mixture of languages: expectation-maximisation estimates the share
of each from the likelihoods of the text's trigrams.  A language joins the set
only if it raises the likelihood by more than a penalty for its extra share.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.llm.words import batches, text_bytes

BUCKETS = 1 << 15
UNKNOWN = "und"
# Neighbouring trigrams overlap, so they count as a third of a trigram each.
EVIDENCE = 1 / 3
ROUNDS = 12

# ASCII letters in lower case and all bytes of other scripts; the rest is space.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)]


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams of all texts, and where each text's begin."""
    data, starts = text_bytes(column)
    folded = _FOLDED[data]
    n = max(0, len(folded) - 2)
    a, b, c = folded[:n], folded[1:n + 1], folded[2:n + 2]
    grams = ((a * 0x9E3779B1 + b * 0x85EBCA6B + c * 0xC2B2AE35) >> 7) % BUCKETS
    text = np.searchsorted(starts, np.arange(n), "right")
    inside = (np.arange(n) + 3 <= starts[text]) & (b != 32)
    return grams[inside], np.searchsorted(np.flatnonzero(inside), starts)


class LanguageModel(NamedTuple):
    languages: list[str]
    # Probability of each bucket (row) in each language (column).
    chances: np.ndarray

    def shares(self, grams: np.ndarray) -> tuple[list[int], np.ndarray, float]:
        """The languages of a text, largest first, their shares, and how much
        likelier they make the text than chance would (natural logarithm)."""
        counts = np.bincount(grams, minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        counts, chances = counts[seen] * EVIDENCE, self.chances[seen]
        alone = counts @ np.log(chances)
        best = [int(alone.argmax())]
        share, likelihood = np.ones(1), alone[best[0]]
        chance = -counts.sum() * np.log(BUCKETS)
        if len(self.languages) == 1:
            return best, share, likelihood - chance
        everyone, _ = _mixture(counts, chances)
        penalty = np.log(max(counts.sum(), 2.0))
        for other in np.argsort(-everyone, kind="stable").tolist():
            if other in best or everyone[other] < 0.02:
                continue
            more, gained = _mixture(counts, chances[:, [*best, other]])
            if gained - likelihood <= penalty:
                break
            best, share, likelihood = [*best, other], more, gained
        order = np.argsort(-share, kind="stable")
        return [best[i] for i in order], share[order], likelihood - chance


def _mixture(counts: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares that make the trigrams likeliest, and their log likelihood."""
    share = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(ROUNDS):
        before = share
        share = share * ((counts / (chances @ share)) @ chances) / counts.sum()
        if np.abs(share - before).max() < 1e-3:
            break
    return share, float(counts @ np.log(chances @ share))


def fit_languages(docs: DataFrame, text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of all labelled texts.

    Rows without text or label are skipped.  What reaches the driver is one
    number per language and bucket, whatever the size of the corpus.
    """
    def count(stream):
        totals: dict[str, np.ndarray] = {}
        for batch in batches(stream):
            grams, first = trigrams(batch.column(0))
            names, codes = np.unique(np.array(batch.column(1).to_pylist(), object).astype(str),
                                     return_inverse=True)
            each = np.repeat(codes, np.diff(first)) * BUCKETS + grams
            table = np.bincount(each, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, row in zip(names.tolist(), table):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen)), pa.array(seen.astype(np.int32)),
                 pa.array(row[seen])], names=["lang", "bucket", "n"])

    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = (labelled.select(text_col, F.col(lang_col).cast("string"))
              .mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(languages, table / table.sum(0))


def identify_languages(docs: DataFrame, model: LanguageModel,
                       text_col: str = "text") -> DataFrame:
    """Add ``languages``, an array of ``lang, share`` with the largest first, and
    ``evidence``, how much likelier they make the text than chance (logarithm).

    Only the text is looked at.  The array is empty where the text is NULL or
    has no letter, or where the model knows no language.  Text in a language
    that the model does not know gets the nearest ones and negative evidence.
    Keeps all rows and columns; columns of these two names are replaced.
    """
    docs = docs.drop("languages", "evidence")
    at, shared = docs.columns.index(text_col), docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema, *T.StructType.fromDDL(
        "languages array<struct<lang string, share double>>, evidence double")])
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def identify(stream):
        model = shared.value
        for batch in batches(stream):
            grams, first = trigrams(batch.column(at))
            found, evidence = [], np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column(at).to_pylist()):
                own = grams[first[i]:first[i + 1]]
                if not model.languages or not text or not any(map(str.isalpha, text)):
                    found.append([])
                elif len(own):
                    best, shares, evidence[i] = model.shares(own)
                    found.append([{"lang": model.languages[k], "share": float(min(s, 1.0))}
                                  for k, s in zip(best, shares)])
                else:
                    found.append([{"lang": model.languages[0], "share": 0.0}])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind), pa.array(evidence)],
                                             names=schema.names)

    return docs.mapInArrow(identify, schema)


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def main_language() -> Column:
    return F.coalesce(F.try_element_at("languages", F.lit(1))["lang"], F.lit(UNKNOWN))


def main_share() -> Column:
    return F.coalesce(F.try_element_at("languages", F.lit(1))["share"], F.lit(0.0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), main_language().alias("lang_pred"),
        main_share().alias("score"), "languages", "evidence")
