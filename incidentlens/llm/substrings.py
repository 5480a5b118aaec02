"""Remove passages that stand earlier in the corpus, word for word.

A passage is a run of ``SPAN`` words.  Of the ``GRAM``-word pieces in a run, the one
with the least hash is its anchor; equal runs have equal anchors, so only runs
around the same anchor need comparing, and anchors that occur once need none.

All text around one anchor is a shard.  Its runs come in the order of the corpus
and are read by a suffix automaton of those before, which tells at every word how
much of the text up to there it has seen.  Runs that are new are added to it.

A few anchors stand in very many places, such as those of a passage that everyone
quotes.  Neighbouring runs around them are compared as a whole instead, and only
where their text is new, run by run.  Spark groups equal ones without bringing
them together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.bits import collect_bits, has_bit
from incidentlens.llm.words import Powers, batches, mix, running, span_hash, split_words
from incidentlens.session import stage

SPAN = 20
GRAM = 8
# Anchors in more places than this are dealt by whole runs.
CROWD = 2000
# The tables of anchors have this many bits for each, up to 64 MB.  Beyond 30 million
# repeated anchors more runs than needed are compared, which costs time only.
BITS_PER_KEY, MOST_BITS = 16, 1 << 29

_grams, _runs = Powers(0xA24BAED4963EE407), Powers(0x9FB21C651E98DF25)


class SuffixAutomaton:
    """Recognises every stretch of the word sequences added to it."""

    def __init__(self):
        self.next, self.link, self.length = [{}], [-1], [0]

    def _copy(self, state: int, length: int) -> int:
        self.next.append(self.next[state].copy())
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for ``state`` plus ``word``, apart from longer stretches."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._copy(target, self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            new, state = len(self.next) - 1, last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matched(self, words: list[int]) -> list[int]:
        """For each word, how many words up to there form a known stretch."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            found.append(length)
        return found


def anchored_runs(hashes: np.ndarray, first: np.ndarray):
    """Neighbouring runs with equal anchors: the hash, their text, where the
    first of them starts, how many they are, and in how many places anchors are."""
    none = np.zeros(0, np.int64)
    if len(hashes) < SPAN:
        return none.view(np.uint64), none, none, none, none
    starts = np.arange(len(hashes) - GRAM + 1)
    grams = mix(span_hash(running(hashes, _grams), starts, starts + GRAM, _grams))
    # The leftmost least hash among 1, 2, 4, 8 and at last all pieces of a run.
    least, width, wanted = starts, 1, SPAN - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        a, b = least[:-step], least[step:]
        least, width = np.where(grams[a] <= grams[b], a, b), width + step
    text = np.searchsorted(first, np.arange(len(least)), "right") - 1
    whole = np.flatnonzero(np.arange(len(least)) + SPAN <= first[text + 1])
    if not len(whole):
        return none.view(np.uint64), none, none, none, none
    place, text = least[whole], text[whole]
    anchor, moved = grams[place], np.cumsum(np.diff(place, prepend=place[0]) != 0)
    new = np.flatnonzero(np.concatenate(
        [[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(new[1:], len(whole)) - 1
    return anchor[new], text[new], whole[new], last - new + 1, moved[last] - moved[new] + 1


def _anchors(stream):
    # Larger slices than elsewhere: equal anchors within one are counted here.
    for batch in batches(stream, bytes_at_once=1 << 21):
        words = split_words(batch.column("text"), fold_case=False)
        keys, _, _, _, places = anchored_runs(words.hashes, words.first)
        keys, at = np.unique(keys, return_inverse=True)
        places = np.bincount(at, places, len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(places)], names=["key", "places"])


def _runs_at(repeated, crowded, in_crowd: bool):
    """Emit the words around repeated anchors; of crowded ones, hashes of the runs."""
    def emit(stream):
        for batch in batches(stream):
            words = split_words(batch.column("text"), fold_case=False)
            keys, text, start, runs, _ = anchored_runs(words.hashes, words.first)
            wanted = has_bit(repeated.value, keys) & (has_bit(crowded.value, keys) == in_crowd)
            keys, text, start, runs = keys[wanted], text[wanted], start[wanted], runs[wanted]
            end = start + runs + SPAN - 1
            if in_crowd:
                sums, first = running(words.hashes, _runs), np.cumsum(runs) - runs
                keys = mix(span_hash(sums, start, end, _runs) + runs.astype(np.uint64))
                at = np.arange(runs.sum()) + np.repeat(start - first, runs)
                said = pa.ListArray.from_arrays(
                    pa.array(np.append(first, runs.sum()).astype(np.int32)),
                    pa.array(mix(span_hash(sums, at, at + SPAN, _runs)).view(np.int64)))
            else:
                said = pa.array([words.hashes[a:b].tobytes() for a, b in zip(start, end)],
                                pa.binary())
            docs = batch.select(["id", "mark"]).take(pa.array(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), *docs.columns,
                 pa.array(start - words.first[text]), said],
                names=["key", "id", "mark", "start", "said"])
    return emit


def known_stretches(matched: list[int]) -> list[tuple[int, int]]:
    """The maximal stretches covered by runs that end in a long enough match."""
    found = []
    for end, length in enumerate(matched, 1):
        if length >= SPAN:
            if found and found[-1][1] >= end - SPAN:
                found[-1] = found[-1][0], end
            else:
                found.append((end - SPAN, end))
    return found


def _parts(said: bytes) -> list[tuple[int, bytes]]:
    """The text around an anchor, or each of its runs if it repeats one of them."""
    runs = [(i // 8, said[i:i + 8 * SPAN]) for i in range(0, len(said) - 8 * SPAN + 1, 8)]
    return [(0, said)] if len({run for _, run in runs}) == len(runs) else runs


def _repeats(stream):
    """Stretches seen before, from rows sorted by anchor and place."""
    key = place = automaton = None
    seen, waiting = set(), []
    for batch in stream:
        rows, starts, ends = [], [], []
        columns = [batch.column(i).to_pylist() for i in range(5)]
        for i, (new, doc, mark, start, said) in enumerate(zip(*columns)):
            if new != key:
                key, automaton, seen, waiting = new, SuffixAutomaton(), set(), []
            elif (doc, mark, start) == place:
                continue
            place = doc, mark, start
            for offset, part in [(0, said)] if said in seen else _parts(said):
                if part in seen:
                    stretches = [(0, len(part) // 8)]
                else:
                    words = np.frombuffer(part, np.uint64).tolist()
                    for earlier in waiting:
                        automaton.add(earlier)
                    stretches, waiting = known_stretches(automaton.matched(words)), [words]
                    seen.add(part)
                for a, b in stretches:
                    rows.append(i)
                    starts.append(start + offset + a)
                    ends.append(start + offset + b)
        docs = batch.select(["id", "mark"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*docs.columns, pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
            names=["id", "mark", "start", "end"])


def _cut(stream):
    for batch in batches(stream):
        kept, n_words, n_removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words, out, at, removed = text.encode().split(), [], 0, 0
            for span in spans or []:
                start = max(at, span["start"])
                if span["end"] > start:
                    out += words[at:start]
                    removed += span["end"] - start
                    at = span["end"]
            kept.append(b" ".join(out + words[at:]).decode())
            n_words.append(len(words))
            n_removed.append(removed)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "text"])


def _among_first(rows: DataFrame, how: str) -> DataFrame:
    """Rows that are (or are not) the earliest with their key, told by their place,
    which few rows share, unlike the key."""
    first = rows.groupBy("key").agg(F.min(F.struct("id", "mark", "start")).alias("first"))
    same = [F.col(c).eqNullSafe(F.col(f"first.{c}")) for c in ("id", "mark", "start")]
    return rows.join(first.select("first"), same[0] & same[1] & same[2], how)


def _table(keys: DataFrame):
    """A broadcast bit table of anchors."""
    bits = 1 << max(10, (BITS_PER_KEY * keys.count()).bit_length())
    return keys.sparkSession.sparkContext.broadcast(collect_bits(keys, "key", min(bits, MOST_BITS)))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             crowd: int = CROWD) -> DataFrame:
    """Remove every word in a run of ``SPAN`` words that also starts earlier.

    Earlier means in a row with a smaller id, or before in the same text; what is
    removed still counts as said.  Returns one row per input row: the id,
    ``n_words``, ``n_removed`` and ``text``, the words left with one space between.

    A NULL text has no words.  A NULL id comes first.  Rows with the same id are
    ordered by a hash of their text; rows with the same id and text count as one
    and keep the same words.  Other columns are ignored; no rows give no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "mark", F.xxhash64("text"))
    anchors, _ = stage(docs.select("text").mapInArrow(_anchors, "key long, places long")
                       .groupBy("key").agg(F.sum("places").alias("places")).where("places > 1"),
                       "passage-anchors")
    tables = _table(anchors), _table(anchors.where(F.col("places") > crowd))
    schema = f"key long, id {id_type}, mark long, start long, said "
    spans = (docs.mapInArrow(_runs_at(*tables, in_crowd=False), schema + "binary")
             .repartition("key").sortWithinPartitions("key", "id", "mark", "start")
             .mapInArrow(_repeats, f"id {id_type}, mark long, start long, end long"))

    crowded, _ = stage(docs.mapInArrow(_runs_at(*tables, in_crowd=True), schema + "array<long>"),
                       "passage-runs")
    runs = _among_first(crowded, "left_semi").select(
        F.posexplode("said").alias("at", "key"), "id", "mark", "start").select(
        "key", "id", "mark", (F.col("start") + F.col("at")).alias("start"))
    length = F.size("said") + SPAN - 1
    later = (_among_first(crowded, "left_anti").select(
        "id", "mark", "start", (F.col("start") + length).alias("end"))
        .union(_among_first(runs, "left_anti").select(
            "id", "mark", "start", (F.col("start") + SPAN).alias("end"))))
    removed = spans.union(later).groupBy(F.col("id").alias("_id"), F.col("mark").alias("_mark")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return docs.join(removed, F.col("id").eqNullSafe(F.col("_id"))
                     & (F.col("mark") == F.col("_mark")), "left").select(
        "id", "text", "spans").mapInArrow(
        _cut, f"id {id_type}, n_words long, n_removed long, text string").withColumnRenamed(
        "id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of a folder repeats earlier text, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
