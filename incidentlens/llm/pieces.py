"""Encode texts with a SentencePiece vocabulary, and decode them again.

Encoding is the best path through the pieces that a text can be cut into.  The
weights of a path add up and the largest sum wins (max-plus algebra):

* in a unigram model a piece weighs its score;
* in a BPE model a pair of neighbours weighs nothing if merging would leave them
  apart, and cannot stand together otherwise, which leaves exactly one path.

A giant document is cut into chunks that are worked on in parallel.  At a cut,
the state of a path is the piece that reaches up to or over it.  Each chunk gives
a small matrix of the best weight from every state at its start to every state
at its end.  Products of matrices may be formed in any grouping, so runs of
chunks are multiplied in parallel.  They tell the states that the best path of
the whole document goes through, and each chunk then traces its own part back
between two known states.

No piece goes on past the end of a word, so all paths meet there.  That keeps
the matrices small and lets workers remember the paths of frequent words.  Within
a word, a BPE model has only one path; it is found by merging, for all new words
of a batch at once.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.llm.words import batches
from incidentlens.session import stage

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Spaces and the word after them; no piece crosses from one of these to the next.
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Characters of a chunk; longer texts are cut.
CHUNK = 1 << 15
# Chunks whose matrices are multiplied in one task.
RUN = 64
# Words whose paths a worker remembers before it starts afresh.
REMEMBERED = 100_000
# Longer words are rare and would widen the table in which words are merged.
LONG_WORD = 100
# Words merged at a time.
WORDS_AT_ONCE = 4096
UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """Pieces, scores and the rules of one model file."""

    def __init__(self, content: bytes):
        from sentencepiece import sentencepiece_model_pb2 as protocol

        model = protocol.ModelProto.FromString(content)
        kinds = model.SentencePiece
        self.bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.scores, self.ids, self.bytes, texts = {}, {}, [0] * 256, []
        self.unknown = 0
        for number, piece in enumerate(model.pieces):
            text = b""
            if piece.type == kinds.BYTE:
                value = int(piece.piece[3:5], 16)
                self.bytes[value], text = number, bytes([value])
            elif piece.type == kinds.UNKNOWN:
                self.unknown, text = number, " ⁇ ".encode()
            elif piece.type != kinds.CONTROL:
                self.ids[piece.piece] = number
                self.scores[piece.piece] = piece.score
                text = piece.piece.replace(SPACE, " ").encode()
            texts.append(text)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.array([len(text) for text in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.byte_fallback = model.trainer_spec.byte_fallback
        self.longest = max(map(len, self.ids), default=1)
        self.begins = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.worst = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.allowed: dict[tuple[str, str], bool] = {}
        self.paths: dict[str, bytes] = {}
        if self.bpe:
            self._list_merges()

    def _list_merges(self) -> None:
        """Number all symbols (pieces, then letters that are none) and list which
        pairs of them make a piece."""
        self.letters = np.arange(0x110000, dtype=np.int32) + len(self.sizes)
        self.nothing = len(self.sizes) + len(self.letters)
        merits = np.full(len(self.sizes) + 1, -np.inf, np.float32)
        for piece, number in self.ids.items():
            merits[number] = self.scores[piece]
            if len(piece) == 1:
                self.letters[ord(piece)] = number
        pairs = {}
        for piece, number in self.ids.items():
            for at in range(1, len(piece)):
                left, right = self._symbol(piece[:at]), self._symbol(piece[at:])
                if left is not None and right is not None:
                    pairs[left * (self.nothing + 1) + right] = number
        # The last pair cannot occur, so every search ends on a valid place.
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.results = np.array([*map(pairs.get, sorted(pairs)), -1], np.int32)
        self.merits = merits

    def _symbol(self, text: str) -> int | None:
        return int(self.letters[ord(text)]) if len(text) == 1 else self.ids.get(text)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces that pairs of symbols make, or -1."""
        pairs = left * np.int64(self.nothing + 1) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.results[at], np.int32(-1))

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best piece first, until no merge is a piece."""
        parts = list(text)
        never = float("-inf")
        while len(parts) > 1:
            scores = [self.scores.get(a + b, never) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == never:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def weight(self, last: str, piece: str) -> float | None:
        """What ``piece`` adds to a path after ``last``; None if it cannot follow."""
        if not self.bpe:
            return self.scores.get(piece, self.worst)
        found = self.allowed.get((last, piece))
        if found is None:
            found = self.merged(last + piece) == ([last, piece] if last else [piece])
            if len(self.allowed) > 2 * REMEMBERED:
                self.allowed.clear()
            self.allowed[last, piece] = found
        return 0.0 if found else None

    def best(self, text: str, at: int, last: str, stop: int) -> list[dict]:
        """Best paths from a state: per position, by last piece, the sum and the
        state before.  Pieces start before ``stop`` and may reach beyond it."""
        table: list[dict] = [{} for _ in range(len(text) + 1)]
        table[at][last] = (0.0, None)
        for place in range(at, stop):
            here = table[place]
            if not here:
                continue
            for end in range(place + 1, min(len(text), place + self.longest) + 1):
                piece = text[place:end]
                if piece not in self.begins and end > place + 1:
                    break
                if piece in self.ids or end == place + 1:
                    # Only BPE asks for the last piece; nothing crosses a word's end.
                    key = piece if self.bpe and not _is_border(text, end) else ""
                    for before, (total, _) in here.items():
                        more = self.weight(before, piece)
                        if more is not None and (key not in table[end]
                                                 or total + more > table[end][key][0]):
                            table[end][key] = (total + more, (place, before))
        return table

    def numbers(self, text: str, table: list[dict], at: int, key: str) -> bytes:
        """Piece numbers of the path that ends in a state, as 32-bit integers."""
        found: list[int] = []
        while (step := table[at][key][1]) is not None:
            piece = text[step[0]:at]
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += self._spelled(piece)
            at, key = step
        return np.array(found[::-1], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The best paths of texts that start and end at borders of words."""
        words = [UNIT.findall(text) for text in texts]
        if len(self.paths) > REMEMBERED:
            self.paths.clear()
        new = set(chain.from_iterable(words)).difference(self.paths)
        short = sorted((w for w in new if self.bpe and len(w) <= LONG_WORD), key=len)
        for at in range(0, len(short), WORDS_AT_ONCE):
            some = short[at:at + WORDS_AT_ONCE]
            self.paths.update(zip(some, self.merge(some)))
        self.paths.update((word, self.path(word)) for word in new.difference(short))
        return [b"".join(map(self.paths.__getitem__, found)) for found in words]

    def merge(self, words: list[str]) -> Iterator[bytes]:
        """The BPE paths of words, shortest word first: in every word at once, the
        best pair of neighbours merges until no pair makes a piece."""
        sizes = np.array([len(word) for word in words])
        symbols = np.full((len(words), sizes[-1] + 1), self.nothing, np.int32)
        symbols[np.arange(sizes[-1] + 1) < sizes[:, None]] = self.letters[
            np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        done, rows = symbols.copy(), np.arange(len(words))
        joined = self._joined(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            at = self.merits[joined].argmax(1)
            piece = joined[np.arange(len(rows)), at]
            more = piece >= 0
            done[rows[~more], :symbols.shape[1]] = symbols[~more]
            done[rows[~more], symbols.shape[1]:] = self.nothing
            rows, at, piece = rows[more], at[more], piece[more]
            # The right neighbour goes and all after it move up.
            each, stays = np.arange(len(rows)), np.repeat(more[:, None], symbols.shape[1], 1)
            stays[np.flatnonzero(more), at + 1] = False
            symbols = symbols[stays].reshape(len(rows), symbols.shape[1] - 1)
            joined = joined[stays[:, 1:]].reshape(len(rows), joined.shape[1] - 1)
            symbols[each, at] = piece
            before = np.maximum(at - 1, 0)
            joined[each, before] = self._joined(symbols[each, before], piece)
            joined[each, at] = self._joined(piece, symbols[each, at + 1])
        return self._paths_of(done)

    def _paths_of(self, symbols: np.ndarray) -> Iterator[bytes]:
        """Rows of symbols as piece numbers; letters that are no piece are spelled."""
        used = symbols != self.nothing
        flat, first = symbols[used], np.cumsum(used.sum(1)) - used.sum(1)
        times, odd = np.ones(len(flat), np.int64), flat >= len(self.sizes)
        letters = [self._spelled(chr(c))[::-1] for c in (flat[odd] - len(self.sizes)).tolist()]
        times[odd] = [len(spelled) for spelled in letters]
        numbers = np.repeat(flat, times).astype(np.int32)
        numbers[np.repeat(odd, times)] = [*chain.from_iterable(letters)]
        ends = 4 * np.cumsum(np.add.reduceat(times, first))
        data = numbers.tobytes()
        return (data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))

    def path(self, word: str) -> bytes:
        """The best path of one word."""
        table = self.best(word, 0, "", len(word))
        key = max(table[-1], key=lambda k: table[-1][k][0])
        return self.numbers(word, table, len(word), key)

    def _spelled(self, letter: str) -> list[int]:
        """A character that is no piece: its bytes, last one first, or unknown."""
        if self.byte_fallback:
            return [self.bytes[b] for b in reversed(letter.encode())]
        return [self.unknown]

    def decode(self, pieces: pa.Array) -> list[str]:
        """The texts that lists of piece numbers stand for."""
        flat = pieces.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(pieces), 0))
        sizes = self.sizes[flat]
        stops = np.cumsum(sizes)
        at = np.arange(stops[-1] if len(stops) else 0)
        at += np.repeat(self.starts[flat] - stops + sizes, sizes)
        data, stops = self.data[at].tobytes(), np.append(0, stops)[np.append(0, ends)].tolist()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(stops, stops[1:])]
        return [text.removeprefix(" ") for text in texts] if self.prefix else texts

    # Chunks of giant texts. States are (characters past the cut, last piece).

    def entries(self, text: str, cut: int) -> list[tuple[int, str]]:
        """Every state that a path may have at a cut."""
        if cut == 0:
            return [(0, "")]
        found = set()
        for start in range(max(0, cut - self.longest), cut):
            for end in range(cut, min(len(text), start + self.longest) + 1):
                if text[start:end] in self.ids or (start, end) == (cut - 1, cut):
                    border = not self.bpe or _is_border(text, end)
                    found.add((end - cut, "" if border else text[start:end]))
        return sorted(found)

    def transfer(self, text: str, cut: int, stop: int) -> list[dict]:
        """The matrix of a chunk: weights between states at its cuts."""
        matrix = []
        # No piece crosses a border: all paths meet at the first and part after the last.
        meet, part = _borders(text, cut, stop)
        middle = self._weigh(text[meet:part]) if meet < part else 0.0
        tail = self.best(text[part:], 0, "", stop - part) if meet < part else []
        for over, last in self.entries(text, cut):
            begin = cut + over
            if meet < part:
                table = self.best(text[:meet], begin, last, meet)
                if "" not in table[meet]:
                    continue
                total, table, offset = table[meet][""][0] + middle, tail, part
            else:
                total, table, offset = 0.0, self.best(text, begin, last, stop), 0
            for end in range(max(stop, begin), min(len(text), stop + self.longest) + 1):
                for key, (more, _) in table[end - offset].items():
                    matrix.append({"over": over, "last": last, "next_over": end - stop,
                                   "next_last": key, "weight": total + more})
        return matrix

    def _weigh(self, text: str) -> float:
        if self.bpe:
            return 0.0
        return sum(max(self.best(u, 0, "", len(u))[-1].values())[0] for u in UNIT.findall(text))

    def trace(self, text: str, cut: int, stop: int, enter: tuple, leave: tuple) -> bytes:
        """The pieces of a chunk between the states at its cuts."""
        begin, end = cut + enter[0], stop + leave[0]
        meet, part = _borders(text, cut, stop)
        if meet >= part:
            return self.numbers(text, self.best(text, begin, enter[1], stop), end, leave[1])
        head = self.best(text[:meet], begin, enter[1], meet)
        tail = self.best(text[part:], 0, "", stop - part)
        return (self.numbers(text, head, meet, "") + self.encode([text[meet:part]])[0]
                + self.numbers(text[part:], tail, end - part, leave[1]))


def _is_border(text: str, at: int) -> bool:
    """Whether a word ends here: a space follows something else, or the text ends."""
    return at == len(text) or text[at] == SPACE and text[at - 1] != SPACE


def _borders(text: str, low: int, high: int) -> tuple[int, int]:
    """The first and last border in a range; an empty range if there are none."""
    first = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, low, high)
    if not first:
        return high, high
    last = high - 1
    while not _is_border(text, last):
        last -= 1
    return first.start(), last


def multiply(first: list[dict], second: list[dict]) -> list[dict]:
    """The matrix of two neighbours: of all ways between two states, the best."""
    onward, best = defaultdict(list), {}
    for row in second:
        onward[row["over"], row["last"]].append(row)
    for row in first:
        for step in onward[row["next_over"], row["next_last"]]:
            states = row["over"], row["last"], step["next_over"], step["next_last"]
            weight = row["weight"] + step["weight"]
            if states not in best or weight > best[states]:
                best[states] = weight
    names = ("over", "last", "next_over", "next_last")
    return [{**dict(zip(names, states)), "weight": weight} for states, weight in best.items()]


def best_states(matrices: list[list[dict]], enter: tuple, leave: tuple) -> list[tuple[tuple, tuple]]:
    """States before and after each matrix on the best path between two states."""
    totals = {enter: 0.0}
    steps = []
    for matrix in matrices:
        reached: dict[tuple, float] = {}
        step = {}
        for row in matrix:
            before, after = (row["over"], row["last"]), (row["next_over"], row["next_last"])
            if before in totals:
                total = totals[before] + row["weight"]
                if after not in reached or total > reached[after]:
                    reached[after], step[after] = total, before
        totals = reached
        steps.append(step)
    state = leave
    found = []
    for step in reversed(steps):
        found.append((step[state], state))
        state = step[state]
    return found[::-1]


@lru_cache(2)
def _vocabulary(content: bytes) -> Vocabulary:
    """One vocabulary per worker, so that its memory of paths outlives a task."""
    return Vocabulary(content)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _integers(paths: list[bytes]) -> pa.Array:
    sizes = np.cumsum([0, *(len(p) // 4 for p in paths)])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(paths), np.int32)))


_STATE = "struct<over int, last string>"
_MATRIX = ("array<struct<over int, last string, next_over int, next_last string, "
           "weight double>>")
_ENTRY = pa.list_(pa.struct([("over", pa.int32()), ("last", pa.string()), ("next_over", pa.int32()),
                             ("next_last", pa.string()), ("weight", pa.float64())]))
_PAIR = pa.struct([("over", pa.int32()), ("last", pa.string())])


def encode_texts(docs: DataFrame, model: str | None = None, text_col: str = "text",
                 chunk: int = CHUNK, run: int = RUN) -> DataFrame:
    """Add ``pieces``, the numbers of each text's pieces.

    ``model`` is the path of a SentencePiece model file on the driver, by default
    the one in the folder that TOKENIZER_DIR names.  A NULL or empty text has no
    pieces.  Keeps all rows and columns; a column named ``pieces`` is replaced.
    Texts of more than ``chunk`` characters are encoded in parallel; a task multiplies
    the matrices of ``run`` chunks.
    """
    with open(model or default_model(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("pieces")
    at, schema = docs.columns.index(text_col), T.StructType(
        [*docs.schema, *T.StructType.fromDDL("pieces array<int>")])

    def encode(stream):
        vocabulary = _vocabulary(shared.value)
        for batch in batches(stream, 128):
            paths = vocabulary.encode([vocabulary.prefix + text.replace(" ", SPACE)
                                       if text else "" for text in batch.column(at).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, _integers(paths)],
                                             names=schema.names)

    def cut(stream):
        """Chunks with as much text around them as a piece can span."""
        vocabulary = _vocabulary(shared.value)
        margin = 2 * vocabulary.longest
        for batch in batches(stream, 16):
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = vocabulary.prefix + text.replace(" ", SPACE)
                for number, start in enumerate(range(0, len(text), chunk)):
                    low, stop = max(0, start - margin), min(len(text), start + chunk)
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "number": number, "text": text[low:stop + margin],
                        "cut": start - low, "stop": stop - low}], _CHUNKS)

    def transfer(stream):
        vocabulary = _vocabulary(shared.value)
        for batch in batches(stream, 64):
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([vocabulary.transfer(
                    r["text"], r["cut"], r["stop"]) for r in rows], _ENTRY)],
                names=["row", "number", "matrix"])

    def combine(table: pa.Table) -> pa.Table:
        matrix = reduce(multiply, table.sort_by("number").column("matrix").to_pylist())
        return pa.table({"row": table.column("row")[:1], "run": table.column("run")[:1],
                         "matrix": pa.array([matrix], _ENTRY)})

    def settle(table: pa.Table) -> pa.Table:
        """The states around each matrix, given those around all of them."""
        table = table.sort_by("number")
        around = [tuple(table.column(c)[0].as_py().values()) for c in ("enter", "leave")]
        states = best_states(table.column("matrix").to_pylist(), *around)
        pair = lambda i: pa.array([dict(zip(("over", "last"), s[i])) for s in states], _PAIR)
        return pa.table({"row": table.column("row"), "number": table.column("number"),
                         "enter": pair(0), "leave": pair(1)})

    def trace(stream):
        vocabulary = _vocabulary(shared.value)
        for batch in batches(stream, 64):
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _integers([vocabulary.trace(
                    r["text"], r["cut"], r["stop"], (r["enter"]["over"], r["enter"]["last"]),
                    (r["leave"]["over"], r["leave"]["last"])) for r in rows])],
                names=["row", "number", "pieces"])

    is_long = F.coalesce(F.char_length(text_col) > chunk, F.lit(False))
    short = docs.where(~is_long).mapInArrow(encode, schema)
    giant, _ = stage(docs.where(is_long).select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "giant-texts")
    chunks, _ = stage(giant.select("row", F.col("doc")[text_col].alias("text")).mapInArrow(
        cut, "row long, number int, text string, cut int, stop int").repartition("row", "number"),
        "text-chunks")
    matrices, _ = stage(
        chunks.mapInArrow(transfer, f"row long, number int, matrix {_MATRIX}")
        .withColumn("run", F.floor(F.col("number") / run).cast("int")), "text-matrices")
    # Runs of chunks are multiplied in parallel. Their products tell the states at
    # the ends of each run, and these the states at all cuts within it.
    runs = matrices.groupBy("row", "run").applyInArrow(
        combine, f"row long, run int, matrix {_MATRIX}")
    nothing = F.struct(F.lit(0).alias("over"), F.lit("").alias("last"))
    settled = f"row long, number int, enter {_STATE}, leave {_STATE}"
    ends = (runs.withColumnRenamed("run", "number").withColumns({"enter": nothing, "leave": nothing})
            .groupBy("row").applyInArrow(settle, settled).withColumnRenamed("number", "run"))
    states = (matrices.join(ends, ["row", "run"]).groupBy("row", "run")
              .applyInArrow(settle, settled))
    traced = chunks.join(states, ["row", "number"]).mapInArrow(
        trace, "row long, number int, pieces array<int>")
    whole = traced.groupBy("row").agg(F.flatten(F.sort_array(F.collect_list(
        F.struct("number", "pieces")))["pieces"]).alias("pieces"))
    return short.union(giant.join(whole, "row").select("doc.*", whole["pieces"]))


_CHUNKS = pa.schema([("row", pa.int64()), ("number", pa.int32()), ("text", pa.string()),
                     ("cut", pa.int32()), ("stop", pa.int32())])


def decode_pieces(encoded: DataFrame, model: str | None = None, pieces_col: str = "pieces",
                  into: str = "decoded") -> DataFrame:
    """Add the texts that lists of piece numbers stand for; NULL gives an empty one.

    Decoding undoes encoding, except that U+2581, the vocabulary's own mark for
    a space, comes back as a space.
    """
    with open(model or default_model(), "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())
    encoded = encoded.drop(into)
    at = encoded.columns.index(pieces_col)
    schema = T.StructType([*encoded.schema, T.StructField(into, T.StringType())])

    def decode(stream):
        vocabulary = _vocabulary(shared.value)
        for batch in batches(stream, 512):
            texts = pa.array(vocabulary.decode(batch.column(at)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts],
                                             names=schema.names)

    return encoded.mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, and whether they decode to its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode_pieces(encode_texts(docs)).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
