"""Format conversations for training, with shared beginnings written once.

Conversations that start with the same turns share them in a prefix tree.  The
tree is written depth-first as one stream of tokens.  Each turn carries what a
model needs to train on the stream as if every conversation stood alone: the
position of its first token in its conversation, and the intervals of the stream
that hold the tokens of its earlier turns, to which it may attend.

A turn's tokens are ``TURN_START``, the pieces of its role and a new line, the
pieces of its text, and ``TURN_END``.  Both marks are no pieces of the vocabulary,
so no text can contain them.

As text, a turn reads ``<|im_start|>role``, a new line, its text, ``<|im_end|>`` and a new
line.  Inside texts every ``<`` before backslashes and a bar gets one backslash
more, so no text can contain a control string, and removing one undoes it.
"""

from __future__ import annotations

import hashlib
import re
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.llm.pieces import encode_texts
from incidentlens.session import stage

# A trainer puts its own control tokens in their place.
TURN_START, TURN_END = -1, -2
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
TRAINED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _turns(rows: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns by place; ``node`` names a turn together with all before it."""
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("depth", F.row_number().over(order))
    marks = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(before))
             for seed in (0, 1)]
    return rows.select("conv", "depth", F.concat_ws("-", *marks).alias("node"), "role", "text")


def _written(turns: DataFrame, model: str | None) -> DataFrame:
    """Each distinct turn as text and as tokens, with the parts to learn from."""
    texts, _ = stage(turns.groupBy("node").agg(
        F.any_value("role").alias("role"), F.any_value("text").alias("text")), "chat-texts")
    roles = texts.select("role").distinct().withColumn("line", F.concat("role", F.lit("\n")))
    # Staged, so that the join knows how small the table of roles is.
    roles, _ = stage(encode_texts(roles, model, "line").select(
        "role", F.col("pieces").alias("named")), "chat-roles")
    head = F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n"))
    said = F.concat(head, escape(F.col("text")))
    before = F.size("named") + 1
    trained = F.col("role") == TRAINED
    return encode_texts(texts, model).join(roles, "role").select(
        "node", F.concat(said, F.lit(CLOSE + "\n")).alias("segment"),
        F.concat(F.array(F.lit(TURN_START)), "named", "pieces", F.array(F.lit(TURN_END)))
        .alias("tokens"),
        F.when(trained, F.char_length(head)).alias("loss_start"),
        F.when(trained, F.char_length(said)).alias("loss_end"),
        F.when(trained, F.struct(before.alias("start"), (before + F.size("pieces")).alias("end")))
        .alias("loss_tokens"))


def _running(rows: DataFrame, rank: str, amount: str) -> DataFrame:
    """Sums of ``amount`` over all lesser ranks.  A rank's upper bits name the
    range it came from, so only one number per range is added up in one place."""
    rows = rows.withColumn("_range", F.shiftright(rank, 33))
    ranges = rows.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    earlier = ranges.select("_range", (F.sum("_sum").over(Window.orderBy("_range"))
                                       - F.col("_sum")).alias("_earlier"))
    within = F.sum(amount).over(Window.partitionBy("_range").orderBy(rank)) - F.col(amount)
    return rows.withColumn("_within", within).join(earlier, "_range").select(
        rank, (F.col("_earlier") + F.col("_within")).alias("base"))


def _walk(stream):
    """Attention intervals and positions of the turns that a path writes."""
    for batch in stream:
        out = {"node": [], "position": [], "attends": []}
        for rank, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            position, seen = 0, []
            for turn in path:
                if turn["first"] == rank:
                    out["node"].append(turn["node"])
                    out["position"].append(position)
                    out["attends"].append([{"start": a, "end": b} for a, b in seen])
                start, end = turn["start"], turn["start"] + turn["length"]
                if seen and seen[-1][1] == start:
                    seen[-1] = (seen[-1][0], end)
                else:
                    seen.append((start, end))
                position += turn["length"]
        interval = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["node"], pa.string()), pa.array(out["position"], pa.int64()),
             pa.array(out["attends"], pa.list_(interval))], names=list(out))


def merge_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text",
                        model: str | None = None):
    """Write conversations as a stream in which shared first turns appear once.

    Returns two tables.  The stream: one row per distinct turn with its ``tokens``,
    their ``start`` in the stream and ``length``, the ``position`` of the first in
    a conversation, ``attends`` (array of ``start, end`` in the stream), and
    ``loss_tokens``, the ``start, end`` of those to learn from (NULL: none).  The
    same turn as text is ``segment``, to be learned from ``loss_start`` to
    ``loss_end``.  The index: each conversation id with ``turns``, the starts of its
    turns in order.  ``model`` is a SentencePiece model file, as in ``encode_texts``.

    Rows are ordered by turn, then role and text; repeated rows are turns of
    their own.  NULL texts and roles are empty, and rows without an id form one
    conversation.  Other columns are ignored; no rows give empty tables.
    """
    turns, _ = stage(_turns(rows, conv_col, turn_col, role_col, text_col), "chat-turns")
    paths = turns.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("depth", "node")))["node"].alias("path"))
    paths, _ = stage(paths.withColumn("leaf", F.element_at("path", -1)), "chat-paths")
    ranked, _ = stage(
        paths.groupBy("leaf").agg(F.any_value("path").alias("path"))
        .repartitionByRange("path").sortWithinPartitions("path")
        .withColumn("rank", F.monotonically_increasing_id()), "chat-order")

    steps = ranked.select("rank", F.posexplode("path").alias("depth", "node"))
    first = steps.groupBy("node").agg(F.min("rank").alias("first"), F.min("depth").alias("depth"))
    nodes = _written(turns, model).join(first, "node").withColumn(
        "length", F.size("tokens").cast("long"))
    nodes, _ = stage(nodes, "chat-nodes")
    written = nodes.groupBy(F.col("first").alias("rank")).agg(F.sum("length").alias("amount"))
    within = F.sum("length").over(Window.partitionBy("first").orderBy("depth")) - F.col("length")
    places = (nodes.select("node", "first", "length", within.alias("_within"))
              .join(_running(written, "rank", "amount"), F.col("first") == F.col("rank"))
              .select("node", "first", "length", (F.col("base") + F.col("_within")).alias("start")))
    places, _ = stage(places, "chat-places")
    placed = steps.join(places, "node").groupBy("rank").agg(F.sort_array(F.collect_list(
        F.struct("depth", "node", "first", "start", "length"))).alias("path"))
    placed, _ = stage(placed, "chat-placed")
    walked = placed.mapInArrow(_walk, "node string, position long, "
                                      "attends array<struct<start long, end long>>")
    stream = (nodes.select("node", "tokens", "segment", "loss_start", "loss_end", "loss_tokens")
              .join(places.select("node", "start", "length"), "node").join(walked, "node")
              .select("start", "length", "tokens", "position", "attends", "loss_tokens",
                      "segment", "loss_start", "loss_end"))
    index = (paths.select("conv", "leaf").join(ranked.select("leaf", "rank"), "leaf")
             .join(placed.select("rank", F.col("path.start").alias("turns")), "rank")
             .select(F.col("conv").alias(conv_col), "turns"))
    return stage(stream, "chat-stream")[0], stage(index, "chat-index")[0]


def read_conversation(segments: list[dict]) -> dict:
    """Parse the segments of one conversation back into turns and trained text."""
    text = "".join(s["segment"] for s in segments)
    turns = [(unquote_plus(role), unescape(said)) for role, said in TURN.findall(text)]
    trained = "".join(unescape(s["segment"][s["loss_start"]:s["loss_end"]])
                      for s in segments if s["loss_start"] is not None)
    return {"turns": turns, "trained": trained, "chars": len(text)}


def conversation_digests(stream: DataFrame, index: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read every conversation back from the stream and digest what it says.

    Conversations with the same turns are read once.  Returns the id, ``n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def digest(batches):
        for batch in batches:
            read = [read_conversation(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(r["turns"]) for r in read], pa.int64()),
                 pa.array([sha("".join(f"{a}\n{b}\n" for a, b in r["turns"])) for r in read]),
                 pa.array([len(r["trained"]) for r in read], pa.int64()),
                 pa.array([sha(r["trained"]) for r in read]),
                 pa.array([r["chars"] for r in read], pa.int64())],
                names=["leaf", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                       "formatted_chars"])

    # The last turn's start is enough to name all turns before it.
    named = index.withColumn("leaf", F.element_at("turns", -1))
    whole = (named.groupBy("leaf").agg(F.any_value("turns").alias("turns"))
             .select("leaf", F.posexplode("turns").alias("depth", "start"))
             .join(stream, "start").groupBy("leaf").agg(F.sort_array(F.collect_list(
                 F.struct("depth", "segment", "loss_start", "loss_end"))).alias("segments")))
    digests = whole.mapInArrow(digest, "leaf long, n_turns long, turns_sha256 string, "
                                       "loss_chars long, loss_sha256 string, formatted_chars long")
    return named.select(id_col, "leaf").join(digests, "leaf").drop("leaf")


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations and report what reads back from the result."""
    return conversation_digests(*merge_conversations(rows))

