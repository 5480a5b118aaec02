"""The tree of shared conversation beginnings, with what sharing each would save.

A node is a sequence of first turns that some conversation has.  Nodes with the
same members follow each other without a branch, so they are kept as one chain;
of these a path holds few even in giant conversations, because each has fewer
members than the one above it.

Paths to the childless chains are sorted, which puts every subtree in one run of
rows.  Each shard of that run is written as balanced parentheses.  A subtree ends
where the matching parenthesis closes, found by the least excess of each block;
the number of ``()`` pairs up to there counts leaves, and running sums of the
savings give those of the subtree.  Chains on the border of shards are in
several of them, and their parts are added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.ordered import join_counted, joined_sha256, ordered_turns, running
from incidentlens.llm.words import batches
from incidentlens.session import stage

BLOCK = 256
WORD = r"[^\x20\x09-\x0D]+"


class Parentheses:
    """A tree as balanced parentheses, given where they open."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        starts = np.arange(0, len(opens), BLOCK)
        self.lowest = np.minimum.reduceat(self.excess, starts) if len(opens) else starts
        pairs = opens[:-1] & ~opens[1:]
        self.leaf_rank = np.concatenate([[0], np.cumsum(pairs), [pairs.sum()]])
        self.open_rank = np.concatenate([[0], np.cumsum(opens)])

    def find_close(self, at: int) -> int:
        """Where the parenthesis that opens at ``at`` closes."""
        goal = self.excess[at] - 1
        block = at // BLOCK
        here = np.flatnonzero(self.excess[at + 1:(block + 1) * BLOCK] == goal)
        if len(here):
            return at + 1 + int(here[0])
        block += 1 + int(np.argmax(self.lowest[block + 1:] <= goal))
        inside = self.excess[block * BLOCK:(block + 1) * BLOCK]
        return block * BLOCK + int(np.argmax(inside == goal))

    def leaves(self, start: int, end: int) -> int:
        return int(self.leaf_rank[end] - self.leaf_rank[start])

    def opened(self, at: int) -> int:
        """How many nodes open before ``at``."""
        return int(self.open_rank[at])


def encode_paths(paths: list[list[dict]]) -> tuple[Parentheses, list[tuple], np.ndarray]:
    """Sorted paths as parentheses; the chains in order of opening, with the
    chain above each; and the savings that each brings to this shard.

    A chain may be in several shards.  Its own savings count where its first leaf
    is: there, only first children follow it on the path.
    """
    opens, chains, saved = [], [], []
    before, at = [], {}
    for path in paths:
        keys = [(x["conv_id"], x["n_convs"]) for x in path]
        shared = 0
        while shared < min(len(keys), len(before)) and keys[shared] == before[shared]:
            shared += 1
        opens += [False] * (len(before) - shared) + [True] * (len(keys) - shared)
        eldest = len(path) - 1
        while eldest and path[eldest - 1]["first_child"] == path[eldest]["conv_id"]:
            eldest -= 1
        for depth in range(shared, len(keys)):
            at[depth] = len(chains)
            chains.append((keys[depth], keys[depth - 1][0] if depth else None))
            saved.append(0)
        for depth in range(eldest, len(keys)):
            saved[at[depth]] = path[depth]["saved"]
        before = keys
    opens += [False] * len(before)
    return Parentheses(np.array(opens, bool)), chains, np.array(saved, np.int64)


def _subtrees(stream):
    for batch in batches(stream):
        tree, chains, saved = encode_paths(batch.column(0).to_pylist())
        sums = np.concatenate([[0], np.cumsum(saved)])
        places = np.flatnonzero(tree.opens)
        closes = [tree.find_close(int(p)) for p in places]
        yield pa.RecordBatch.from_arrays([
            pa.array([key[0] for key, _ in chains], pa.int64()),
            pa.array([key[1] for key, _ in chains], pa.int64()),
            pa.array([above for _, above in chains], pa.int64()),
            pa.array([tree.leaves(int(a), b) for a, b in zip(places, closes)], pa.int64()),
            pa.array([int(sums[tree.opened(b)] - sums[i]) for i, b in enumerate(closes)],
                     pa.int64())],
            names=["conv_id", "n_convs", "above", "n_leaves", "saved"])


def shared_beginnings(rows: DataFrame, conversations: DataFrame, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
                      ) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves``, ``saved_tokens`` (words not
    repeated if the subtree's turns were stored once) and ``ends_sha256``, a digest
    of the ids of members that end here.

    Ids are whole numbers.  Those in ``conversations`` without rows have no turns.
    Rows are ordered by turn (NULL first), role and text; repeated rows are turns of
    their own.  NULL roles and texts are empty, rows and conversations without an id
    are left out, other columns are ignored, and no ids at all give no rows.
    """
    turns = ordered_turns(rows, conv_col, turn_col, role_col, text_col)
    turns = turns.withColumn("conv", F.col("conv").cast("long")).withColumn(
        "words", F.regexp_count("text", F.lit(WORD)).cast("long"))
    turns = running(turns, depth=(F.sum, F.lit(1).cast("long")), total=(F.sum, F.col("words")))
    # Two hashes of each turn at its depth; together those of a beginning name it.
    own = [F.xxhash64(F.lit(seed), "depth", "role", "text") for seed in (1, 2)]
    turns = turns.select("conv", "place", "depth", "words", "total",
                         own[0].alias("x"), own[1].alias("y"))
    turns = running(turns, a=(F.bit_xor, F.col("x")), b=(F.bit_xor, F.col("y"))).select(
        "conv", "depth", "words", "total", "a", "b",
        F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
        F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"))
    ids = conversations.select(F.col(conv_col).cast("long").alias("conv")).union(
        turns.select("conv")).where("conv IS NOT NULL").distinct()
    zero = F.lit(0).cast("long")
    root = ids.select("conv", *(zero.alias(c) for c in ("depth", "words", "total", "a", "b")),
                      *(F.lit(None).cast("long").alias(c) for c in ("parent_a", "parent_b")))
    turns, _ = stage(turns.union(root), "trie-turns")

    nodes = turns.groupBy("a", "b").agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.any_value(c).alias(c) for c in ("depth", "words", "total", "parent_a", "parent_b")))
    nodes, _ = stage(nodes, "trie-nodes")
    children = nodes.where("parent_a IS NOT NULL").groupBy(
        F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("conv_id").alias("first_child"))
    last = turns.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    ends = joined_sha256(
        last.select(F.struct("last.a", "last.b").alias("node"), "conv",
                    F.col("conv").cast("string").alias("piece")), "node", ["conv"], "piece", ",")
    nodes, _ = stage(
        nodes.drop("parent_a", "parent_b").join(children, ["a", "b"], "left")
        .join(ends.select("node.a", "node.b", "sha256"), ["a", "b"], "left")
        .fillna(0, ["n_children"]), "trie-nodes")

    # Nodes of one chain have the same smallest member and number of members.
    chain = ["conv_id", "n_convs"]
    bottom = F.max(F.struct("depth", "total", "n_children", "first_child")).alias("bottom")
    chains, _ = stage(nodes.groupBy(*chain).agg(
        F.min(F.struct("depth", "a", "b")).alias("top"), bottom,
        F.count(F.lit(1)).alias("n_nodes"), (F.sum("words") * (F.col("n_convs") - 1)).alias("saved")
    ).select(*chain, "top.a", "top.b", F.col("top.depth").alias("top_depth"), "bottom.*",
             "n_nodes", "saved"), "trie-chains")
    tops = chains.select("a", "b", *chain, "top_depth", "saved", "first_child")
    leaves = chains.where("n_children = 0").select(F.col("conv_id").alias("conv"))
    steps = join_counted(turns.select("conv", "a", "b"), tops, ["a", "b"], "n_convs")
    paths = steps.join(leaves, "conv").groupBy("conv").agg(F.sort_array(F.collect_list(
        F.struct("top_depth", *chain, "saved", "first_child"))).alias("path")).select(
        F.transform("path", lambda x: F.struct(
            x["conv_id"].alias("conv_id"), x["n_convs"].alias("n_convs"),
            x["saved"].alias("saved"), x["first_child"].alias("first_child"))).alias("path"))
    parts = paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        _subtrees, "conv_id long, n_convs long, above long, n_leaves long, saved long")
    subtrees = parts.groupBy(*chain).agg(
        F.max("above").alias("above"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved").alias("below"))
    subtrees, _ = stage(
        chains.select(*chain, "top_depth", F.col("depth").alias("bottom_depth"),
                      F.col("total").alias("bottom_total"), "saved", "n_nodes")
        .join(subtrees, chain), "trie-subtrees")

    # Below a node lie the rest of its chain and all chains under that.
    rest = (F.col("bottom_total") - F.col("total") + F.col("words")) * (F.col("n_convs") - 1)
    return join_counted(nodes, subtrees, chain, "n_nodes").select(
        "conv_id", "depth",
        F.when(F.col("depth") > F.col("top_depth"), F.col("conv_id")).otherwise(F.col("above"))
        .alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves",
        (F.col("below") - F.col("saved") + rest).alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
