"""Join documents whose word shingles have a Jaccard similarity of 0.8 or more.

The join is exact and works on groups of similar documents rather than on pairs:

1. Every text becomes a set of shingle hashes.  Copies have equal sets and are
   one set from here on.
2. Two similar sets share one of their rarest shingles, so each set offers only
   a third of its shingles as candidates, the frequent ones last.  Similar sets
   share an eighth of them; sets that share less with all others are done.
3. Sets with the same smallest shared shingle form groups of bounded size.  All
   links within a group are found at once.
4. What is linked so far becomes the new groups, and the union of the shingles
   that a group's sets offer is its row of the token-group matrix.  The overlap
   of a set with that row bounds its overlap with every set of the group; only
   groups that the bound lets through are opened and compared set by set.

A set is never compared with its own group again, so a large family of near
copies costs a few passes over it, not one comparison for each pair.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.llm.bits import collect_bits, has_bit
from incidentlens.llm.words import batches, mix, split_words
from incidentlens.operators.components import connected_components
from incidentlens.session import stage
from incidentlens.sources.sink import remove_own_folder

WORDS = 5
PERCENT = 80
# Of this many shingles, one more is offered, and one more must be shared.
PER_MORE = 8
# Sets and shingles that one task compares at a time.
GROUP_SETS, GROUP_SHINGLES = 512, 1 << 18
# Frequent shingles whose order all tasks know; others count as rare.
FREQUENT = 1 << 20
PASSES = 2
SET_BITS = 1 << 26

_FACTORS = mix(np.arange(11, 11 + 64, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text with fewer words has one shingle, the whole of it; a text without
    words has none.
    """
    hashes, first = split_words(column)[:2]
    n = max(0, len(hashes) - words + 1)
    rolled = np.zeros(n, np.uint64)
    for at in range(words):
        rolled += hashes[at:at + n] * _FACTORS[at]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= words:
            sets.append(np.unique(rolled[start:end - words + 1]))
        elif end > start:
            whole = (hashes[start:end] * _FACTORS[:end - start]).sum(dtype=np.uint64)
            sets.append(mix(np.array([whole + np.uint64(end - start)], np.uint64)))
        else:
            sets.append(hashes[:0])
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each whole set."""
    return mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets],
                        np.uint64))


def _longs(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _fields(text: str) -> T.StructType:
    return T.StructType.fromDDL(text)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per row: the id, ``set_id`` (NULL if the set is empty) and ``n_shingles``.

    Now and then a row also reports which shingles were frequent lately.
    """
    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType)] + list(_fields(
        "set_id long, n_shingles long, frequent array<long>, counts array<long>")))

    def frequent(sets):
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= max(8, len(sets) // 512)
        return [values[often].view(np.int64)], [counts[often]]

    def profile(stream):
        recent, held = [], 0
        for batch in batches(stream):
            sets = shingle_sets(batch.column(1), words)
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(set_ids(sets).view(np.int64), mask=sizes == 0),
                 pa.array(sizes), pa.nulls(len(sets), pa.list_(pa.int64())),
                 pa.nulls(len(sets), pa.list_(pa.int64()))], names=schema.names)
            recent += sets
            held += int(sizes.sum())
            if held >= 4_000_000:
                yield report(recent)
                recent, held = [], 0
        if held:
            yield report(recent)

    def report(sets):
        values, counts = frequent(sets)
        return pa.RecordBatch.from_arrays(
            [pa.nulls(1, id_type), pa.array([None], pa.int64()), pa.array([-1], pa.int64()),
             pa.array(values, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
            names=schema.names)

    id_type = docs.select("id").limit(0).toArrow().schema.field("id").type
    return docs.select("id", "text").mapInArrow(profile, schema)


def _candidates(docs: DataFrame, frequent: np.ndarray, words: int, percent: int) -> DataFrame:
    """``shingle, set_id`` for the rarest shingles of every set.

    If two sets have at least ``c`` shingles in common, then the first
    ``n - c + k`` of each have at least ``k`` in common, in any fixed order.
    """
    order = np.argsort(frequent, kind="stable")
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order.astype(np.uint64)))

    def offer(stream):
        known, rank = shared.value
        seen: set[int] = set()
        for batch in batches(stream):
            sets = shingle_sets(batch.column(0), words)
            tokens, owners = [], []
            for own, name in zip(sets, set_ids(sets).tolist()):
                if not len(own) or name in seen:
                    continue
                seen.add(name)
                least = -(-percent * len(own) // 100)
                take = min(len(own), len(own) - least + 1 + len(own) // PER_MORE)
                place = own >> np.uint64(1)
                if len(known):
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    often = known[at] == own
                    # The most frequent come last.
                    place[often] = np.uint64((1 << 64) - 1) - rank[at[often]]
                if take < len(own):
                    own = own[np.argpartition(place, take - 1)[:take]]
                tokens.append(own)
                owners.append(np.full(take, name, np.uint64))
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [_longs(np.concatenate(tokens)), _longs(np.concatenate(owners))],
                    names=["shingle", "set_id"])

    return docs.select("text").mapInArrow(offer, _fields("shingle long, set_id long"))


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_id, shingles`` of the documents named by the hashes in ``wanted``."""
    bits = docs.sparkSession.sparkContext.broadcast(collect_bits(wanted, "key", SET_BITS))

    def whole(stream):
        for batch in batches(stream):
            batch = batch.filter(pa.array(has_bit(bits.value, batch.column(0).to_numpy())))
            if batch.num_rows:
                sets = shingle_sets(batch.column(1), words)
                yield pa.RecordBatch.from_arrays(
                    [_longs(set_ids(sets)), pa.array([s.tobytes() for s in sets])],
                    names=["set_id", "shingles"])

    return docs.select(F.xxhash64("id").alias("key"), "text").mapInArrow(
        whole, _fields("set_id long, shingles binary"))


def links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that any chain of links within the list reaches."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True,
                                      return_counts=True)
    shared = counts[place] > 1
    owner = np.repeat(np.arange(n), sizes)[shared]
    _, place = np.unique(place[shared], return_inverse=True)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((n, n), np.float32)
    width = max(1, (1 << 20) // n)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [low, low + width])
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], place[a:b] - low] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    label = np.full(n, -1)
    for start in range(n):
        if label[start] < 0:
            edge = np.zeros(n, bool)
            edge[start] = True
            while edge.any():
                label[edge] = start
                edge = linked[edge].any(0) & (label < 0)
    return label


def _open_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``src, dst``) among the sets that share a ``block``."""

    def compare(table: pa.Table) -> pa.Table:
        names = table.column("set_id").to_numpy()
        names, at = np.unique(names, return_index=True)
        held = table.column("shingles").take(pa.array(at)).to_pylist()
        label = links_within([np.frombuffer(x, np.uint64) for x in held], percent)
        linked = label != np.arange(len(label))
        return pa.table({"src": names[linked], "dst": names[label[linked]]})

    return (members.join(sets, "set_id").select("block", "set_id", "shingles")
            .groupBy("block").applyInArrow(compare, _fields("src long, dst long")))


def _least_shared(percent: int) -> Column:
    """Offered shingles that a set of ``n`` shares with any similar one, which has
    at least ``percent`` of its size."""
    return 1 + F.floor(F.ceil(F.col("n") * percent / 100) / PER_MORE)


def _blocks(count: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(count / GROUP_SETS), F.ceil(shingles / GROUP_SHINGLES))


def _split(members: DataFrame, seed: int) -> DataFrame:
    """Deal the sets of each ``group`` into blocks that one task can compare."""
    sizes = members.groupBy("group").agg(
        F.count(F.lit(1)).alias("_sets"), F.sum("n").alias("_shingles")).where("_sets > 1")
    part = F.pmod(F.xxhash64("set_id", F.lit(seed)), _blocks(F.col("_sets"), F.col("_shingles")))
    return members.join(sizes, "group").withColumn(
        "block", F.xxhash64("group", part, F.lit(seed)))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents by links between similar ones.

    Two documents link if ``100 * shared shingles >= percent * all shingles``
    of both.  Words are lower-cased (A-Z) and end at ASCII white space.
    Returns per row the id, ``n_shingles`` and ``component_id``: the smallest
    id that any chain of links reaches.  NULL and empty texts have no
    shingles, link with nothing and keep their own id.  Rows with a NULL id
    can be linked but never name a group that has another id.  Repeated rows
    give repeated results; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles, _ = stage(_profiles(docs, words), "shingle-profiles")
    often = (profiles.where("n_shingles = -1")
             .select(F.explode(F.arrays_zip("frequent", "counts")).alias("f"))
             .groupBy("f.frequent").agg(F.sum("f.counts").alias("n"))
             .orderBy(F.desc("n"), "frequent").limit(FREQUENT).toPandas())
    frequent = often["frequent"].to_numpy(np.int64).view(np.uint64)
    profiles = profiles.where("n_shingles >= 0").select("id", "set_id", "n_shingles")

    token = Window.partitionBy("shingle")
    offered = (_candidates(docs, frequent, words, percent)
               .withColumn("_low", F.min("set_id").over(token))
               .withColumn("_high", F.max("set_id").over(token))
               .where("_low < _high").select("shingle", "set_id").distinct())
    offered, offered_path = stage(offered, "shared-shingles")

    owners = profiles.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("id"), F.max("n_shingles").alias("n"))
    owners, _ = stage(owners, "set-owners")
    smallest = [F.min(F.xxhash64("shingle", F.lit(i))).alias(f"m{i}") for i in range(PASSES)]
    found = offered.groupBy("set_id").agg(*smallest, F.count("shingle").alias("k"))
    found, _ = stage(found.join(owners, "set_id").where(F.col("k") >= _least_shared(percent)),
                     "candidate-sets")
    wanted = found.select(F.xxhash64("id").alias("key"))
    sets, sets_path = stage(_full_sets(docs, wanted, words), "shingle-sets")

    members = [_split(found.select("set_id", "n", F.col(f"m{i}").alias("group")), i)
               .select("set_id", "block") for i in range(PASSES)]
    edges, _ = stage(_open_groups(reduce(DataFrame.union, members), sets, percent),
                     "links-in-groups")
    groups = _labelled(found, edges)
    rest, _ = stage(_open_groups(_qualifying(offered, groups, percent), sets, percent),
                    "links-across-groups")
    within = groups.select(F.col("set_id").alias("src"), F.col("group").alias("dst"))
    labels = _labelled(found, within.union(rest)).select("set_id", "group")
    for path in (offered_path, sets_path):
        remove_own_folder(docs.sparkSession, path)

    owners = owners.drop("n").join(labels, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id"))
    first = owners.groupBy("group").agg(F.min("id").alias("component_id"))
    owners = owners.join(first, "group").select(F.col("set_id").alias("_set"), "component_id")
    return profiles.join(owners, F.col("set_id") == F.col("_set"), "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"))


def _labelled(found: DataFrame, edges: DataFrame) -> DataFrame:
    """``set_id, n, m0, group`` of all candidate sets: linked sets share a group."""
    labels = connected_components(edges).select(
        F.col("node").alias("set_id"), F.col("component").alias("_group"))
    return stage(found.join(labels, "set_id", "left").select(
        "set_id", "n", "m0", F.coalesce("_group", "set_id").alias("group")), "set-groups")[0]


def _qualifying(offered: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Blocks of groups, each with the foreign sets that its bound lets through.

    Linked sets are a group.  Sets without a link so far are grouped by their
    smallest shared shingle; such a group is compared with itself if it was
    split before, linked sets included.  Of two groups, the sets of the one without links,
    then of the smaller one, are compared with the other.
    """
    split = groups.groupBy(F.xxhash64("m0", F.lit(-1)).alias("group")).agg(
        (_blocks(F.count(F.lit(1)), F.sum("n")) > 1).alias("split")).where("split")
    linked = groups.groupBy("group").agg((F.count(F.lit(1)) > 1).alias("linked"))
    groups = groups.join(linked, "group").withColumn(
        "group", F.when(F.col("linked"), F.col("group")).otherwise(F.xxhash64("m0", F.lit(-1))))
    sizes = groups.groupBy("group", "linked").agg(
        F.count(F.lit(1)).alias("sets"),
        _blocks(F.count(F.lit(1)), F.sum("n")).alias("blocks")).join(
        split, "group", "left").withColumn("open", ~F.col("linked") & F.col("split").isNotNull())
    groups, _ = stage(groups.join(sizes, ["group", "linked"]).select(
        "set_id", "n", F.struct("linked", "sets", "group", "blocks", "open").alias("own")), "token-groups")

    token = Window.partitionBy("shingle")
    open_group = F.col("own.open")
    tokens = (offered.join(groups, "set_id")
              .withColumn("_low", F.min("own").over(token))
              .withColumn("_high", F.max("own").over(token))
              .where((F.col("_low") < F.col("_high")) | open_group).drop("_low", "_high"))
    tokens, _ = stage(tokens, "shingles-across-groups")
    # A row of the token-group matrix: the union of what the sets of a group offer.
    matrix = tokens.groupBy("shingle", F.col("own").alias("of")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"))
    asked = (tokens.join(matrix, "shingle")
             .where((F.col("own") < F.col("of")) | (F.col("own") == F.col("of")) & open_group)
             .groupBy("set_id", "n", "of").agg(
                 F.count(F.lit(1)).alias("shared"), F.min("least").alias("least"),
                 F.max("most").alias("most"))
             .where(F.col("shared") >= _least_shared(percent))
             .where(F.col("most") * 100 >= F.col("n") * percent)
             .where(F.col("least") * percent <= F.col("n") * 100))
    asked, _ = stage(asked.select("set_id", "n", "of"), "group-queries")

    # Blocks of a group take turns with blocks of the sets that ask for it.
    turns = asked.groupBy("of").agg(_blocks(F.count(F.lit(1)), F.sum("n")).alias("turns"))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    dealt = lambda count: F.pmod(F.xxhash64("set_id", F.lit(PASSES)), F.col(count))
    queries = asked.join(turns, "of").select(
        "set_id", "of.group", dealt("turns").alias("turn"), each("of.blocks").alias("part"))
    members = groups.join(turns, F.col("own") == F.col("of")).select(
        "set_id", "own.group", each("turns").alias("turn"), dealt("own.blocks").alias("part"))
    return queries.unionByName(members).select(
        "set_id", F.xxhash64("group", "turn", "part").alias("block"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents of a folder of tables."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
