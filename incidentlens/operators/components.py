"""Connected components of an undirected graph given as an edge DataFrame.

Each node ends up labelled with the smallest node of its component.  The
labels point to smaller nodes and so form trees.  Every round is made of joins
and one grouped ``min``, all distributed:

1. each node learns the smallest label among its neighbours;
2. that label is also offered to the node that its own label points to, so a
   whole tree moves at once and not only its border;
3. pointer jumping: a node adopts the label of its label, which halves trees.

Rounds repeat until no label changes.  Their number grows with the logarithm of
the longest chain, whatever the order of its nodes.  Each round's labels are
written as Parquet to the session's checkpoint folder and read back, which
cuts the lineage (so plans stay small), costs one computation per round and
lets the loop survive lost executors; the previous round's copy is removed.  A
node of huge degree shows up as a skewed join key, which adaptive execution
splits; the grouped ``min`` is partially aggregated before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.session import stage
from incidentlens.sources.sink import remove_own_folder


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    return e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _labels_of(labels: DataFrame, node: str, label: str) -> DataFrame:
    return labels.select(F.col("node").alias(node), F.col("label").alias(label))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node that has an edge with its component's smallest node.

    Returns ``node, component``.  Self-loops and NULL ends are ignored, so
    isolated nodes do not appear.
    """
    spark = edges.sparkSession
    both, both_path = stage(_undirected(edges, src, dst), "cc-edges")
    labels, labels_path = stage(
        both.groupBy(F.col("a").alias("node"))
        .agg(F.least(F.col("node"), F.min("b")).alias("label")),
        "cc-labels")
    try:
        while True:
            # What each node's neighbours offer, to the node and to its label.
            offered = (both.join(_labels_of(labels, "b", "offer"), "b")
                       .groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer"))
                       .join(labels, "node"))
            offers = offered.select("node", "offer").union(
                offered.where("offer < label").select(F.col("label").alias("node"), "offer"))
            lowered = (offers.union(labels.select("node", "label")).groupBy("node")
                       .agg(F.min("offer").alias("label")))
            jumped = lowered.join(_labels_of(labels, "_parent", "_next"),
                                  F.col("label") == F.col("_parent"), "left").select(
                "node", F.least("label", F.coalesce("_next", "label")).alias("label"))
            new, new_path = stage(
                jumped.join(_labels_of(labels, "node", "_old"), "node")
                .select("node", "label", (F.col("label") < F.col("_old")).alias("changed")),
                "cc-labels")
            remove_own_folder(spark, labels_path)
            labels, labels_path = new.drop("changed"), new_path
            if new.where("changed").limit(1).count() == 0:
                return labels.select("node", F.col("label").alias("component"))
    finally:
        remove_own_folder(spark, both_path)


def component_sizes(components: DataFrame) -> DataFrame:
    """``node, component, size`` where size counts the nodes of the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")
