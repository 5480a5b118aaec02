"""Link closures: multi-part events and networks of co-credited groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.operators.components import component_sizes, connected_components
from incidentlens.operators.ranking import sort_by
from incidentlens.session import stage
from incidentlens.sources.sink import remove_own_folder

UNKNOWN = "Unknown"


def related_links(attacks: DataFrame) -> DataFrame:
    """Undirected eventid links read from the ``related`` lists.

    ``related`` is split on commas and trimmed; pieces that are whole decimal
    numbers naming an eventid present in the export link the row's eventid
    to that one.  Other pieces, dangling ids and self-links are ignored.
    """
    pieces = (
        attacks.where(F.col("related").isNotNull())
        .select("eventid", F.explode(F.split("related", ",")).alias("piece"))
        .select("eventid", F.regexp_replace("piece", r"(?U)^\s+|\s+$", "").alias("piece"))
        .where(F.col("piece").rlike("^[0-9]+$"))
        .select(F.col("eventid").alias("src"), F.col("piece").try_cast("bigint").alias("dst"))
        .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )
    present = attacks.select(F.col("eventid").alias("dst")).distinct()
    return pieces.join(present, "dst", "left_semi")


def related_incident_clusters(attacks: DataFrame) -> DataFrame:
    """Incidents of multi-part events: ``eventid, cluster_id, cluster_size``.

    Clusters are the connected groups of eventids under related-incident
    links; cluster_id is the smallest eventid, and only clusters of two or
    more eventids appear.
    """
    comps = component_sizes(connected_components(related_links(attacks)))
    out = comps.select(F.col("node").alias("eventid"), F.col("component").alias("cluster_id"),
                       F.col("size").alias("cluster_size"))
    return sort_by(out, ["cluster_id", "eventid"])


RELATED_INCIDENT_CLUSTERS_SQL = """
WITH RECURSIVE
ids AS (SELECT DISTINCT eventid FROM attacks),
pieces AS (
  SELECT DISTINCT a.eventid AS src, TRY_CAST(trim(p.piece) AS BIGINT) AS dst
  FROM attacks a, unnest(string_split(a.related, ',')) AS p(piece)
  WHERE a.related IS NOT NULL AND regexp_full_match(trim(p.piece), '[0-9]+')),
links AS (
  SELECT src, dst FROM pieces WHERE dst IN (SELECT eventid FROM ids) AND src <> dst),
edges AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reach(root, node) AS (
  SELECT DISTINCT src, src FROM edges
  UNION
  SELECT r.root, e.dst FROM reach r JOIN edges e ON r.node = e.src),
comp AS (SELECT node, min(root) AS cluster_id FROM reach GROUP BY node)
SELECT node AS eventid, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM comp ORDER BY cluster_id, eventid
"""


def co_attack_links(attacks: DataFrame) -> DataFrame:
    """Links between the two groups credited with one attack (neither ``Unknown``)."""
    a, b = F.col("gname"), F.col("gname2")
    return (
        attacks.where(a.isNotNull() & b.isNotNull() & (a != UNKNOWN) & (b != UNKNOWN) & (a != b))
        .select(a.alias("src"), b.alias("dst")).distinct()
    )


def group_co_attack_components(attacks: DataFrame) -> DataFrame:
    """Groups connected through joint attacks: ``group_name, component, size``.

    component is the smallest name of the connected group (code-point
    order); only components of two or more names appear.
    """
    comps = component_sizes(connected_components(co_attack_links(attacks)))
    out = comps.select(F.col("node").alias("group_name"), "component", "size")
    return sort_by(out, ["component", "group_name"])


GROUP_CO_ATTACK_COMPONENTS_SQL = """
WITH RECURSIVE
links AS (
  SELECT DISTINCT gname AS src, gname2 AS dst FROM attacks
  WHERE gname IS NOT NULL AND gname2 IS NOT NULL
    AND gname <> 'Unknown' AND gname2 <> 'Unknown' AND gname <> gname2),
edges AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reach(root, node) AS (
  SELECT DISTINCT src, src FROM edges
  UNION
  SELECT r.root, e.dst FROM reach r JOIN edges e ON r.node = e.src),
comp AS (SELECT node, min(root) AS component FROM reach GROUP BY node)
SELECT node AS group_name, component, count(*) OVER (PARTITION BY component) AS size
FROM comp ORDER BY component, group_name
"""


def core_of_group_network(attacks: DataFrame) -> DataFrame:
    """How deep each group lies in the network of groups that attack together.

    ``core`` is the greatest number c for which the group belongs to some set of groups
    that each have at least c partners in the set.  Returns ``group_name, partners,
    core``, innermost groups first.

    Every group starts with its number of partners.  In each round it takes the
    greatest c for which c partners hold at least c, until nothing changes.  A group's
    partners are counted by what they hold, so a hub needs no list of them.
    """
    spark, links = attacks.sparkSession, co_attack_links(attacks)
    both, both_path = stage(
        links.union(links.select("dst", "src")).distinct().toDF("name", "partner"), "core-links")
    held, held_path = stage(both.groupBy("name").agg(F.count(F.lit(1)).alias("partners"))
                            .withColumn("core", F.col("partners")), "core-rounds")
    above = Window.partitionBy("name").orderBy(F.desc("held"))
    try:
        while True:
            offers = (both.join(held.select(F.col("name").alias("partner"), F.col("core").alias("held")),
                                "partner").groupBy("name", "held").agg(F.count(F.lit(1)).alias("n")))
            reached = offers.withColumn("at_least", F.sum("n").over(above)).groupBy("name").agg(
                F.max(F.least("held", "at_least")).alias("next"))
            new, new_path = stage(held.join(reached, "name").select(
                "name", "partners", F.least("core", "next").alias("core"),
                (F.col("next") < F.col("core")).alias("changed")), "core-rounds")
            remove_own_folder(spark, held_path)
            held, held_path = new.drop("changed"), new_path
            if new.where("changed").limit(1).count() == 0:
                return sort_by(held.withColumnRenamed("name", "group_name"),
                               ["core", "group_name"], ["core"])
    finally:
        remove_own_folder(spark, both_path)
