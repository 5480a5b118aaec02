"""Where and when attacks crowd together.

``significant_attack_clusters`` looks for places and periods with more attacks
than chance explains; ``attack_density_regions`` outlines regions of any shape in
which attacks lie close together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.columns import cell_edge
from incidentlens.operators.components import connected_components
from incidentlens.operators.nearby import EARTH_RADIUS_KM, distance_km, near_pairs
from incidentlens.operators.ranking import sort_by
from incidentlens.session import stage

CELL = 0.5
AXES = ("x", "y", "z")
RADII = (0.0, 60.0, 120.0)
LONGEST = 12
# Cells whose windows one task compares at a time.
CELLS_AT_ONCE = 128
# About so many monthly counts of neighbouring cells are added up at a time.
COUNTS_AT_ONCE = 1 << 18
# With more attacks than this, months are dealt by cell and not by attack.
DEALT_SINGLY = 1 << 22


def best_windows(zone: np.ndarray, month: np.ndarray, n: np.ndarray, monthly: np.ndarray
                 ) -> pd.DataFrame:
    """The highest-scoring months of each zone, from its attacks ``n`` per month.

    Rows are sorted by zone and month.  A window that begins or ends with a month
    without attacks is never better than a shorter one, so only others are compared.
    """
    everywhere, total = np.concatenate([[0], np.cumsum(monthly)]), monthly.sum()
    sums = np.concatenate([[0], np.cumsum(n)])
    starts = np.flatnonzero(np.diff(zone, prepend=-1))
    size = np.add.reduceat(n, starts).repeat(np.diff(np.append(starts, len(zone))))
    best = np.zeros(len(zone)), np.zeros(len(zone), int)
    for step in range(min(LONGEST, len(zone))):
        first = np.arange(len(zone) - step)
        last = first + step
        first = first[(zone[first] == zone[last]) & (month[last] - month[first] < LONGEST)]
        if not len(first):
            break
        c, e = _counts(first, first + step, month, size, sums, everywhere, total)
        rest = np.maximum(total - c, 1) / np.where(c < total, total - e, 1)
        score = np.where(c > e, c * np.log(c / e) + (total - c) * np.log(rest), 0.0)
        better = score > best[0][first]
        best[0][first[better]], best[1][first[better]] = score[better], step
    top = np.lexsort((-month, best[0], zone))[np.append(starts[1:], len(zone)) - 1]
    c, e = _counts(top, top + best[1][top], month, size, sums, everywhere, total)
    return pd.DataFrame({"zone": zone[top], "month": month[top],
                         "months": month[top + best[1][top]] - month[top] + 1,
                         "attacks": c, "expected": e, "score": best[0][top]})


def _counts(first, last, month, size, sums, everywhere, total):
    """Attacks in windows between two rows, and those expected by chance."""
    share = (everywhere[month[last] + 1] - everywhere[month[first]]) / total
    return sums[last + 1] - sums[first], size[first] * share


def _combined(keys: np.ndarray, n: np.ndarray, months: int):
    """Sorted zones and months with their summed counts, from packed keys."""
    keys, at = np.unique(keys, return_inverse=True)
    return keys // months, keys % months, np.bincount(at, n, len(keys)).astype(np.int64)


def _shuffled(rng: np.random.Generator, cells: np.ndarray, monthly: np.ndarray):
    """Deal the months of all attacks anew to cells with so many attacks each."""
    if monthly.sum() <= DEALT_SINGLY:
        keys = np.repeat(np.arange(len(cells)) * len(monthly), cells)
        keys += rng.permutation(np.repeat(np.arange(len(monthly)), monthly))
        keys.sort()
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        return (keys[new] // len(monthly), keys[new] % len(monthly),
                np.diff(np.append(new, len(keys))))
    left, share, months, counts = monthly.copy(), monthly / monthly.sum(), [], []
    for n in cells.tolist():
        if monthly.sum() < 10 ** 9:
            dealt = rng.multivariate_hypergeometric(left, n)
            left -= dealt
        else:
            # numpy cannot take away what was dealt from so many, where it hardly matters.
            dealt = rng.multinomial(n, share)
        months.append(np.flatnonzero(dealt).astype(np.int32))
        counts.append(dealt[months[-1]])
    cell = np.repeat(np.arange(len(cells), dtype=np.int32), [len(m) for m in months])
    return cell, np.concatenate(months), np.concatenate(counts)


def _simulate(cells: np.ndarray, monthly: np.ndarray, pairs: np.ndarray, km: np.ndarray):
    """Highest scores anywhere after shuffling the months, one per simulation."""
    def highest(seed: int) -> float:
        cell, month, n = _shuffled(np.random.default_rng(seed), cells, monthly)
        starts = np.searchsorted(cell, np.arange(len(cells) + 1))
        top = 0.0
        for radius in RADII:
            centres, members = pairs[:, km <= radius]
            sizes = starts[members + 1] - starts[members]
            # Whole zones at a time, so that memory does not grow with their number.
            first = np.flatnonzero(np.diff(centres, prepend=-1))
            block = (np.cumsum(sizes) - sizes)[first] // COUNTS_AT_ONCE
            for some in np.split(np.arange(len(centres)),
                                 first[np.flatnonzero(np.diff(block)) + 1]):
                centre, member, rows = centres[some], members[some], sizes[some]
                at = np.arange(rows.sum()) + np.repeat(
                    starts[member] - (np.cumsum(rows) - rows), rows)
                zones = _combined(np.repeat(centre, rows) * len(monthly) + month[at], n[at],
                                  len(monthly))
                top = max(top, best_windows(*zones, monthly)["score"].max())
        return top

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"score": [highest(int(seed)) for seed in batch["id"]]})
    return run


def significant_attack_clusters(attacks: DataFrame, simulations: int = 99) -> DataFrame:
    """For each cell with attacks, the radius and months around it that stand out most.

    A window is all cells with centres within one of ``RADII`` km and up to a year of
    months.  Its score compares the attacks in it with those expected if the same
    months were dealt to all attacks at random; ``p_value`` tells how often a shuffle
    reaches the score anywhere.  Returns ``cell_lat, cell_lon, radius_km,
    first_month, months, attacks, expected, score, p_value``.

    What reaches the driver are attacks per cell and per month and neighbouring
    cells: at most one number per cell of the globe, however many attacks.
    """
    month = F.col("iyear") * 12 + F.col("imonth") - 1
    cell = ["cell_lat", "cell_lon"]
    edges = [cell_edge("latitude", CELL), cell_edge(
        F.when(F.col("longitude") == 180, F.lit(-180.0)).otherwise(F.col("longitude")), CELL)]
    counts, _ = stage(
        attacks.where(F.col("imonth").between(1, 12) & F.col("latitude").between(-90, 90)
                      & F.col("longitude").between(-180, 180))
        .groupBy(*(e.alias(c) for e, c in zip(edges, cell)), month.alias("month"))
        .agg(F.count_distinct("eventid").alias("n")), "cluster-counts")
    sizes = counts.groupBy(*cell).agg(F.sum("n").alias("n")).orderBy(*cell).toPandas()
    monthly = counts.groupBy("month").agg(F.sum("n").alias("n")).toPandas()
    schema = ("cell_lat double, cell_lon double, radius_km double, first_month date, months int, "
              "attacks long, expected double, score double")
    spark = attacks.sparkSession
    if not len(sizes):
        return spark.createDataFrame([], f"{schema}, p_value double")
    first = int(monthly["month"].min())
    totals = np.zeros(int(monthly["month"].max()) - first + 1, np.int64)
    totals[monthly["month"] - first] = monthly["n"]

    places = spark.createDataFrame(sizes.reset_index(names="cell")[["cell", *cell]])
    pairs, _ = stage(near_pairs(places.select(
        "cell", (F.col("cell_lat") + CELL / 2).alias("latitude"),
        (F.col("cell_lon") + CELL / 2).alias("longitude")), "cell", max(RADII)), "cluster-pairs")
    near = pairs.toPandas().sort_values(["a", "b"])
    shuffles = spark.range(simulations, numPartitions=simulations).mapInPandas(
        _simulate(sizes["n"].to_numpy(), totals, near[["a", "b"]].to_numpy().T,
                  near["km"].to_numpy()), "score double")
    reached = np.sort(shuffles.toPandas()["score"].to_numpy())

    def best(months: pd.DataFrame) -> pd.DataFrame:
        found = []
        for radius in RADII:
            inside = months[months["radius"] <= radius]
            keys = inside["cell"].to_numpy() * len(totals) + inside["month"].to_numpy() - first
            found.append(best_windows(*_combined(keys, inside["n"].to_numpy(), len(totals)), totals)
                         .assign(radius_km=radius))
        top = pd.concat(found).sort_values(["zone", "score"], ascending=[True, False],
                                           kind="stable").drop_duplicates("zone")
        top["first_month"] = [date(m // 12, m % 12 + 1, 1) for m in top["month"] + first]
        return top.rename(columns={"zone": "cell"})[
            ["cell", "radius_km", "first_month", "months", "attacks", "expected", "score"]]

    ring = F.when(F.col("km") <= RADII[0], RADII[0]).when(
        F.col("km") <= RADII[1], RADII[1]).otherwise(RADII[2])
    member = places.select(F.col("cell").alias("b"), *cell).join(counts, cell).select(
        "b", "month", "n")
    around = (pairs.select("a", "b", ring.alias("radius")).join(member, "b")
              .groupBy(F.col("a").alias("cell"), "radius", "month").agg(F.sum("n").alias("n")))
    found = (around.groupBy(F.floor(F.col("cell") / CELLS_AT_ONCE)).applyInPandas(
        best, "cell long, radius_km double, first_month date, months int, attacks long, "
              "expected double, score double").join(places, "cell")
        .select(*cell, "radius_km", "first_month", "months", "attacks", "expected", "score"))
    beaten = F.size(F.filter(F.lit(reached.tolist()), lambda s: s >= F.col("score") - 1e-9))
    return sort_by(found.withColumn("p_value", (1 + beaten) / (simulations + 1)), cell)


def _cells_beside(cells: DataFrame, all_cells: DataFrame, side: float) -> DataFrame:
    """Pairs ``a, b`` of a cell and each filled one up to two cells away, or itself."""
    moved = cells.select(F.col("cell").alias("a"))
    for axis in AXES:
        moved = moved.withColumn(axis, F.explode(F.sequence(
            F.col(f"a.{axis}") - 2, F.col(f"a.{axis}") + 2)))
    # Cells that the surface of the Earth does not cross are empty.
    height = F.sqrt(sum(((F.col(axis) + 0.5) * side) ** 2 for axis in AXES))
    return moved.where(F.abs(height - EARTH_RADIUS_KM) <= side).select(
        "a", F.struct(*AXES).alias("b")).join(all_cells.select(F.col("cell").alias("b")), "b")


def _linked_cells(dense: DataFrame, distance: float, chord: float, side: float) -> DataFrame:
    """``cell, region_id`` of cells with dense attacks, linked where two of them are near.

    Most links show between the outermost attacks of two cells.  Other cells are
    compared attack by attack, but only if nothing else has linked them, and only
    where one cell comes within reach of the other.
    """
    place = F.struct("x", "y", "z")
    ends = [f(F.struct(axis, place.alias("at"))) for axis in AXES for f in (F.min, F.max)]
    cells, _ = stage(dense.groupBy("cell").agg(
        F.min("eventid").alias("node"), F.array(*(e["at"] for e in ends)).alias("ends")),
        "region-cells")

    def named(side: str) -> DataFrame:
        return cells.select(*(F.col(c).alias(n) for c, n in (
            ("cell", side), ("node", f"node_{side}"), ("ends", f"ends_{side}"))))

    def apart(p, q):
        return sum((p[axis] - q[axis]) ** 2 for axis in AXES)

    close = F.exists("ends_a", lambda p: F.exists(
        "ends_b", lambda q: apart(p, q) <= (0.999 * chord) ** 2))
    pairs, _ = stage(_cells_beside(cells, cells, side).where("a < b").join(named("a"), "a")
                     .join(named("b"), "b").withColumn("close", close), "region-links")
    # An attack with several places links their cells.
    spread = dense.where("several").join(cells, "cell").select("eventid", "node")
    first = connected_components(
        pairs.where("close").select("node_a", "node_b").union(spread), "node_a", "node_b")

    def region(frame: DataFrame, node: str, name: str, found: DataFrame) -> DataFrame:
        labels = found.select(F.col("node").alias(node), F.col("component").alias(name))
        return frame.join(labels, node, "left").withColumn(name, F.coalesce(name, node))

    still = region(region(pairs.where("NOT close"), "node_a", "region_a", first),
                   "node_b", "region_b", first).where("region_a <> region_b")

    def within_reach(own: str, other: str) -> DataFrame:
        low, high = ({axis: F.col(f"ends_{other}")[2 * i + top][axis]
                      for i, axis in enumerate(AXES)} for top in (0, 1))
        gap = sum(F.greatest(low[axis] - F.col(axis), F.col(axis) - high[axis], F.lit(0.0)) ** 2
                  for axis in AXES)
        return still.join(dense.withColumnRenamed("cell", own), own).where(
            gap <= (1.001 * chord) ** 2).select(
            "a", "b", "region_a", "region_b", "latitude", "longitude")

    more = within_reach("a", "b").alias("p").join(
        within_reach("b", "a").alias("q"),
        (F.col("p.a") == F.col("q.a")) & (F.col("p.b") == F.col("q.b"))).where(
        distance_km("p", "q") <= distance).select("p.region_a", "p.region_b").distinct()
    second = connected_components(more, "region_a", "region_b")
    joined = region(cells.select("cell", "node"), "node", "first", first)
    return region(joined, "first", "region_id", second).select("cell", "region_id")


def attack_density_regions(attacks: DataFrame, distance: float = 10.0,
                           minimum: int = 10) -> DataFrame:
    """Regions of dense attacks -> ``eventid, region_id, dense, region_size``.

    An attack is dense if it and those within ``distance`` km number at least
    ``minimum``.  Dense attacks near each other share a region, named by its smallest
    dense eventid; others near a dense one join its region, and the rest are left
    out.

    Space is cut into cells so small that all attacks in one are near each other.
    Those in a cell with ``minimum`` attacks are dense, and dense ones in a cell share
    a region, so pairs are needed only around thinly filled cells and between regions.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(distance / EARTH_RADIUS_KM, math.pi) / 2)
    side = 0.999 * chord / math.sqrt(3)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    spots = (attacks.select("eventid", "latitude", "longitude")
             .where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
             .distinct()
             .withColumns({"x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM,
                           "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM,
                           "z": F.sin(lat) * EARTH_RADIUS_KM})
             .withColumn("cell", F.struct(*(F.floor(F.col(a) / side).alias(a) for a in AXES))))
    counts = (spots.select("cell", "eventid").distinct().groupBy("cell")
              .agg((F.count(F.lit(1)) >= minimum).alias("full")))
    # Records of an attack can differ in place.
    own = Window.partitionBy("eventid")
    places, _ = stage(spots.join(counts, "cell").withColumns(
        {"several": F.count(F.lit(1)).over(own) > 1, "full": F.max("full").over(own)}),
        "region-places")
    thin = places.where("NOT full")
    beside, _ = stage(_cells_beside(thin.select("cell").distinct(),
                                    places.select("cell").distinct(), side), "region-beside")

    def near(some: DataFrame, others: DataFrame) -> DataFrame:
        around = some.join(beside, F.col("cell") == F.col("a")).select(
            "eventid", "latitude", "longitude", "several", "b")
        return around.alias("p").join(others.alias("q"), F.col("p.b") == F.col("q.cell")).where(
            distance_km("p", "q") <= distance)

    # Only attacks with several places can meet twice; others are counted at once.
    twice = F.when(F.col("p.several") | F.col("q.several"), F.col("q.eventid"))
    counted, _ = stage(
        near(thin, places).groupBy("p.eventid", twice.alias("other")).agg(
            F.count(F.lit(1)).alias("n")).groupBy("eventid").agg(
            (F.sum(F.when(F.col("other").isNull(), F.col("n")).otherwise(1)) >= minimum)
            .alias("dense")), "region-dense")
    dense = places.where("full").drop("full").unionByName(
        thin.join(counted.where("dense"), "eventid", "left_semi").drop("full"))
    regions, _ = stage(_linked_cells(dense, distance, chord, side), "region-ids")
    border = near(thin.join(counted.where("NOT dense"), "eventid", "left_semi"),
                  dense.join(regions, "cell"))
    found = (dense.join(regions, "cell").select("eventid", "region_id").distinct()
             .withColumn("dense", F.lit(True))
             .union(border.groupBy("p.eventid").agg(F.min("region_id").alias("region_id"))
                    .withColumn("dense", F.lit(False))))
    sizes = found.groupBy("region_id").agg(F.count(F.lit(1)).alias("region_size"))
    return found.join(sizes, "region_id").select("eventid", "region_id", "dense", "region_size")
