"""How likely an attack is at each place in the coming month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.columns import cell_edge

CELL = 0.5
# Months looked back at to describe a cell, and months from which rates are learned.
MEMORY, LEARNED = 12, 36
# How many cells of the wider kind a cell's own kind is mixed with.
PRIOR = 20.0


def attack_risk_by_place(attacks: DataFrame, months: int = 12) -> DataFrame:
    """The risk of an attack per cell, for the last ``months`` and the one after them.

    Cells are alike in a month if they had attacks in as many of the twelve months
    before and of the last three.  The risk is the share of such cells that were
    attacked in the ``LEARNED`` months before, mixed with that of all cells alike
    over twelve months where few are.  So a forecast uses earlier records only.

    Returns ``cell_lat, cell_lon, year, month, risk, attacked`` for every cell with
    an earlier attack; ``attacked`` is NULL for the coming month.
    """
    cell = ["cell_lat", "cell_lon"]
    east = F.when(F.col("longitude") == 180, F.lit(-180.0)).otherwise(F.col("longitude"))
    hit = (attacks.where(F.col("imonth").between(1, 12) & F.col("latitude").between(-90, 90)
                         & F.col("longitude").between(-180, 180))
           .select(cell_edge("latitude", CELL).alias("cell_lat"),
                   cell_edge(east, CELL).alias("cell_lon"),
                   (F.col("iyear") * 12 + F.col("imonth") - 1).alias("at")).distinct())
    last = hit.agg(F.max("at")).scalar()
    first = hit.groupBy(*cell).agg(F.min("at").alias("first"))
    start = F.greatest(F.col("first") + 1, last - (months + LEARNED))
    grid = first.where(F.col("first") <= last).select(
        *cell, F.explode(F.sequence(start, last + 1)).alias("at"))
    known = (grid.withColumn("listed", F.lit(True))
             .join(hit.withColumn("hit", F.lit(1)), [*cell, "at"], "full").fillna(0, ["hit"]))
    past = Window.partitionBy(*cell).orderBy("at")
    described = known.select(
        *cell, "at", "listed", "hit",
        F.coalesce(F.sum("hit").over(past.rangeBetween(-MEMORY, -1)), F.lit(0)).alias("year_hits"),
        F.coalesce(F.sum("hit").over(past.rangeBetween(-3, -1)), F.lit(0)).alias("recent_hits")
    ).where("listed")

    # Few rows are left per month: one for every kind of cell.
    kinds = described.groupBy("year_hits", "recent_hits", "at").agg(
        F.sum("hit").alias("hits"), F.count(F.lit(1)).alias("cells"))

    def learned(*kind):
        before = Window.partitionBy(*kind).orderBy("at").rangeBetween(-LEARNED, -1)
        return [F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("hits", "cells")]

    (hits, cells), (wide_hits, wide_cells) = learned("year_hits", "recent_hits"), learned("year_hits")
    wide = (wide_hits + 1) / (wide_cells + 20)
    rates = kinds.select("year_hits", "recent_hits", "at",
                         ((hits + PRIOR * wide) / (cells + PRIOR)).alias("risk"))
    return described.where(F.col("at") > last - months).join(
        rates, ["year_hits", "recent_hits", "at"]).select(
        *cell, F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"), "risk",
        F.when(F.col("at") <= last, F.col("hit") == 1).alias("attacked"))
