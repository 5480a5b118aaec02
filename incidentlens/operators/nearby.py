"""Pairs of places that lie close to each other anywhere on Earth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places of two joined tables."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    turn = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    half = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def near_pairs(places: DataFrame, key: str, distance: float) -> DataFrame:
    """All ordered pairs ``a, b, km`` of keys at most ``distance`` km apart.

    ``places`` has ``latitude`` and ``longitude``.  Places are compared only
    within cubes of space, which needs no care at the poles or at the 180th
    meridian.  A place is paired with itself.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    side, reach = 4 * distance, 1.001 * distance + 1e-3
    spots = places.select(F.col(key).alias("key"), "latitude", "longitude", *(
        (value * EARTH_RADIUS_KM).alias(axis) for axis, value in axes.items()))
    homes, reached = spots, spots
    for axis in axes:
        homes = homes.withColumn(f"cell_{axis}", F.floor(F.col(axis) / side))
        reached = reached.withColumn(f"cell_{axis}", F.explode(F.sequence(
            F.floor((F.col(axis) - reach) / side), F.floor((F.col(axis) + reach) / side))))
    same = [F.col(f"a.cell_{axis}") == F.col(f"b.cell_{axis}") for axis in axes]
    pairs = reached.alias("a").join(homes.alias("b"), same)
    return pairs.select(F.col("a.key").alias("a"), F.col("b.key").alias("b"),
                        distance_km("a", "b").alias("km")).where(F.col("km") <= distance)
