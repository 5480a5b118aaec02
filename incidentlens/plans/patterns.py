"""Patterns of attacks: surges, campaigns, repeats close by, and likely perpetrators.

Records are first combined into counts or days per country or group.  Windows
run over these small tables only, so a country or group that holds a large part
of all records does not end up in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.operators.ranking import sort_by

EARTH_RADIUS_KM = 6371.0


def event_date() -> Column:
    """The day of the attack, or NULL if its parts are not a calendar date."""
    year, month, day = F.col("iyear"), F.col("imonth"), F.col("iday")
    first = F.when(year.between(1, 9999) & month.between(1, 12),
                   F.make_date(year, month, F.lit(1)))
    return F.when(day.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def named_group() -> Column:
    """The group as stored, or NULL if the attack is not attributed."""
    plain = F.lower(F.regexp_replace("gname", r"(?U)^\s+|\s+$", ""))
    return F.when(plain != "unknown", F.col("gname"))


def country_attack_surges(attacks: DataFrame, countries: DataFrame, minimum: int = 5,
                          factor: float = 3.0) -> DataFrame:
    """Monthly attacks per country beside those of the twelve months before.

    A month is a surge if it has at least ``minimum`` attacks and at least
    ``factor`` times the monthly average of the twelve months before.  The first
    recorded year has no surges, since what came before it is not known.
    """
    names = countries.select("country", "country_txt")
    months = (attacks.where(F.col("imonth").between(1, 12))
              .join(names.select("country"), "country", "left_semi")
              .groupBy("country", F.col("iyear").alias("year"), F.col("imonth").alias("month"))
              .agg(F.count_distinct("eventid").alias("attacks")))
    before = (Window.partitionBy("country").orderBy(F.col("year") * 12 + F.col("month"))
              .rangeBetween(-12, -1))
    counted = months.withColumn("previous_12",
                                F.coalesce(F.sum("attacks").over(before), F.lit(0)))
    surge = ((F.col("attacks") >= minimum)
             & (F.col("attacks") * 12 >= F.col("previous_12") * factor)
             & (F.col("year") > months.agg(F.min("year")).scalar()))
    out = counted.withColumn("surge", surge).join(names, "country").select(
        "country", "country_txt", "year", "month", "attacks", "previous_12", "surge")
    return sort_by(out, ["country", "year", "month"])


def group_attack_campaigns(attacks: DataFrame, pause: int = 30) -> DataFrame:
    """Runs of a group's attacks without more than ``pause`` days between them.

    Only attributed attacks on a known day count.
    """
    known = (attacks.select(named_group().alias("group_name"), event_date().alias("day"), "eventid")
             .where("group_name IS NOT NULL AND day IS NOT NULL"))
    in_order = Window.partitionBy("group_name").orderBy("day")
    gap = F.date_diff("day", F.lag("day").over(in_order))
    days = (known.select("group_name", "day").distinct()
            .withColumn("opens", F.when(gap.isNull() | (gap > pause), F.col("day")))
            .withColumn("start_date", F.last("opens", ignorenulls=True).over(in_order)))
    out = (known.join(days.drop("opens"), ["group_name", "day"])
           .groupBy("group_name", "start_date")
           .agg(F.max("day").alias("end_date"), F.count_distinct("eventid").alias("attacks")))
    return sort_by(out, ["group_name", "start_date"])


def _leaders(known: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The two most frequent groups per key and the number of all attacks there."""
    counts = known.groupBy(*keys, "known_group").agg(F.count("*").alias("n"))
    within = Window.partitionBy(*keys)
    place = F.row_number().over(within.orderBy(F.desc("n"), "known_group"))
    ranked = counts.withColumn("place", place).withColumn("total", F.sum("n").over(within))
    leader = F.struct(F.col("known_group").alias("name"), "n")
    return ranked.where("place <= 2").groupBy(*keys).agg(F.struct(
        F.max(F.when(F.col("place") == 1, leader)).alias("first"),
        F.max(F.when(F.col("place") == 2, leader)).alias("second"),
        F.max("total").alias("total")).alias(name))


def _best_other(name: str, least: int) -> Column:
    """The leading group and its share, without the attack's own attribution;
    NULL if fewer than ``least`` other attacks tell."""
    def others(leader: str) -> Column:
        own = F.col(f"{name}.{leader}.name").eqNullSafe(F.col("known_group"))
        return F.col(f"{name}.{leader}.n") - own.cast("int")

    first, second = others("first"), F.coalesce(others("second"), F.lit(0))
    ahead = (first > second) | ((first == second) & (
        F.col(f"{name}.first.name") < F.col(f"{name}.second.name")))
    total = F.col(f"{name}.total") - F.col("known_group").isNotNull().cast("int")
    return F.when(total >= least, F.struct(
        F.when(ahead, F.col(f"{name}.first.name")).otherwise(
            F.col(f"{name}.second.name")).alias("name"),
        (F.greatest(first, second) / total).alias("share")))


def suggest_perpetrator_groups(attacks: DataFrame, least: int = 5) -> DataFrame:
    """The most likely group of every attack, attributed or not.

    It is the group with most other attacks in the same country and year; with
    fewer than ``least`` attributed attacks there, in the country; failing that,
    worldwide.  Confidence is its share of those attacks.  An attack's own
    attribution never counts for it.
    """
    events = attacks.groupBy("eventid").agg(
        F.min(named_group()).alias("known_group"), F.min("country").alias("country"),
        F.min("iyear").alias("year"))
    known = events.where("known_group IS NOT NULL").withColumn("world", F.lit(1))
    found = (events.withColumn("world", F.lit(1))
             .join(_leaders(known, ["country", "year"], "in_year"), ["country", "year"], "left")
             .join(_leaders(known, ["country"], "in_country"), "country", "left")
             .join(_leaders(known, ["world"], "anywhere"), "world", "left"))
    best = F.coalesce(_best_other("in_year", least), _best_other("in_country", 1),
                      _best_other("anywhere", 1))
    return found.withColumn("best", best).select(
        "eventid", "known_group", F.col("best.name").alias("suggested_group"),
        F.col("best.share").alias("confidence"))


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places of two joined tables."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    turn = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    half = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def near_repeat_attacks(attacks: DataFrame, distance: float = 10.0,
                        period: int = 30) -> DataFrame:
    """For every attack, how many others struck within ``distance`` km in the
    ``period`` days before it, and how many days ago the last one did.

    Attacks without a valid day or place are left out.  Attacks of one place and
    day are counted once and compared as one.  Places are compared only within
    cubes of space around them and spans of time, which needs no care at the
    poles or at the 180th meridian.
    """
    place = ["day", "latitude", "longitude"]
    used = (attacks.select("eventid", event_date().alias("day"), "latitude", "longitude")
            .where(F.col("day").isNotNull() & F.col("latitude").between(-90, 90)
                   & F.col("longitude").between(-180, 180)).distinct())
    # Records of an attack can differ in place or day; such an attack stands by itself.
    differs = F.count("*").over(Window.partitionBy("eventid")) > 1
    used = used.withColumn("alone", F.when(differs, F.col("eventid")))
    visits = used.groupBy("alone", *place).agg(F.count("*").alias("n"))

    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    side, span, reach = 4 * distance, 2 * period, 1.001 * distance
    number = F.unix_date("day")
    earlier = visits.withColumns({f"cell_{a}": F.floor(value * EARTH_RADIUS_KM / side)
                                  for a, value in axes.items()}
                                 | {"cell_t": F.floor(number / span)})
    later = visits.drop("n").withColumn("cell_t", F.explode(F.sequence(
        F.floor((number - period) / span), F.floor((number - 1) / span))))
    for a, value in axes.items():
        later = later.withColumn(f"cell_{a}", F.explode(F.sequence(
            F.floor((value * EARTH_RADIUS_KM - reach) / side),
            F.floor((value * EARTH_RADIUS_KM + reach) / side))))
    cells = ["cell_t", *(f"cell_{a}" for a in axes)]
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in cells]
    days = F.date_diff("a.day", "b.day")
    beside = F.abs(F.col("a.latitude") - F.col("b.latitude")) <= math.degrees(
        reach / EARTH_RADIUS_KM)
    other = F.coalesce(F.col("a.alone") != F.col("b.alone"), F.lit(True))
    pairs = later.alias("a").join(earlier.alias("b"), same_cell).where(
        days.between(1, period) & beside & other & (_distance_km("a", "b") <= distance))

    def key(side: str) -> Column:
        shared = F.col(f"{side}.alone").isNull()
        return F.struct(F.col(f"{side}.alone"), *(
            F.when(shared, F.col(f"{side}.{c}")).alias(c) for c in place))

    # Only attacks with several places or days can meet twice.  All others are added
    # up where they are found, so that no list of pairs is moved.
    twice = F.col("a.alone").isNotNull() | F.col("b.alone").isNotNull()
    near = (pairs.groupBy(key("a").alias("key"), F.when(twice, key("b")).alias("other"))
            .agg(F.sum("b.n").alias("all"), F.max("b.n").alias("once"), F.min(days).alias("days"))
            .groupBy("key")
            .agg(F.sum(F.when(F.col("other").isNull(), F.col("all")).otherwise(F.col("once")))
                 .alias("near_attacks"), F.min("days").alias("days_since_last")))
    return used.alias("a").select("eventid", key("a").alias("key")).distinct().join(
        near, "key", "left").select(
        "eventid", F.coalesce("near_attacks", F.lit(0)).alias("near_attacks"), "days_since_last")
