"""Wider breakdowns of the incident records.

These extend the gallery studies to every country, city, group, decade and
category at once, and add rates and shares.  They read the wide canonical
records (``read_incidents(..., wide=True)``): besides the nine incident
columns they use ``month``, ``region``, ``attack_type``, ``success``,
``suicide``, ``group_name2``, ``property``, ``property_value``,
``extended``, ``hostage``, ``target_nationality`` and
``attribution_uncertain``.

All are single-pass hash aggregations (partial aggregation before each
shuffle), optionally followed by a ranking over the already aggregated rows,
whose size is bounded by the number of distinct keys, not by the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.columns import (
    cell_edge,
    count_where,
    decade_bucket,
    sum_or_zero,
    victim_measures,
)
from incidentlens.operators.aggregate import count_by, mode_per_group
from incidentlens.operators.projection import filter_equals
from incidentlens.operators.ranking import sort_by, top_k, top_k_per_group

ATTACKS = "attacks"
_KILLED = "CAST(trunc(round(nkill, 2)) AS BIGINT)"
_WOUNDED = "CAST(trunc(round(nwound, 2)) AS BIGINT)"
_DECADE = "CAST(iyear - iyear % 10 AS INTEGER)"


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


# -- all-places forms of the one-place studies -----------------------------------

def attacks_per_country_year(df: DataFrame) -> DataFrame:
    """Yearly attacks of every country -> ``country, year, attacks``."""
    return sort_by(count_by(df, ["country", "year"], ATTACKS), ["country", "year"])


ATTACKS_PER_COUNTRY_YEAR_SQL = """
SELECT country_txt AS country, iyear AS year, count(*) AS attacks
FROM attacks WHERE country_txt IS NOT NULL AND iyear IS NOT NULL
GROUP BY 1, 2 ORDER BY country, year
"""


def attacks_per_city_year(df: DataFrame) -> DataFrame:
    """Yearly attacks of every city name -> ``city, year, attacks``."""
    return sort_by(count_by(df, ["city", "year"], ATTACKS), ["city", "year"])


ATTACKS_PER_CITY_YEAR_SQL = """
SELECT city, iyear AS year, count(*) AS attacks
FROM attacks WHERE city IS NOT NULL AND iyear IS NOT NULL
GROUP BY 1, 2 ORDER BY city, year
"""


def attacks_per_region_year(df: DataFrame) -> DataFrame:
    """Yearly attacks of every region as recorded -> ``region, year, attacks``."""
    return sort_by(count_by(df, ["region", "year"], ATTACKS), ["region", "year"])


ATTACKS_PER_REGION_YEAR_SQL = """
SELECT region_txt AS region, iyear AS year, count(*) AS attacks
FROM attacks WHERE region_txt IS NOT NULL AND iyear IS NOT NULL
GROUP BY 1, 2 ORDER BY region, year
"""


def _top_groups_per(df: DataFrame, place: str, k: int) -> DataFrame:
    counts = count_by(df, [place, "group_name"], ATTACKS)
    ranked = top_k_per_group(counts, [place], ATTACKS, k, ties=["group_name"])
    return sort_by(ranked.select(place, "rank", "group_name", ATTACKS), [place, "rank"])


def top_groups_per_country(df: DataFrame, k: int = 20) -> DataFrame:
    """For every country its k most active groups -> ``country, rank, group_name, attacks``."""
    return _top_groups_per(df, "country", k)


TOP_GROUPS_PER_COUNTRY_SQL = """
SELECT country, CAST(rank AS INTEGER) AS rank, group_name, attacks FROM (
  SELECT country_txt AS country, gname AS group_name, count(*) AS attacks,
         row_number() OVER (PARTITION BY country_txt ORDER BY count(*) DESC, gname) AS rank
  FROM attacks WHERE country_txt IS NOT NULL AND gname IS NOT NULL GROUP BY 1, 2)
WHERE rank <= {k} ORDER BY country, rank
"""


def top_groups_per_city(df: DataFrame, k: int = 20) -> DataFrame:
    """For every city name its k most active groups -> ``city, rank, group_name, attacks``."""
    return _top_groups_per(df, "city", k)


TOP_GROUPS_PER_CITY_SQL = """
SELECT city, CAST(rank AS INTEGER) AS rank, group_name, attacks FROM (
  SELECT city, gname AS group_name, count(*) AS attacks,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, gname) AS rank
  FROM attacks WHERE city IS NOT NULL AND gname IS NOT NULL GROUP BY 1, 2)
WHERE rank <= {k} ORDER BY city, rank
"""


def top_cities_in_country(df: DataFrame, country: str, k: int = 20) -> DataFrame:
    """The k most attacked city names within one country -> ``city, attacks``."""
    counts = count_by(filter_equals(df, country=country), "city", ATTACKS)
    return top_k(counts, ATTACKS, k, ["city"])


TOP_CITIES_IN_COUNTRY_SQL = """
SELECT city, count(*) AS attacks
FROM attacks WHERE country_txt = {country} AND city IS NOT NULL
GROUP BY city ORDER BY attacks DESC, city LIMIT {k}
"""


def most_attacked_places(df: DataFrame, k: int = 20) -> DataFrame:
    """The k most attacked (country, city) places -> ``country, city, attacks``."""
    counts = count_by(df, ["country", "city"], ATTACKS)
    return top_k(counts, ATTACKS, k, ["country", "city"])


MOST_ATTACKED_PLACES_SQL = """
SELECT country_txt AS country, city, count(*) AS attacks
FROM attacks WHERE country_txt IS NOT NULL AND city IS NOT NULL
GROUP BY 1, 2 ORDER BY attacks DESC, country, city LIMIT {k}
"""


# -- victims ---------------------------------------------------------------------

def victims_per_country_year(df: DataFrame) -> DataFrame:
    """Killed, wounded and victims of every country and year."""
    agg = _not_null(df, "country", "year").groupBy("country", "year").agg(*victim_measures())
    return sort_by(agg, ["country", "year"])


VICTIMS_PER_COUNTRY_YEAR_SQL = f"""
SELECT country, year, killed, wounded, killed + wounded AS victims FROM (
  SELECT country_txt AS country, iyear AS year,
         CAST(coalesce(sum({_KILLED}), 0) AS BIGINT) AS killed,
         CAST(coalesce(sum({_WOUNDED}), 0) AS BIGINT) AS wounded
  FROM attacks WHERE country_txt IS NOT NULL AND iyear IS NOT NULL GROUP BY 1, 2)
ORDER BY country, year
"""


def victims_in_country_per_year(df: DataFrame, country: str) -> DataFrame:
    """Yearly killed, wounded and victims in one named country."""
    kept = _not_null(filter_equals(df, country=country), "year")
    return sort_by(kept.groupBy("year").agg(*victim_measures()), ["year"])


VICTIMS_IN_COUNTRY_PER_YEAR_SQL = f"""
SELECT year, killed, wounded, killed + wounded AS victims FROM (
  SELECT iyear AS year,
         CAST(coalesce(sum({_KILLED}), 0) AS BIGINT) AS killed,
         CAST(coalesce(sum({_WOUNDED}), 0) AS BIGINT) AS wounded
  FROM attacks WHERE country_txt = {{country}} AND iyear IS NOT NULL GROUP BY 1)
ORDER BY year
"""


def victims_per_decade(df: DataFrame) -> DataFrame:
    """Attacks, killed, wounded and victims per calendar decade."""
    agg = (
        _not_null(df, "year").groupBy(decade_bucket("year").alias("decade"))
        .agg(F.count(F.lit(1)).alias(ATTACKS), *victim_measures())
    )
    return sort_by(agg, ["decade"])


VICTIMS_PER_DECADE_SQL = f"""
SELECT decade, attacks, killed, wounded, killed + wounded AS victims FROM (
  SELECT {_DECADE} AS decade, count(*) AS attacks,
         CAST(coalesce(sum({_KILLED}), 0) AS BIGINT) AS killed,
         CAST(coalesce(sum({_WOUNDED}), 0) AS BIGINT) AS wounded
  FROM attacks WHERE iyear IS NOT NULL GROUP BY 1)
ORDER BY decade
"""


def most_lethal_groups(df: DataFrame, k: int = 20) -> DataFrame:
    """The k groups whose attacks caused most victims."""
    agg = (
        _not_null(df, "group_name").groupBy("group_name")
        .agg(F.count(F.lit(1)).alias(ATTACKS), *victim_measures())
    )
    return top_k(agg, "victims", k, ["group_name"])


MOST_LETHAL_GROUPS_SQL = f"""
SELECT group_name, attacks, killed, wounded, killed + wounded AS victims FROM (
  SELECT gname AS group_name, count(*) AS attacks,
         CAST(coalesce(sum({_KILLED}), 0) AS BIGINT) AS killed,
         CAST(coalesce(sum({_WOUNDED}), 0) AS BIGINT) AS wounded
  FROM attacks WHERE gname IS NOT NULL GROUP BY 1)
ORDER BY victims DESC, group_name LIMIT {{k}}
"""


def victims_by_city(df: DataFrame, k: int = 20) -> DataFrame:
    """The k city names with most victims."""
    agg = _not_null(df, "city").groupBy("city").agg(*victim_measures())
    return top_k(agg, "victims", k, ["city"])


VICTIMS_BY_CITY_SQL = f"""
SELECT city, killed, wounded, killed + wounded AS victims FROM (
  SELECT city,
         CAST(coalesce(sum({_KILLED}), 0) AS BIGINT) AS killed,
         CAST(coalesce(sum({_WOUNDED}), 0) AS BIGINT) AS wounded
  FROM attacks WHERE city IS NOT NULL GROUP BY 1)
ORDER BY victims DESC, city LIMIT {{k}}
"""


def lethality_per_weapon(df: DataFrame) -> DataFrame:
    """Deaths per attack of each weapon category, over attacks with a known toll."""
    agg = (
        _not_null(df, "weapon_type").groupBy("weapon_type")
        .agg(F.count(F.lit(1)).alias(ATTACKS),
             F.count("killed").alias("known"),
             sum_or_zero("killed").alias("killed"))
        .withColumn("killed_per_attack",
                    F.when(F.col("known") > 0, F.col("killed") / F.col("known")))
    )
    return sort_by(agg, [ATTACKS, "weapon_type"], [ATTACKS])


LETHALITY_PER_WEAPON_SQL = f"""
SELECT weapon_type, attacks, known, killed,
       CASE WHEN known > 0 THEN killed / known END AS killed_per_attack FROM (
  SELECT weaptype1_txt AS weapon_type, count(*) AS attacks, count(nkill) AS known,
         CAST(coalesce(sum({_KILLED}), 0) AS BIGINT) AS killed
  FROM attacks WHERE weaptype1_txt IS NOT NULL GROUP BY 1)
ORDER BY attacks DESC, weapon_type
"""


# -- groups ----------------------------------------------------------------------

def top_target_per_group(df: DataFrame) -> DataFrame:
    """Each group's most frequent target category -> ``group_name, target_type, attacks``."""
    return sort_by(mode_per_group(df, "group_name", "target_type", ATTACKS), ["group_name"])


TOP_TARGET_PER_GROUP_SQL = """
SELECT group_name, target_type, attacks FROM (
  SELECT gname AS group_name, targtype1_txt AS target_type, count(*) AS attacks,
         row_number() OVER (PARTITION BY gname ORDER BY count(*) DESC, targtype1_txt) AS rn
  FROM attacks WHERE gname IS NOT NULL AND targtype1_txt IS NOT NULL GROUP BY 1, 2)
WHERE rn = 1 ORDER BY group_name
"""


def top_weapon_per_country(df: DataFrame) -> DataFrame:
    """Each country's most frequent weapon category -> ``country, weapon_type, attacks``."""
    return sort_by(mode_per_group(df, "country", "weapon_type", ATTACKS), ["country"])


TOP_WEAPON_PER_COUNTRY_SQL = """
SELECT country, weapon_type, attacks FROM (
  SELECT country_txt AS country, weaptype1_txt AS weapon_type, count(*) AS attacks,
         row_number() OVER (PARTITION BY country_txt ORDER BY count(*) DESC, weaptype1_txt) AS rn
  FROM attacks WHERE country_txt IS NOT NULL AND weaptype1_txt IS NOT NULL GROUP BY 1, 2)
WHERE rn = 1 ORDER BY country
"""


def group_activity_span(df: DataFrame) -> DataFrame:
    """First and last active year, attacks and countries attacked, per group."""
    agg = (
        _not_null(df, "group_name").groupBy("group_name")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
             F.count(F.lit(1)).alias(ATTACKS),
             F.count_distinct("country").alias("countries"))
        .select("group_name", "first_year", "last_year",
                (F.col("last_year") - F.col("first_year") + 1).alias("active_years"),
                ATTACKS, "countries")
    )
    return sort_by(agg, [ATTACKS, "group_name"], [ATTACKS])


GROUP_ACTIVITY_SPAN_SQL = """
SELECT group_name, first_year, last_year, last_year - first_year + 1 AS active_years,
       attacks, countries FROM (
  SELECT gname AS group_name, min(iyear) AS first_year, max(iyear) AS last_year,
         count(*) AS attacks, count(DISTINCT country_txt) AS countries
  FROM attacks WHERE gname IS NOT NULL GROUP BY 1)
ORDER BY attacks DESC, group_name
"""


def top_groups_per_decade(df: DataFrame, k: int = 5) -> DataFrame:
    """The k most active groups of each decade -> ``decade, group_name, attacks, rank``."""
    counts = count_by(df.select(decade_bucket("year").alias("decade"), "group_name"),
                      ["decade", "group_name"], ATTACKS)
    ranked = top_k_per_group(counts, ["decade"], ATTACKS, k, ties=["group_name"])
    return sort_by(ranked.select("decade", "group_name", ATTACKS, "rank"), ["decade", "rank"])


TOP_GROUPS_PER_DECADE_SQL = f"""
SELECT decade, group_name, attacks, CAST(rank AS INTEGER) AS rank FROM (
  SELECT decade, group_name, attacks,
         row_number() OVER (PARTITION BY decade ORDER BY attacks DESC, group_name) AS rank
  FROM (SELECT {_DECADE} AS decade, gname AS group_name, count(*) AS attacks
        FROM attacks WHERE iyear IS NOT NULL AND gname IS NOT NULL GROUP BY 1, 2))
WHERE rank <= {{k}} ORDER BY decade, rank
"""


def least_attacked_countries_per_decade(df: DataFrame, k: int = 5) -> DataFrame:
    """The k least attacked countries of each decade (at least one attack), ranked."""
    counts = count_by(df.select(decade_bucket("year").alias("decade"), "country"),
                      ["decade", "country"], ATTACKS)
    ranked = top_k_per_group(counts, ["decade"], ATTACKS, k, ties=["country"], ascending=True)
    return sort_by(ranked.select("decade", "country", ATTACKS, "rank"), ["decade", "rank"])


LEAST_ATTACKED_COUNTRIES_PER_DECADE_SQL = f"""
SELECT decade, country, attacks, CAST(rank AS INTEGER) AS rank FROM (
  SELECT decade, country, attacks,
         row_number() OVER (PARTITION BY decade ORDER BY attacks, country) AS rank
  FROM (SELECT {_DECADE} AS decade, country_txt AS country, count(*) AS attacks
        FROM attacks WHERE iyear IS NOT NULL AND country_txt IS NOT NULL GROUP BY 1, 2))
WHERE rank <= {{k}} ORDER BY decade, rank
"""


def joint_attack_pairs(df: DataFrame) -> DataFrame:
    """Unordered pairs of groups credited together with one attack, and how often."""
    a, b = F.col("group_name"), F.col("group_name2")
    kept = _not_null(df, "group_name", "group_name2").where(a != b)
    pairs = kept.select(F.least(a, b).alias("group_a"), F.greatest(a, b).alias("group_b"))
    counts = count_by(pairs, ["group_a", "group_b"], ATTACKS)
    return sort_by(counts, [ATTACKS, "group_a", "group_b"], [ATTACKS])


JOINT_ATTACK_PAIRS_SQL = """
SELECT least(gname, gname2) AS group_a, greatest(gname, gname2) AS group_b,
       count(*) AS attacks
FROM attacks WHERE gname IS NOT NULL AND gname2 IS NOT NULL AND gname <> gname2
GROUP BY 1, 2 ORDER BY attacks DESC, group_a, group_b
"""


# -- categories, rates and shares --------------------------------------------------

def common_attack_types(df: DataFrame) -> DataFrame:
    """Every attack type by frequency -> ``attack_type, attacks``."""
    return sort_by(count_by(df, "attack_type", ATTACKS), [ATTACKS, "attack_type"], [ATTACKS])


COMMON_ATTACK_TYPES_SQL = """
SELECT attacktype1_txt AS attack_type, count(*) AS attacks
FROM attacks WHERE attacktype1_txt IS NOT NULL
GROUP BY 1 ORDER BY attacks DESC, attack_type
"""


def success_rate_per_attack_type(df: DataFrame) -> DataFrame:
    """Attacks, successes and success rate of each attack type."""
    agg = (
        _not_null(df, "attack_type").groupBy("attack_type")
        .agg(F.count(F.lit(1)).alias(ATTACKS),
             count_where(F.col("success") == 1).alias("successes"))
        .withColumn("success_rate", F.col("successes") / F.col(ATTACKS))
    )
    return sort_by(agg, [ATTACKS, "attack_type"], [ATTACKS])


SUCCESS_RATE_PER_ATTACK_TYPE_SQL = """
SELECT attack_type, attacks, successes, successes / attacks AS success_rate FROM (
  SELECT attacktype1_txt AS attack_type, count(*) AS attacks,
         count(*) FILTER (WHERE success = 1) AS successes
  FROM attacks WHERE attacktype1_txt IS NOT NULL GROUP BY 1)
ORDER BY attacks DESC, attack_type
"""


def attack_success_per_target_type(df: DataFrame) -> DataFrame:
    """Attacks, successes and success rate of each target category."""
    agg = (
        _not_null(df, "target_type").groupBy("target_type")
        .agg(F.count(F.lit(1)).alias(ATTACKS),
             count_where(F.col("success") == 1).alias("successes"))
        .withColumn("success_rate", F.col("successes") / F.col(ATTACKS))
    )
    return sort_by(agg, [ATTACKS, "target_type"], [ATTACKS])


ATTACK_SUCCESS_PER_TARGET_TYPE_SQL = """
SELECT target_type, attacks, successes, successes / attacks AS success_rate FROM (
  SELECT targtype1_txt AS target_type, count(*) AS attacks,
         count(*) FILTER (WHERE success = 1) AS successes
  FROM attacks WHERE targtype1_txt IS NOT NULL GROUP BY 1)
ORDER BY attacks DESC, target_type
"""


def attack_hotspot_cells(df: DataFrame, size: float = 0.5) -> DataFrame:
    """Attacks per cell of ``size`` degrees -> ``cell_lat, cell_lon, attacks``.

    A cell is named by its southern and western edge.  Records without a valid
    place are left out; longitude 180 is the same meridian as -180.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    cells = df.where(lat.between(-90, 90) & lon.between(-180, 180)).select(
        cell_edge(lat, size).alias("cell_lat"),
        cell_edge(F.when(lon == 180, F.lit(-180.0)).otherwise(lon), size).alias("cell_lon"))
    counts = count_by(cells, ["cell_lat", "cell_lon"], ATTACKS)
    return sort_by(counts, [ATTACKS, "cell_lat", "cell_lon"], [ATTACKS])


ATTACK_HOTSPOT_CELLS_SQL = """
SELECT floor(latitude / {size}) * {size} + 0.0 AS cell_lat,
       floor(CASE WHEN longitude = 180 THEN -180 ELSE longitude END / {size}) * {size} + 0.0
         AS cell_lon,
       count(*) AS attacks
FROM attacks WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2 ORDER BY attacks DESC, cell_lat, cell_lon
"""


def suicide_attacks_per_year(df: DataFrame) -> DataFrame:
    """Yearly attacks and suicide attacks -> ``year, attacks, suicide_attacks``."""
    agg = (
        _not_null(df, "year").groupBy("year")
        .agg(F.count(F.lit(1)).alias(ATTACKS),
             count_where(F.col("suicide") == 1).alias("suicide_attacks"))
    )
    return sort_by(agg, ["year"])


SUICIDE_ATTACKS_PER_YEAR_SQL = """
SELECT iyear AS year, count(*) AS attacks,
       count(*) FILTER (WHERE suicide = 1) AS suicide_attacks
FROM attacks WHERE iyear IS NOT NULL GROUP BY 1 ORDER BY year
"""


def weapon_share_per_decade(df: DataFrame) -> DataFrame:
    """Each weapon category's share of a decade's attacks."""
    counts = count_by(df.select(decade_bucket("year").alias("decade"), "weapon_type"),
                      ["decade", "weapon_type"], ATTACKS)
    # The window runs over the aggregated rows: one per (decade, category).
    total = F.sum(ATTACKS).over(Window.partitionBy("decade"))
    shares = counts.withColumn("share", F.col(ATTACKS) / total)
    return sort_by(shares, ["decade", ATTACKS, "weapon_type"], [ATTACKS])


WEAPON_SHARE_PER_DECADE_SQL = f"""
SELECT decade, weapon_type, attacks,
       attacks / sum(attacks) OVER (PARTITION BY decade) AS share FROM (
  SELECT {_DECADE} AS decade, weaptype1_txt AS weapon_type, count(*) AS attacks
  FROM attacks WHERE iyear IS NOT NULL AND weaptype1_txt IS NOT NULL GROUP BY 1, 2)
ORDER BY decade, attacks DESC, weapon_type
"""


def attacks_per_month(df: DataFrame) -> DataFrame:
    """Attacks per calendar month over all years; unknown months left out."""
    kept = df.where(F.col("month").between(1, 12)).select(F.col("month"))
    return sort_by(count_by(kept, "month", ATTACKS), ["month"])


ATTACKS_PER_MONTH_SQL = """
SELECT imonth AS month, count(*) AS attacks
FROM attacks WHERE imonth BETWEEN 1 AND 12 GROUP BY 1 ORDER BY month
"""


def property_damage_per_country(df: DataFrame) -> DataFrame:
    """Attacks that damaged property and total recorded damage, per country."""
    valued = F.col("property_value").isNotNull() & (F.col("property_value") >= 0)
    agg = (
        _not_null(df, "country").groupBy("country")
        .agg(count_where(F.col("property") == 1).alias("damaged"),
             count_where(valued).alias("valued"),
             F.coalesce(F.sum(F.when(valued, F.col("property_value"))),
                        F.lit(0.0)).alias("damage_usd"))
    )
    return sort_by(agg, ["damage_usd", "country"], ["damage_usd"])


PROPERTY_DAMAGE_PER_COUNTRY_SQL = """
SELECT country_txt AS country,
       count(*) FILTER (WHERE property = 1) AS damaged,
       count(*) FILTER (WHERE propvalue >= 0) AS valued,
       coalesce(sum(propvalue) FILTER (WHERE propvalue >= 0), 0.0) AS damage_usd
FROM attacks WHERE country_txt IS NOT NULL
GROUP BY 1 ORDER BY damage_usd DESC, country
"""


# -- further studies of attack character ----------------------------------------------

def victims_per_attack_type(df: DataFrame) -> DataFrame:
    """Attacks, killed, wounded and victims of each attack type, most victims first."""
    agg = (
        _not_null(df, "attack_type").groupBy("attack_type")
        .agg(F.count(F.lit(1)).alias(ATTACKS), *victim_measures())
    )
    return sort_by(agg, ["victims", "attack_type"], ["victims"])


VICTIMS_PER_ATTACK_TYPE_SQL = f"""
SELECT attack_type, attacks, killed, wounded, killed + wounded AS victims FROM (
  SELECT attacktype1_txt AS attack_type, count(*) AS attacks,
         CAST(coalesce(sum({_KILLED}), 0) AS BIGINT) AS killed,
         CAST(coalesce(sum({_WOUNDED}), 0) AS BIGINT) AS wounded
  FROM attacks WHERE attacktype1_txt IS NOT NULL GROUP BY 1)
ORDER BY victims DESC, attack_type
"""


def target_share_per_decade(df: DataFrame) -> DataFrame:
    """Each target category's share of a decade's attacks."""
    counts = count_by(df.select(decade_bucket("year").alias("decade"), "target_type"),
                      ["decade", "target_type"], ATTACKS)
    total = F.sum(ATTACKS).over(Window.partitionBy("decade"))
    shares = counts.withColumn("share", F.col(ATTACKS) / total)
    return sort_by(shares, ["decade", ATTACKS, "target_type"], [ATTACKS])


TARGET_SHARE_PER_DECADE_SQL = f"""
SELECT decade, target_type, attacks,
       attacks / sum(attacks) OVER (PARTITION BY decade) AS share FROM (
  SELECT {_DECADE} AS decade, targtype1_txt AS target_type, count(*) AS attacks
  FROM attacks WHERE iyear IS NOT NULL AND targtype1_txt IS NOT NULL GROUP BY 1, 2)
ORDER BY decade, attacks DESC, target_type
"""


def hostage_attacks_per_year(df: DataFrame) -> DataFrame:
    """Yearly attacks, those with hostages or kidnapping (1) and those unknown (-9)."""
    agg = (
        _not_null(df, "year").groupBy("year")
        .agg(F.count(F.lit(1)).alias(ATTACKS),
             count_where(F.col("hostage") == 1).alias("hostage_attacks"),
             count_where(F.col("hostage") == -9).alias("hostage_unknown"))
    )
    return sort_by(agg, ["year"])


HOSTAGE_ATTACKS_PER_YEAR_SQL = """
SELECT iyear AS year, count(*) AS attacks,
       count(*) FILTER (WHERE ishostkid = 1) AS hostage_attacks,
       count(*) FILTER (WHERE ishostkid = -9) AS hostage_unknown
FROM attacks WHERE iyear IS NOT NULL GROUP BY 1 ORDER BY year
"""


def extended_incidents_per_year(df: DataFrame) -> DataFrame:
    """Yearly attacks and those lasting more than a day."""
    agg = (
        _not_null(df, "year").groupBy("year")
        .agg(F.count(F.lit(1)).alias(ATTACKS),
             count_where(F.col("extended") == 1).alias("extended_attacks"))
        .withColumn("extended_share", F.col("extended_attacks") / F.col(ATTACKS))
    )
    return sort_by(agg, ["year"])


EXTENDED_INCIDENTS_PER_YEAR_SQL = """
SELECT year, attacks, extended_attacks, extended_attacks / attacks AS extended_share FROM (
  SELECT iyear AS year, count(*) AS attacks,
         count(*) FILTER (WHERE extended = 1) AS extended_attacks
  FROM attacks WHERE iyear IS NOT NULL GROUP BY 1)
ORDER BY year
"""


def attacks_on_foreign_targets(df: DataFrame) -> DataFrame:
    """Per country: attacks whose target's nationality is known and differs
    from the country of attack (names compared exactly), and their share of
    the attacks with a known target nationality."""
    known = F.col("target_nationality").isNotNull()
    foreign = known & (F.col("target_nationality") != F.col("country"))
    agg = (
        _not_null(df, "country").groupBy("country")
        .agg(F.count(F.lit(1)).alias(ATTACKS),
             count_where(known).alias("known_nationality"),
             count_where(foreign).alias("foreign_targets"))
        .withColumn("foreign_share",
                    F.when(F.col("known_nationality") > 0,
                           F.col("foreign_targets") / F.col("known_nationality")))
    )
    return sort_by(agg, ["foreign_targets", "country"], ["foreign_targets"])


ATTACKS_ON_FOREIGN_TARGETS_SQL = """
SELECT country, attacks, known_nationality, foreign_targets,
       CASE WHEN known_nationality > 0 THEN foreign_targets / known_nationality END
         AS foreign_share FROM (
  SELECT country_txt AS country, count(*) AS attacks,
         count(natlty1_txt) AS known_nationality,
         count(*) FILTER (WHERE natlty1_txt IS NOT NULL AND natlty1_txt <> country_txt)
           AS foreign_targets
  FROM attacks WHERE country_txt IS NOT NULL GROUP BY 1)
ORDER BY foreign_targets DESC, country
"""


def group_country_spread_per_decade(df: DataFrame, k: int = 5) -> DataFrame:
    """For the k most active groups of each decade, how many countries they hit.

    Output ``decade, rank, group_name, attacks, countries``: attacks and
    distinct countries (by code, since names vary in spelling) of the group in that decade.
    The distinct count is a two-level aggregation (group-country pairs are
    combined map-side first), then the ranking runs over one row per group.
    """
    kept = _not_null(df, "year", "group_name").select(
        decade_bucket("year").alias("decade"), "group_name", "country_code")
    agg = kept.groupBy("decade", "group_name").agg(
        F.count(F.lit(1)).alias(ATTACKS), F.count_distinct("country_code").alias("countries"))
    ranked = top_k_per_group(agg, ["decade"], ATTACKS, k, ties=["group_name"])
    return sort_by(ranked.select("decade", "rank", "group_name", ATTACKS, "countries"),
                   ["decade", "rank"])


GROUP_COUNTRY_SPREAD_PER_DECADE_SQL = f"""
SELECT decade, CAST(rank AS INTEGER) AS rank, group_name, attacks, countries FROM (
  SELECT decade, group_name, attacks, countries,
         row_number() OVER (PARTITION BY decade ORDER BY attacks DESC, group_name) AS rank
  FROM (SELECT {_DECADE} AS decade, gname AS group_name, count(*) AS attacks,
               count(DISTINCT country) AS countries
        FROM attacks WHERE iyear IS NOT NULL AND gname IS NOT NULL GROUP BY 1, 2))
WHERE rank <= {{k}} ORDER BY decade, rank
"""


def region_share_per_decade(df: DataFrame) -> DataFrame:
    """Each region's share of a decade's attacks (region as recorded)."""
    counts = count_by(df.select(decade_bucket("year").alias("decade"), "region"),
                      ["decade", "region"], ATTACKS)
    total = F.sum(ATTACKS).over(Window.partitionBy("decade"))
    shares = counts.withColumn("share", F.col(ATTACKS) / total)
    return sort_by(shares, ["decade", ATTACKS, "region"], [ATTACKS])


REGION_SHARE_PER_DECADE_SQL = f"""
SELECT decade, region, attacks,
       attacks / sum(attacks) OVER (PARTITION BY decade) AS share FROM (
  SELECT {_DECADE} AS decade, region_txt AS region, count(*) AS attacks
  FROM attacks WHERE iyear IS NOT NULL AND region_txt IS NOT NULL GROUP BY 1, 2)
ORDER BY decade, attacks DESC, region
"""


def attribution_uncertainty_per_group(df: DataFrame) -> DataFrame:
    """Per group: attacks, those only suspected of it (uncertain = 1), and the share."""
    agg = (
        _not_null(df, "group_name").groupBy("group_name")
        .agg(F.count(F.lit(1)).alias(ATTACKS),
             count_where(F.col("attribution_uncertain") == 1).alias("uncertain"))
        .withColumn("uncertain_share", F.col("uncertain") / F.col(ATTACKS))
    )
    return sort_by(agg, [ATTACKS, "group_name"], [ATTACKS])


ATTRIBUTION_UNCERTAINTY_PER_GROUP_SQL = """
SELECT group_name, attacks, uncertain, uncertain / attacks AS uncertain_share FROM (
  SELECT gname AS group_name, count(*) AS attacks,
         count(*) FILTER (WHERE guncertain1 = 1) AS uncertain
  FROM attacks WHERE gname IS NOT NULL GROUP BY 1)
ORDER BY attacks DESC, group_name
"""



PLACE_LEVELS = ("region", "country", "city")


def attack_totals_by_hierarchy(df: DataFrame) -> DataFrame:
    """Attacks and victims of the world and every region, country and city, per year
    and over all years, as one table for drilling down.

    Returns ``level, region, country, city, year, attacks, killed, wounded, victims``.
    Columns below a row's level are NULL, and so is ``year`` over all years.  A missing
    country or city name is a place of its own at its level.  Records are counted per
    city and year first; only those few rows are added up for every level.
    """
    lowest = df.groupBy(*PLACE_LEVELS, "year").agg(F.count(F.lit(1)).alias(ATTACKS),
                                                   *victim_measures())
    places = [PLACE_LEVELS[:n] for n in range(len(PLACE_LEVELS) + 1)]
    sets = [[F.col(c) for c in (*place, *year)] for place in places for year in (("year",), ())]
    # A bit of the grouping id is set where the column is added up.
    left_out = F.shiftright(F.grouping_id(), 1)
    level = F.element_at(F.array(*map(F.lit, ("city", "country", "", "region", "", "", "", "world"))),
                         (left_out + 1).cast("int"))
    measures = (ATTACKS, "killed", "wounded", "victims")
    return lowest.groupingSets(sets, *PLACE_LEVELS, "year").agg(
        level.alias("level"), *(F.sum(m).alias(f"all_{m}") for m in measures)).select(
        "level", *PLACE_LEVELS, "year", *(F.col(f"all_{m}").alias(m) for m in measures))


ATTACK_TOTALS_BY_HIERARCHY_SQL = f"""
SELECT CASE WHEN GROUPING(city) = 0 THEN 'city' WHEN GROUPING(country) = 0 THEN 'country'
            WHEN GROUPING(region) = 0 THEN 'region' ELSE 'world' END AS level,
       region, country, city, year, count(*) AS attacks,
       CAST(coalesce(sum(killed), 0) AS BIGINT) AS killed,
       CAST(coalesce(sum(wounded), 0) AS BIGINT) AS wounded,
       CAST(coalesce(sum(killed), 0) + coalesce(sum(wounded), 0) AS BIGINT) AS victims
FROM (SELECT region_txt AS region, country_txt AS country, city, iyear AS year,
             {_KILLED} AS killed, {_WOUNDED} AS wounded FROM attacks)
GROUP BY GROUPING SETS ((region, country, city, year), (region, country, city),
                        (region, country, year), (region, country),
                        (region, year), (region), (year), ())
"""
