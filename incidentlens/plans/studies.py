"""The eighteen gallery studies over canonical incident records.

Each study is a pure ``DataFrame -> DataFrame`` function over the records made
by ``load_attack_records`` (columns ``incident_id, year, country, city,
group_name, weapon_type, target_type, killed, wounded``).  Shared rules:

* every row is one attack; repeated rows and re-entered versions count again;
* a row is left out of a study only when one of that study's keys is NULL;
* names are compared exactly as stored (case, spaces and Unicode form
  distinguish values) and ``Unknown`` is an ordinary value;
* ties are broken by the key ascending in code-point order;
* victims are killed plus wounded, a NULL part counting as 0.

The ``*_SQL`` constants state the same results in plain SQL over the raw
``attacks`` table; the tests compare each study with its statement.
Placeholders ``{country}``, ``{city}`` and ``{k}`` are filled with
``render_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.columns import decade_bucket, victim_measures
from incidentlens.operators.aggregate import count_by, mode_per_group
from incidentlens.operators.projection import filter_equals
from incidentlens.operators.ranking import bottom_k, sort_by, top_k, top_k_per_group

ATTACKS = "attacks"


def render_sql(sql: str, **params) -> str:
    """Fill ``{name}`` placeholders: strings become quoted SQL literals."""
    rendered = {}
    for name, value in params.items():
        if isinstance(value, str):
            rendered[name] = "'" + value.replace("'", "''") + "'"
        elif isinstance(value, float):
            rendered[name] = repr(value)
        else:
            rendered[name] = str(int(value))
    return sql.format(**rendered)


# -- yearly series -----------------------------------------------------------

def attacks_per_year(df: DataFrame) -> DataFrame:
    """Worldwide attacks per year -> ``year, attacks``, by year."""
    return sort_by(count_by(df, "year", ATTACKS), ["year"])


ATTACKS_PER_YEAR_SQL = """
SELECT iyear AS year, count(*) AS attacks
FROM attacks WHERE iyear IS NOT NULL
GROUP BY iyear ORDER BY year
"""


def attacks_in_country(df: DataFrame, country: str) -> DataFrame:
    """One country's attacks per year -> ``year, attacks``, by year."""
    return attacks_per_year(filter_equals(df, country=country))


ATTACKS_IN_COUNTRY_SQL = """
SELECT iyear AS year, count(*) AS attacks
FROM attacks WHERE country_txt = {country} AND iyear IS NOT NULL
GROUP BY iyear ORDER BY year
"""


def attacks_in_city(df: DataFrame, city: str) -> DataFrame:
    """One city name's attacks per year, all countries together -> ``year, attacks``."""
    return attacks_per_year(filter_equals(df, city=city))


ATTACKS_IN_CITY_SQL = """
SELECT iyear AS year, count(*) AS attacks
FROM attacks WHERE city = {city} AND iyear IS NOT NULL
GROUP BY iyear ORDER BY year
"""


# -- rankings of places --------------------------------------------------------

def most_attacked_countries(df: DataFrame, k: int = 20) -> DataFrame:
    """The k countries with most attacks -> ``country, attacks``."""
    return top_k(count_by(df, "country", ATTACKS), ATTACKS, k, ["country"])


MOST_ATTACKED_COUNTRIES_SQL = """
SELECT country_txt AS country, count(*) AS attacks
FROM attacks WHERE country_txt IS NOT NULL
GROUP BY country_txt ORDER BY attacks DESC, country LIMIT {k}
"""


def least_attacked_countries(df: DataFrame, k: int = 20) -> DataFrame:
    """The k countries with fewest (but at least one) attacks -> ``country, attacks``."""
    return bottom_k(count_by(df, "country", ATTACKS), ATTACKS, k, ["country"])


LEAST_ATTACKED_COUNTRIES_SQL = """
SELECT country_txt AS country, count(*) AS attacks
FROM attacks WHERE country_txt IS NOT NULL
GROUP BY country_txt ORDER BY attacks, country LIMIT {k}
"""


def most_attacked_cities(df: DataFrame, k: int = 20) -> DataFrame:
    """The k city names with most attacks, across countries -> ``city, attacks``."""
    return top_k(count_by(df, "city", ATTACKS), ATTACKS, k, ["city"])


MOST_ATTACKED_CITIES_SQL = """
SELECT city, count(*) AS attacks
FROM attacks WHERE city IS NOT NULL
GROUP BY city ORDER BY attacks DESC, city LIMIT {k}
"""


def least_attacked_cities(df: DataFrame, k: int = 20) -> DataFrame:
    """The k city names with fewest (but at least one) attacks -> ``city, attacks``."""
    return bottom_k(count_by(df, "city", ATTACKS), ATTACKS, k, ["city"])


LEAST_ATTACKED_CITIES_SQL = """
SELECT city, count(*) AS attacks
FROM attacks WHERE city IS NOT NULL
GROUP BY city ORDER BY attacks, city LIMIT {k}
"""


# -- rankings per decade -------------------------------------------------------

def _top_per_decade(df: DataFrame, key: str, k: int) -> DataFrame:
    counts = count_by(df.select(decade_bucket("year").alias("decade"), key), ["decade", key], ATTACKS)
    ranked = top_k_per_group(counts, ["decade"], ATTACKS, k, ties=[key])
    return sort_by(ranked.select("decade", key, ATTACKS, "rank"), ["decade", "rank"])


def top_countries_per_decade(df: DataFrame, k: int = 5) -> DataFrame:
    """The k most attacked countries of each decade -> ``decade, country, attacks, rank``."""
    return _top_per_decade(df, "country", k)


TOP_COUNTRIES_PER_DECADE_SQL = """
SELECT decade, country, attacks, CAST(rank AS INTEGER) AS rank FROM (
  SELECT decade, country, attacks,
         row_number() OVER (PARTITION BY decade ORDER BY attacks DESC, country) AS rank
  FROM (SELECT CAST(iyear - iyear % 10 AS INTEGER) AS decade, country_txt AS country,
               count(*) AS attacks
        FROM attacks WHERE iyear IS NOT NULL AND country_txt IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= {k} ORDER BY decade, rank
"""


def top_cities_per_decade(df: DataFrame, k: int = 5) -> DataFrame:
    """The k most attacked city names of each decade -> ``decade, city, attacks, rank``."""
    return _top_per_decade(df, "city", k)


TOP_CITIES_PER_DECADE_SQL = """
SELECT decade, city, attacks, CAST(rank AS INTEGER) AS rank FROM (
  SELECT decade, city, attacks,
         row_number() OVER (PARTITION BY decade ORDER BY attacks DESC, city) AS rank
  FROM (SELECT CAST(iyear - iyear % 10 AS INTEGER) AS decade, city, count(*) AS attacks
        FROM attacks WHERE iyear IS NOT NULL AND city IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= {k} ORDER BY decade, rank
"""


# -- categories and groups -----------------------------------------------------

def common_weapon_types(df: DataFrame) -> DataFrame:
    """Every weapon category by frequency -> ``weapon_type, attacks``."""
    return sort_by(count_by(df, "weapon_type", ATTACKS), [ATTACKS, "weapon_type"], [ATTACKS])


COMMON_WEAPON_TYPES_SQL = """
SELECT weaptype1_txt AS weapon_type, count(*) AS attacks
FROM attacks WHERE weaptype1_txt IS NOT NULL
GROUP BY 1 ORDER BY attacks DESC, weapon_type
"""


def common_target_types(df: DataFrame) -> DataFrame:
    """Every target category by frequency; the first is the most common."""
    return sort_by(count_by(df, "target_type", ATTACKS), [ATTACKS, "target_type"], [ATTACKS])


COMMON_TARGET_TYPES_SQL = """
SELECT targtype1_txt AS target_type, count(*) AS attacks
FROM attacks WHERE targtype1_txt IS NOT NULL
GROUP BY 1 ORDER BY attacks DESC, target_type
"""


def most_aggressive_groups(df: DataFrame, k: int = 20) -> DataFrame:
    """The k groups with most attacks (not most victims) -> ``group_name, attacks``."""
    return top_k(count_by(df, "group_name", ATTACKS), ATTACKS, k, ["group_name"])


MOST_AGGRESSIVE_GROUPS_SQL = """
SELECT gname AS group_name, count(*) AS attacks
FROM attacks WHERE gname IS NOT NULL
GROUP BY 1 ORDER BY attacks DESC, group_name LIMIT {k}
"""


def top_groups_in_country(df: DataFrame, country: str, k: int = 20) -> DataFrame:
    """The k groups with most attacks in one country; filtered before counting."""
    return most_aggressive_groups(filter_equals(df, country=country), k)


TOP_GROUPS_IN_COUNTRY_SQL = """
SELECT gname AS group_name, count(*) AS attacks
FROM attacks WHERE country_txt = {country} AND gname IS NOT NULL
GROUP BY 1 ORDER BY attacks DESC, group_name LIMIT {k}
"""


def top_groups_in_city(df: DataFrame, city: str, k: int = 20) -> DataFrame:
    """The k groups with most attacks in one city name, across countries."""
    return most_aggressive_groups(filter_equals(df, city=city), k)


TOP_GROUPS_IN_CITY_SQL = """
SELECT gname AS group_name, count(*) AS attacks
FROM attacks WHERE city = {city} AND gname IS NOT NULL
GROUP BY 1 ORDER BY attacks DESC, group_name LIMIT {k}
"""


def top_weapon_per_group(df: DataFrame) -> DataFrame:
    """Each group's most used weapon category -> ``group_name, weapon_type, attacks``."""
    modes = mode_per_group(df, "group_name", "weapon_type", ATTACKS)
    return sort_by(modes, ["group_name"])


TOP_WEAPON_PER_GROUP_SQL = """
SELECT group_name, weapon_type, attacks FROM (
  SELECT gname AS group_name, weaptype1_txt AS weapon_type, count(*) AS attacks,
         row_number() OVER (PARTITION BY gname ORDER BY count(*) DESC, weaptype1_txt) AS rn
  FROM attacks WHERE gname IS NOT NULL AND weaptype1_txt IS NOT NULL
  GROUP BY 1, 2)
WHERE rn = 1 ORDER BY group_name
"""


# -- victims -------------------------------------------------------------------

def victims_per_year(df: DataFrame) -> DataFrame:
    """Worldwide killed, wounded and victims per year."""
    yearly = df.where(F.col("year").isNotNull()).groupBy("year").agg(*victim_measures())
    return sort_by(yearly, ["year"])


_KILLED = "CAST(trunc(round(nkill, 2)) AS BIGINT)"
_WOUNDED = "CAST(trunc(round(nwound, 2)) AS BIGINT)"

VICTIMS_PER_YEAR_SQL = f"""
SELECT year, killed, wounded, killed + wounded AS victims FROM (
  SELECT iyear AS year,
         CAST(coalesce(sum({_KILLED}), 0) AS BIGINT) AS killed,
         CAST(coalesce(sum({_WOUNDED}), 0) AS BIGINT) AS wounded
  FROM attacks WHERE iyear IS NOT NULL GROUP BY iyear)
ORDER BY year
"""


def victims_total(df: DataFrame) -> DataFrame:
    """Worldwide killed, wounded and victims as exactly one row (0s when empty)."""
    return df.agg(*victim_measures())


VICTIMS_TOTAL_SQL = f"""
SELECT killed, wounded, killed + wounded AS victims FROM (
  SELECT CAST(coalesce(sum({_KILLED}), 0) AS BIGINT) AS killed,
         CAST(coalesce(sum({_WOUNDED}), 0) AS BIGINT) AS wounded
  FROM attacks)
"""


def victims_by_country(df: DataFrame, k: int = 20) -> DataFrame:
    """The k countries with most victims -> ``country, killed, wounded, victims``."""
    per_country = df.where(F.col("country").isNotNull()).groupBy("country").agg(*victim_measures())
    return top_k(per_country, "victims", k, ["country"])


VICTIMS_BY_COUNTRY_SQL = f"""
SELECT country, killed, wounded, killed + wounded AS victims FROM (
  SELECT country_txt AS country,
         CAST(coalesce(sum({_KILLED}), 0) AS BIGINT) AS killed,
         CAST(coalesce(sum({_WOUNDED}), 0) AS BIGINT) AS wounded
  FROM attacks WHERE country_txt IS NOT NULL GROUP BY 1)
ORDER BY victims DESC, country LIMIT {{k}}
"""


# -- the named-study registry ----------------------------------------------------

STUDIES = {
    "attacks_per_year": attacks_per_year,
    "most_attacked_countries": most_attacked_countries,
    "least_attacked_countries": least_attacked_countries,
    "most_attacked_cities": most_attacked_cities,
    "least_attacked_cities": least_attacked_cities,
    "attacks_in_country": attacks_in_country,
    "attacks_in_city": attacks_in_city,
    "top_countries_per_decade": top_countries_per_decade,
    "top_cities_per_decade": top_cities_per_decade,
    "common_weapon_types": common_weapon_types,
    "most_aggressive_groups": most_aggressive_groups,
    "top_groups_in_country": top_groups_in_country,
    "top_groups_in_city": top_groups_in_city,
    "victims_per_year": victims_per_year,
    "victims_total": victims_total,
    "top_weapon_per_group": top_weapon_per_group,
    "common_target_types": common_target_types,
    "victims_by_country": victims_by_country,
}

# Which job arguments each study takes.
STUDY_PARAMS = {
    "attacks_in_country": ("country",),
    "attacks_in_city": ("city",),
    "top_groups_in_country": ("country", "k"),
    "top_groups_in_city": ("city", "k"),
    "most_attacked_countries": ("k",),
    "least_attacked_countries": ("k",),
    "most_attacked_cities": ("k",),
    "least_attacked_cities": ("k",),
    "top_countries_per_decade": ("k",),
    "top_cities_per_decade": ("k",),
    "most_aggressive_groups": ("k",),
    "victims_by_country": ("k",),
}


class UnknownStudyError(ValueError):
    """The requested study name is not one of ``STUDIES``."""


def check_study_name(name: str) -> None:
    """Raise ``UnknownStudyError`` listing the valid names if ``name`` is not one."""
    if name not in STUDIES:
        raise UnknownStudyError(
            f"unknown study {name!r}; valid studies: " + ", ".join(sorted(STUDIES)))


def run_study(df: DataFrame, name: str, **params) -> DataFrame:
    """Run the study called ``name`` with the parameters it takes.

    Parameters a study does not take are ignored (so one command line can
    carry a country, a city and k for any study); a missing country or city
    raises ``ValueError`` naming it.  An unknown name raises
    ``UnknownStudyError`` listing the valid names.
    """
    check_study_name(name)
    for required in ("country", "city"):
        if required in STUDY_PARAMS.get(name, ()) and params.get(required) is None:
            raise ValueError(f"study {name!r} needs a {required}")
    wanted = {p: params[p] for p in STUDY_PARAMS.get(name, ()) if params.get(p) is not None}
    return STUDIES[name](df, **wanted)
