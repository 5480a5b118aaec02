"""Data-quality jobs over the raw export: validation, de-duplication, place names.

These work on the export as released (raw header names), because their output
is itself a cleaned export that the studies can read again.  Joins with the
country reference go through Spark's planner, which broadcasts that table
only while its measured size stays under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffles both sides; the reference has one row per country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.columns import month_length
from incidentlens.functions.text import place_key
from incidentlens.operators.ranking import sort_by, top_k

ATTACKS = "attacks"

# Codebook ranges the validation checks.
FIRST_YEAR, LAST_YEAR = 1970, 2016
REASONS = ("bad_date", "bad_place", "unknown_country", "bad_id")


# -- validation ----------------------------------------------------------------

def _failure_reasons(attacks: DataFrame, countries: DataFrame) -> DataFrame:
    """The export with ``reasons``: the sorted list of checks each row fails."""
    known = countries.select(F.col("country").alias("_code"), F.lit(True).alias("_known"))
    flagged = attacks.join(known, attacks["country"] == known["_code"], "left")
    y, m, d = F.col("iyear"), F.col("imonth"), F.col("iday")
    month_ok = m.between(1, 12)
    year_ok = y.between(FIRST_YEAR, LAST_YEAR)
    too_long = (
        year_ok & month_ok & (d != 0)
        & (d > month_length(F.when(year_ok, y), F.when(month_ok, m)))
    )
    bad_date = (
        y.isNull() | ~year_ok | m.isNull() | ~m.between(0, 12)
        | d.isNull() | ~d.between(0, 31) | F.coalesce(too_long, F.lit(False))
    )
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_place = F.coalesce(~lat.between(-90, 90), F.lit(False)) | F.coalesce(
        ~lon.between(-180, 180), F.lit(False))
    unknown_country = F.col("country").isNull() | F.col("_known").isNull()
    id_date = F.expr("eventid div 1000000")
    # In bigint, so a corrupt year cannot overflow the date number.
    event_number = y.cast("bigint") * 10000 + m.cast("bigint") * 100 + d.cast("bigint")
    bad_id = F.coalesce(id_date != event_number, F.lit(True))
    checks = {"bad_date": bad_date, "bad_place": bad_place,
              "unknown_country": unknown_country, "bad_id": bad_id}
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    return flagged.select(*[attacks[c] for c in attacks.columns],
                          F.array_sort(reasons).alias("reasons"))


def validate_attack_records(attacks: DataFrame, countries: DataFrame) -> DataFrame:
    """Every export row with its list of failed checks and a ``verdict``.

    ``verdict`` is ``clean`` when ``reasons`` is empty and ``quarantine``
    otherwise, so each input row lands in exactly one of the two outputs.
    Checks: ``bad_date`` (year outside 1970-2016, month outside 0-12, day
    outside 0-31, or a day past the month's end), ``bad_place`` (latitude or
    longitude out of range; missing coordinates pass), ``unknown_country``
    (code missing or not in the reference) and ``bad_id`` (the eventid's date
    part differs from the event date).
    """
    flagged = _failure_reasons(attacks, countries)
    verdict = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    return flagged.withColumn("verdict", verdict)


def quarantine_reasons(validated: DataFrame) -> DataFrame:
    """One row per distinct (eventid, reason) among failing rows, ordered."""
    failing = validated.where(F.col("verdict") == "quarantine")
    pairs = failing.select("eventid", F.explode("reasons").alias("reason")).distinct()
    return sort_by(pairs, ["eventid", "reason"])


VALIDATE_ATTACK_RECORDS_SQL = f"""
WITH checked AS (
  SELECT a.eventid,
    (a.iyear IS NULL OR a.iyear NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}
     OR a.imonth IS NULL OR a.imonth NOT BETWEEN 0 AND 12
     OR a.iday IS NULL OR a.iday NOT BETWEEN 0 AND 31
     OR (a.imonth BETWEEN 1 AND 12 AND a.iday <> 0
         AND a.iday > day(last_day(make_date(a.iyear, greatest(1, least(12, a.imonth)), 1))))) AS bad_date,
    (coalesce(a.latitude NOT BETWEEN -90 AND 90, false)
     OR coalesce(a.longitude NOT BETWEEN -180 AND 180, false)) AS bad_place,
    (a.country IS NULL OR c.country IS NULL) AS unknown_country,
    coalesce(a.eventid // 1000000 <> a.iyear * 10000 + a.imonth * 100 + a.iday, true) AS bad_id
  FROM attacks a LEFT JOIN countries c ON a.country = c.country)
SELECT DISTINCT eventid, reason FROM (
  SELECT eventid, 'bad_date' AS reason FROM checked WHERE bad_date
  UNION ALL SELECT eventid, 'bad_place' FROM checked WHERE bad_place
  UNION ALL SELECT eventid, 'unknown_country' FROM checked WHERE unknown_country
  UNION ALL SELECT eventid, 'bad_id' FROM checked WHERE bad_id)
ORDER BY eventid, reason
"""


# -- de-duplication --------------------------------------------------------------

def dedupe_attack_records(attacks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One current record per eventid, and a summary of what was collapsed.

    Returns ``(records, summary)``.  ``records`` holds, per eventid, the
    version with the greatest ``entered_at`` with every export column;
    ``summary`` has ``eventid, entered_at, copies, versions`` ordered by
    eventid, where copies counts rows and versions counts distinct rows.

    Exact copies are first collapsed by a grouping on every column, which is
    partially aggregated in each scan task, so even a row repeated a third of
    the table never reaches one task whole.  The second grouping, by eventid,
    picks the latest version with ``max`` over a struct led by ``entered_at``
    (ties fall to the remaining columns, deterministically), again with
    map-side combining.
    """
    cols = attacks.columns
    distinct_rows = attacks.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    latest = F.max(F.struct(F.col("entered_at").alias("_at"),
                            *[F.col(c) for c in cols if c != "eventid"]))
    per_id = (
        distinct_rows.groupBy("eventid")
        .agg(latest.alias("_latest"))
    )
    records = per_id.select(*[F.col("eventid") if c == "eventid" else F.col(f"_latest.{c}")
                              for c in cols])
    # The summary needs no record, only the time of the latest.
    summary = sort_by(
        distinct_rows.groupBy("eventid").agg(
            F.max("entered_at").alias("entered_at"),
            F.sum("_copies").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("versions")),
        ["eventid"])
    return records, summary


DEDUPE_ATTACK_RECORDS_SQL = """
WITH versions AS (SELECT *, count(*) AS n FROM attacks GROUP BY ALL)
SELECT eventid, max(entered_at) AS entered_at, CAST(sum(n) AS BIGINT) AS copies,
       count(*) AS versions
FROM versions GROUP BY eventid ORDER BY eventid
"""


# -- place names -------------------------------------------------------------------

def normalize_place_names(attacks: DataFrame, countries: DataFrame) -> DataFrame:
    """Canonical country name and comparable city key of every stored spelling.

    One row per distinct (country, country_txt, city) triple, NULL being a
    value, with ``rows`` and the normalized ``country_norm`` (reference name
    of the code) and ``city_norm`` (``place_key`` of the city).  Triples are
    counted first, so the Python NFC step and the reference join run once per
    distinct spelling, not once per record.
    """
    triples = attacks.groupBy("country", "country_txt", "city").agg(
        F.count(F.lit(1)).alias("rows"))
    names = countries.select(F.col("country").alias("_code"),
                             F.col("country_txt").alias("country_norm"))
    joined = triples.join(names, triples["country"] == names["_code"], "left")
    out = joined.select("country", "country_txt", "city", "country_norm",
                        place_key("city").alias("city_norm"), "rows")
    return sort_by(out, ["country", "country_txt", "city"])


NORMALIZE_PLACE_NAMES_SQL = """
SELECT a.country, a.country_txt, a.city, c.country_txt AS country_norm,
       nullif(lower(regexp_replace(regexp_replace(nfc_normalize(a.city),
              '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '') AS city_norm,
       a.rows
FROM (SELECT country, country_txt, city, count(*) AS rows FROM attacks GROUP BY ALL) a
LEFT JOIN countries c ON a.country = c.country
ORDER BY a.country NULLS LAST, a.country_txt NULLS LAST, a.city NULLS LAST
"""


def normalized_records(attacks: DataFrame, countries: DataFrame) -> DataFrame:
    """The export with ``country_norm`` and ``city_norm`` added to every record.

    Keys are computed on distinct spellings and joined back, so the Python
    step scales with the number of spellings, not of records.
    """
    names = countries.select(F.col("country").alias("_code"),
                             F.col("country_txt").alias("country_norm"))
    spellings = attacks.select("city").distinct().select(
        F.col("city").alias("_city"), place_key("city").alias("city_norm"))
    with_country = attacks.join(names, attacks["country"] == names["_code"], "left")
    with_city = with_country.join(spellings, with_country["city"].eqNullSafe(spellings["_city"]),
                                  "left")
    return with_city.select(*[attacks[c] for c in attacks.columns], "country_norm", "city_norm")


def attacks_per_normalized_city(attacks: DataFrame, countries: DataFrame,
                                k: int = 20) -> DataFrame:
    """The k most attacked cities after spelling cleanup, by canonical country.

    Rows with an unknown or missing country code, or a blank city, are left
    out.  Counting happens per stored (code, city) first, then the keys are
    computed on those few rows and the counts re-added per cleaned place.
    """
    per_spelling = (
        attacks.where(F.col("country").isNotNull() & F.col("city").isNotNull())
        .groupBy("country", "city").agg(F.count(F.lit(1)).alias("n"))
    )
    names = countries.select(F.col("country").alias("_code"),
                             F.col("country_txt").alias("country_name"))
    joined = per_spelling.join(names, per_spelling["country"] == names["_code"], "inner")
    keyed = joined.select(F.col("country_name").alias("country"),
                          place_key("city").alias("city"), "n").where(F.col("city").isNotNull())
    counts = keyed.groupBy("country", "city").agg(F.sum("n").cast("bigint").alias(ATTACKS))
    return top_k(counts, ATTACKS, k, ["country", "city"])


ATTACKS_PER_NORMALIZED_CITY_SQL = """
SELECT country, city, count(*) AS attacks FROM (
  SELECT c.country_txt AS country,
         nullif(lower(regexp_replace(regexp_replace(nfc_normalize(a.city),
                '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '') AS city
  FROM attacks a JOIN countries c ON a.country = c.country)
WHERE city IS NOT NULL
GROUP BY 1, 2 ORDER BY attacks DESC, country, city LIMIT {k}
"""


# -- country codes -----------------------------------------------------------------

def attacks_per_country_code(attacks: DataFrame, countries: DataFrame) -> DataFrame:
    """Attacks of every reference country by code, 0 for countries with none."""
    counts = (
        attacks.where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("_code")).agg(F.count(F.lit(1)).alias("_n"))
    )
    ref = countries.select("country", "country_txt", "region_txt")
    joined = ref.join(counts, ref["country"] == counts["_code"], "left")
    out = joined.select("country", "country_txt", "region_txt",
                        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(ATTACKS))
    return sort_by(out, [ATTACKS, "country_txt"], [ATTACKS])


ATTACKS_PER_COUNTRY_CODE_SQL = """
SELECT c.country, c.country_txt, c.region_txt, CAST(count(a.country) AS BIGINT) AS attacks
FROM countries c LEFT JOIN attacks a ON a.country = c.country
GROUP BY 1, 2, 3 ORDER BY attacks DESC, country_txt
"""


def orphan_country_codes(attacks: DataFrame, countries: DataFrame) -> DataFrame:
    """Codes used in the export but absent from the reference, with counts and names.

    Names are gathered after counting per (code, name), so each code's list
    holds distinct spellings only, never one entry per record.
    """
    codes = countries.select(F.col("country").alias("country"))
    orphans = attacks.where(F.col("country").isNotNull()).join(codes, "country", "left_anti")
    per_name = orphans.groupBy("country", "country_txt").agg(F.count(F.lit(1)).alias("n"))
    out = per_name.groupBy("country").agg(
        F.sum("n").cast("bigint").alias(ATTACKS),
        F.array_sort(F.collect_list("country_txt")).alias("names"))
    return sort_by(out, ["country"])


ORPHAN_COUNTRY_CODES_SQL = """
SELECT a.country, count(*) AS attacks,
       coalesce(list_sort(list(DISTINCT a.country_txt) FILTER (WHERE a.country_txt IS NOT NULL)),
                []::VARCHAR[]) AS names
FROM attacks a
WHERE a.country IS NOT NULL AND a.country NOT IN (SELECT country FROM countries)
GROUP BY 1 ORDER BY country
"""


def country_name_mismatches(attacks: DataFrame, countries: DataFrame) -> DataFrame:
    """Stored country names that differ from the reference name of their code."""
    per_name = (
        attacks.where(F.col("country").isNotNull())
        .groupBy("country", "country_txt").agg(F.count(F.lit(1)).alias("rows"))
    )
    ref = countries.select(F.col("country").alias("_code"),
                           F.col("country_txt").alias("reference_name"))
    joined = per_name.join(ref, per_name["country"] == ref["_code"], "inner")
    kept = joined.where(~F.col("country_txt").eqNullSafe(F.col("reference_name")))
    out = kept.select("country", F.col("country_txt").alias("stored_name"),
                      "reference_name", "rows")
    return out.orderBy(F.asc("country"), F.asc_nulls_first("stored_name"))


COUNTRY_NAME_MISMATCHES_SQL = """
SELECT a.country, a.country_txt AS stored_name, c.country_txt AS reference_name,
       count(*) AS rows
FROM attacks a JOIN countries c ON a.country = c.country
WHERE a.country_txt IS DISTINCT FROM c.country_txt
GROUP BY 1, 2, 3 ORDER BY country, stored_name NULLS FIRST
"""
