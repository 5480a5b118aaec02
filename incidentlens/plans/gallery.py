"""Delivering results: CSV export, chart-ready series, named runs, full refresh."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators.ranking import sort_by
from incidentlens.plans import studies
from incidentlens.sources.sink import csv_read_back, csv_sink, publish, remove_own_folder


def chart_series(result: DataFrame, ids: list[str], measures: list[str],
                 series: str = "series", value: str = "y") -> DataFrame:
    """Reshape a wide result into long plot-ready rows ``(*ids, series, y)``.

    One row per input row and measure, ordered by the ids then the series
    name; any plotting tool can read it without a local conversion step.
    """
    long = result.unpivot(ids, measures, series, value)
    return sort_by(long, [*ids, series])


def victim_series(incidents: DataFrame) -> DataFrame:
    """The yearly victims study as ``year, series, y`` with series killed/wounded."""
    return chart_series(studies.victims_per_year(incidents), ["year"], ["killed", "wounded"])


CHART_SERIES_SQL = """
SELECT year, series, y FROM (
  SELECT iyear AS year, 'killed' AS series,
         CAST(coalesce(sum(CAST(trunc(round(nkill, 2)) AS BIGINT)), 0) AS BIGINT) AS y
  FROM attacks WHERE iyear IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT iyear, 'wounded',
         CAST(coalesce(sum(CAST(trunc(round(nwound, 2)) AS BIGINT)), 0) AS BIGINT)
  FROM attacks WHERE iyear IS NOT NULL GROUP BY 1)
ORDER BY year, series
"""


def export_and_read_back(spark: SparkSession, result: DataFrame, path: str,
                         overwrite: bool = False) -> DataFrame:
    """Write ``result`` as one CSV file into ``path`` and return what reads back.

    Every column reads back as text, exactly as written: spaces, quotes,
    commas and non-ASCII letters included.
    """
    csv_sink(result, path, single_file=True, overwrite=overwrite)
    return csv_read_back(spark, path)


def run_named_study(incidents: DataFrame, name: str, output: str | None = None,
                    overwrite: bool = False, **params) -> DataFrame:
    """Run the study called ``name`` and, given ``output``, write it there as CSV.

    An unknown name raises before anything is read or written.  Returns the
    typed result.
    """
    result = studies.run_study(incidents, name, **params)
    if output is not None:
        csv_sink(result, output, single_file=True, overwrite=overwrite)
    return result


# Each gallery study with the arguments it takes from a refresh.
GALLERY = tuple(studies.STUDIES)

# SQL of each gallery study over the raw table, with its default k filled in;
# ``{country}`` and ``{city}`` stay placeholders for ``render_sql``.
_STUDY_SQL = {
    "attacks_per_year": studies.ATTACKS_PER_YEAR_SQL,
    "most_attacked_countries": studies.MOST_ATTACKED_COUNTRIES_SQL.replace("{k}", "20"),
    "least_attacked_countries": studies.LEAST_ATTACKED_COUNTRIES_SQL.replace("{k}", "20"),
    "most_attacked_cities": studies.MOST_ATTACKED_CITIES_SQL.replace("{k}", "20"),
    "least_attacked_cities": studies.LEAST_ATTACKED_CITIES_SQL.replace("{k}", "20"),
    "attacks_in_country": studies.ATTACKS_IN_COUNTRY_SQL,
    "attacks_in_city": studies.ATTACKS_IN_CITY_SQL,
    "top_countries_per_decade": studies.TOP_COUNTRIES_PER_DECADE_SQL.replace("{k}", "5"),
    "top_cities_per_decade": studies.TOP_CITIES_PER_DECADE_SQL.replace("{k}", "5"),
    "common_weapon_types": studies.COMMON_WEAPON_TYPES_SQL,
    "most_aggressive_groups": studies.MOST_AGGRESSIVE_GROUPS_SQL.replace("{k}", "20"),
    "top_groups_in_country": studies.TOP_GROUPS_IN_COUNTRY_SQL.replace("{k}", "20"),
    "top_groups_in_city": studies.TOP_GROUPS_IN_CITY_SQL.replace("{k}", "20"),
    "victims_per_year": studies.VICTIMS_PER_YEAR_SQL,
    "victims_total": studies.VICTIMS_TOTAL_SQL,
    "top_weapon_per_group": studies.TOP_WEAPON_PER_GROUP_SQL,
    "common_target_types": studies.COMMON_TARGET_TYPES_SQL,
    "victims_by_country": studies.VICTIMS_BY_COUNTRY_SQL.replace("{k}", "20"),
}

# The refresh manifest: each gallery study's row count.
REFRESH_ALL_STUDIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS study, count(*) AS rows FROM ({_STUDY_SQL[name]})"
    for name in GALLERY) + "\nORDER BY study"


def refresh_all_studies(spark: SparkSession, incidents: DataFrame, output_root: str,
                        country: str, city: str, parallelism: int = 8) -> DataFrame:
    """Run every gallery study and write each result to ``output_root/<study>``.

    Each study is first written to a staging folder and moved into place only
    when it succeeded, so a failed study leaves no partial folder; the first
    failure fails the run.  A previous result of a study is moved aside, not
    deleted.  Studies are submitted from a few threads at once so that small
    jobs share the cluster instead of queuing one behind the other.  Returns
    the manifest ``study, rows`` (ordered by study), which is also written to
    ``output_root/_manifest``.
    """
    params = {"country": country, "city": city}
    run_id = uuid.uuid4().hex[:12]

    def one(name: str) -> tuple[str, int]:
        staging = os.path.join(output_root, f"_staging-{run_id}-{name}")
        try:
            csv_sink(studies.run_study(incidents, name, **params), staging)
            rows = csv_read_back(spark, staging).count()
        except BaseException:
            remove_own_folder(spark, staging)
            raise
        return name, rows

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(one, name) for name in GALLERY]
    failures = [f.exception() for f in futures if f.exception() is not None]
    if failures:
        for name in GALLERY:
            remove_own_folder(spark, os.path.join(output_root, f"_staging-{run_id}-{name}"))
        raise failures[0]
    counts = [f.result() for f in futures]
    for name, _ in counts:
        publish(spark, os.path.join(output_root, f"_staging-{run_id}-{name}"),
                os.path.join(output_root, name), replace=True)
    manifest = sort_by(spark.createDataFrame(counts, "study string, rows bigint"), ["study"])
    csv_sink(manifest, os.path.join(output_root, "_manifest"), overwrite=True)
    return manifest


def gallery_manifest(spark: SparkSession, output_root: str) -> DataFrame:
    """The manifest of a refreshed gallery, typed and ordered by study."""
    raw = csv_read_back(spark, os.path.join(output_root, "_manifest"))
    return sort_by(raw.select("study", F.col("rows").cast("bigint")), ["study"])
