"""Runnable jobs: each reads a source folder and returns a study's result.

A source folder holds the typed tables ``attacks.parquet`` (the export),
``attack_updates.parquet`` (a later release's changes) and
``countries.parquet`` (the country reference).  Study jobs read the export by
header name through ``load_attack_records``; data-quality, release and link
jobs work on the export as released, because their output is itself an
export.  Most jobs return a lazy ``DataFrame`` and leave writing to the
caller (``incidentlens.sources.sink``, ``incidentlens.cli``); the jobs at the
end of this module write cleaned tables and return their summaries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators.ranking import sort_by
from incidentlens.plans import (
    aliases,
    breakdowns,
    clusters,
    contagion,
    estimates,
    forecast,
    gallery,
    history,
    links,
    patterns,
    quality,
    releases,
    risk,
    studies,
)
from incidentlens.session import scratch_path, stage
from incidentlens.sources.export import read_attacks, read_countries, read_incidents, read_updates
from incidentlens.sources.sink import csv_read_back, publish, remove_own_folder


def _incidents(spark: SparkSession, source_dir: str, **values: str | None) -> DataFrame:
    return read_incidents(spark, source_dir, **values)


def attacks_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worldwide attacks per year."""
    return studies.attacks_per_year(_incidents(spark, source_dir))


def most_attacked_countries(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k most attacked countries."""
    return studies.most_attacked_countries(_incidents(spark, source_dir), k)


def least_attacked_countries(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k least attacked countries among those with an attack."""
    return studies.least_attacked_countries(_incidents(spark, source_dir), k)


def most_attacked_cities(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k most attacked city names."""
    return studies.most_attacked_cities(_incidents(spark, source_dir), k)


def least_attacked_cities(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k least attacked city names among those with an attack."""
    return studies.least_attacked_cities(_incidents(spark, source_dir), k)


def attacks_in_country(spark: SparkSession, source_dir: str, country: str) -> DataFrame:
    """Yearly attacks in one named country."""
    return studies.attacks_in_country(_incidents(spark, source_dir, country=country), country)


def attacks_in_city(spark: SparkSession, source_dir: str, city: str) -> DataFrame:
    """Yearly attacks in one named city, all countries with that name together."""
    return studies.attacks_in_city(_incidents(spark, source_dir, city=city), city)


def top_countries_per_decade(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k most attacked countries of each decade, ranked."""
    return studies.top_countries_per_decade(_incidents(spark, source_dir), k)


def top_cities_per_decade(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k most attacked cities of each decade, ranked."""
    return studies.top_cities_per_decade(_incidents(spark, source_dir), k)


def common_weapon_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """All weapon categories by frequency."""
    return studies.common_weapon_types(_incidents(spark, source_dir))


def most_aggressive_groups(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k groups with most attacks."""
    return studies.most_aggressive_groups(_incidents(spark, source_dir), k)


def top_groups_in_country(spark: SparkSession, source_dir: str, country: str,
                          k: int = 20) -> DataFrame:
    """The k groups with most attacks in one named country."""
    return studies.top_groups_in_country(_incidents(spark, source_dir, country=country), country, k)


def top_groups_in_city(spark: SparkSession, source_dir: str, city: str, k: int = 20) -> DataFrame:
    """The k groups with most attacks in one named city."""
    return studies.top_groups_in_city(_incidents(spark, source_dir, city=city), city, k)


def victims_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worldwide killed, wounded and victims per year."""
    return studies.victims_per_year(_incidents(spark, source_dir))


def victims_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worldwide killed, wounded and victims, one row."""
    return studies.victims_total(_incidents(spark, source_dir))


def top_weapon_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each group's most used weapon category."""
    return studies.top_weapon_per_group(_incidents(spark, source_dir))


def common_target_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """All target categories by frequency."""
    return studies.common_target_types(_incidents(spark, source_dir))


def victims_by_country(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k countries with most victims."""
    return studies.victims_by_country(_incidents(spark, source_dir), k)


# -- wider breakdowns ------------------------------------------------------------

def _wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_incidents(spark, source_dir, wide=True)


def attacks_per_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly attacks of every country."""
    return breakdowns.attacks_per_country_year(_incidents(spark, source_dir))


def attacks_per_city_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly attacks of every city name."""
    return breakdowns.attacks_per_city_year(_incidents(spark, source_dir))


def attacks_per_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly attacks of every world region."""
    return breakdowns.attacks_per_region_year(_wide(spark, source_dir))


def top_groups_per_country(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """For every country, its k most active groups."""
    return breakdowns.top_groups_per_country(_incidents(spark, source_dir), k)


def top_groups_per_city(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """For every city name, its k most active groups."""
    return breakdowns.top_groups_per_city(_incidents(spark, source_dir), k)


def top_cities_in_country(spark: SparkSession, source_dir: str, country: str,
                          k: int = 20) -> DataFrame:
    """The k most attacked cities within one named country."""
    return breakdowns.top_cities_in_country(_incidents(spark, source_dir, country=country), country, k)


def most_attacked_places(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k most attacked (country, city) places."""
    return breakdowns.most_attacked_places(_incidents(spark, source_dir), k)


def victims_per_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Killed, wounded and victims of every country and year."""
    return breakdowns.victims_per_country_year(_incidents(spark, source_dir))


def victims_in_country_per_year(spark: SparkSession, source_dir: str, country: str) -> DataFrame:
    """Yearly killed, wounded and victims in one named country."""
    return breakdowns.victims_in_country_per_year(_incidents(spark, source_dir, country=country), country)


def victims_per_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attacks, killed, wounded and victims per decade."""
    return breakdowns.victims_per_decade(_incidents(spark, source_dir))


def most_lethal_groups(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k groups whose attacks caused most victims."""
    return breakdowns.most_lethal_groups(_incidents(spark, source_dir), k)


def victims_by_city(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k city names with most victims."""
    return breakdowns.victims_by_city(_incidents(spark, source_dir), k)


def lethality_per_weapon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per attack of each weapon category."""
    return breakdowns.lethality_per_weapon(_incidents(spark, source_dir))


def top_target_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each group's most frequent target category."""
    return breakdowns.top_target_per_group(_incidents(spark, source_dir))


def top_weapon_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's most frequent weapon category."""
    return breakdowns.top_weapon_per_country(_incidents(spark, source_dir))


def group_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last year, attacks and countries attacked, per group."""
    return breakdowns.group_activity_span(_incidents(spark, source_dir))


def top_groups_per_decade(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k most active groups of each decade."""
    return breakdowns.top_groups_per_decade(_incidents(spark, source_dir), k)


def least_attacked_countries_per_decade(spark: SparkSession, source_dir: str,
                                        k: int = 5) -> DataFrame:
    """The k least attacked countries of each decade."""
    return breakdowns.least_attacked_countries_per_decade(_incidents(spark, source_dir), k)


def joint_attack_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of groups credited together with one attack."""
    return breakdowns.joint_attack_pairs(_wide(spark, source_dir))


def common_attack_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every attack type by frequency."""
    return breakdowns.common_attack_types(_wide(spark, source_dir))


def success_rate_per_attack_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attacks and success rate of each attack type."""
    return breakdowns.success_rate_per_attack_type(_wide(spark, source_dir))


def attack_success_per_target_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attacks and success rate per target category."""
    return breakdowns.attack_success_per_target_type(_wide(spark, source_dir))


def attack_hotspot_cells(spark: SparkSession, source_dir: str, size: float = 0.5) -> DataFrame:
    """Attacks per cell of latitude and longitude."""
    return breakdowns.attack_hotspot_cells(_wide(spark, source_dir), size)


def suicide_attacks_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly attacks and suicide attacks."""
    return breakdowns.suicide_attacks_per_year(_wide(spark, source_dir))


def weapon_share_per_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each weapon category's share of a decade's attacks."""
    return breakdowns.weapon_share_per_decade(_incidents(spark, source_dir))


def attacks_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attacks per calendar month over all years."""
    return breakdowns.attacks_per_month(_wide(spark, source_dir))


def property_damage_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Property damage counts and value per country."""
    return breakdowns.property_damage_per_country(_wide(spark, source_dir))


def victims_per_attack_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Victims of each attack type."""
    return breakdowns.victims_per_attack_type(_wide(spark, source_dir))


def target_share_per_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each target category's share of a decade's attacks."""
    return breakdowns.target_share_per_decade(_incidents(spark, source_dir))


def hostage_attacks_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly attacks with hostages or kidnapping."""
    return breakdowns.hostage_attacks_per_year(_wide(spark, source_dir))


def extended_incidents_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly attacks lasting more than a day."""
    return breakdowns.extended_incidents_per_year(_wide(spark, source_dir))


def attacks_on_foreign_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, attacks on targets of another nationality."""
    return breakdowns.attacks_on_foreign_targets(_wide(spark, source_dir))


def group_country_spread_per_decade(spark: SparkSession, source_dir: str,
                                    k: int = 5) -> DataFrame:
    """Countries hit by each decade's k most active groups."""
    return breakdowns.group_country_spread_per_decade(_wide(spark, source_dir), k)


def region_share_per_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's share of a decade's attacks."""
    return breakdowns.region_share_per_decade(_wide(spark, source_dir))


def attribution_uncertainty_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per group, attacks only suspected of it."""
    return breakdowns.attribution_uncertainty_per_group(_wide(spark, source_dir))


def country_attack_surges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's monthly attacks, with the months in which violence surged."""
    return patterns.country_attack_surges(read_attacks(spark, source_dir),
                                          read_countries(spark, source_dir))


def group_alias_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of group names that probably mean the same group."""
    return aliases.group_alias_candidates(read_attacks(spark, source_dir))


def group_attack_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every named group's runs of attacks without a long pause."""
    return patterns.group_attack_campaigns(read_attacks(spark, source_dir))


def suggest_perpetrator_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most likely group of every attack, learned from the attributed ones."""
    return patterns.suggest_perpetrator_groups(read_attacks(spark, source_dir))


def near_repeat_attacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every attack, how many others struck close by in the weeks before it."""
    return patterns.near_repeat_attacks(read_attacks(spark, source_dir))


# -- data quality and releases ------------------------------------------------------

def validate_attack_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing (eventid, reason) pairs of the export's codebook checks."""
    validated = quality.validate_attack_records(read_attacks(spark, source_dir),
                                                read_countries(spark, source_dir))
    return quality.quarantine_reasons(validated)


def dedupe_attack_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies and versions collapsed into one current record per eventid."""
    _, summary = quality.dedupe_attack_records(read_attacks(spark, source_dir))
    return summary


def normalize_place_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical country name and city key of every stored spelling."""
    return quality.normalize_place_names(read_attacks(spark, source_dir),
                                         read_countries(spark, source_dir))


def attacks_per_normalized_city(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k most attacked cleaned places."""
    return quality.attacks_per_normalized_city(read_attacks(spark, source_dir),
                                               read_countries(spark, source_dir), k)


def attacks_per_country_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attacks of every reference country, by code."""
    return quality.attacks_per_country_code(read_attacks(spark, source_dir),
                                            read_countries(spark, source_dir))


def orphan_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export country codes unknown to the reference."""
    return quality.orphan_country_codes(read_attacks(spark, source_dir),
                                        read_countries(spark, source_dir))


def country_name_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored country names differing from the reference name of their code."""
    return quality.country_name_mismatches(read_attacks(spark, source_dir),
                                           read_countries(spark, source_dir))


def apply_release_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key fields of the current records after the later release's upserts and deletes."""
    merged = releases.apply_release_updates(
        releases.key_fields(read_attacks(spark, source_dir)),
        releases.changed_key_fields(read_updates(spark, source_dir)))
    return releases.release_update_summary(merged)


def release_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records inserted, revised and deleted per release."""
    return releases.release_change_summary(read_attacks(spark, source_dir),
                                           read_updates(spark, source_dir))


# -- loading and delivery -------------------------------------------------------------

def load_attack_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed canonical incident records, read from the export by header name."""
    return _incidents(spark, source_dir)


def chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly killed and wounded as plot-ready ``year, series, y`` rows."""
    return gallery.victim_series(_incidents(spark, source_dir))


def study_csv_export(spark: SparkSession, source_dir: str, output: str | None = None,
                     k: int = 20, overwrite: bool = False) -> DataFrame:
    """Write the most attacked countries as one CSV file and return what reads back.

    Without ``output`` a fresh folder under the session's checkpoint folder
    is used.
    """
    path = output or scratch_path(spark, "study-csv-export")
    result = studies.most_attacked_countries(_incidents(spark, source_dir), k)
    return gallery.export_and_read_back(spark, result, path, overwrite=overwrite)


def run_named_study(spark: SparkSession, source_dir: str, study: str,
                    output: str | None = None, country: str | None = None,
                    city: str | None = None, k: int | None = None) -> DataFrame:
    """Run one gallery study by name and write its CSV to ``output``.

    Without ``output`` a fresh folder under the session's checkpoint folder
    is used.  Returns the typed result as written.
    """
    studies.check_study_name(study)
    path = output or scratch_path(spark, f"study-{study}")
    taken = studies.STUDY_PARAMS.get(study, ())
    place = {name: value for name, value in (("country", country), ("city", city)) if name in taken}
    result = gallery.run_named_study(_incidents(spark, source_dir, **place), study, output=path,
                                     country=country, city=city, k=k)
    return csv_read_back(spark, path, schema=result.schema)


def refresh_all_studies(spark: SparkSession, source_dir: str, country: str, city: str,
                        output_root: str | None = None) -> DataFrame:
    """Rewrite every gallery study's CSV from one staged read of the export.

    The export is read once and its canonical columns staged as Parquet under
    the checkpoint folder (shared storage, so lost executors cost nothing);
    every study then reads only its columns of that narrow copy.
    """
    root = output_root or scratch_path(spark, "gallery")
    incidents, staged = stage(_incidents(spark, source_dir), "incidents")
    try:
        gallery.refresh_all_studies(spark, incidents, root, country=country, city=city)
    finally:
        remove_own_folder(spark, staged)
    return gallery.gallery_manifest(spark, root)


# -- link closures --------------------------------------------------------------------

def related_incident_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multi-part events found by following related-incident links."""
    return links.related_incident_clusters(read_attacks(spark, source_dir))


def group_co_attack_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Networks of groups connected through jointly credited attacks."""
    return links.group_co_attack_components(read_attacks(spark, source_dir))


# -- estimates and forecasts ---------------------------------------------------------

def approx_distinct_cities_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct city names per country."""
    return estimates.approx_distinct_cities_per_country(_incidents(spark, source_dir))


def approx_distinct_groups_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active groups per year."""
    return estimates.approx_distinct_groups_per_year(_incidents(spark, source_dir))


def approx_victim_quantiles_per_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of victims per attack, per decade."""
    return estimates.approx_victim_quantiles_per_decade(_incidents(spark, source_dir))


def perpetrators_per_attack_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of perpetrators per attack type."""
    return estimates.perpetrators_per_attack_type(_wide(spark, source_dir))


def heavy_hitter_cities(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of all attacks."""
    return estimates.heavy_hitter_cities(_incidents(spark, source_dir), share)


def attack_count_forecast(spark: SparkSession, source_dir: str, horizon: int = 3,
                          window: int = 10) -> DataFrame:
    """Damped-trend forecast of attacks per country for the next years."""
    return forecast.attack_count_forecast(_wide(spark, source_dir), horizon, window)


def attack_totals_by_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attacks and victims at every level from world to city, per year and overall."""
    return breakdowns.attack_totals_by_hierarchy(_wide(spark, source_dir))


def attack_contagion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many further attacks one attack sets off in each country, and how soon."""
    return contagion.attack_contagion_rates(read_attacks(spark, source_dir),
                                            read_countries(spark, source_dir))


def significant_attack_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places and periods with more attacks than chance explains."""
    return clusters.significant_attack_clusters(read_attacks(spark, source_dir))


def attack_density_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions of dense attacks and the attacks in each."""
    return clusters.attack_density_regions(read_attacks(spark, source_dir))


def attack_risk_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """The risk of an attack at each place in the coming month, and in the last twelve."""
    return risk.attack_risk_by_place(read_attacks(spark, source_dir))


def country_trend_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods with a steady level of attacks in each country."""
    return history.country_trend_breaks(read_attacks(spark, source_dir),
                                        read_countries(spark, source_dir))


def group_survival_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long perpetrator groups stay active."""
    return history.group_survival_curve(read_attacks(spark, source_dir))


def core_of_group_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """How deep each group lies in the network of groups that attack together."""
    return links.core_of_group_network(read_attacks(spark, source_dir))


def records_as_of_date(spark: SparkSession, source_dir: str, as_of: str = "2018-01-01 00:00:00",
                       output: str | None = None) -> DataFrame:
    """Restore the records as they were at a time.

    Writes all their columns to ``output`` (by default a fresh folder under the
    session's checkpoint folder), as a table the studies can read; returns the
    key fields.
    """
    path = output or scratch_path(spark, "records-as-of")
    _write_keyed(releases.records_as_of_date(read_attacks(spark, source_dir),
                                             read_updates(spark, source_dir), as_of), path)
    return sort_by(spark.read.parquet(path).select(
        "eventid", "recorded_at", "release_year", "iyear", "country_txt", "city", "gname",
        "nkill", "nwound"), ["eventid"])


# -- jobs that write cleaned tables ------------------------------------------------------

def validate_export(spark: SparkSession, source_dir: str, output: str) -> DataFrame:
    """Split the export into a clean and a quarantine table; return the counts.

    One pass: every row is written once under ``output/verdict=clean`` or
    ``output/verdict=quarantine`` (with its ``reasons``).  Read them back
    with ``read_clean`` and ``read_quarantine``.  Returns one row
    ``rows_in, passed, quarantined``, counted from the written table.
    """
    validated = quality.validate_attack_records(read_attacks(spark, source_dir),
                                                read_countries(spark, source_dir))
    validated.write.partitionBy("verdict").parquet(output)
    return validation_counts(spark, output)


def validation_counts(spark: SparkSession, output: str) -> DataFrame:
    """``rows_in, passed, quarantined`` of a table written by ``validate_export``."""
    written = spark.read.parquet(output)
    return written.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(F.col("verdict") == "clean", 1)).alias("passed"),
        F.count(F.when(F.col("verdict") == "quarantine", 1)).alias("quarantined"))


def read_clean(spark: SparkSession, output: str) -> DataFrame:
    """The rows that passed every check, with exactly the export's columns."""
    written = spark.read.parquet(output)
    return written.where(F.col("verdict") == "clean").drop("verdict", "reasons")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The failing rows with their ``reasons``."""
    return spark.read.parquet(output).where(F.col("verdict") == "quarantine").drop("verdict")


def _write_keyed(records: DataFrame, output: str) -> None:
    # Range-partitioned and sorted by eventid: every file covers its own
    # eventid range, so lookups and later merges prune files by statistics.
    # Written aside and then moved, so that a run that was stopped leaves nothing
    # in the way of the next one.
    staging = f"{output}.staging-{uuid.uuid4().hex[:12]}"
    records.orderBy("eventid").write.parquet(staging)
    publish(records.sparkSession, staging, output)


def dedupe_export(spark: SparkSession, source_dir: str, output: str) -> DataFrame:
    """Write one current record per eventid (every export column); return the summary."""
    records, summary = quality.dedupe_attack_records(read_attacks(spark, source_dir))
    _write_keyed(records, output)
    return summary


def merge_release(spark: SparkSession, source_dir: str, output: str) -> DataFrame:
    """Write the export merged with the release changes; return the key fields.

    The output is a new table; rerunning with the same inputs into a fresh
    folder yields the same records, and merging the same changes again into
    the result changes nothing.
    """
    merged = releases.apply_release_updates(read_attacks(spark, source_dir),
                                            read_updates(spark, source_dir))
    _write_keyed(merged, output)
    return releases.release_update_summary(spark.read.parquet(output))


def normalize_export(spark: SparkSession, source_dir: str, output: str) -> DataFrame:
    """Write every export record with ``country_norm`` and ``city_norm`` added."""
    records = quality.normalized_records(read_attacks(spark, source_dir),
                                         read_countries(spark, source_dir))
    records.write.parquet(output)
    return spark.read.parquet(output)
