"""Every job against the SQL statement of its result, run by DuckDB.

Jobs run on the ``sf0.01`` tables and on the ``odd`` tables (NULLs, repeated
rows and repeated keys).  Rows are compared in order, with names and types.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
from functools import partial

import pytest

from incidentlens.plans import (
    breakdowns,
    estimates,
    gallery,
    history,
    jobs,
    links,
    quality,
    releases,
    studies,
)
from incidentlens.plans.studies import render_sql
from incidentlens.sources.export import LOAD_ATTACK_RECORDS_SQL
from incidentlens.streaming import jobs as streams
from tests.conftest import data_dir, duck_for

COUNTRY = "Nukemkem"
CITY = "Quvelesur"

S, B, Q, R = studies, breakdowns, quality, releases

CASES = {
    "attacks_per_year": (jobs.attacks_per_year, S.ATTACKS_PER_YEAR_SQL),
    "most_attacked_countries": (jobs.most_attacked_countries,
                                render_sql(S.MOST_ATTACKED_COUNTRIES_SQL, k=20)),
    "least_attacked_countries": (jobs.least_attacked_countries,
                                 render_sql(S.LEAST_ATTACKED_COUNTRIES_SQL, k=20)),
    "most_attacked_cities": (jobs.most_attacked_cities,
                             render_sql(S.MOST_ATTACKED_CITIES_SQL, k=20)),
    "least_attacked_cities": (jobs.least_attacked_cities,
                              render_sql(S.LEAST_ATTACKED_CITIES_SQL, k=20)),
    "attacks_in_country": (partial(jobs.attacks_in_country, country=COUNTRY),
                           render_sql(S.ATTACKS_IN_COUNTRY_SQL, country=COUNTRY)),
    "attacks_in_city": (partial(jobs.attacks_in_city, city=CITY),
                        render_sql(S.ATTACKS_IN_CITY_SQL, city=CITY)),
    "top_countries_per_decade": (jobs.top_countries_per_decade,
                                 render_sql(S.TOP_COUNTRIES_PER_DECADE_SQL, k=5)),
    "top_cities_per_decade": (jobs.top_cities_per_decade,
                              render_sql(S.TOP_CITIES_PER_DECADE_SQL, k=5)),
    "common_weapon_types": (jobs.common_weapon_types, S.COMMON_WEAPON_TYPES_SQL),
    "most_aggressive_groups": (jobs.most_aggressive_groups,
                               render_sql(S.MOST_AGGRESSIVE_GROUPS_SQL, k=20)),
    "top_groups_in_country": (partial(jobs.top_groups_in_country, country=COUNTRY),
                              render_sql(S.TOP_GROUPS_IN_COUNTRY_SQL, country=COUNTRY, k=20)),
    "top_groups_in_city": (partial(jobs.top_groups_in_city, city=CITY),
                           render_sql(S.TOP_GROUPS_IN_CITY_SQL, city=CITY, k=20)),
    "victims_per_year": (jobs.victims_per_year, S.VICTIMS_PER_YEAR_SQL),
    "victims_total": (jobs.victims_total, S.VICTIMS_TOTAL_SQL),
    "top_weapon_per_group": (jobs.top_weapon_per_group, S.TOP_WEAPON_PER_GROUP_SQL),
    "common_target_types": (jobs.common_target_types, S.COMMON_TARGET_TYPES_SQL),
    "victims_by_country": (jobs.victims_by_country, render_sql(S.VICTIMS_BY_COUNTRY_SQL, k=20)),
    "attack_totals_by_hierarchy": (jobs.attack_totals_by_hierarchy,
                                   B.ATTACK_TOTALS_BY_HIERARCHY_SQL),
    "group_survival_curve": (jobs.group_survival_curve,
                             render_sql(history.GROUP_SURVIVAL_CURVE_SQL, quiet_years=5)),
    "records_as_of_date": (partial(jobs.records_as_of_date, as_of="2018-01-01 00:00:00"),
                           render_sql(R.RECORDS_AS_OF_DATE_SQL, as_of="2018-01-01 00:00:00")),
    "attack_success_per_target_type": (jobs.attack_success_per_target_type,
                                       B.ATTACK_SUCCESS_PER_TARGET_TYPE_SQL),
    "attack_hotspot_cells": (jobs.attack_hotspot_cells,
                             render_sql(B.ATTACK_HOTSPOT_CELLS_SQL, size=0.5)),
    "attacks_per_country_year": (jobs.attacks_per_country_year, B.ATTACKS_PER_COUNTRY_YEAR_SQL),
    "attacks_per_city_year": (jobs.attacks_per_city_year, B.ATTACKS_PER_CITY_YEAR_SQL),
    "attacks_per_region_year": (jobs.attacks_per_region_year, B.ATTACKS_PER_REGION_YEAR_SQL),
    "top_groups_per_country": (jobs.top_groups_per_country,
                               render_sql(B.TOP_GROUPS_PER_COUNTRY_SQL, k=20)),
    "top_groups_per_city": (jobs.top_groups_per_city,
                            render_sql(B.TOP_GROUPS_PER_CITY_SQL, k=20)),
    "top_cities_in_country": (partial(jobs.top_cities_in_country, country=COUNTRY),
                              render_sql(B.TOP_CITIES_IN_COUNTRY_SQL, country=COUNTRY, k=20)),
    "most_attacked_places": (jobs.most_attacked_places,
                             render_sql(B.MOST_ATTACKED_PLACES_SQL, k=20)),
    "victims_per_country_year": (jobs.victims_per_country_year, B.VICTIMS_PER_COUNTRY_YEAR_SQL),
    "victims_in_country_per_year": (
        partial(jobs.victims_in_country_per_year, country=COUNTRY),
        render_sql(B.VICTIMS_IN_COUNTRY_PER_YEAR_SQL, country=COUNTRY)),
    "victims_per_decade": (jobs.victims_per_decade, B.VICTIMS_PER_DECADE_SQL),
    "most_lethal_groups": (jobs.most_lethal_groups, render_sql(B.MOST_LETHAL_GROUPS_SQL, k=20)),
    "victims_by_city": (jobs.victims_by_city, render_sql(B.VICTIMS_BY_CITY_SQL, k=20)),
    "lethality_per_weapon": (jobs.lethality_per_weapon, B.LETHALITY_PER_WEAPON_SQL),
    "top_target_per_group": (jobs.top_target_per_group, B.TOP_TARGET_PER_GROUP_SQL),
    "top_weapon_per_country": (jobs.top_weapon_per_country, B.TOP_WEAPON_PER_COUNTRY_SQL),
    "group_activity_span": (jobs.group_activity_span, B.GROUP_ACTIVITY_SPAN_SQL),
    "top_groups_per_decade": (jobs.top_groups_per_decade,
                              render_sql(B.TOP_GROUPS_PER_DECADE_SQL, k=5)),
    "least_attacked_countries_per_decade": (
        jobs.least_attacked_countries_per_decade,
        render_sql(B.LEAST_ATTACKED_COUNTRIES_PER_DECADE_SQL, k=5)),
    "joint_attack_pairs": (jobs.joint_attack_pairs, B.JOINT_ATTACK_PAIRS_SQL),
    "common_attack_types": (jobs.common_attack_types, B.COMMON_ATTACK_TYPES_SQL),
    "success_rate_per_attack_type": (jobs.success_rate_per_attack_type,
                                     B.SUCCESS_RATE_PER_ATTACK_TYPE_SQL),
    "suicide_attacks_per_year": (jobs.suicide_attacks_per_year, B.SUICIDE_ATTACKS_PER_YEAR_SQL),
    "weapon_share_per_decade": (jobs.weapon_share_per_decade, B.WEAPON_SHARE_PER_DECADE_SQL),
    "attacks_per_month": (jobs.attacks_per_month, B.ATTACKS_PER_MONTH_SQL),
    "property_damage_per_country": (jobs.property_damage_per_country,
                                    B.PROPERTY_DAMAGE_PER_COUNTRY_SQL),
    "validate_attack_records": (jobs.validate_attack_records, Q.VALIDATE_ATTACK_RECORDS_SQL),
    "dedupe_attack_records": (jobs.dedupe_attack_records, Q.DEDUPE_ATTACK_RECORDS_SQL),
    "normalize_place_names": (jobs.normalize_place_names, Q.NORMALIZE_PLACE_NAMES_SQL),
    "attacks_per_normalized_city": (jobs.attacks_per_normalized_city,
                                    render_sql(Q.ATTACKS_PER_NORMALIZED_CITY_SQL, k=20)),
    "attacks_per_country_code": (jobs.attacks_per_country_code, Q.ATTACKS_PER_COUNTRY_CODE_SQL),
    "orphan_country_codes": (jobs.orphan_country_codes, Q.ORPHAN_COUNTRY_CODES_SQL),
    "country_name_mismatches": (jobs.country_name_mismatches, Q.COUNTRY_NAME_MISMATCHES_SQL),
    "apply_release_updates": (jobs.apply_release_updates, R.APPLY_RELEASE_UPDATES_SQL),
    "release_change_summary": (jobs.release_change_summary, R.RELEASE_CHANGE_SUMMARY_SQL),
    "load_attack_records": (jobs.load_attack_records, LOAD_ATTACK_RECORDS_SQL),
    "chart_series": (jobs.chart_series, gallery.CHART_SERIES_SQL),
    "run_named_study": (partial(jobs.run_named_study, study="top_groups_in_country",
                                country=COUNTRY, k=3),
                        render_sql(S.TOP_GROUPS_IN_COUNTRY_SQL, country=COUNTRY, k=3)),
    "refresh_all_studies": (partial(jobs.refresh_all_studies, country=COUNTRY, city=CITY),
                            render_sql(gallery.REFRESH_ALL_STUDIES_SQL, country=COUNTRY,
                                       city=CITY)),
    "related_incident_clusters": (jobs.related_incident_clusters,
                                  links.RELATED_INCIDENT_CLUSTERS_SQL),
    "group_co_attack_components": (jobs.group_co_attack_components,
                                   links.GROUP_CO_ATTACK_COMPONENTS_SQL),
    "heavy_hitter_cities": (jobs.heavy_hitter_cities,
                            render_sql(estimates.HEAVY_HITTER_CITIES_SQL, share=0.01)),
    "attacks_per_year_stream": (streams.attacks_per_year_stream,
                                streams.ATTACKS_PER_YEAR_STREAM_SQL),
    "victims_per_country_stream": (streams.victims_per_country_stream,
                                   streams.VICTIMS_PER_COUNTRY_STREAM_SQL),
    "late_entries_per_year": (streams.late_entries_per_year, streams.LATE_ENTRIES_PER_YEAR_SQL),
    "first_seen_groups_stream": (streams.first_seen_groups_stream,
                                 streams.FIRST_SEEN_GROUPS_STREAM_SQL),
    "updates_stream_merge": (streams.updates_stream_merge, streams.UPDATES_STREAM_MERGE_SQL),
    "victims_per_attack_type": (jobs.victims_per_attack_type, B.VICTIMS_PER_ATTACK_TYPE_SQL),
    "target_share_per_decade": (jobs.target_share_per_decade, B.TARGET_SHARE_PER_DECADE_SQL),
    "hostage_attacks_per_year": (jobs.hostage_attacks_per_year,
                                 B.HOSTAGE_ATTACKS_PER_YEAR_SQL),
    "extended_incidents_per_year": (jobs.extended_incidents_per_year,
                                    B.EXTENDED_INCIDENTS_PER_YEAR_SQL),
    "attacks_on_foreign_targets": (jobs.attacks_on_foreign_targets,
                                   B.ATTACKS_ON_FOREIGN_TARGETS_SQL),
    "group_country_spread_per_decade": (
        jobs.group_country_spread_per_decade,
        render_sql(B.GROUP_COUNTRY_SPREAD_PER_DECADE_SQL, k=5)),
    "region_share_per_decade": (jobs.region_share_per_decade, B.REGION_SHARE_PER_DECADE_SQL),
    "attribution_uncertainty_per_group": (jobs.attribution_uncertainty_per_group,
                                          B.ATTRIBUTION_UNCERTAINTY_PER_GROUP_SQL),
}

TYPE_NAMES = {"int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR", "double": "DOUBLE",
              "timestamp_ntz": "TIMESTAMP", "array<string>": "VARCHAR[]"}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    source = data_dir(folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    result = job(spark, source)
    got = [tuple(_norm(v) for v in r) for r in result.collect()]
    rel = duck_for(source).sql(sql)
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert result.columns == rel.columns
    assert [TYPE_NAMES.get(f.dataType.simpleString(), f.dataType.simpleString())
            for f in result.schema.fields] == [str(t) for t in rel.types]
    if "ORDER BY" not in sql.upper():
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _same(g, w), f"row {i}: {g} != {w}"
