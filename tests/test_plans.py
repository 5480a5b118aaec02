"""Physical plan shapes that make the studies scale.

Checked on the planned query (no data is collected): pruned scans, pushed
filters, map-side partial aggregation, top-k without a full sort, per-group
limits before the shuffle, and no Python evaluation in the studies.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from incidentlens.plans import jobs, studies
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.01")


def test_top_k_prunes_columns_and_avoids_full_sort(spark, src):
    text = plan(jobs.most_attacked_countries(spark, src))
    assert "ReadSchema: struct<country_txt:string>" in text
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text


def test_place_filter_reaches_the_scan(spark, src):
    text = plan(jobs.attacks_in_country(spark, src, "Nukemkem"))
    assert "EqualTo(country_txt,Nukemkem)" in text
    assert "ReadSchema: struct<iyear:int,country_txt:string>" in text


def test_ranking_per_decade_limits_before_shuffle(spark, src):
    text = plan(jobs.top_countries_per_decade(spark, src))
    assert "WindowGroupLimit" in text


def test_mode_per_group_is_an_aggregation_not_a_window(spark, src):
    text = plan(jobs.top_weapon_per_group(spark, src))
    assert "Window" not in text
    assert "partial_min" in text or "partial_count" in text


@pytest.mark.parametrize("name", sorted(studies.STUDIES))
def test_studies_run_without_python(spark, src, name):
    df = studies.run_study(jobs.load_attack_records(spark, src), name,
                           country="Nukemkem", city="Quvelesur")
    text = plan(df)
    assert "BatchEvalPython" not in text
    assert "ArrowEvalPython" not in text


def test_victim_sums_read_only_their_columns(spark, src):
    text = plan(jobs.victims_by_country(spark, src))
    assert "ReadSchema: struct<country_txt:string,nkill:double,nwound:double>" in text


def test_heavy_hitter_total_is_a_scalar_subquery(spark, src):
    text = plan(jobs.heavy_hitter_cities(spark, src))
    assert "Subquery" in text
    assert "Window" not in text


def test_country_reference_join_is_broadcast_by_size(spark, src):
    text = plan(jobs.validate_attack_records(spark, src))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_release_merge_joins_on_existing_partitioning(spark, src):
    text = plan(jobs.apply_release_updates(spark, src))
    hash_exchanges = [line for line in text.splitlines()
                      if line.startswith("Arguments: hashpartitioning(eventid")]
    # One shuffle per aggregated side; the full outer join adds none.
    assert len(hash_exchanges) == 2
    assert "FullOuter" in text
    # Only the columns it returns, and those that decide, are read.
    assert "weaptype1_txt" not in text


@pytest.mark.parametrize("job", ["top_groups_per_city", "top_groups_per_country",
                                 "top_groups_per_decade", "least_attacked_countries_per_decade"])
def test_all_places_rankings_limit_per_group_before_shuffle(spark, src, job):
    text = plan(getattr(jobs, job)(spark, src))
    assert "WindowGroupLimit" in text
    assert "partial_count" in text
