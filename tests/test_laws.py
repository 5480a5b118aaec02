"""Laws tying the wider studies to the gallery studies, on generated records
(made up for the test, with NULLs, repeats and shared names)."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from incidentlens.plans import breakdowns, studies
from incidentlens.schema import FULL_TYPES
from tests.conftest import rows

COLUMNS = ["incident_id", "year", "country", "city", "group_name", "weapon_type",
           "target_type", "killed", "wounded", "region", "group_name2"]
SCHEMA = ", ".join(f"{c} {FULL_TYPES[c]}" for c in COLUMNS)
NAMES = st.sampled_from(["Alfa", "Beta", "Gamma", "Unknown", "Córdoba", None])
RECORD = st.tuples(
    st.integers(1, 30), st.one_of(st.none(), st.integers(1968, 2017)),
    NAMES, NAMES, NAMES, NAMES, NAMES,
    st.one_of(st.none(), st.integers(0, 9)), st.one_of(st.none(), st.integers(0, 9)),
    NAMES, NAMES,
)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(RECORD, max_size=40))
def test_weapon_shares_of_a_decade_sum_to_one(spark, records):
    df = spark.createDataFrame(records, SCHEMA)
    totals = defaultdict(float)
    for decade, _, _, share in rows(breakdowns.weapon_share_per_decade(df)):
        totals[decade] += share
    assert all(abs(t - 1.0) < 1e-9 for t in totals.values())


@SETTINGS
@given(st.lists(RECORD, max_size=40))
def test_decade_victims_are_sums_of_years(spark, records):
    df = spark.createDataFrame(records, SCHEMA)
    yearly = rows(studies.victims_per_year(df))
    expected = defaultdict(lambda: [0, 0, 0])
    for year, k, w, v in yearly:
        e = expected[year - year % 10]
        e[0], e[1], e[2] = e[0] + k, e[1] + w, e[2] + v
    got = {d: [k, w, v] for d, _, k, w, v in rows(breakdowns.victims_per_decade(df))}
    assert got == dict(expected)


@SETTINGS
@given(st.lists(RECORD, max_size=40))
def test_all_countries_form_equals_one_country_study(spark, records):
    df = spark.createDataFrame(records, SCHEMA)
    per_country = rows(breakdowns.attacks_per_country_year(df))
    for country in {c for c, _, _ in per_country}:
        mine = [(y, n) for c, y, n in per_country if c == country]
        assert mine == rows(studies.attacks_in_country(df, country))


@SETTINGS
@given(st.lists(RECORD, max_size=40), st.integers(1, 4))
def test_top_groups_per_country_equal_one_country_ranking(spark, records, k):
    df = spark.createDataFrame(records, SCHEMA)
    ranked = rows(breakdowns.top_groups_per_country(df, k))
    for country in {c for c, *_ in ranked}:
        mine = [(g, n) for c, _, g, n in ranked if c == country]
        assert mine == rows(studies.top_groups_in_country(df, country, k))


@SETTINGS
@given(st.lists(RECORD, max_size=40))
def test_joint_pairs_ignore_which_group_comes_first(spark, records):
    swapped = [r[:4] + (r[10],) + r[5:10] + (r[4],) for r in records]
    a = rows(breakdowns.joint_attack_pairs(spark.createDataFrame(records, SCHEMA)))
    b = rows(breakdowns.joint_attack_pairs(spark.createDataFrame(swapped, SCHEMA)))
    assert a == b
