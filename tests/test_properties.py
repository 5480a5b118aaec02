"""Laws the studies obey on generated inputs (made-up records)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from incidentlens.plans import studies
from tests.conftest import rows
from tests.test_golden import SCHEMA

NAMES = st.sampled_from(["Alfa", "alfa", "Alfa ", "Beta", "Gamma", "Unknown", "Córdoba",
                         "Córdoba", None])
RECORD = st.tuples(
    st.integers(1, 50),
    st.one_of(st.none(), st.integers(1968, 2017)),
    NAMES, NAMES, NAMES, NAMES, NAMES,
    st.one_of(st.none(), st.integers(0, 30)),
    st.one_of(st.none(), st.integers(0, 30)),
)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(RECORD, max_size=40))
def test_yearly_counts_sum_to_rows_with_a_year(spark, records):
    df = spark.createDataFrame(records, SCHEMA)
    got = rows(studies.attacks_per_year(df))
    assert sum(n for _, n in got) == sum(1 for r in records if r[1] is not None)
    assert [y for y, _ in got] == sorted(y for y, _ in got)


@SETTINGS
@given(st.lists(RECORD, max_size=40), st.integers(1, 6))
def test_top_k_is_a_prefix_of_top_k_plus_one(spark, records, k):
    df = spark.createDataFrame(records, SCHEMA)
    small = rows(studies.most_attacked_countries(df, k))
    large = rows(studies.most_attacked_countries(df, k + 1))
    assert large[:len(small)] == small
    expected = Counter(r[2] for r in records if r[2] is not None)
    brute = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    assert small == brute


@SETTINGS
@given(st.lists(RECORD, max_size=40))
def test_repartitioning_changes_nothing(spark, records):
    df = spark.createDataFrame(records, SCHEMA)
    for name in ("top_cities_per_decade", "top_weapon_per_group", "victims_by_country"):
        assert rows(studies.run_study(df, name)) == rows(
            studies.run_study(df.repartition(7), name))


@SETTINGS
@given(st.lists(RECORD, max_size=40))
def test_victims_total_covers_rows_without_year(spark, records):
    df = spark.createDataFrame(records, SCHEMA)
    (killed, wounded, victims), = rows(studies.victims_total(df))
    assert killed == sum(r[7] or 0 for r in records)
    assert wounded == sum(r[8] or 0 for r in records)
    assert victims == killed + wounded
    yearly = rows(studies.victims_per_year(df))
    assert killed >= sum(k for _, k, _, _ in yearly)
