"""Approximate statistics within their error budgets, and the forecast fit."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from incidentlens.plans import estimates, forecast, jobs
from tests.conftest import data_dir, duck_for, rows
from tests.test_golden import SCHEMA


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_cities_within_ten_percent(spark, folder):
    got = rows(jobs.approx_distinct_cities_per_country(spark, folder))
    exact = duck_for(folder).sql(
        "SELECT country_txt, count(*), count(DISTINCT city) FROM attacks "
        "WHERE country_txt IS NOT NULL GROUP BY 1 ORDER BY 1").fetchall()
    assert [(c, n) for c, n, _ in got] == [(c, n) for c, n, _ in exact]
    for (_, _, est), (_, _, true) in zip(got, exact):
        assert abs(est - true) <= 0.1 * true


def test_distinct_groups_within_ten_percent(spark, folder):
    got = rows(jobs.approx_distinct_groups_per_year(spark, folder))
    exact = duck_for(folder).sql(
        "SELECT iyear, count(*), count(DISTINCT gname) FROM attacks "
        "WHERE iyear IS NOT NULL GROUP BY 1 ORDER BY 1").fetchall()
    assert [(y, n) for y, n, _ in got] == [(y, n) for y, n, _ in exact]
    for (_, _, est), (_, _, true) in zip(got, exact):
        assert abs(est - true) <= 0.1 * true


def test_victim_quantiles_within_rank_window(spark, folder):
    got = rows(jobs.approx_victim_quantiles_per_decade(spark, folder))
    con = duck_for(folder)
    values = con.sql(
        "SELECT CAST(iyear - iyear % 10 AS INTEGER) AS decade, "
        "coalesce(CAST(trunc(round(nkill, 2)) AS BIGINT), 0) "
        "+ coalesce(CAST(trunc(round(nwound, 2)) AS BIGINT), 0) AS v FROM attacks "
        "WHERE iyear IS NOT NULL AND (nkill IS NOT NULL OR nwound IS NOT NULL)").fetchall()
    by_decade: dict[int, list[int]] = {}
    for d, v in values:
        by_decade.setdefault(d, []).append(v)
    assert [d for d, *_ in got] == sorted(by_decade)
    for decade, n, p50, p90 in got:
        vals = sorted(by_decade[decade])
        assert n == len(vals)
        for q, est in ((0.5, p50), (0.9, p90)):
            assert est in vals
            lo = vals.index(est)
            hi = len(vals) - 1 - vals[::-1].index(est)
            target = q * n
            window = 0.01 * n + 1
            assert lo - window <= target <= hi + 1 + window


def test_heavy_hitters_respect_threshold(spark):
    made_up = [(i, 2000, "C", city, "G", "W", "T", 0, 0)
               for i, city in enumerate(["A"] * 50 + ["B"] * 30 + ["C"] * 15 + ["D"] * 5
                                        + [None] * 7)]
    df = spark.createDataFrame(made_up, SCHEMA)
    assert rows(estimates.heavy_hitter_cities(df, 0.1)) == [("A", 50), ("B", 30), ("C", 15)]
    assert rows(estimates.heavy_hitter_cities(df, 0.5)) == [("A", 50)]


def test_forecast_matches_brute_force(spark):
    # Made-up yearly series: X grows by 2 a year with a quiet year, Y is flat.
    counts = {"X": {2006: 1, 2007: 3, 2008: 5, 2010: 9, 2011: 11, 2012: 13,
                    2013: 15, 2014: 17, 2015: 19, 2016: 21}, "Y": {2016: 4}}
    made_up = []
    i = 0
    for country, series in counts.items():
        for year, n in series.items():
            for _ in range(n):
                i += 1
                made_up.append((i, year, country, "c", "g", "w", "t", 0, 0))
    df = spark.createDataFrame(made_up, SCHEMA)
    got = rows(forecast.attack_count_forecast(df, horizon=2, window=10, damping=0.5))
    years = np.arange(2007, 2017)
    ys = np.array([counts["X"].get(int(y), 0) for y in years], dtype=float)
    slope, _ = np.polyfit(years, ys, 1)
    x_rows = [r for r in got if r[0] == "X"]
    assert [r[1] for r in x_rows] == [2017, 2018]
    for (_, year, pred, trend, fitted), steps in zip(x_rows, (0.5, 0.75)):
        assert pred == pytest.approx(21 + slope * steps)
        assert trend == pytest.approx(slope)
        assert fitted == 10
    y_rows = [r for r in got if r[0] == "Y"]
    assert [(r[1], r[2], r[3], r[4]) for r in y_rows] == [(2017, 4.0, 0.0, 1),
                                                         (2018, 4.0, 0.0, 1)]


def test_forecast_backtest_beats_repeating_last_year(spark):
    """Rolling-origin backtest on the sf0.1 series: for every cutoff year from
    2005 to 2013, forecast the next three years per country from the records
    up to the cutoff; summed absolute error must not exceed that of repeating
    each country's cutoff-year count."""
    src = data_dir("sf0.1")
    incidents = jobs.load_attack_records(spark, src).where("country IS NOT NULL")
    con = duckdb.connect()
    actual = {(c, y): n for c, y, n in con.sql(
        f"SELECT country_txt, iyear, count(*) FROM read_parquet('{src}/attacks.parquet') "
        "WHERE country_txt IS NOT NULL AND iyear IS NOT NULL GROUP BY 1, 2").fetchall()}
    err_model = err_naive = 0.0
    for cut in range(2005, 2014):
        pred = rows(forecast.attack_count_forecast(incidents.where(f"year <= {cut}")))
        for country, year, p, _, _ in pred:
            truth = actual.get((country, year), 0)
            err_model += abs(p - truth)
            err_naive += abs(actual.get((country, cut), 0) - truth)
    assert err_model <= err_naive


def test_perpetrator_quantiles_within_rank_window(spark, folder):
    got = rows(jobs.perpetrators_per_attack_type(spark, folder))
    con = duck_for(folder)
    values = con.sql("SELECT attacktype1_txt, nperps FROM attacks "
                     "WHERE attacktype1_txt IS NOT NULL").fetchall()
    by_type: dict[str, list] = {}
    for t, v in values:
        by_type.setdefault(t, []).append(v)
    assert sorted(t for t, *_ in got) == sorted(by_type)
    for attack_type, attacks, known, p50, p90 in got:
        vals = sorted(v for v in by_type[attack_type] if v is not None and v >= 0)
        assert attacks == len(by_type[attack_type]) and known == len(vals)
        if not vals:
            assert p50 is None and p90 is None
            continue
        for q, est in ((0.5, p50), (0.9, p90)):
            assert est in vals
            lo = vals.index(est)
            hi = len(vals) - 1 - vals[::-1].index(est)
            window = 0.01 * len(vals) + 1
            assert lo - window <= q * len(vals) <= hi + 1 + window

