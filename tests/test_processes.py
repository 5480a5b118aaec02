"""Contagion, clusters, regions, risk, survival, breaks and cores against brute force.

All records are made up for these tests.
"""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from incidentlens.plans import clusters, contagion, history, jobs, links, risk
from incidentlens.session import checkpoint_root
from tests.conftest import data_dir, rows

RECORD = ("eventid long, iyear int, imonth int, iday int, country long, latitude double, "
          "longitude double, gname string, gname2 string")
COUNTRIES = [(1, "Aland"), (2, "Beland"), (3, "Celand")]


def records(spark, data):
    """Records from dicts; what a test leaves out is NULL."""
    names = [c.split(" ")[0] for c in RECORD.split(", ")]
    return spark.createDataFrame([tuple(d.get(n) for n in names) for d in data], RECORD)


def countries(spark):
    return spark.createDataFrame(COUNTRIES, "country long, country_txt string")


def kilometres(a, b):
    p, q, r, s = map(math.radians, (*a, *b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def greatest_likelihood(n, year):
    """Search over delays and rates; the best level of each year by bisection."""
    best = -math.inf
    for delay in np.geomspace(1, 365, 40):
        q, echo = 1 - 1 / delay, np.zeros(len(n))
        for t in range(1, len(n)):
            echo[t] = q * echo[t - 1] + (1 - q) * n[t - 1]
        for rate in np.linspace(0, 1.5, 61):
            total = 0.0
            for y in np.unique(year):
                k, s = n[year == y], rate * echo[year == y]
                low, high = 0.0, k.sum() / len(k) + 1e-9
                for _ in range(40):
                    level = (low + high) / 2
                    slope = (k[k > 0] / np.maximum(level + s[k > 0], 1e-12)).sum() - len(k)
                    low, high = (level, high) if slope > 0 else (low, level)
                mean = np.maximum(high + s, 1e-12)
                total += (k * np.log(mean) - mean).sum()
            best = max(best, total)
    return best - sum(math.lgamma(k + 1) for k in n)


def test_contagion_reaches_the_greatest_likelihood(spark):
    rng, data, eventid = random.Random(3), [], 0
    for country, follow in ((1, 0.7), (2, 0.0)):
        queue = [rng.randrange(730) for _ in range(60)]
        while queue:
            day, eventid = queue.pop(), eventid + 1
            when = date(2001, 1, 1) + timedelta(day)
            data.append({"eventid": eventid, "iyear": when.year, "imonth": when.month,
                         "iday": when.day, "country": country})
            if rng.random() < follow and day < 720:
                queue.append(day + 1 + min(9, int(rng.expovariate(0.5))))
    odd = [data[0], {"eventid": 9999, "iyear": 1990, "imonth": 2, "iday": 30, "country": 1},
           {"eventid": 9998, "iyear": 1990, "imonth": 2, "iday": 3, "country": 77}]
    found = rows(contagion.attack_contagion_rates(records(spark, data + odd), countries(spark)))
    assert [r[:2] for r in found] == COUNTRIES[:2]
    assert found[0][3] > found[1][3] + 0.2
    days = [date(2001, 1, 1) + timedelta(i) for i in range(730)]
    for country, _, attacks, _, delay, likelihood in found:
        own = [date(d["iyear"], d["imonth"], d["iday"]) for d in data if d["country"] == country]
        n = np.array([own.count(day) for day in days])
        best = greatest_likelihood(n, np.array([day.year for day in days]))
        assert attacks == len(own) and 1 <= delay <= 365
        assert likelihood >= best - 0.001 * abs(best)
    assert rows(contagion.attack_contagion_rates(records(spark, []), countries(spark))) == []


def test_clusters_match_a_search_of_all_windows(spark):
    rng = random.Random(8)
    data = [{"eventid": i, "iyear": 2000 + rng.randrange(2), "imonth": rng.randrange(0, 13),
             "latitude": rng.choice([10.1, 10.6, 11.2, 60.0]), "longitude": rng.choice(
                 [20.1, 20.7, 179.9, -179.9, 180.0])} for i in range(150)]
    data += [{"eventid": 200 + i, "iyear": 2001, "imonth": 5, "latitude": 10.2, "longitude": 20.2}
             for i in range(30)] + data[:9]
    found = rows(clusters.significant_attack_clusters(records(spark, data)))

    attacks = {(d["eventid"], math.floor(d["latitude"] * 2) / 2,
                math.floor((-180 if d["longitude"] == 180 else d["longitude"]) * 2) / 2,
                d["iyear"] * 12 + d["imonth"] - 1) for d in data if d["imonth"]}
    total = len(attacks)
    cells = sorted({a[1:3] for a in attacks})
    assert [r[:2] for r in found] == cells
    for lat, lon, radius, first, months, n, expected, score, p in found:
        best = 0.0
        for size in (0, 60, 120):
            zone = {c for c in cells if kilometres((lat + .25, lon + .25),
                                                   (c[0] + .25, c[1] + .25)) <= size}
            for start in range(24000, 24024):
                for length in range(1, 13):
                    inside = [a for a in attacks if start <= a[3] < start + length]
                    c = sum(a[1:3] in zone for a in inside)
                    e = sum(a[1:3] in zone for a in attacks) * len(inside) / total
                    value = 0.0 if c <= e else c * math.log(c / e) + (
                        (total - c) * math.log((total - c) / (total - e)) if c < total else 0)
                    best = max(best, value)
                    if (size, start, length) == (radius, first.year * 12 + first.month - 1, months):
                        assert (n, pytest.approx(expected)) == (c, e)
                        assert score == pytest.approx(value)
        assert score == pytest.approx(best)
    surge = next(r for r in found if r[:2] == (10.0, 20.0))
    assert surge[3] == date(2001, 5, 1) and surge[8] == 0.01
    assert max(r[8] for r in found) > 0.3
    assert rows(clusters.significant_attack_clusters(records(spark, []))) == []


def test_months_are_shuffled_alike_however_many_attacks(monkeypatch):
    cells, monthly = np.array([500, 30, 1]), np.array([100, 0, 400, 31])
    for limit in (10 ** 6, 0):
        monkeypatch.setattr(clusters, "DEALT_SINGLY", limit)
        mean = np.zeros((3, 4))
        for seed in range(200):
            cell, month, n = clusters._shuffled(np.random.default_rng(seed), cells, monthly)
            dealt = np.zeros((3, 4), int)
            dealt[cell, month] = n
            assert (dealt.sum(1) == cells).all() and (dealt.sum(0) == monthly).all()
            mean += dealt / 200
        assert np.abs(mean - np.outer(cells, monthly) / 531).max() < 1.5


def test_shuffles_hold_few_zones_at_a_time():
    side, months = 40, 300
    at = np.arange(side * side)
    step = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]
    x, y = ((at // side)[:, None] + [s[0] for s in step], (at % side)[:, None] + [s[1] for s in step])
    inside = (x >= 0) & (x < side) & (y >= 0) & (y < side)
    pairs = np.array([np.broadcast_to(at[:, None], x.shape)[inside], (x * side + y)[inside]])
    run = clusters._simulate(np.full(len(at), 150), np.full(months, len(at) * 150 // months),
                             pairs, np.where(pairs[0] == pairs[1], 0.0, 100.0))
    tracemalloc.start()
    score = next(run(iter([pd.DataFrame({"id": [1]})])))["score"][0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert score > 0 and peak < 100 << 20


def test_regions_match_density_clustering_of_all_pairs(spark):
    rng = random.Random(4)
    centres = [(0.0, 179.98), (0.0, -179.98), (48.0, 2.0), (48.3, 2.0), (-90.0, 0.0)]
    data = []
    for i in range(330):
        # The last ones are second places of earlier attacks.
        lat, lon = rng.choice(centres) if i < 303 else (70.0, i / 2)
        if i % 4:
            lat = max(-90.0, lat + rng.gauss(0, .08))
            lon = max(-180.0, min(180.0, lon + rng.gauss(0, .1)))
        data.append({"eventid": i % 300, "latitude": lat, "longitude": lon})
    data += data[:20] + [{"eventid": 900, "latitude": 95.0, "longitude": 0.0}, {"eventid": 901}]
    places = defaultdict(set)
    for d in data[:330]:
        places[d["eventid"]].add((d["latitude"], d["longitude"]))
    near = {a: {b for b in places if any(kilometres(p, q) <= 10 for p in places[a]
                                         for q in places[b])} for a in places}
    dense = {a for a in near if len(near[a]) >= 10}
    region = {a: a for a in dense}
    for _ in dense:
        region = {a: min(region[b] for b in near[a] & dense) for a in dense}
    member = region | {a: min(region[b] for b in near[a] & dense)
                       for a in near if a not in dense and near[a] & dense}
    sizes = defaultdict(int)
    for r in member.values():
        sizes[r] += 1
    assert len(sizes) > 2 and len(member) > len(dense)
    found = rows(clusters.attack_density_regions(records(spark, data)))
    assert sorted(found) == sorted((a, r, a in dense, sizes[r]) for a, r in member.items())


def test_regions_of_a_crowded_city_write_no_pairs(spark):
    def written():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark)).rglob("*.parquet"))

    rng, before = random.Random(1), written()
    data = [{"eventid": i, "latitude": 48 + rng.random() / 50, "longitude": 2 + rng.random() / 50}
            for i in range(2000)]
    found = rows(clusters.attack_density_regions(records(spark, data)))
    assert sorted(found) == [(i, 0, True, 2000) for i in range(2000)]
    assert written() - before < 1 << 20


def test_risk_beats_simple_forecasts(spark):
    source = data_dir("sf0.1")
    found = risk.attack_risk_by_place(spark.read.parquet(f"{source}/attacks.parquet")).toPandas()
    found["at"] = found["year"] * 12 + found["month"]
    last = found["at"].max()
    assert found.loc[found["at"] == last, "attacked"].isna().all()
    assert found["at"].nunique() == 13 and found["risk"].between(0, 1).all()
    hits = {(round(r[0] * 2), round(r[1] * 2), r[2]) for r in rows(spark.read.parquet(
        f"{source}/attacks.parquet").where(
        "imonth > 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180").selectExpr(
        "floor(latitude * 2) / 2", "floor(if(longitude = 180, -180, longitude) * 2) / 2",
        "iyear * 12 + imonth"))}
    known = found[found["at"] < last]
    own, actual = [], []
    for lat, lon, at in known[["cell_lat", "cell_lon", "at"]].itertuples(index=False):
        cell = round(lat * 2), round(lon * 2)
        own.append(sum((*cell, at - back) in hits for back in range(1, 13)) / 12)
        actual.append((*cell, at) in hits)
    known = known.assign(own=own, actual=np.array(actual, float))
    assert (known["attacked"].astype(bool) == known["actual"].astype(bool)).all()
    known["everyone"] = known.groupby("at")["own"].transform("mean")
    error = {c: ((known[c] - known["actual"]) ** 2).mean() for c in ("risk", "own", "everyone")}
    assert error["risk"] < min(error["own"], error["everyone"])


def test_breaks_are_the_cheapest_cut():
    rng = random.Random(6)
    for _ in range(20):
        levels = np.log1p([rng.choice([1, 2, 30, 40]) for _ in range(9)])

        def price(cuts):
            return sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() + 2
                       for a, b in zip((0, *cuts), (*cuts, 9)))

        best = min(price(c) for n in range(9) for c in combinations(range(1, 9), n))
        assert price([a for a, _ in history.best_periods(levels, 2.0)][1:]) == pytest.approx(best)


def test_periods_cover_recorded_years(spark):
    data = [{"eventid": y * 100 + i, "iyear": y, "country": 1} for y in range(2000, 2010)
            if y != 2003 for i in range(1 if y < 2006 else 50)]
    data += [data[0], {"eventid": 1, "iyear": 2000, "country": 2},
             {"eventid": 1, "iyear": 1950, "country": 99}]
    found = rows(history.country_trend_breaks(records(spark, data), countries(spark)))
    assert found == [(1, "Aland", 2000, 2005, 5, 1.0), (1, "Aland", 2006, 2009, 200, 50.0),
                     (2, "Beland", 2000, 2009, 1, 1 / 9)]


def test_survival_of_few_groups(spark):
    spans = {"A": (2000, 2000), " a ": (2001, 2001), "B": (2000, 2002), "C": (2014, 2016),
             "D": (2000, 2016), "Unknown ": (1970, 2016), " ": (1970, 2016)}
    data = [{"eventid": i, "iyear": y, "gname": g} for i, (g, s) in enumerate(spans.items()) for y in s]
    found = rows(history.group_survival_curve(records(spark, data + data)))
    assert found == [(1, 4, 1, 0, 0.75), (2, 3, 1, 1, 0.5), (16, 1, 0, 1, 0.5)]


def test_cores_match_peeling(spark):
    rng = random.Random(9)
    names = [f"g{i}" for i in range(25)] + ["Unknown", None]
    pairs = [(rng.choice(names[:rng.choice([6, 27])]), rng.choice(names)) for _ in range(90)]
    data = [{"eventid": i, "gname": a, "gname2": b} for i, (a, b) in enumerate(pairs)]
    linked = defaultdict(set)
    for a, b in pairs:
        if a and b and "Unknown" not in (a, b) and a != b:
            linked[a].add(b)
            linked[b].add(a)
    core = {}
    for c in range(1, 25):
        left = set(linked)
        while weak := {a for a in left if len(linked[a] & left) < c}:
            left -= weak
        core |= dict.fromkeys(left, c)
    assert len(set(core.values())) > 2
    expected = sorted(((a, len(linked[a]), c) for a, c in core.items()), key=lambda r: (-r[2], r[0]))
    assert rows(links.core_of_group_network(records(spark, data))) == expected


def test_restored_records_feed_the_studies(spark, scratch):
    source = data_dir("sf0.001")
    found = jobs.records_as_of_date(spark, source, "2010-06-01 00:00:00", f"{scratch}/attacks.parquet")
    assert found.count() == jobs.attacks_per_year(spark, scratch).selectExpr("sum(attacks)").first()[0]
    always = jobs.records_as_of_date(spark, source, "2100-01-01 00:00:00").select("eventid")
    merged = jobs.apply_release_updates(spark, source).select("eventid")
    assert sorted(rows(always)) == sorted(rows(merged))
