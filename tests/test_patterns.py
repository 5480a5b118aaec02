"""Surges, campaigns and suggested groups on small records made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from incidentlens.plans import jobs, patterns
from tests.conftest import data_dir, rows

RECORD = "eventid long, iyear int, imonth int, iday int, country long, gname string"


def test_surges_compare_with_the_twelve_months_before(spark):
    countries = spark.createDataFrame([(1, "Aland")], "country long, country_txt string")
    months = [(2000, 1, 6), (2000, 12, 2), (2001, 1, 5), (2001, 2, 5), (2003, 1, 5), (2003, 2, 4)]
    records = [(y * 10000 + m * 100 + i, y, m, 0, 1, "A") for y, m, n in months for i in range(n)]
    records += [records[0], (7, 2001, 0, 0, 1, "A"), (8, 2001, 1, 0, 9999, "A")]
    found = patterns.country_attack_surges(spark.createDataFrame(records, RECORD), countries)
    assert rows(found) == [
        (1, "Aland", 2000, 1, 6, 0, False), (1, "Aland", 2000, 12, 2, 6, False),
        (1, "Aland", 2001, 1, 5, 8, True), (1, "Aland", 2001, 2, 5, 7, True),
        (1, "Aland", 2003, 1, 5, 0, True), (1, "Aland", 2003, 2, 4, 5, False)]


def test_campaigns_end_with_a_long_pause(spark):
    records = [(1, 2001, 1, 1, 1, "A"), (1, 2001, 1, 1, 1, "A"), (2, 2001, 1, 31, 1, "A"),
               (3, 2001, 3, 3, 1, "A"), (4, 2001, 2, 30, 1, "A"), (5, 2001, 2, 0, 1, "A"),
               (6, 2001, 1, 1, 1, " unknown\t"), (7, 2001, 1, 1, 1, None), (8, 2000, 2, 29, 1, "B")]
    found = patterns.group_attack_campaigns(spark.createDataFrame(records, RECORD))
    assert rows(found) == [("A", date(2001, 1, 1), date(2001, 1, 31), 2),
                           ("A", date(2001, 3, 3), date(2001, 3, 3), 1),
                           ("B", date(2000, 2, 29), date(2000, 2, 29), 1)]


def test_an_attack_does_not_suggest_its_own_group(spark):
    records = [(1, 2001, 1, 1, 1, "A"), (2, 2001, 1, 1, 1, "B"), (3, 2001, 1, 1, None, "Unknown"),
               (4, 2001, 1, 1, 2, "B")]
    found = patterns.suggest_perpetrator_groups(spark.createDataFrame(records, RECORD))
    assert {r[0]: r[2:] for r in rows(found)} == {
        1: ("B", 1.0), 2: ("A", 1.0), 3: ("B", 2 / 3), 4: ("A", 0.5)}
    alone = patterns.suggest_perpetrator_groups(spark.createDataFrame(records[:1], RECORD))
    assert rows(alone) == [(1, "A", None, None)]


def test_suggestions_match_the_most_frequent_group_of_the_country(spark):
    found = jobs.suggest_perpetrator_groups(spark, data_dir("sf0.1")).where(
        "known_group IS NOT NULL").selectExpr("avg(int(known_group = suggested_group))").first()[0]
    attacks = spark.read.parquet(f"{data_dir('sf0.1')}/attacks.parquet")
    attacks.createOrReplaceTempView("exported_attacks")
    frequent = spark.sql("""
        WITH known AS (SELECT eventid, min(gname) AS name, min(country) AS country
                       FROM exported_attacks WHERE lower(trim(gname)) <> 'unknown' GROUP BY eventid),
             counts AS (SELECT country, name, count(*) AS n FROM known GROUP BY country, name)
        SELECT sum(most) / sum(total)
        FROM (SELECT max(n) AS most, sum(n) AS total FROM counts GROUP BY country)""").first()[0]
    assert found >= 0.75 * frequent, (found, frequent)


def test_near_repeats_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    centres = [(0.0, 179.99), (0.0, -179.99), (89.98, 10.0), (89.98, -170.0), (48.0, 2.0)]
    records = [(400, date(2001, 1, 1), None, 2.0), (401, date(2001, 1, 1), 48.0, 181.0)]
    for i in range(400):
        lat, lon = rng.choice(centres)
        if i % 3:
            lat, lon = lat - rng.random() / 5, max(-180.0, min(180.0, lon + rng.random() / 5))
        # Some attacks have records of different days and places.
        records.append((i % 370, date(2001, 1, 1) + timedelta(rng.randrange(150)), lat, lon))
    table = spark.createDataFrame(
        [(e, d.year, d.month, d.day, lat, lon) for e, d, lat, lon in records + records[:50]],
        "eventid long, iyear int, imonth int, iday int, latitude double, longitude double")

    def kilometres(a, b):
        (p, q), (r, s) = ([math.radians(v) for v in x[2:]] for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    near = {r[0]: {} for r in records[2:]}
    for a in records[2:]:
        for b in records[2:]:
            days = (a[1] - b[1]).days
            if a[0] != b[0] and 1 <= days <= 30 and kilometres(a, b) <= 10:
                near[a[0]][b[0]] = min(days, near[a[0]].get(b[0], days))
    expected = {e: (len(o), min(o.values(), default=None)) for e, o in near.items()}
    assert sum(n for n, _ in expected.values()) > 100
    assert {r[0]: r[1:] for r in rows(patterns.near_repeat_attacks(table))} == expected


def shuffled_rows(plan) -> int:
    """Rows that the exchanges of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(
        shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_near_repeats_of_a_crowded_city_move_no_pairs(spark):
    rng = random.Random(2)
    # Made-up attacks, each at its own place.
    table = spark.createDataFrame(
        [(i, 2001, 1 + i % 2, 1 + i % 28, 48 + rng.random() / 50, 2 + rng.random() / 50)
         for i in range(1500)],
        "eventid long, iyear int, imonth int, iday int, latitude double, longitude double")
    found = patterns.near_repeat_attacks(table)
    query = found._jdf.queryExecution()
    found_rows = query.executedPlan().executeCollect()
    assert len(found_rows) == 1500
    assert 1500 < shuffled_rows(query.executedPlan()) < 40 * 1500
