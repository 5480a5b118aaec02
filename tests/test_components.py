"""Connected components against a brute-force union-find on made-up graphs."""

from __future__ import annotations

import random

import pytest

from incidentlens.operators.components import component_sizes, connected_components
from incidentlens.plans import links
from tests.conftest import rows


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in edges if a is not None and b is not None and a != b for n in (a, b)}
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(70)]
    edges += [(5, 5), (7, None), (100, 101), (101, 102), (102, 103)]  # odd rows: loops, nulls
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = dict(rows(connected_components(df)))
    assert got == union_find(edges)


def test_long_chain_converges(spark):
    edges = [(i, i + 1) for i in range(1, 200)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = rows(component_sizes(connected_components(df)))
    assert {c for _, c, _ in got} == {1}
    assert {s for _, _, s in got} == {200}


def test_string_nodes(spark):
    edges = [("b", "a"), ("c", "b"), ("x", "y"), ("z", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    assert dict(rows(connected_components(df))) == {"a": "a", "b": "a", "c": "a",
                                                    "x": "x", "y": "x"}


def test_related_links_follow_the_rules(spark):
    # Made-up records: related lists with junk pieces, dangling and self ids.
    recs = [(10, "20, 30"), (20, None), (30, "x1, 99, 30"), (40, " 50 "), (50, ""),
            (60, "70,"), (10, "20")]
    df = spark.createDataFrame(recs, "eventid bigint, related string")
    got = rows(links.related_incident_clusters(df))
    assert got == [(10, 10, 3), (20, 10, 3), (30, 10, 3), (40, 40, 2), (50, 40, 2)]


def test_co_attack_components_skip_unknown(spark):
    recs = [("A", "B"), ("B", "C"), ("Unknown", "D"), ("E", None), ("F", "F"), ("G", "H")]
    df = spark.createDataFrame(recs, "gname string, gname2 string")
    got = rows(links.group_co_attack_components(df))
    assert got == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("G", "G", 2), ("H", "G", 2)]
