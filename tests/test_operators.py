"""The shared operators on tables of other shapes, against DuckDB.

Running them on the event, order and nation tables shows that they take
column names and work on any DataFrame, not only on incident records.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from incidentlens.functions.columns import decade_bucket
from incidentlens.operators import (
    bottom_k,
    count_by,
    filter_equals,
    mode_per_group,
    sort_by,
    sum_by,
    top_k,
    top_k_per_group,
)
from tests.conftest import data_dir, rows


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.01")


def table(spark, src, name):
    return spark.read.parquet(os.path.join(src, f"{name}.parquet"))


def duck(src, sql):
    con = duckdb.connect()
    for name in ("events", "orders", "nation"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(src, name + '.parquet')}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def test_filter_equals(spark, src):
    got = filter_equals(table(spark, src, "events"), event_type="error", user_id=7)
    got = rows(got.select("event_id", "user_id", "event_type").orderBy("event_id"))
    want = duck(src, "SELECT event_id, user_id, event_type FROM events "
                     "WHERE event_type = 'error' AND user_id = 7 ORDER BY event_id")
    assert got == want


def test_decade_bucket(spark, src):
    orders = table(spark, src, "orders")
    got = rows(orders.select("o_orderkey", decade_bucket(F.year("o_orderdate")).alias("d"))
               .orderBy("o_orderkey"))
    want = duck(src, "SELECT o_orderkey, CAST(year(o_orderdate) - year(o_orderdate) % 10 "
                     "AS INTEGER) FROM orders ORDER BY o_orderkey")
    assert got == want


def test_count_by_composite_key(spark, src):
    got = rows(count_by(table(spark, src, "events"), ["user_id", "event_type"])
               .orderBy("user_id", "event_type"))
    want = duck(src, "SELECT user_id, event_type, count(*) FROM events "
                     "WHERE user_id IS NOT NULL AND event_type IS NOT NULL "
                     "GROUP BY 1, 2 ORDER BY 1, 2")
    assert got == want


def test_sum_by_grouped_and_global(spark, src):
    orders = table(spark, src, "orders").withColumn(
        "cents", F.round(F.col("o_totalprice") * 100).cast("bigint"))
    got = rows(sum_by(orders, "o_orderstatus", ["cents"]).orderBy("o_orderstatus"))
    want = duck(src, "SELECT o_orderstatus, CAST(sum(CAST(round(o_totalprice * 100) "
                     "AS BIGINT)) AS BIGINT) FROM orders WHERE o_orderstatus IS NOT NULL "
                     "GROUP BY 1 ORDER BY 1")
    assert got == want
    (total,), = rows(sum_by(orders, [], ["cents"]))
    assert total == sum(c for _, c in got) + sum(
        r[0] or 0 for r in duck(src, "SELECT CAST(round(o_totalprice * 100) AS BIGINT) "
                                     "FROM orders WHERE o_orderstatus IS NULL"))


def test_sort_by_mixed_directions(spark, src):
    got = rows(sort_by(table(spark, src, "nation").select("n_regionkey", "n_name"),
                       ["n_regionkey", "n_name"], descending=["n_regionkey"]))
    want = duck(src, "SELECT n_regionkey, n_name FROM nation "
                     "ORDER BY n_regionkey DESC NULLS LAST, n_name NULLS LAST")
    assert got == want


def test_top_and_bottom_k(spark, src):
    events = table(spark, src, "events").select("event_id", "value")
    assert rows(top_k(events, "value", 20, ["event_id"])) == duck(
        src, "SELECT event_id, value FROM events "
             "ORDER BY value DESC NULLS LAST, event_id LIMIT 20")
    assert rows(bottom_k(events, "value", 20, ["event_id"])) == duck(
        src, "SELECT event_id, value FROM events ORDER BY value NULLS LAST, event_id LIMIT 20")


def test_top_k_per_group(spark, src):
    events = table(spark, src, "events").select("event_type", "event_id", "value")
    got = rows(top_k_per_group(events, ["event_type"], "value", 5, ["event_id"])
               .orderBy("event_type", "rank"))
    want = duck(src, "SELECT event_type, event_id, value, CAST(rn AS INTEGER) FROM ("
                     "SELECT *, row_number() OVER (PARTITION BY event_type "
                     "ORDER BY value DESC NULLS LAST, event_id) AS rn FROM events) "
                     "WHERE rn <= 5 ORDER BY event_type NULLS LAST, rn")
    assert got == want


def test_mode_per_group(spark, src):
    got = rows(mode_per_group(table(spark, src, "events"), "user_id", "event_type")
               .orderBy("user_id"))
    want = duck(src, "SELECT user_id, event_type, n FROM ("
                     "SELECT user_id, event_type, count(*) AS n, row_number() OVER ("
                     "PARTITION BY user_id ORDER BY count(*) DESC, event_type) AS rn "
                     "FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL "
                     "GROUP BY 1, 2) WHERE rn = 1 ORDER BY user_id")
    assert got == want
