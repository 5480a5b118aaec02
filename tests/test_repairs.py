"""Hand-worked cases: late files, long chains, restarts, spellings and estimates."""

from __future__ import annotations

import gzip
import os
import time

import pytest

from incidentlens.functions.text import place_key
from incidentlens.operators.components import connected_components
from incidentlens.plans import breakdowns, estimates, jobs, links
from incidentlens.sources.export import csv_scan, read_incidents
from incidentlens.sources.sink import csv_read_back, csv_sink
from incidentlens.streaming.jobs import stream_folder

from .conftest import rows


def test_streams_read_files_of_any_age(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name, days in (("new", 0), ("old", 10)):
        staged = os.path.join(scratch, name)
        spark.range(5).coalesce(1).write.parquet(staged)
        part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        target = os.path.join(landing, f"{name}.parquet")
        os.rename(os.path.join(staged, part), target)
        os.utime(target, (time.time() - days * 86400,) * 2)
        query = (stream_folder(spark, landing, "id long").writeStream.trigger(availableNow=True)
                 .option("checkpointLocation", os.path.join(scratch, "state"))
                 .format("parquet").start(os.path.join(scratch, "out")))
        query.awaitTermination()
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == 10


def test_long_chain_is_one_component(spark):
    # The smallest node stands next to the greatest, which is the slowest order.
    chain = [300, *range(1, 300)]
    edges = spark.createDataFrame([(0, 300), *zip(chain, chain[1:])], "src long, dst long")
    labels = rows(connected_components(edges))
    assert len(labels) == 301 and {label for _, label in labels} == {0}


def test_files_with_other_column_orders_are_joined_by_name(spark, scratch):
    for name, text in (("a", "x,y\n1,2\n"), ("b c", 'y,x\n"4\n",3\n'), ("d", "x,y\n5,6\n"),
                       ("e", "z,x\n8,7\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as file:
            file.write(text)
    with gzip.open(os.path.join(scratch, "f.csv.gz"), "wt") as file:
        file.write("y,x\n10,9\n")
    found = csv_scan(spark, scratch).select("x", "y", "z")
    assert sorted(rows(found)) == [("1", "2", None), ("3", "4\n", None), ("5", "6", None),
                                   ("7", None, "8"), ("9", "10", None)]


def test_empty_text_in_a_table_is_null(spark, scratch):
    columns = "eventid long, iyear int, country_txt string, city string, gname string"
    rest = "weaptype1_txt string, targtype1_txt string, nkill double, nwound double"
    data = [(1, 2000, "A", "", " ", "", None, 1.0, None), (2, 2000, "", "B", "g", "w", "t", 2.0, 1.0)]
    spark.createDataFrame(data, f"{columns}, {rest}").write.parquet(f"{scratch}/attacks.parquet")
    found = read_incidents(spark, scratch).select("country", "city", "group_name", "weapon_type")
    assert sorted(rows(found), key=str) == [("A", None, " ", None), (None, "B", "g", "w")]
    assert rows(jobs.most_attacked_cities(spark, scratch)) == [("B", 1)]
    assert rows(jobs.attacks_in_country(spark, scratch, "A")) == [(2000, 1)]


def test_empty_strings_survive_the_csv_round_trip(spark, scratch):
    data = [("a", ""), ("b", None), ("c", " x ")]
    csv_sink(spark.createDataFrame(data, "k string, v string"), os.path.join(scratch, "csv"))
    assert sorted(rows(csv_read_back(spark, os.path.join(scratch, "csv")))) == data


def test_spaces_of_all_kinds_are_trimmed(spark):
    cities = spark.createDataFrame([(" New  York\t",)], "city string")
    assert rows(cities.select(place_key("city"))) == [("new york",)]
    related = spark.createDataFrame([(1, "2,\t3"), (2, None), (3, None)],
                                    "eventid long, related string")
    assert sorted(rows(links.related_links(related).select("src", "dst"))) == [(1, 2), (1, 3)]


def test_small_groups_are_counted_within_a_tenth(spark):
    incidents = spark.range(36_000).selectExpr("string(id % 4000) AS country",
                                               "string(id) AS city")
    found = estimates.approx_distinct_cities_per_country(incidents)
    assert found.where("abs(cities - 9) > 0.9").count() == 0


def test_stopped_merge_does_not_block_the_next(spark, scratch):
    output = os.path.join(scratch, "merged")
    os.makedirs(f"{output}.staging-of-a-stopped-run")
    jobs._write_keyed(spark.createDataFrame([(2,), (1,)], "eventid long"), output)
    assert rows(spark.read.parquet(output).orderBy("eventid")) == [(1,), (2,)]


def test_success_and_cells_by_hand(spark):
    data = [("A", 1, -0.2, 180.0), ("A", 0, -0.2, -180.0), ("A", None, 0.2, 0.0),
            ("B", 1, 91.0, 0.0), (None, 1, None, 3.0)]
    df = spark.createDataFrame(
        data, "target_type string, success int, latitude double, longitude double")
    assert rows(breakdowns.attack_success_per_target_type(df)) == [
        ("A", 3, 1, 1 / 3), ("B", 1, 1, 1.0)]
    assert rows(breakdowns.attack_hotspot_cells(df)) == [(-0.5, -180.0, 2), (0.0, 0.0, 1)]


def test_countries_are_counted_by_code(spark):
    data = [(2011, "G", 1, "Peru"), (2012, "G", 1, "PERU "), (2013, "G", 2, "Chile")]
    df = spark.createDataFrame(data, "year int, group_name string, country_code long, "
                                     "country string")
    assert rows(breakdowns.group_country_spread_per_decade(df)) == [(2010, 1, "G", 3, 2)]
