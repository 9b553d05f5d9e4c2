"""Hand-sized edge cases, invariants of the star schema and loads, and plan shape."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from starling.functions.text import title_case
from starling.operators.dimensional import number_distributed
from starling.plans import  species
from starling.schemas import LISTING_COLUMNS, LISTING_SCHEMA
from starling.sources import catalog, rest, tables


def _row(id_, host_id, host_name, group, hood, room, price, avail):
    values = dict.fromkeys(LISTING_COLUMNS)
    values.update(id=id_, name="flat", host_id=host_id, host_name=host_name, neighbourhood_group=group,
                  neighbourhood=hood, latitude=40.7, longitude=-73.9, room_type=room, price=price,
                  minimum_nights=1, number_of_reviews=0, last_review=None, reviews_per_month=None,
                  calculated_host_listings_count=1, availability_365=avail)
    return tuple(values[c] for c in LISTING_COLUMNS)


# Made-up listing rows covering repeats, NULL keys, a NULL area and out-of-range values.
STAR_ROWS = [
    _row(1, 10, "Ana", "Brooklyn", "Bushwick", "Private room", 0, 365),
    _row(1, 10, "Ana", "Brooklyn", "Bushwick", "Private room", 0, 365),
    _row(2, 10, "Anna", "Queens", "Astoria", "Entire home/apt", -1, 366),
    _row(3, None, "Bo", None, "Astoria", None, None, 0),
    _row(None, 11, None, "Queens", None, "Private room", 80, -1),
]


@pytest.fixture()
def staging(spark):
    return spark.createDataFrame(STAR_ROWS, LISTING_SCHEMA)


@pytest.mark.parametrize("text, expected", [
    ("mr-mime", "Mr-Mime"), ("farfetch'd", "Farfetch'D"), ("a_b", "A_B"), ("ÉLAN-vital", "Élan-Vital"),
    ("grass, poison", "Grass, Poison"), ("2nd x2y", "2nd X2y"), ("", ""), (None, None),
])
def test_title_case(spark, text, expected):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(title_case("t").alias("x")).first().x == expected


def test_key_splitting(spark):
    lists = spark.createDataFrame([(1, ""), (2, "a, b,a")], "list_id long, keys string")
    got = [(r.list_id, r.position, r.key) for r in rest.split_keys(lists).orderBy("list_id", "position").collect()]
    assert got == [(2, 0, "a"), (2, 1, " b"), (2, 2, "a")]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_keys_do_not_depend_on_partitioning(spark, partitions):
    ids = spark.range(0, 500, 7).select((F.col("id") * 13 % 997).alias("v")).repartition(partitions)
    got = number_distributed(ids, ["v"], "k", partitions=partitions).collect()
    ordered = sorted(got, key=lambda r: r.v)
    assert [r.k for r in ordered] == list(range(1, len(ordered) + 1))


def test_loading_twice_equals_loading_once_and_a_failed_load_keeps_rows(spark, staging, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS invariants")
    name, root = "invariants.stg", f"{scratch}/invariants"
    catalog.full_refresh_load(spark, staging, name, root)
    once = sorted(map(tuple, spark.table(name).collect()), key=str)
    catalog.full_refresh_load(spark, staging, name, root)
    assert sorted(map(tuple, spark.table(name).collect()), key=str) == once
    with pytest.raises(ValueError):
        catalog.full_refresh_load(spark, staging.drop("price"), name, root)
    assert sorted(map(tuple, spark.table(name).collect()), key=str) == once


def _assert_keys_name_their_own_rows(snapshots, fact, locations, room_types):
    """Joined back to the dimensions, the fact holds the snapshot rows: same areas and room types, as often."""
    run = ["run_label"] if "run_label" in fact.columns else []
    named = fact.join(locations, [*run, "location_id"], "left").join(room_types, [*run, "room_type_id"], "left")
    columns = [*run, "listing_id", "host_id", "neighbourhood_group", "neighbourhood", "room_type", "price", "last_review"]
    area_known = F.col("neighbourhood_group").isNotNull() & F.col("neighbourhood").isNotNull()
    rows = snapshots.withColumn("listing_id", F.col("id"))
    # A NULL in either part of the area matches nothing.
    for part in ("neighbourhood_group", "neighbourhood"):
        rows = rows.withColumn(f"_{part}", F.when(area_known, F.col(part)))
    rows = rows.drop("neighbourhood_group", "neighbourhood").withColumnsRenamed(
        {"_neighbourhood_group": "neighbourhood_group", "_neighbourhood": "neighbourhood"}
    )
    got, want = named.select(*columns), rows.select(*columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _failing(frame):
    """The rows of ``frame``, of which the last cannot be written."""
    return frame.withColumn("price", F.when(F.col("id").isNull(), F.raise_error(F.lit("disk full")).cast("long")).otherwise(F.col("price")))


def test_refined_species_are_written_by_list(spark, data_root, scratch):
    staging = species.staging_rows(tables.species_responses(spark, f"{data_root}/sf0.001"), keep=["list_id"])
    folder = f"{scratch}/refined"
    refined = species.write_species_refined(staging, folder)
    lists = {r[0] for r in refined.select("list_id").distinct().collect()}
    assert {int(name.partition("=")[2]) for name in os.listdir(folder) if name.startswith("list_id=")} == lists


def test_run_filter_reaches_the_scan(spark, data_root):
    snapshots = tables.listing_snapshots(spark, f"{data_root}/sf0.001")
    plan = tables.run_rows(snapshots, "20250103_032435")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(run_label), EqualTo(run_label,20250103_032435)]" in plan
