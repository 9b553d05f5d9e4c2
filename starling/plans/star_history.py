"""One star schema over all runs: facts point to the listing and host versions of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators.dimensional import lookup_key
from starling.operators.versions import as_of, frequent_keys
from starling.plans.history import DIM_LOCATION_STABLE_KEYS_SQL, HOST_NAME_HISTORY_SQL, LISTING_HISTORY_SCD2_SQL, fold_versions, host_name_history, new_location_keys
from starling.session import scratch_root
from starling.sources import tables

MEASURES = ["price", "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month", "calculated_host_listings_count", "availability_365"]
FACT_COLUMNS = ["run_label", "listing_id", "listing_valid_from", "host_id", "host_valid_from", "location_id", "room_type_id", *MEASURES]


def room_type_keys(snapshots: DataFrame) -> DataFrame:
    """(room_type_id, room_type, first_run): numbered by first run, then by code point, so later runs only add keys."""
    kinds = snapshots.where("room_type IS NOT NULL").groupBy("room_type").agg(F.min("run_label").alias("first_run"))
    number = F.row_number().over(Window.orderBy("first_run", "room_type")).cast("long")  # a few values in all
    return kinds.select(number.alias("room_type_id"), "room_type", "first_run")


def star_schema_history_job(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Write four dimensions and the fact under ``root``, and return the fact.

    ``dim_listing`` and ``dim_host`` hold versions with their periods, ``dim_location`` and
    ``dim_room_type`` keys that span all runs.  The fact keeps every snapshot row, repeats
    included, and is partitioned by run.  ``root`` must be a new folder.  Keys that match
    nothing are null.
    """
    root = root.rstrip("/")
    ids, hosts = (frequent_keys(snapshots, key) for key in ("id", "host_id"))
    built = {
        "dim_listing": fold_versions(snapshots, frequent=ids),
        "dim_host": host_name_history(snapshots),
        "dim_location": new_location_keys(snapshots, None),
        "dim_room_type": room_type_keys(snapshots),
    }
    dims = {}
    for name, frame in built.items():
        frame.write.parquet(f"{root}/{name}")
        dims[name] = spark.read.schema(frame.schema).parquet(f"{root}/{name}")
    rows = snapshots.select("run_label", "id", "host_id", "neighbourhood_group", "neighbourhood", "room_type", *MEASURES)
    fact = lookup_key(rows, dims["dim_location"], ["neighbourhood_group", "neighbourhood"], "location_id")
    fact = lookup_key(fact, dims["dim_room_type"], ["room_type"], "room_type_id").drop("neighbourhood_group", "neighbourhood", "room_type")
    fact = as_of(fact, dims["dim_listing"], "id", "run_label", "listing_valid_from", ids)
    fact = as_of(fact, dims["dim_host"], "host_id", "run_label", "host_valid_from", hosts)
    fact = fact.withColumnRenamed("id", "listing_id").select(*FACT_COLUMNS)
    fact.hint("rebalance", "run_label").write.partitionBy("run_label").parquet(f"{root}/fact_listings")
    return spark.read.schema(fact.schema).parquet(f"{root}/fact_listings").select(*FACT_COLUMNS)


def listing_star_schema_history_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return star_schema_history_job(spark, tables.listing_snapshots(spark, base), scratch_root(spark, "star-history"))


LISTING_STAR_SCHEMA_HISTORY_SQL = f"""
WITH listing AS ({LISTING_HISTORY_SCD2_SQL}), host AS ({HOST_NAME_HISTORY_SQL}), location AS ({DIM_LOCATION_STABLE_KEYS_SQL}),
kind AS (
  SELECT room_type, row_number() OVER (ORDER BY first_run, room_type) AS room_type_id
  FROM (SELECT room_type, min(run_label) AS first_run FROM listing_snapshots WHERE room_type IS NOT NULL GROUP BY 1))
SELECT s.run_label, s.id AS listing_id, l.valid_from AS listing_valid_from, s.host_id, h.valid_from AS host_valid_from,
       p.location_id, k.room_type_id, {", ".join(f"s.{c}" for c in MEASURES)}
FROM listing_snapshots s
LEFT JOIN listing l ON l.id = s.id AND l.valid_from <= s.run_label AND s.run_label < coalesce(l.valid_to, '~')
LEFT JOIN host h ON h.host_id = s.host_id AND h.valid_from <= s.run_label AND s.run_label < coalesce(h.valid_to, '~')
LEFT JOIN location p ON p.neighbourhood_group = s.neighbourhood_group AND p.neighbourhood = s.neighbourhood
LEFT JOIN kind k ON k.room_type = s.room_type
"""
