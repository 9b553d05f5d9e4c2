"""Approximate reports: distinct hosts, price quantiles and heavy-hitter hosts.

Each report trades exactness for a bounded error and a fixed amount of state
per group, so its cost stays flat as the number of rows per group grows:

* distinct hosts per run and area use HyperLogLog++ sketches
  (``approx_count_distinct``), merged map-side before the shuffle;
* price quantiles per run and room type use Spark's quantile summaries
  (``percentile_approx``), also merged map-side;
* hosts holding at least a given share of all rows come from a frequent-items
  sketch (``approx_top_k``), read in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.sources import tables

# Relative standard deviation of the HyperLogLog++ sketches: with 1% the
# estimates stay well inside a 5% error bound.
DISTINCT_RSD = 0.01

# Quantile summaries keep a rank error of at most 1 / accuracy of the group.
QUANTILE_ACCURACY = 1000

# Items the frequent-items sketch keeps count of.
TRACKED_HOSTS = 8192


def approx_distinct_hosts(snapshots: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct host ids per (run_label, neighbourhood_group)."""
    hosted = snapshots.where(F.col("host_id").isNotNull())
    return hosted.groupBy("run_label", "neighbourhood_group").agg(
        F.approx_count_distinct("host_id", rsd).cast("long").alias("hosts_estimate")
    )


def approx_price_quantiles(snapshots: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of price per (run_label, room_type)."""
    priced = snapshots.where(F.col("price").isNotNull() & F.col("room_type").isNotNull())
    grouped = priced.groupBy("run_label", "room_type").agg(
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return grouped.select(
        "run_label", "room_type",
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_heavy_hitter_hosts(snapshots: DataFrame, share: float = 0.01, tracked: int = TRACKED_HOSTS) -> DataFrame:
    """Hosts holding at least ``share`` of the rows with a host id, with estimated row counts.

    A sketch of ``tracked`` items misjudges a count by less than 3.5 N / tracked
    rows.  The cut-off is lowered by that bound, so every host at or above
    ``share`` is reported.
    """
    slack = 3.5 / tracked
    most = int(1 / (share - slack)) + 1
    sketch = snapshots.agg(F.expr(f"approx_top_k(host_id, {2 * most}, {tracked})").alias("top"), F.count("host_id").alias("n"))
    found = sketch.select("n", F.explode("top").alias("host")).where("host.item IS NOT NULL")
    return found.where(F.col("host.count") >= F.col("n") * (share - slack)).select(
        F.col("host.item").alias("host_id"), F.col("host.count").cast("long").alias("rows_estimate")
    )


def approx_distinct_hosts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_hosts(tables.listing_snapshots(spark, base))


def approx_price_quantiles_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return approx_price_quantiles(tables.listing_snapshots(spark, base))


def approx_heavy_hitter_hosts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return approx_heavy_hitter_hosts(tables.listing_snapshots(spark, base))
