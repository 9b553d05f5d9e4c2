"""Geographic models over listing positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.spatial import within_distance
from starling.sources import tables

NEARBY_METRES = 25.0


def nearby_listing_pairs(snapshots: DataFrame, run_label: str, max_m: float = NEARBY_METRES) -> DataFrame:
    """Pairs of different listings of one run at most ``max_m`` metres apart.

    Positions are the distinct (id, latitude, longitude, host_id) of the run.
    A pair's distance is the least over all positions of the two ids;
    ``same_host`` is true when the two ids share a non-NULL host id among those
    rows.  The found position pairs are joined with the hosts of their first id
    and then, on (second id, host), with the hosts of their second id; one
    aggregation per id pair then takes the least distance and whether any host
    matched.  The distance join runs once, and the host check costs in
    proportion to the pairs found, not to the size of any host's portfolio.
    """
    positions = (
        snapshots.where(
            (F.col("run_label") == run_label)
            & F.col("id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        )
        .select("id", "latitude", "longitude", "host_id")
        .distinct()
    )
    near = within_distance(positions.select("id", "latitude", "longitude").distinct(), "id", "latitude", "longitude", max_m)
    hosts = positions.where(F.col("host_id").isNotNull()).select("id", "host_id").distinct()
    hosts_a = hosts.select(F.col("id").alias("key_a"), F.col("host_id").alias("_host"))
    hosts_b = hosts.select(F.col("id").alias("key_b"), F.col("host_id").alias("_host"), F.lit(True).alias("_shared"))
    checked = near.join(hosts_a, "key_a", "left").join(hosts_b, ["key_b", "_host"], "left")
    pairs = checked.groupBy("key_a", "key_b").agg(
        F.min("distance_m").alias("distance_m"),
        F.coalesce(F.max("_shared"), F.lit(False)).alias("same_host"),
    )
    return pairs.select(F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "distance_m", "same_host")


def nearby_listing_pairs_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Nearby pairs in the latest run."""
    snapshots = tables.listing_snapshots(spark, base)
    return nearby_listing_pairs(snapshots, tables.latest_run(snapshots))


NEARBY_LISTING_PAIRS_SQL = """
WITH pos AS (
  SELECT DISTINCT id, latitude, longitude, host_id FROM listing_snapshots
  WHERE run_label = (SELECT max(run_label) FROM listing_snapshots)
    AND id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT a.id AS id_a, b.id AS id_b,
         2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS dist
  FROM pos a JOIN pos b ON a.id < b.id),
pairs AS (SELECT id_a, id_b, min(dist) AS distance_m FROM d GROUP BY 1, 2 HAVING min(dist) <= 25),
hosts AS (SELECT DISTINCT id, host_id FROM pos WHERE host_id IS NOT NULL)
SELECT p.id_a, p.id_b, p.distance_m,
       EXISTS (SELECT 1 FROM hosts ha JOIN hosts hb ON ha.host_id = hb.host_id
               WHERE ha.id = p.id_a AND hb.id = p.id_b) AS same_host
FROM pairs p
"""
