"""Host accounts by their names: near-identical ones, and the names a listing was offered under."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import fold_spacing
from starling.operators.spelling import one_edit_apart
from starling.plans.history import HOST_NAME_HISTORY_SQL, LISTING_HISTORY_SCD2_SQL, fold_versions, host_name_history
from starling.session import scratch_root
from starling.sources import tables

HOT_SHARE = 200  # a host with more than one in this many versions is spread over tasks
SPREAD = 32


def similar_host_names(snapshots: DataFrame) -> DataFrame:
    """Pairs of host names one typing error apart, with the hosts that use each and both.

    Names are compared in lower case, with single spaces and none at the ends.
    """
    used = snapshots.where("host_id IS NOT NULL AND host_name IS NOT NULL").select(fold_spacing("host_name").alias("name"), "host_id").where("name <> ''").distinct()
    hosts = used.groupBy("name").agg(F.count("*").alias("hosts"))
    pairs = one_edit_apart(hosts, "name").toDF("name_a", "name_b")
    a = pairs.join(used.withColumnRenamed("name", "name_a"), "name_a")
    both = a.join(used.withColumnRenamed("name", "name_b"), ["name_b", "host_id"]).groupBy("name_a", "name_b").agg(F.count("*").alias("shared_hosts"))
    for side in "ab":
        pairs = pairs.join(hosts.select(F.col("name").alias(f"name_{side}"), F.col("hosts").alias(f"hosts_{side}")), f"name_{side}")
    counted = pairs.join(both, ["name_a", "name_b"], "left")
    return counted.select("name_a", "name_b", "hosts_a", "hosts_b", F.coalesce("shared_hosts", F.lit(0).cast("long")).alias("shared_hosts"))


def similar_host_names_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return similar_host_names(tables.listing_snapshots(spark, base))


def listing_version_host_names(versions: DataFrame, names: DataFrame) -> DataFrame:
    """The host names under which each listing version was on offer, and from when to when.

    Both histories have ``host_id``, ``valid_from`` and ``valid_to`` (null: no end).  They
    are joined by host, and periods that overlap remain.  A host has few names but may
    have very many listing versions: those of the largest hosts are spread over tasks,
    with a copy of the names for each.  There are fewer than ``HOT_SHARE`` such hosts.
    The versions are read more than once, so the few columns needed here are written
    first, under the session's checkpoint folder.
    """
    listed = versions.where("host_id IS NOT NULL").select("id", "host_id", F.col("valid_from").alias("listing_valid_from"), F.col("valid_to").alias("listing_valid_to"))
    folder = scratch_root(listed.sparkSession, "listed-versions")
    listed.write.parquet(folder)
    listed = listed.sparkSession.read.schema(listed.schema).parquet(folder)
    sizes = listed.groupBy("host_id").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(sizes.where(F.col("n") * HOT_SHARE > total).select("host_id", F.lit(SPREAD).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    listed = listed.join(hot, "host_id", "left").withColumn("part", F.pmod(F.xxhash64("id", "listing_valid_from"), parts)).drop("parts")
    named = names.select("host_id", "host_name", F.col("valid_from").alias("name_valid_from"), F.col("valid_to").alias("name_valid_to"))
    named = named.join(hot, "host_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))).drop("parts")
    overlap = "(listing_valid_to IS NULL OR name_valid_from < listing_valid_to) AND (name_valid_to IS NULL OR listing_valid_from < name_valid_to)"
    return listed.join(named, ["host_id", "part"]).where(overlap).select(
        "id", "listing_valid_from", "name_valid_from", "host_id", "host_name",
        F.greatest("listing_valid_from", "name_valid_from").alias("valid_from"),
        F.least("listing_valid_to", "name_valid_to").alias("valid_to"),
    )


def listing_version_host_names_from_tables(spark: SparkSession, base: str) -> DataFrame:
    snapshots = tables.listing_snapshots(spark, base)
    return listing_version_host_names(fold_versions(snapshots), host_name_history(snapshots))


LISTING_VERSION_HOST_NAMES_SQL = f"""
WITH versions AS ({LISTING_HISTORY_SCD2_SQL}), names AS ({HOST_NAME_HISTORY_SQL})
SELECT v.id, v.valid_from AS listing_valid_from, n.valid_from AS name_valid_from, v.host_id, n.host_name,
       greatest(v.valid_from, n.valid_from) AS valid_from, least(v.valid_to, n.valid_to) AS valid_to
FROM versions v JOIN names n ON v.host_id = n.host_id
  AND n.valid_from < coalesce(v.valid_to, '~') AND v.valid_from < coalesce(n.valid_to, '~')
"""
