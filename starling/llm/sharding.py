"""Random order for a corpus that fits in no memory, written as shards of equal row counts.

Two passes over the data.  The first scatters the rows by a seeded hash of
their id into buckets small enough for one task's memory.  The second permutes
each bucket with Spark's ``shuffle`` (a Fisher-Yates pass over an array) and
writes it.  The buckets laid end to end are one random order of all rows; the
shards are equal stretches of it.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starling.session import scratch_root
from starling.sources.tables import read_table

ROW_BYTES = 8


def row_bytes(text: str = "text"):
    """Bytes a row takes: its text in UTF-8 (null: none) and its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def write_shuffled_shards(
    docs: DataFrame, folder: str, shards: int = 24, bucket_bytes: int = 8 << 20, seed: int = 1729
) -> DataFrame:
    """Write the ``doc_id`` and ``text`` of all rows, in random order, as ``shards`` shards.

    Returns the written table: ``doc_id``, ``text``, ``slot`` (0, 1, ... in each
    shard) and ``shard``, the partition folder.  Shards differ by one row at
    most.  Null texts, null ids and repeated rows are rows like any other, other
    columns are left out, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    total, size = rows.agg(F.count("*"), F.sum(row_bytes())).first()
    buckets = max(1, ceil((size or 0) / bucket_bytes))
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)))

    before = W.orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    first_places = (
        scattered.groupBy("bucket")
        .count()
        .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    shuffled = (
        scattered.repartition(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("doc_id", "text"))).alias("rows"))
        .join(first_places, "bucket")
        .select("first", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("at", "row"))
    )
    place = F.col("first") + F.col("at")
    total = max(total, 1)
    ordered = shuffled.select("row.doc_id", "row.text", place.alias("place")).withColumn(
        "shard", F.expr(f"int(place * {shards} div {total})")
    )
    (
        ordered.withColumn("slot", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}"))
        .select("doc_id", "text", "slot", "shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(folder)
    )
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(folder)


def shard_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Shuffle all documents into 24 shards and tell where each one was written."""
    docs = read_table(spark, base, "documents")
    written = write_shuffled_shards(docs, scratch_root(spark, "shards"))
    return written.select(
        "doc_id",
        row_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
