"""Keeping texts from being computed twice or sent for nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import scratch_root

FILTER_WORDS = 1 << 17


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new folder on shared storage and read it back."""
    spark = frame.sparkSession
    folder = scratch_root(spark, purpose)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def with_likely(rows: DataFrame, wanted: DataFrame, key: str, name: str) -> DataFrame:
    """Add the column ``name``: true if the row's ``key`` is in ``wanted``, and for few other rows.

    Keys are hashed to the bits of ``FILTER_WORDS`` numbers, which is all that is
    broadcast however many keys there are.  So rows with long texts that need no
    join can be told where they are read, and are not sent over the network.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(64 * FILTER_WORDS))
    bit = F.expr(f"shiftleft(1L, int(pmod(xxhash64(`{key}`), {64 * FILTER_WORDS}L) % 64))")
    word = F.floor(slot / 64)
    bits = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    found = rows.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    return found.select(*rows.columns, F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)).alias(name))
