"""Dimensional-model operators: distinct rows, surrogate keys and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import checkpoint_dir

SMALL_DIMENSION = 100_000


def distinct_rows(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """SELECT DISTINCT over ``columns`` (all by default); NULLs compare equal.

    Spark plans this as a partial hash aggregate before the shuffle and a final
    one after it, so repeated rows are dropped map-side.
    """
    return (frame.select(*columns) if columns else frame).distinct()


def _sort_keys(order_by: Sequence[str], nulls_last: bool) -> list[Column]:
    return [F.asc_nulls_last(c) if nulls_last else F.asc_nulls_first(c) for c in order_by]


def number_small(
    frame: DataFrame, order_by: Sequence[str], name: str, nulls_last: bool = True
) -> DataFrame:
    """Number rows 1..N with ``row_number`` over one global ordering.

    A window without a partition runs in a single task, so this is only for
    inputs whose size is bounded by design (distinct areas, room types).  Text
    orders by UTF-8 bytes, which is Unicode code point order; NULLs sort last.
    """
    window = Window.orderBy(*_sort_keys(order_by, nulls_last))
    return frame.select(F.row_number().over(window).cast("long").alias(name), *frame.columns)


def number_distributed(
    frame: DataFrame,
    order_by: Sequence[str],
    name: str,
    nulls_last: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N in ``order_by`` order without funnelling them into one task.

    The rows are range-partitioned and sorted, a position inside each partition
    is taken, and the sorted result is checkpointed to the session's shared
    checkpoint folder so that the partition contents are fixed.  The per-partition
    row counts (one row per partition) give each partition's offset, added back
    through a broadcast join whose size is the partition count.  ``order_by``
    must identify rows uniquely for the numbering to be deterministic.
    """
    checkpoint_dir(frame.sparkSession)
    keys = _sort_keys(order_by, nulls_last)
    n = partitions or int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        frame.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    # monotonically_increasing_id is (partition << 33) + position in the partition.
    ordered = ordered.withColumn(
        "_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return ordered.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(name), *frame.columns
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """``frame``, built now and marked for broadcast if it has up to ``SMALL_DIMENSION`` rows, else as it is."""
    rows = frame.limit(SMALL_DIMENSION + 1).collect()
    if len(rows) > SMALL_DIMENSION:
        return frame
    return F.broadcast(frame.sparkSession.createDataFrame(rows, frame.schema))


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    key: str,
) -> DataFrame:
    """Left equi-join that adds ``dim.key`` to each fact row.

    Keys are compared with ``=``, so a NULL in any compared column matches
    nothing and yields a NULL key even when the dimension holds a NULL member.
    A dimension of up to ``SMALL_DIMENSION`` rows is built first and broadcast,
    so the fact rows stay where they are; a larger one is joined by shuffle.
    """
    renamed = broadcast_if_small(dim.select(F.col(key), *[F.col(c).alias(f"_dim_{c}") for c in on]))
    condition = [fact[c] == renamed[f"_dim_{c}"] for c in on]
    joined = fact.join(renamed, condition, "left")
    return joined.drop(*[f"_dim_{c}" for c in on])
