"""Streaming jobs over listing snapshot rows landing as Parquet files.

Upstream systems drop snapshot rows into a landing folder as Parquet files,
in arrival order.  Every job here reads that folder with Structured Streaming
and keeps its progress in a checkpoint folder, so a job stopped at any point
and started again with the same checkpoint resumes at the first unprocessed
file:

* :func:`start_raw_ingest` appends every row to a store partitioned by
  run_label through the file sink, whose commit log makes each micro-batch
  land exactly once, a replayed batch included;
* :func:`start_run_counts` counts rows per run in event time (the run's own
  time), dropping rows that arrive after the watermark has passed their run;
* :func:`start_latest_state` keeps a table with the newest row of every
  listing, merged per micro-batch; the merge takes a maximum per id, so a
  replayed batch or a late row of an older run changes nothing.

Each ``start_*`` function returns the running query.  By default it drains
what has landed so far and stops (``run_to_end`` waits for that), which is
how a scheduled job runs it; with ``every`` (a processing-time interval such
as ``"1 minute"``) it keeps polling the landing folder until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starling.functions.dates import run_time
from starling.schemas import LISTING_ATTRIBUTES, LISTING_COLUMNS, LISTING_SCHEMA
from starling.sources import catalog

# A snapshot row as landed: run label, ingestion time, then the 16 listing columns.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("run_label", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
        *LISTING_SCHEMA.fields,
    ]
)

SNAPSHOT_COLUMNS = ["run_label", "ingested_at", *LISTING_COLUMNS]


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of snapshot rows, oldest files first."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def _trigger(writer, every: str | None):
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"stream {query.name} failed: {failure}")


# ---------------------------------------------------------------------------
# Raw store partitioned by run.

def start_raw_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append every landed row, unchanged, to ``store`` partitioned by run_label.

    A late row carries its own run_label, so it lands in its run's folder.
    """
    rows = read_landing(spark, landing, files_per_batch)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .partitionBy("run_label")
        .outputMode("append")
    )
    return _trigger(writer, every).start()


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The raw store read back through its commit log, columns in landing order."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(store).select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------------------
# Row counts per run in event time.

RUN_COUNT_COLUMNS = ["run_label", "run_time", "row_count"]
RUN_STATE_PARTITIONS = 8


def _upsert_by_key(spark: SparkSession, updates: DataFrame, name: str, root: str, key: list[str]) -> None:
    """Replace the rows of table ``name`` whose ``key`` appears in ``updates``."""
    if spark.catalog.tableExists(name):
        kept = spark.table(name).join(updates.select(*key), key, "left_anti")
        merged = kept.unionByName(updates)
    else:
        merged = updates
    catalog.full_refresh_load(spark, merged, name, root)


def start_run_counts(
    spark: SparkSession,
    landing: str,
    name: str,
    root: str,
    checkpoint: str,
    delay: str = "7 days",
    files_per_batch: int | None = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Count rows per run into table ``name``, dropping rows later than the watermark.

    The event time of a row is its run's time, read from the run label.  The
    watermark trails the newest run time seen by ``delay``; a row of an older
    run that arrives after that is not counted.  Spark judges lateness against
    the watermark of the previous micro-batch, so a row is dropped once two
    batches have passed a run time more than ``delay`` newer than its own.
    Each micro-batch emits the runs whose counts changed (update mode) and the
    table takes the new counts, so replaying a batch writes the same values
    again.

    The state has one row per run, and rows are counted before they are sent,
    so a few partitions hold it however many rows arrive.  Each further one
    would cost every micro-batch a task and a state file.
    """
    rows = read_landing(spark, landing, files_per_batch).select(
        "run_label", run_time(F.col("run_label")).cast("timestamp").alias("run_time")
    )
    counts = (
        rows.withWatermark("run_time", delay)
        .groupBy("run_label", "run_time")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(*RUN_COUNT_COLUMNS).persist()  # read twice, but counted once
        _upsert_by_key(spark, updates, name, root, ["run_label"])
        updates.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), RUN_STATE_PARTITIONS)))
    try:
        return _trigger(writer, every).start()  # the query keeps the settings it is started with
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


# ---------------------------------------------------------------------------
# Newest known row of every listing.

LATEST_COLUMNS = ["id", "run_label", "ingested_at", *LISTING_ATTRIBUTES]


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per non-NULL id: greatest run_label, then ingested_at, then the row (NULL lowest)."""
    order = ["run_label", "ingested_at", *LISTING_ATTRIBUTES]
    grouped = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("_w")
    )
    return grouped.select("id", *[F.col(f"_w.{c}").alias(c) for c in order])


def start_latest_state(
    spark: SparkSession,
    landing: str,
    name: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Keep table ``name`` holding the newest row of every listing id.

    The rows of each micro-batch and of the table are reduced to one row per id
    together, then the table is switched to the result.
    """
    rows = read_landing(spark, landing, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = batch.select(*LATEST_COLUMNS)
        if spark.catalog.tableExists(name):
            known = spark.table(name).select(*LATEST_COLUMNS).unionByName(known)
        catalog.full_refresh_load(spark, newest_rows(known).select(*LATEST_COLUMNS), name, root)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, every).start()
