"""Readers of the landed input tables and the choice of a default run or list.

Every reader takes the folder holding the tables as an argument; a table named
``t`` is read from ``<base>/t.parquet``.  Filters on the returned DataFrames are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.schemas import LISTING_COLUMNS


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def listing_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_snapshots")


def listing_csv_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_csv_files")


def fetch_lists(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fetch_lists")


def species_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "species_responses")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quality_rules")


def run_rows(snapshots: DataFrame, run_label: str) -> DataFrame:
    """The 16 listing columns of one run's rows: that run's staging input."""
    return snapshots.where(F.col("run_label") == run_label).select(*LISTING_COLUMNS)


def latest_run(frame: DataFrame) -> str:
    """The greatest run label of a table (labels sort as times).

    A single aggregate over one column; only the one label reaches the driver.
    """
    label = frame.agg(F.max("run_label")).first()[0]
    if label is None:
        raise ValueError("the table holds no run")
    return label


def busiest_list(responses: DataFrame) -> int:
    """The list id with the most recorded responses, ties to the smallest id."""
    row = (
        responses.groupBy("list_id")
        .count()
        .orderBy(F.desc("count"), F.asc("list_id"))
        .first()
    )
    if row is None:
        raise ValueError("no responses recorded")
    return int(row["list_id"])
