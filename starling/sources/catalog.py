"""Catalog writes: views, full-refresh loads, rebuilt tables and partition overwrites.

Tables are Parquet folders registered in the session catalog.  A reload never
writes into the folder a table is reading: it writes a new version folder and
then points the table at it (``ALTER TABLE ... SET LOCATION``).  A failed write
therefore leaves the table and every view over it on the old rows, and views
defined in SQL resolve the new location on their next read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_literal(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_view(
    spark: SparkSession, name: str, query: DataFrame | str, source_view: str | None = None
) -> DataFrame:
    """Publish a query as a temporary view and return the view's DataFrame.

    ``query`` is SQL text, or a DataFrame over ``source_view`` whose column
    list is rendered as SQL text over that view.  Either way the view is
    defined in SQL, so it shows the source's rows as of each read rather than
    pinning the files that existed when it was made.
    """
    if isinstance(query, str):
        sql = query
    else:
        if source_view is None:
            raise ValueError("a DataFrame view needs the name of its source view")
        columns = ", ".join(f"`{c}`" for c in query.columns)
        sql = f"SELECT {columns} FROM {_quote(source_view)}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_quote(name)} AS {sql}")
    return spark.table(name)


def _version_path(root: str, name: str, label: str | None) -> str:
    tag = f"{label}-" if label else ""
    return f"{root.rstrip('/')}/{name.replace('.', '/')}/v-{tag}{uuid.uuid4().hex[:12]}"


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _create_external(spark: SparkSession, name: str, schema: StructType, location: str,
                     partition_by: list[str] | None = None) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ""
    if partition_by:
        parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({cols}) USING parquet{parts} LOCATION '{location}'"
    )


def full_refresh_load(
    spark: SparkSession, frame: DataFrame, name: str, root: str, label: str | None = None
) -> DataFrame:
    """Replace every row of table ``name`` with ``frame`` as one step.

    Columns are matched by name to the existing table's columns (a missing
    column fails before anything is written); the table keeps its definition.
    The table is created when absent.  The new rows go to a fresh version
    folder under ``root``; only after that write has committed does the table
    switch to it, so a failure part way keeps the old rows in full.
    """
    if _table_exists(spark, name):
        target = spark.table(name).schema
        missing = [f.name for f in target.fields if f.name not in frame.columns]
        if missing:
            raise ValueError(f"load into {name} lacks columns {missing}")
        aligned = frame.select(*[frame[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    else:
        aligned = frame
    path = _version_path(root, name, label)
    aligned.write.mode("errorifexists").parquet(path)
    if _table_exists(spark, name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
    else:
        _create_external(spark, name, aligned.schema, path)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def materialize_table(
    spark: SparkSession, frame: DataFrame, name: str, root: str, label: str | None = None
) -> DataFrame:
    """Rebuild table ``name`` from ``frame``, schema included.

    The rows are written to a new version folder first.  A table of the same
    columns then switches to it in one step.  Only where the columns have changed
    is the catalog entry made anew; its rows are safe in the folder by then.
    """
    path = _version_path(root, name, label)
    frame.write.mode("errorifexists").parquet(path)
    columns = [(f.name, f.dataType) for f in spark.read.parquet(path).schema.fields]
    if _table_exists(spark, name) and [(f.name, f.dataType) for f in spark.table(name).schema.fields] == columns:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    _create_external(spark, name, frame.schema, path)
    return spark.table(name)


def overwrite_partition(
    spark: SparkSession,
    frame: DataFrame,
    name: str,
    location: str,
    partition_column: str,
) -> DataFrame:
    """Replace only the partitions of table ``name`` that ``frame`` holds.

    Uses dynamic partition overwrite: partitions present in ``frame`` are
    replaced, all others stay untouched.  The rows are rebalanced by the
    partition column first, so each partition is written as a few evenly
    sized files.  The table is created, partitioned by
    ``partition_column``, on first use.
    """
    ordered = frame.select(*[c for c in frame.columns if c != partition_column], partition_column)
    (
        ordered.hint("rebalance", partition_column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(location)
    )
    if not _table_exists(spark, name):
        _create_external(spark, name, spark.read.parquet(location).schema, location, [partition_column])
    spark.sql(f"MSCK REPAIR TABLE {_quote(name)}")
    spark.catalog.refreshTable(name)
    return spark.table(name)
