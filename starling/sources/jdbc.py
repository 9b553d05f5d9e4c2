"""Relational databases over JDBC: full-refresh loads and partitioned scans.

A load replaces every row of an existing table but keeps the table itself:
Spark's JDBC writer in overwrite mode with ``truncate`` issues TRUNCATE TABLE
and then inserts, so the definition, views and grants stay as they are.
Columns are matched by name to the target's columns before writing.  Each
executor writes its own partitions through its own connection; ``writers``
bounds how many connections the load opens at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_full_refresh(
    frame: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    writers: int = 8,
) -> DataFrame:
    """Replace the rows of ``table`` with ``frame``; return the table read back.

    The target's columns are read first (a query that returns no rows) so the
    rows are written by column name in the target's order; a column the
    target lacks fails before any row is touched.
    """
    spark = frame.sparkSession
    props = dict(properties or {})
    target = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=props)
    lower = {c.lower(): c for c in frame.columns}
    missing = [c for c in target.columns if c.lower() not in lower]
    if missing:
        raise ValueError(f"load into {table} lacks columns {missing}")
    aligned = frame.select(*[frame[lower[c.lower()]].alias(c) for c in target.columns])
    (
        aligned.coalesce(writers).write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=props)
    )
    return spark.read.jdbc(url, table, properties=props)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read ``table``; with ``partition_column`` (numeric) the read is split into ranges.

    The bounds come from one MIN/MAX query, so each of the ``partitions``
    tasks reads its own slice of the key range in parallel.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions, properties=props,
    )
