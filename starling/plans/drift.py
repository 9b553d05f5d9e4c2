"""How the structure of fetched JSON bodies changes from run to run."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starling.sources import tables

INVALID = ("$", "invalid")
TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def field_types(body: str | None) -> set[tuple[str, str]]:
    """Every (path, type) in a JSON text.  ``$`` is the whole, ``.name`` a field and ``[]`` any element."""
    try:
        whole = json.loads(body or "", parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return {INVALID}
    found, waiting = set(), [("$", whole)]
    while waiting:
        path, value = waiting.pop()
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return found


def body_schema_drift(bodies: DataFrame) -> DataFrame:
    """For each run, the paths and types in its bodies and in how many, beside the run before.

    ``bodies`` has run_label and body.  A path of the run before that no body has any
    more appears once, as removed.
    """

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(run, *found) for run, body in zip(batch["run_label"].to_pylist(), batch["body"].to_pylist()) for found in field_types(body)]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["run_label", "path", "value_type"])

    found = bodies.select("run_label", "body").mapInArrow(paths, "run_label string, path string, value_type string")
    counts = found.groupBy("run_label", "path", "value_type").agg(F.count("*").alias("n"))
    runs = bodies.select("run_label").distinct()  # one row per run
    following = runs.select("run_label", F.lead("run_label").over(W.orderBy("run_label")).alias("next_run"))
    now = counts.select("run_label", "path", "value_type", F.col("n").alias("bodies"), F.lit(0).cast("long").alias("previous_bodies"))
    before = counts.join(F.broadcast(following.where("next_run IS NOT NULL")), "run_label")
    before = before.select(F.col("next_run").alias("run_label"), "path", "value_type", F.lit(0).cast("long").alias("bodies"), F.col("n").alias("previous_bodies"))
    both = now.unionAll(before).groupBy("run_label", "path", "value_type").agg(F.sum("bodies").alias("bodies"), F.sum("previous_bodies").alias("previous_bodies"))
    change = F.when(F.col("previous_bodies") == 0, "added").when(F.col("bodies") == 0, "removed").otherwise("kept")
    return both.withColumn("change", change)


def species_schema_drift_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Drift of the accepted species bodies over the fetch runs."""
    lists = tables.fetch_lists(spark, base).select("list_id", "run_label")
    accepted = tables.species_responses(spark, base).where("status = 200").select("list_id", "body")
    return body_schema_drift(accepted.join(lists, "list_id"))
