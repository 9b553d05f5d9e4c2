"""Species response bodies: strict flattening of the JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.schemas import SPECIES_BODY_SCHEMA

REQUIRED_KEYS = ("name", "height", "weight", "types")


def joined_type_names(types: Column) -> Column:
    """type.name of each element of a types array joined with ', ', in array order."""
    return F.array_join(F.transform(types, lambda t: t["type"]["name"]), ", ")


def body_problem(body: Column) -> Column:
    """NULL when ``body`` is a JSON object holding every required key, else a reason."""
    keys = F.json_object_keys(body)
    missing = F.array_except(F.array(*[F.lit(k) for k in REQUIRED_KEYS]), F.coalesce(keys, F.array()))
    return (
        F.when(keys.isNull(), F.lit("not a JSON object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing keys: "), F.array_join(missing, ", ")))
    )


def flatten_species(responses: DataFrame, keep: list[str] | None = None, strict: bool = True) -> DataFrame:
    """One flat row per accepted body: ``keep`` columns, then name, height, weight, types.

    ``types`` is the joined type names; an empty array gives the empty string.
    With ``strict`` a body that is not a JSON object, or lacks one of the four
    keys, fails the query through ``raise_error`` instead of becoming NULLs.
    JSON null values are kept as NULL.
    """
    keep = list(keep or [])
    parsed = F.from_json(F.col("body"), SPECIES_BODY_SCHEMA)
    frame = responses.select(*keep, F.col("body"), parsed.alias("_doc"))
    if strict:
        problem = body_problem(F.col("body"))
        guard = F.when(
            problem.isNotNull(),
            F.raise_error(F.concat(F.lit("malformed species body: "), problem)),
        )
        frame = frame.withColumn("_guard", guard)
        name = F.coalesce(F.col("_guard").cast("string"), F.col("_doc.name"))
    else:
        name = F.col("_doc.name")
    return frame.select(
        *keep,
        name.alias("name"),
        F.col("_doc.height").alias("height"),
        F.col("_doc.weight").alias("weight"),
        joined_type_names(F.col("_doc.types")).alias("types"),
    )
