"""Models of what was delivered and when: validated loads, restated figures, lossless joins."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators.quality import Rule, rules_for
from starling.schemas import LISTING_COLUMNS
from starling.session import scratch_root
from starling.sources import ledger, tables

SPREAD = 1024  # parts of the rows that no uniqueness rule compares


def first_deliveries(snapshots: DataFrame) -> DataFrame:
    """Each distinct row of a run once, with the time it first landed and how often it came."""
    return snapshots.groupBy("run_label", *LISTING_COLUMNS).agg(
        F.min("ingested_at").alias("ingested_at"), F.count("*").alias("copies")
    )


# ---------------------------------------------------------------------------
# Loads that let only valid rows into staging.

def judge_rows(snapshots: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Distinct delivered rows with ``broken``, the ids of the rules that each one breaks.

    Uniqueness is judged last, among rows that break nothing else: of those of
    one run with the same value the newest stays, ties to the greatest row.
    Rows out of that contest, such as all those without an id, are spread over tasks.
    """
    broken = []
    for rule in rules:
        value = F.col(rule.column)
        if rule.rule == "not_null":
            fails = value.isNull()
        elif rule.rule == "between":
            low = value < rule.min_value if rule.min_value is not None else F.lit(False)
            high = value > rule.max_value if rule.max_value is not None else F.lit(False)
            fails = value.isNotNull() & (low | high)
        else:
            continue
        broken.append(F.when(fails, F.lit(rule.rule_id)))
    judged = first_deliveries(snapshots).withColumn(
        "broken", F.array_compact(F.array(*broken)) if broken else F.array().cast("array<int>")
    )
    for rule in rules:
        if rule.rule == "unique":
            contests = (F.size("broken") == 0) & F.col(rule.column).isNotNull()
            group = F.when(~contests, F.pmod(F.xxhash64(*LISTING_COLUMNS), F.lit(SPREAD)))
            newest = Window.partitionBy("run_label", rule.column, group).orderBy(
                F.desc("ingested_at"), *[F.desc_nulls_last(c) for c in LISTING_COLUMNS]
            )
            again = contests & (F.col("_place") > 1)
            judged = judged.withColumn("_place", F.row_number().over(newest)).withColumn(
                "broken", F.when(again, F.array(F.lit(rule.rule_id))).otherwise(F.col("broken"))
            ).drop("_place")
    return judged


def load_valid_rows(spark: SparkSession, snapshots: DataFrame, rules: Sequence[Rule], root: str) -> None:
    """Load all runs in ``snapshots``: valid rows to staging, the others to quarantine with the rules they broke.

    Each load writes a new version and then records it for its runs in one step.
    So loading a run again replaces that run's rows alone, also when none are
    left, and a load that fails changes nothing.
    """
    version = f"v-{uuid.uuid4().hex[:12]}"
    judged = judge_rows(snapshots, rules)
    judged.write.partitionBy("run_label").parquet(f"{root}/{version}")
    runs = [r[0] for r in snapshots.select("run_label").distinct().collect()]
    ledger.record(spark, f"{root}/ledger", dict.fromkeys(runs, version))


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the current load of each run, with ``broken`` and ``copies``."""
    runs: dict[str, list[str]] = {}
    for run, version in ledger.recorded(spark, f"{root}/ledger").items():
        runs.setdefault(version, []).append(run)
    parts = []
    for version, own in runs.items():
        rows = spark.read.parquet(f"{root}/{version}")
        parts.append(rows.withColumn("run_label", F.col("run_label").cast("string")).where(F.col("run_label").isin(own)))
    return reduce(DataFrame.unionByName, parts)


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    return loaded_rows(spark, root).where(F.size("broken") == 0).select("run_label", "ingested_at", *LISTING_COLUMNS)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    return loaded_rows(spark, root).where(F.size("broken") > 0)


# ---------------------------------------------------------------------------
# How an area's figures changed as rows landed.

def area_restatements(snapshots: DataFrame) -> DataFrame:
    """Per area of a run and day on which rows of it first landed: the figures as known that evening."""
    arrivals = first_deliveries(snapshots).withColumn("known_on", F.to_date("ingested_at"))
    positive = F.when(F.col("price") > 0, F.col("price"))
    daily = arrivals.groupBy("run_label", "neighbourhood_group", "known_on").agg(
        F.count("*").alias("new_rows"), F.count(positive).alias("_priced"), F.sum(positive).alias("_total")
    )
    so_far = Window.partitionBy("run_label", "neighbourhood_group").orderBy("known_on")
    priced = F.sum("_priced").over(so_far)
    return daily.select(
        "run_label", "neighbourhood_group", "known_on", "new_rows",
        F.sum("new_rows").over(so_far).alias("row_count"),
        priced.alias("priced"),
        F.when(priced > 0, F.sum("_total").over(so_far) / priced).alias("avg_price"),
    )


def extend_area_log(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Add the days since the last call to the log under ``root`` and return all of it.

    Call it with the rows of whole days.  Entries once logged are never written again.
    """
    book = f"{root}/ledger"
    logged = ledger.recorded(spark, book)
    new = area_restatements(snapshots).where(F.col("known_on") > max(logged.values(), default="0001-01-01"))
    last = snapshots.agg(F.max(F.to_date("ingested_at"))).first()[0]
    if last is not None and str(last) not in logged.values():
        version = f"v-{uuid.uuid4().hex[:12]}"
        new.write.parquet(f"{root}/{version}")
        ledger.record(spark, book, {version: str(last)})
        logged[version] = str(last)
    return spark.read.schema(new.schema).parquet(*[f"{root}/{v}" for v in logged]) if logged else new


# ---------------------------------------------------------------------------
# Whether joins with the dimensions keep every fact row once.

# Dimension: its columns, and those that a fact row is matched by.  Rows without the last of these are in no dimension.
DIMENSIONS = {
    "dim_host": (["host_id", "host_name"], ["host_id"]),
    "dim_listing": (["id", "name", "latitude", "longitude"], ["id"]),
    "dim_location": (["neighbourhood_group", "neighbourhood"], ["neighbourhood_group", "neighbourhood"]),
    "dim_room_type": (["room_type"], ["room_type"]),
}


def star_schema_integrity_report(snapshots: DataFrame) -> DataFrame:
    """Per run and dimension: fact rows that a join would lose or multiply, and the rows it would give.

    Rows are counted per key, so no join is made and a key with very many rows
    costs no more than any other.
    """
    reports = []
    for name, (columns, key) in DIMENSIONS.items():
        distinct = snapshots.groupBy("run_label", *columns).agg(F.count("*").alias("_rows"))
        by_key = distinct.groupBy("run_label", *key).agg(F.count("*").alias("_members"), F.sum("_rows").alias("_rows"))
        matches = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        rows, members = F.col("_rows"), F.col("_members")
        counts = {
            "dimension_rows": F.when(F.col(key[-1]).isNotNull(), members),
            "fact_rows": rows,
            "unmatched_rows": F.when(~matches, rows),
            "multiplied_rows": F.when(matches & (members > 1), rows),
            "joined_rows": F.when(matches, rows * members),
        }
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in counts.items()]
        reports.append(by_key.groupBy("run_label", F.lit(name).alias("dimension")).agg(*sums))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------------------
# The models over the landed tables.

def listings_validated_load_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Load every run, then the latest again, and return staging."""
    snapshots = tables.listing_snapshots(spark, base)
    rules = rules_for(tables.quality_rules(spark, base), "listings")
    root = scratch_root(spark, "validated-load")
    load_valid_rows(spark, snapshots, rules, root)
    load_valid_rows(spark, snapshots.where(F.col("run_label") == tables.latest_run(snapshots)), rules, root)
    return staged_rows(spark, root)


def area_metrics_restatements_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Log the first half of the days, then the rest."""
    snapshots = tables.listing_snapshots(spark, base)
    root = scratch_root(spark, "area-log")
    first, last = snapshots.agg(F.min(F.to_date("ingested_at")), F.max(F.to_date("ingested_at"))).first()
    if first is not None:
        extend_area_log(spark, snapshots.where(F.to_date("ingested_at") <= first + (last - first) / 2), root)
    return extend_area_log(spark, snapshots, root)


def star_schema_integrity_report_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return star_schema_integrity_report(tables.listing_snapshots(spark, base))


# Reference SQL (DuckDB).

_COLUMNS = ", ".join(LISTING_COLUMNS)

AREA_METRICS_RESTATEMENTS_SQL = f"""
WITH firsts AS (
  SELECT run_label, {_COLUMNS}, CAST(min(ingested_at) AS DATE) AS landed
  FROM listing_snapshots GROUP BY ALL),
days AS (
  SELECT run_label, neighbourhood_group, landed AS known_on, count(*) AS new_rows FROM firsts GROUP BY ALL)
SELECT d.run_label, d.neighbourhood_group, d.known_on, d.new_rows, count(*) AS row_count,
       count(*) FILTER (WHERE f.price > 0) AS priced, avg(f.price) FILTER (WHERE f.price > 0) AS avg_price
FROM days d JOIN firsts f
  ON f.run_label = d.run_label AND f.neighbourhood_group IS NOT DISTINCT FROM d.neighbourhood_group
 AND f.landed <= d.known_on
GROUP BY d.run_label, d.neighbourhood_group, d.known_on, d.new_rows
"""
