"""Areas over time: where hosts overlap, and when price levels shift."""

from __future__ import annotations

import math
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.session import scratch_root
from starling.sources import tables

SKETCH_BITS = 14  # 2^14 hashes a sketch: standard error below 0.8% of the hosts in either area
SEGMENT_COST = 0.01
SHIFTS = "neighbourhood_group string, from_run string, to_run string, runs long, price_level double, change double"


def host_sketches(snapshots: DataFrame) -> DataFrame:
    """One Theta sketch of the active hosts per run and area: all that later periods need."""
    rows = snapshots.where("host_id IS NOT NULL AND neighbourhood_group IS NOT NULL")
    return rows.groupBy("run_label", F.col("neighbourhood_group").alias("area")).agg(F.theta_sketch_agg("host_id", SKETCH_BITS).alias("hosts"))


def area_host_overlap(sketches: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimated hosts active in both and in either of two areas, for every period between two ``runs``.

    Periods are put together from the ``sketches`` of their runs, never from rows.  Only
    pairs of areas that both have hosts in the period appear.
    """
    labels = runs.select("run_label").distinct()
    periods = labels.select(F.col("run_label").alias("from_run")).join(labels.select(F.col("run_label").alias("to_run")), F.expr("from_run <= to_run"))
    covered = sketches.join(F.broadcast(periods), F.expr("run_label BETWEEN from_run AND to_run"))
    active = covered.groupBy("from_run", "to_run", "area").agg(F.theta_union_agg("hosts", SKETCH_BITS).alias("hosts"))
    a, b = (active.select("from_run", "to_run", F.col("area").alias(f"area_{s}"), F.col("hosts").alias(s)) for s in "ab")
    pairs = a.join(b, ["from_run", "to_run"]).where("area_a < area_b")
    either = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select("from_run", "to_run", "area_a", "area_b", either.alias("hosts_either"), both.alias("hosts_both"))


def area_host_overlap_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Store the sketches of all runs, then answer every period from them."""
    snapshots = tables.listing_snapshots(spark, base)
    folder = scratch_root(spark, "host-sketches")
    host_sketches(snapshots).write.partitionBy("run_label").parquet(folder)
    stored = spark.read.schema("area string, hosts binary, run_label string").parquet(folder)
    return area_host_overlap(stored, snapshots.select("run_label"))


def level_segments(values: list[float], cost: float = SEGMENT_COST) -> list[tuple[int, int]]:
    """Cut a series into segments [start, end) of least total cost.

    A segment costs ``cost`` and the squared differences from its mean.  Of equal
    totals the one with fewer segments counts, then the one whose first differing
    segment ends earlier.
    """
    n = len(values)

    @lru_cache(None)
    def spread(start: int, end: int) -> float:
        part = values[start:end]
        mean = math.fsum(part) / len(part)
        return math.fsum((x - mean) ** 2 for x in part)

    best: list[tuple[float, int, int]] = [(0.0, 0, 0)] * (n + 1)
    for start in range(n - 1, -1, -1):
        options = ((round(spread(start, end) + cost + best[end][0], 12), best[end][1] + 1, end) for end in range(start + 1, n + 1))
        best[start] = min(options)
    cuts, at = [], 0
    while at < n:
        cuts.append((at, best[at][2]))
        at = best[at][2]
    return cuts


def area_price_level_shifts(snapshots: DataFrame) -> DataFrame:
    """Stretches of runs in which an area's price level held, and the change from one to the next.

    A series has one value per run and area, the logarithm of the median price, so
    a task holds as many values as there are runs.
    """
    priced = snapshots.where("neighbourhood_group IS NOT NULL AND price > 0")
    medians = priced.groupBy("neighbourhood_group", "run_label").agg(F.median("price").alias("median"))

    def segments(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("run_label")
        runs, values = series["run_label"].tolist(), [math.log(x) for x in series["median"]]
        rows, before = [], None
        for start, end in level_segments(values):
            level = math.exp(math.fsum(values[start:end]) / (end - start))
            rows.append((series["neighbourhood_group"].iloc[0], runs[start], runs[end - 1], end - start, level, None if before is None else level / before - 1))
            before = level
        return pd.DataFrame(rows, columns=["neighbourhood_group", "from_run", "to_run", "runs", "price_level", "change"])

    found = medians.groupBy("neighbourhood_group").applyInPandas(segments, SHIFTS)
    return found.withColumn("change", F.when(~F.isnan("change"), F.col("change")))


def area_price_level_shifts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return area_price_level_shifts(tables.listing_snapshots(spark, base))


AREA_HOSTS_EXACT_SQL = """
WITH runs AS (SELECT DISTINCT run_label FROM listing_snapshots),
active AS (SELECT DISTINCT run_label, neighbourhood_group AS area, host_id FROM listing_snapshots
           WHERE host_id IS NOT NULL AND neighbourhood_group IS NOT NULL),
periods AS (SELECT f.run_label AS from_run, t.run_label AS to_run FROM runs f JOIN runs t ON f.run_label <= t.run_label),
hosts AS (SELECT DISTINCT from_run, to_run, area, host_id FROM active JOIN periods ON run_label BETWEEN from_run AND to_run),
sizes AS (SELECT from_run, to_run, area, count(*) AS n FROM hosts GROUP BY ALL),
shared AS (SELECT from_run, to_run, a.area AS area_a, b.area AS area_b, count(*) AS n
           FROM hosts a JOIN hosts b USING (from_run, to_run, host_id) WHERE a.area < b.area GROUP BY ALL)
SELECT a.from_run, a.to_run, a.area AS area_a, b.area AS area_b,
       a.n + b.n - coalesce(s.n, 0) AS hosts_either, coalesce(s.n, 0) AS hosts_both
FROM sizes a JOIN sizes b ON a.from_run = b.from_run AND a.to_run = b.to_run AND a.area < b.area
LEFT JOIN shared s ON s.from_run = a.from_run AND s.to_run = a.to_run AND s.area_a = a.area AND s.area_b = b.area
"""
