"""Run-over-run trends for market monitoring: area prices and host portfolios.

Both reports first reduce the snapshot rows to small per-run aggregates (one
row per run and area, or per run and host) and only then compare a run with
the one before it, so the comparison joins aggregates, never listing rows.
Runs are numbered in label order; "previous" means the table's previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans.reports import delivered_rows, run_index
from starling.sources import tables


def _labels(snapshots: DataFrame) -> DataFrame:
    runs = run_index(snapshots)
    prev = runs.select((F.col("run_no") + 1).alias("run_no"), F.col("run_label").alias("previous_run"))
    return runs.join(prev, "run_no", "left")


def area_price_trend(snapshots: DataFrame) -> DataFrame:
    """Per run and area: priced rows, average price and its change since the previous run.

    Rows are the distinct delivered rows with a price, so a repeated delivery
    counts once.  A NULL area is its own area.  ``change_pct`` is NULL when
    the area had no priced rows in the previous run or averaged zero there.
    """
    priced = delivered_rows(snapshots).where(F.col("price").isNotNull())
    stats = priced.groupBy("run_label", "neighbourhood_group").agg(
        F.count(F.lit(1)).alias("priced_rows"), F.avg("price").alias("avg_price")
    ).join(run_index(snapshots), "run_label")
    before = stats.select(
        (F.col("run_no") + 1).alias("_next"),
        F.col("neighbourhood_group").alias("_area"),
        F.col("avg_price").alias("previous_avg_price"),
    )
    joined = stats.join(
        before,
        (stats["run_no"] == before["_next"]) & stats["neighbourhood_group"].eqNullSafe(before["_area"]),
        "left",
    )
    return joined.select(
        "run_label", "neighbourhood_group", F.col("priced_rows").cast("long"), "avg_price", "previous_avg_price",
        F.when(F.col("previous_avg_price") != 0,
               (F.col("avg_price") - F.col("previous_avg_price")) / F.col("previous_avg_price") * 100)
        .alias("change_pct"),
    )


def host_portfolio_churn(snapshots: DataFrame) -> DataFrame:
    """Per run: hosts that appeared, left, grew, shrank or held steady since the previous run.

    A host's portfolio in a run is its number of distinct listing ids.  Each
    (host, run) count is tagged once as "current" for its run and once as
    "previous" for the next run, so one aggregation by (run, host) lines the
    two up without a join of listing rows.
    """
    counts = (
        snapshots.where(F.col("host_id").isNotNull() & F.col("id").isNotNull())
        .groupBy("run_label", "host_id").agg(F.countDistinct("id").alias("_n"))
        .join(run_index(snapshots), "run_label")
    )
    tagged = counts.select("host_id", "run_no", F.col("_n").alias("_cur"), F.lit(None).cast("long").alias("_prev"))
    tagged = tagged.unionByName(
        counts.select("host_id", (F.col("run_no") + 1).alias("run_no"), F.lit(None).cast("long").alias("_cur"),
                      F.col("_n").alias("_prev"))
    )
    per_host = tagged.groupBy("run_no", "host_id").agg(F.max("_cur").alias("c"), F.max("_prev").alias("p"))
    per_run = per_host.groupBy("run_no").agg(
        F.count_if(F.col("c").isNotNull() & F.col("p").isNull()).alias("hosts_new"),
        F.count_if(F.col("c").isNull() & F.col("p").isNotNull()).alias("hosts_gone"),
        F.count_if(F.col("c") > F.col("p")).alias("hosts_growing"),
        F.count_if(F.col("c") < F.col("p")).alias("hosts_shrinking"),
        F.count_if(F.col("c") == F.col("p")).alias("hosts_steady"),
    )
    measures = ["hosts_new", "hosts_gone", "hosts_growing", "hosts_shrinking", "hosts_steady"]
    return _labels(snapshots).join(per_run, "run_no", "left").select(
        "run_label", "previous_run", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in measures]
    )


def area_price_trend_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return area_price_trend(tables.listing_snapshots(spark, base))


def host_portfolio_churn_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return host_portfolio_churn(tables.listing_snapshots(spark, base))


# Reference SQL (DuckDB).

_RUN_NUMBERS = "runs AS (SELECT run_label, row_number() OVER (ORDER BY run_label) AS run_no FROM (SELECT DISTINCT run_label FROM listing_snapshots))"

AREA_PRICE_TREND_SQL = f"""
WITH {_RUN_NUMBERS},
d AS (SELECT DISTINCT run_label, id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude,
        longitude, room_type, price, minimum_nights, number_of_reviews, last_review, reviews_per_month,
        calculated_host_listings_count, availability_365 FROM listing_snapshots),
s AS (SELECT run_label, neighbourhood_group, count(*) AS priced_rows, avg(price) AS avg_price
      FROM d WHERE price IS NOT NULL GROUP BY 1, 2),
sr AS (SELECT s.*, runs.run_no FROM s JOIN runs USING (run_label))
SELECT c.run_label, c.neighbourhood_group, CAST(c.priced_rows AS BIGINT) AS priced_rows, c.avg_price,
       p.avg_price AS previous_avg_price,
       CASE WHEN p.avg_price <> 0 THEN (c.avg_price - p.avg_price) / p.avg_price * 100 END AS change_pct
FROM sr c LEFT JOIN sr p ON p.run_no = c.run_no - 1 AND p.neighbourhood_group IS NOT DISTINCT FROM c.neighbourhood_group
"""

HOST_PORTFOLIO_CHURN_SQL = f"""
WITH {_RUN_NUMBERS},
n AS (SELECT run_label, host_id, count(DISTINCT id) AS n FROM listing_snapshots
      WHERE host_id IS NOT NULL AND id IS NOT NULL GROUP BY 1, 2),
nr AS (SELECT n.*, runs.run_no FROM n JOIN runs USING (run_label)),
lab AS (SELECT run_label, run_no, lag(run_label) OVER (ORDER BY run_no) AS previous_run FROM runs),
pairs AS (
  SELECT lab.run_no, c.n AS c, p.n AS p
  FROM lab
  JOIN (SELECT run_no, host_id, n FROM nr
        UNION ALL SELECT run_no + 1, host_id, NULL FROM nr) k ON k.run_no = lab.run_no
  LEFT JOIN nr c ON c.run_no = lab.run_no AND c.host_id = k.host_id
  LEFT JOIN nr p ON p.run_no = lab.run_no - 1 AND p.host_id = k.host_id
  GROUP BY lab.run_no, k.host_id, c.n, p.n)
SELECT lab.run_label, lab.previous_run,
  CAST(count(*) FILTER (WHERE c IS NOT NULL AND p IS NULL) AS BIGINT) AS hosts_new,
  CAST(count(*) FILTER (WHERE c IS NULL AND p IS NOT NULL) AS BIGINT) AS hosts_gone,
  CAST(count(*) FILTER (WHERE c > p) AS BIGINT) AS hosts_growing,
  CAST(count(*) FILTER (WHERE c < p) AS BIGINT) AS hosts_shrinking,
  CAST(count(*) FILTER (WHERE c = p) AS BIGINT) AS hosts_steady
FROM lab LEFT JOIN pairs USING (run_no)
GROUP BY lab.run_label, lab.previous_run
"""
