"""Consumption-layer reports over the landed listing snapshots, all runs at once.

Most reports start from the distinct rows over run_label and the 16 listing
columns, so a repeated delivery counts once.  Groups are kept small before any
window: a window never spans a whole run or a whole host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.dates import iso_date, review_date, run_time, us_date
from starling.functions.text import fold_spacing
from starling.operators.dimensional import broadcast_if_small
from starling.schemas import LISTING_ATTRIBUTES, LISTING_COLUMNS
from starling.sources import tables


def delivered_rows(snapshots: DataFrame) -> DataFrame:
    """Distinct rows over run_label and the 16 listing columns (ingested_at ignored)."""
    return snapshots.select("run_label", *LISTING_COLUMNS).distinct()


def run_index(snapshots: DataFrame) -> DataFrame:
    """(run_label, run_no): the table's distinct runs numbered 1..N in label order.

    Runs follow a fixed schedule, so this table is tiny and the numbering
    window over it is cheap.
    """
    runs = snapshots.select("run_label").distinct()
    return runs.select("run_label", F.row_number().over(Window.orderBy("run_label")).alias("run_no"))


# ---------------------------------------------------------------------------
# Per-run aggregates.

def neighbourhood_price_stats(snapshots: DataFrame) -> DataFrame:
    rows = delivered_rows(snapshots)
    priced = F.when(F.col("price") > 0, F.col("price"))
    return rows.groupBy("run_label", "neighbourhood_group", "neighbourhood").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(priced).alias("priced"),
        F.min(priced).alias("min_price"),
        F.max(priced).alias("max_price"),
        F.avg(priced).alias("avg_price"),
        # Exact median; its buffer is a value -> count map, so it grows with
        # the distinct prices of a group, not with its rows.
        F.median(priced).alias("median_price"),
    )


def room_type_mix_rollup(snapshots: DataFrame) -> DataFrame:
    """Counts per (group, room type), per group and per run in one result."""
    rows = delivered_rows(snapshots)
    rolled = rows.rollup("run_label", "neighbourhood_group", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.grouping_id("run_label", "neighbourhood_group", "room_type").alias("_g"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return rolled.where(F.col("_g") < 4).select(
        "run_label", level.cast("int").alias("level"), "neighbourhood_group", "room_type", "listings"
    )


def host_portfolio(snapshots: DataFrame) -> DataFrame:
    rows = delivered_rows(snapshots).where(F.col("host_id").isNotNull())
    return rows.groupBy("run_label", "host_id").agg(
        F.count_distinct("id").alias("listings"),
        F.count_distinct("neighbourhood").alias("neighbourhoods"),
        F.avg("price").alias("avg_price"),
        F.count_if(F.col("room_type") == "Entire home/apt").alias("entire_home_rows"),
    )


def host_listing_counts(snapshots: DataFrame) -> DataFrame:
    """(run_label, host_id, listings): distinct non-NULL ids per host and run."""
    pairs = snapshots.where(F.col("host_id").isNotNull() & F.col("id").isNotNull()).select(
        "run_label", "host_id", "id"
    ).distinct()
    counted = pairs.groupBy("run_label", "host_id").agg(F.count(F.lit(1)).alias("listings"))
    hosts = snapshots.where(F.col("host_id").isNotNull()).select("run_label", "host_id").distinct()
    return hosts.join(counted, ["run_label", "host_id"], "left").select(
        "run_label", "host_id", F.coalesce("listings", F.lit(0)).cast("long").alias("listings")
    )


def top_k_with_ties(counts: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly greater value) is <= k.

    The rank comes from a histogram of values per group (how many rows hold
    each value), which is as small as the number of distinct values, so no
    window ever holds a whole group.  The histogram is joined back.
    """
    hist = counts.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(group, value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    keep = ranks.where(F.col("rank") <= k)
    return counts.join(keep, [group, value])


def top_hosts_per_run(snapshots: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_with_ties(host_listing_counts(snapshots), "run_label", "listings", k)
    return ranked.select("run_label", "host_id", "listings", "rank")


def multi_listing_host_share(snapshots: DataFrame) -> DataFrame:
    rows = snapshots.where(F.col("id").isNotNull()).select(
        "run_label", "neighbourhood_group", "id", "host_id"
    ).distinct()
    multi = (
        host_listing_counts(snapshots)
        .where(F.col("listings") >= 2)
        .select("run_label", "host_id", F.lit(True).alias("_multi"))
    )
    flagged = rows.join(broadcast_if_small(multi), ["run_label", "host_id"], "left")
    out = flagged.groupBy("run_label", "neighbourhood_group").agg(
        F.count_distinct("id").alias("listings"),
        F.count_distinct(F.when(F.col("_multi"), F.col("id"))).alias("multi_host_listings"),
    )
    return out.withColumn("share", F.col("multi_host_listings") / F.col("listings"))


def availability_buckets(snapshots: DataFrame) -> DataFrame:
    a = F.col("availability_365")
    bucket = (
        F.when(a.isNull(), "null")
        .when((a < 0) | (a > 365), "invalid")
        .when(a == 0, "zero")
        .when(a <= 90, "1-90")
        .when(a <= 180, "91-180")
        .when(a <= 270, "181-270")
        .otherwise("271-365")
    )
    return delivered_rows(snapshots).groupBy("run_label", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def review_recency(snapshots: DataFrame) -> DataFrame:
    rows = snapshots.where(F.col("id").isNotNull()).select(
        "run_label", "neighbourhood_group", "id", "last_review"
    ).distinct()
    run_date = F.to_date(F.substring("run_label", 1, 8), "yyyyMMdd")
    when = review_date(F.col("last_review"))
    recent = when.isNotNull() & (when >= F.date_sub(run_date, 90)) & (when <= run_date)
    out = rows.groupBy("run_label", "neighbourhood_group").agg(
        F.count_distinct("id").alias("listings"),
        F.count_distinct(F.when(recent, F.col("id"))).alias("recent"),
    )
    return out.withColumn("share", F.col("recent") / F.col("listings"))


def last_review_format_audit(snapshots: DataFrame) -> DataFrame:
    text = F.col("last_review")
    return snapshots.groupBy("run_label").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(text.isNull()).alias("null_dates"),
        F.count_if(iso_date(text).isNotNull()).alias("iso_dates"),
        F.count_if(us_date(text).isNotNull()).alias("us_dates"),
        F.count_if(text.isNotNull() & iso_date(text).isNull() & us_date(text).isNull()).alias("bad_dates"),
    )


def price_outliers_zscore(snapshots: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows more than ``threshold`` population standard deviations from their group mean.

    Group statistics (one row per run and room type) are broadcast to the
    rows rather than computed by a window over each group.
    """
    rows = delivered_rows(snapshots).where(F.col("price").isNotNull() & F.col("room_type").isNotNull())
    stats = rows.groupBy("run_label", "room_type").agg(
        F.avg("price").alias("mean_price"), F.stddev_pop("price").alias("stddev_price")
    )
    joined = rows.select("run_label", "id", "room_type", "price").join(broadcast_if_small(stats), ["run_label", "room_type"])
    z = (F.col("price") - F.col("mean_price")) / F.col("stddev_price")
    return joined.where(
        (F.col("stddev_price") > 0)
        & (F.abs(F.col("price") - F.col("mean_price")) > threshold * F.col("stddev_price"))
    ).select("run_label", "id", "room_type", "price", "mean_price", "stddev_price", z.alias("zscore"))


def host_count_mismatch(snapshots: DataFrame) -> DataFrame:
    rows = snapshots.where(F.col("host_id").isNotNull())
    out = rows.groupBy("run_label", "host_id").agg(
        F.count_distinct("id").alias("actual"),
        F.min("calculated_host_listings_count").alias("stated_min"),
        F.max("calculated_host_listings_count").alias("stated_max"),
    )
    return out.where(
        F.col("stated_max").isNull()
        | (F.col("actual") < F.col("stated_min"))
        | (F.col("actual") > F.col("stated_max"))
    )


def min_nights_policy(snapshots: DataFrame) -> DataFrame:
    m = F.col("minimum_nights")
    policy = (
        F.when(m.isNull(), "null")
        .when((m >= 1) & (m <= 29), "short")
        .when((m >= 30) & (m <= 365), "long")
        .otherwise("invalid")
    )
    return delivered_rows(snapshots).groupBy("run_label", "neighbourhood_group", policy.alias("policy")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def top_reviewed_per_neighbourhood(snapshots: DataFrame, k: int = 3) -> DataFrame:
    """Dense rank of review rates within (run, neighbourhood), highest first; rank <= k.

    The rank is taken over the distinct rates of a group, then joined back to
    the listings holding them, so the window never spans a group's listings.
    """
    rate = F.col("reviews_per_month")
    rows = snapshots.where(
        F.col("id").isNotNull() & F.col("neighbourhood").isNotNull() & rate.isNotNull() & ~F.isnan(rate)
    ).select("run_label", "neighbourhood", "id", "reviews_per_month").distinct()
    rates = rows.select("run_label", "neighbourhood", "reviews_per_month").distinct()
    w = Window.partitionBy("run_label", "neighbourhood").orderBy(F.desc("reviews_per_month"))
    top = rates.select("*", F.dense_rank().over(w).cast("int").alias("rank")).where(F.col("rank") <= k)
    return rows.join(top, ["run_label", "neighbourhood", "reviews_per_month"]).select(
        "run_label", "neighbourhood", "id", "reviews_per_month", "rank"
    )


def geo_grid_density(snapshots: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    rows = snapshots.where(
        F.col("id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    cells = rows.select(
        "run_label",
        F.floor(F.col("latitude") * cells_per_degree).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).cast("long").alias("cell_lon"),
        "id",
    )
    return cells.groupBy("run_label", "cell_lat", "cell_lon").agg(F.count_distinct("id").alias("listings"))


# ---------------------------------------------------------------------------
# Delivery health.

def run_health_summary(snapshots: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per run: rows, distinct rows, NULL ids, distinct and conflicting ids, late rows.

    The table is read once.  The first grouping is the distinct delivered row
    (a partial aggregate, so repeats collapse before the shuffle) and carries
    the raw and late counts along; the second folds distinct rows per id and
    shuffles only (run, id, counts); the last is one row per id per run.
    """
    late = F.col("ingested_at") > run_time(F.col("run_label")) + F.expr(f"INTERVAL {late_after_hours} HOURS")
    rows = snapshots.groupBy("run_label", *LISTING_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), F.count_if(late).alias("_late")
    )
    per_id = rows.groupBy("run_label", "id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum("_copies").alias("_copies"),
        F.sum("_late").alias("_late"),
    )
    keyed = F.col("id").isNotNull()
    out = per_id.groupBy("run_label").agg(
        F.sum("_copies").alias("row_count"),
        F.sum("_versions").alias("distinct_rows"),
        F.sum(F.when(~keyed, F.col("_copies")).otherwise(F.lit(0))).alias("null_ids"),
        F.count_if(keyed).alias("distinct_ids"),
        F.count_if(keyed & (F.col("_versions") >= 2)).alias("conflicting_ids"),
        F.sum("_late").alias("late_rows"),
    )
    return out.select(
        "run_label",
        *[F.col(c).cast("long").alias(c) for c in
          ("row_count", "distinct_rows", "null_ids", "distinct_ids", "conflicting_ids", "late_rows")],
    )


def duplicate_row_report(snapshots: DataFrame) -> DataFrame:
    grouped = snapshots.groupBy("run_label", *LISTING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return grouped.where(F.col("copies") >= 2)


def conflicting_id_versions(snapshots: DataFrame) -> DataFrame:
    """(run, id) with two or more distinct rows, and the columns that disagree.

    A column disagrees when its least and greatest values differ, or when it
    holds both NULL and a value; min and max are partial aggregates, unlike a
    distinct count per column.
    """
    rows = snapshots.where(F.col("id").isNotNull()).select("run_label", *LISTING_COLUMNS).distinct()
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in LISTING_ATTRIBUTES:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"_nul_{c}"),
            F.count(c).alias(f"_val_{c}"),
        ]
    grouped = rows.groupBy("run_label", "id").agg(*aggs).where(F.col("versions") >= 2)
    differs = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_nul_{c}") > 0) & (F.col(f"_val_{c}") > 0)),
            F.lit(c),
        )
        for c in sorted(LISTING_ATTRIBUTES)
    ]
    return grouped.select(
        "run_label", "id", "versions", F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing_columns")
    )


def late_row_report(snapshots: DataFrame) -> DataFrame:
    """Rows that landed after rows of a later run had landed, with the newest such run.

    overtaken_by(t) is the greatest run label among rows landed strictly
    before t.  It only changes at each run's first landing time, so it is a
    step function with one step per run.  Each step interval is spread over
    the days it covers; rows join the steps of their own landing day on an
    equi-key, and the interval bounds pick the one step that holds them.  The
    step table grows with the calendar span, not with the rows.
    """
    starts = snapshots.groupBy("run_label").agg(
        F.min("ingested_at").alias("_start"), F.max("ingested_at").alias("_final")
    )
    order = Window.orderBy("_start", "run_label")
    steps = starts.select(
        F.col("_start").alias("lo"),
        F.lead("_start").over(order).alias("hi"),
        F.max("run_label").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("overtaken_by"),
        F.max("_final").over(Window.partitionBy(F.lit(0))).alias("_end"),
    ).where(F.col("hi").isNull() | (F.col("hi") > F.col("lo")))
    days = steps.select(
        "lo",
        "hi",
        "overtaken_by",
        F.explode(
            F.sequence(F.to_date("lo"), F.coalesce(F.to_date("hi"), F.to_date("_end")))
        ).alias("_day"),
    )
    rows = snapshots.select("run_label", "id", "ingested_at", F.to_date("ingested_at").alias("_day"))
    joined = rows.join(days, "_day").where(
        (F.col("ingested_at") > F.col("lo")) & (F.col("hi").isNull() | (F.col("ingested_at") <= F.col("hi")))
    )
    return joined.where(F.col("overtaken_by") > F.col("run_label")).select(
        "run_label", "id", "ingested_at", "overtaken_by"
    )


def host_name_variants(snapshots: DataFrame) -> DataFrame:
    rows = snapshots.where(F.col("host_id").isNotNull() & F.col("host_name").isNotNull())
    grouped = rows.groupBy("host_id").agg(
        F.array_sort(F.collect_set("host_name")).alias("spellings"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return grouped.where(F.size("spellings") >= 2).select(
        "host_id",
        "spellings",
        F.size("spellings").cast("long").alias("spelling_count"),
        F.size(F.array_distinct(F.transform("spellings", fold_spacing))).cast("long").alias("folded_count"),
        "row_count",
    )


def neighbourhood_spelling_variants(snapshots: DataFrame) -> DataFrame:
    values = snapshots.where(F.col("neighbourhood").isNotNull()).groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("_n")
    )
    grouped = values.groupBy(fold_spacing("neighbourhood").alias("folded")).agg(
        F.array_sort(F.collect_list("neighbourhood")).alias("spellings"),
        F.sum("_n").cast("long").alias("row_count"),
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("neighbourhood").alias("_v"))).alias("_top"),
    )
    return grouped.where(F.size("spellings") >= 2).select(
        "folded", "spellings", "row_count", F.col("_top._v").alias("top_spelling")
    )


# ---------------------------------------------------------------------------
# Run-to-run comparisons.  Every row counts for its own run and, as the state
# before, for the next one; grouping by run then pairs the two.  So the snapshot
# table is read once for its rows and once for the short list of runs.

def _consecutive_runs(snapshots: DataFrame) -> DataFrame:
    """(run_label, run_no, previous_run) of every run; one small row per run reaches the driver."""
    labels = [r[0] for r in snapshots.select("run_label").distinct().orderBy("run_label").collect()]
    rows = [(label, no, labels[no - 1] if no else None) for no, label in enumerate(labels)]
    return snapshots.sparkSession.createDataFrame(rows, "run_label string, run_no int, previous_run string")


def _for_own_and_next_run(frame: DataFrame, runs: DataFrame) -> DataFrame:
    """Each row twice: with ``run_no`` of its run and ``now`` 1, and of the next run and ``now`` 0."""
    numbered = frame.join(runs.select("run_label", F.col("run_no").alias("_own")), "run_label")
    shift = F.explode(F.array(F.lit(0), F.lit(1)))
    doubled = numbered.withColumn("_shift", shift)
    return doubled.select("*", (F.col("_own") + F.col("_shift")).alias("run_no"), (1 - F.col("_shift")).alias("now")).drop(
        "_own", "_shift", "run_label"
    )


def listing_churn_per_run(snapshots: DataFrame) -> DataFrame:
    runs = _consecutive_runs(snapshots)
    present = snapshots.where(F.col("id").isNotNull()).select("run_label", "id").distinct()
    per_id = _for_own_and_next_run(present, runs).groupBy("run_no", "id").agg(
        F.max("now").alias("now"), F.min("now").alias("least")
    )
    counts = per_id.groupBy("run_no").agg(
        F.count_if((F.col("now") == 1) & (F.col("least") == 1)).alias("new_listings"),
        F.count_if(F.col("now") == 0).alias("removed_listings"),
        F.count_if((F.col("now") == 1) & (F.col("least") == 0)).alias("retained_listings"),
    )
    return runs.join(counts, "run_no", "left").select(
        "run_label",
        "previous_run",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new_listings", "removed_listings", "retained_listings")],
    )


def price_change_between_runs(snapshots: DataFrame) -> DataFrame:
    runs = _consecutive_runs(snapshots)
    prices = snapshots.where(F.col("id").isNotNull()).groupBy("run_label", "id").agg(F.max("price").alias("price"))
    pairs = _for_own_and_next_run(prices, runs).groupBy("run_no", "id").agg(
        F.max(F.when(F.col("now") == 1, F.col("price"))).alias("new_price"),
        F.max(F.when(F.col("now") == 0, F.col("price"))).alias("old_price"),
    )
    changed = pairs.where(F.col("new_price") != F.col("old_price"))
    pct = F.when(F.col("old_price") != 0, (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100)
    return changed.join(runs, "run_no").select(
        "run_label", "previous_run", "id", "old_price", "new_price", pct.cast("double").alias("pct_change")
    )


def _version_digest(rows: DataFrame) -> Column:
    """``version``: the MD5 digest of the 15 attributes, equal where they are equal (also NULL, NaN and both zeros)."""
    kinds = rows.select(*LISTING_ATTRIBUTES).dtypes
    texts = [(F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).cast("string") for c, kind in kinds]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(*sized))).alias("version")


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """inserted / deleted / updated ids between each run and the run before it.

    An id's version set is its distinct rows over the 15 attributes.  Grouping by
    (run, id, version) shows the versions that only one of two runs holds.  A version is
    grouped by its digest, so memory does not depend on how long its texts are.
    """
    runs = _consecutive_runs(snapshots)
    versions = snapshots.where(F.col("id").isNotNull()).select("run_label", "id", _version_digest(snapshots)).distinct()
    per_version = _for_own_and_next_run(versions, runs).groupBy("run_no", "id", "version").agg(
        F.max("now").alias("now"), F.min("now").alias("least")
    )
    per_id = per_version.groupBy("run_no", "id").agg(
        F.max("now").alias("now"),
        F.min("least").alias("least"),
        F.bool_or(F.col("now") == F.col("least")).alias("mismatch"),
    )
    change = (
        F.when(F.col("least") == 1, "inserted")
        .when(F.col("now") == 0, "deleted")
        .when(F.col("mismatch"), "updated")
    )
    compared = per_id.join(runs.where(F.col("previous_run").isNotNull()), "run_no")
    return compared.select("run_label", "previous_run", "id", change.alias("change")).where(F.col("change").isNotNull())


def listing_lifespan(snapshots: DataFrame) -> DataFrame:
    present = snapshots.where(F.col("id").isNotNull()).select("run_label", "id").distinct()
    per_id = present.join(run_index(snapshots), "run_label").groupBy("id").agg(
        F.min(F.struct("run_no", "run_label")).alias("_first"),
        F.max(F.struct("run_no", "run_label")).alias("_lastseen"),
        F.count(F.lit(1)).alias("runs_present"),
    )
    idx = run_index(snapshots)
    newest = idx.select(
        F.col("run_no").alias("_no"),
        (F.col("run_no") == F.max("run_no").over(Window.partitionBy(F.lit(0)))).alias("active"),
    )
    joined = per_id.join(newest, F.col("_lastseen.run_no") == F.col("_no"))
    return joined.select(
        "id",
        F.col("_first.run_label").alias("first_run"),
        F.col("_lastseen.run_label").alias("last_run"),
        "runs_present",
        (F.col("_lastseen.run_no") - F.col("_first.run_no") + 1 - F.col("runs_present")).cast("long").alias("runs_missing"),
        "active",
    )


# ---------------------------------------------------------------------------
# Report queries over the landed tables.

def _from_tables(fn):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return fn(tables.listing_snapshots(spark, base))

    run.__name__ = f"{fn.__name__}_from_tables"
    run.__doc__ = f"{fn.__name__} over ``<base>/listing_snapshots.parquet``."
    return run


neighbourhood_price_stats_from_tables = _from_tables(neighbourhood_price_stats)
room_type_mix_rollup_from_tables = _from_tables(room_type_mix_rollup)
host_portfolio_from_tables = _from_tables(host_portfolio)
top_hosts_per_run_from_tables = _from_tables(top_hosts_per_run)
multi_listing_host_share_from_tables = _from_tables(multi_listing_host_share)
availability_buckets_from_tables = _from_tables(availability_buckets)
review_recency_from_tables = _from_tables(review_recency)
last_review_format_audit_from_tables = _from_tables(last_review_format_audit)
price_outliers_zscore_from_tables = _from_tables(price_outliers_zscore)
host_count_mismatch_from_tables = _from_tables(host_count_mismatch)
min_nights_policy_from_tables = _from_tables(min_nights_policy)
top_reviewed_per_neighbourhood_from_tables = _from_tables(top_reviewed_per_neighbourhood)
geo_grid_density_from_tables = _from_tables(geo_grid_density)
run_health_summary_from_tables = _from_tables(run_health_summary)
duplicate_row_report_from_tables = _from_tables(duplicate_row_report)
conflicting_id_versions_from_tables = _from_tables(conflicting_id_versions)
late_row_report_from_tables = _from_tables(late_row_report)
host_name_variants_from_tables = _from_tables(host_name_variants)
neighbourhood_spelling_variants_from_tables = _from_tables(neighbourhood_spelling_variants)
listing_churn_per_run_from_tables = _from_tables(listing_churn_per_run)
price_change_between_runs_from_tables = _from_tables(price_change_between_runs)
snapshot_diff_from_tables = _from_tables(snapshot_diff)
listing_lifespan_from_tables = _from_tables(listing_lifespan)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the landed tables.

_COLS = ", ".join(LISTING_COLUMNS)
_ATTRS = ", ".join(LISTING_ATTRIBUTES)
_DELIVERED = f"WITH d AS (SELECT DISTINCT run_label, {_COLS} FROM listing_snapshots)\n"
_RUNS = """runs AS (SELECT run_label, row_number() OVER (ORDER BY run_label) AS run_no
                   FROM (SELECT DISTINCT run_label FROM listing_snapshots))"""
_ISO = ("(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL)")
_US = ("(regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
       "AND try_strptime({x}, '%m/%d/%Y') IS NOT NULL)")
_FOLD = "regexp_replace(regexp_replace(lower({x}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"

NEIGHBOURHOOD_PRICE_STATS_SQL = _DELIVERED + """
SELECT run_label, neighbourhood_group, neighbourhood, count(*) AS row_count,
       count(*) FILTER (WHERE price > 0) AS priced,
       min(price) FILTER (WHERE price > 0) AS min_price,
       max(price) FILTER (WHERE price > 0) AS max_price,
       avg(price) FILTER (WHERE price > 0) AS avg_price,
       quantile_cont(price, 0.5) FILTER (WHERE price > 0) AS median_price
FROM d GROUP BY run_label, neighbourhood_group, neighbourhood
"""

ROOM_TYPE_MIX_ROLLUP_SQL = _DELIVERED + """
SELECT run_label, CAST(CASE grouping(neighbourhood_group, room_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       neighbourhood_group, room_type, count(*) AS listings
FROM d GROUP BY GROUPING SETS ((run_label, neighbourhood_group, room_type), (run_label, neighbourhood_group), (run_label))
"""

HOST_PORTFOLIO_SQL = _DELIVERED + """
SELECT run_label, host_id, count(DISTINCT id) AS listings, count(DISTINCT neighbourhood) AS neighbourhoods,
       avg(price) AS avg_price, count(*) FILTER (WHERE room_type = 'Entire home/apt') AS entire_home_rows
FROM d WHERE host_id IS NOT NULL GROUP BY run_label, host_id
"""

TOP_HOSTS_PER_RUN_SQL = """
WITH c AS (SELECT run_label, host_id, count(DISTINCT id) AS listings
           FROM listing_snapshots WHERE host_id IS NOT NULL GROUP BY run_label, host_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY run_label ORDER BY listings DESC) AS INTEGER) AS rank FROM c)
SELECT run_label, host_id, listings, rank FROM r WHERE rank <= 10
"""

MULTI_LISTING_HOST_SHARE_SQL = """
WITH rows AS (SELECT DISTINCT run_label, neighbourhood_group, id, host_id FROM listing_snapshots WHERE id IS NOT NULL),
multi AS (SELECT run_label, host_id FROM listing_snapshots WHERE host_id IS NOT NULL AND id IS NOT NULL
          GROUP BY run_label, host_id HAVING count(DISTINCT id) >= 2)
SELECT r.run_label, r.neighbourhood_group, count(DISTINCT r.id) AS listings,
       count(DISTINCT CASE WHEN m.host_id IS NOT NULL THEN r.id END) AS multi_host_listings,
       count(DISTINCT CASE WHEN m.host_id IS NOT NULL THEN r.id END) / count(DISTINCT r.id) AS share
FROM rows r LEFT JOIN multi m ON r.run_label = m.run_label AND r.host_id = m.host_id
GROUP BY r.run_label, r.neighbourhood_group
"""

AVAILABILITY_BUCKETS_SQL = _DELIVERED + """
SELECT run_label,
  CASE WHEN availability_365 IS NULL THEN 'null'
       WHEN availability_365 < 0 OR availability_365 > 365 THEN 'invalid'
       WHEN availability_365 = 0 THEN 'zero'
       WHEN availability_365 <= 90 THEN '1-90'
       WHEN availability_365 <= 180 THEN '91-180'
       WHEN availability_365 <= 270 THEN '181-270'
       ELSE '271-365' END AS bucket,
  count(*) AS row_count
FROM d GROUP BY 1, 2
"""

REVIEW_RECENCY_SQL = f"""
WITH rows AS (SELECT DISTINCT run_label, neighbourhood_group, id, last_review FROM listing_snapshots WHERE id IS NOT NULL),
dated AS (SELECT *, CAST(strptime(substr(run_label, 1, 8), '%Y%m%d') AS DATE) AS run_date,
   CASE WHEN {_ISO.format(x='last_review')} THEN CAST(strptime(last_review, '%Y-%m-%d') AS DATE)
        WHEN {_US.format(x='last_review')} THEN CAST(strptime(last_review, '%m/%d/%Y') AS DATE) END AS d
   FROM rows)
SELECT run_label, neighbourhood_group, count(DISTINCT id) AS listings,
       count(DISTINCT CASE WHEN d BETWEEN run_date - INTERVAL 90 DAY AND run_date THEN id END) AS recent,
       count(DISTINCT CASE WHEN d BETWEEN run_date - INTERVAL 90 DAY AND run_date THEN id END) / count(DISTINCT id) AS share
FROM dated GROUP BY run_label, neighbourhood_group
"""

LAST_REVIEW_FORMAT_AUDIT_SQL = f"""
SELECT run_label, count(*) AS row_count,
  count(*) FILTER (WHERE last_review IS NULL) AS null_dates,
  count(*) FILTER (WHERE {_ISO.format(x='last_review')}) AS iso_dates,
  count(*) FILTER (WHERE {_US.format(x='last_review')}) AS us_dates,
  count(*) FILTER (WHERE last_review IS NOT NULL AND NOT coalesce({_ISO.format(x='last_review')}, false)
                   AND NOT coalesce({_US.format(x='last_review')}, false)) AS bad_dates
FROM listing_snapshots GROUP BY run_label
"""

PRICE_OUTLIERS_ZSCORE_SQL = _DELIVERED + """
, f AS (SELECT * FROM d WHERE price IS NOT NULL AND room_type IS NOT NULL),
s AS (SELECT run_label, room_type, avg(price) AS mean_price, stddev_pop(price) AS stddev_price FROM f GROUP BY 1, 2)
SELECT f.run_label, f.id, f.room_type, f.price, s.mean_price, s.stddev_price,
       (f.price - s.mean_price) / s.stddev_price AS zscore
FROM f JOIN s USING (run_label, room_type)
WHERE s.stddev_price > 0 AND abs(f.price - s.mean_price) > 3 * s.stddev_price
"""

HOST_COUNT_MISMATCH_SQL = """
SELECT * FROM (
  SELECT run_label, host_id, count(DISTINCT id) AS actual,
         min(calculated_host_listings_count) AS stated_min, max(calculated_host_listings_count) AS stated_max
  FROM listing_snapshots WHERE host_id IS NOT NULL GROUP BY run_label, host_id)
WHERE stated_max IS NULL OR actual < stated_min OR actual > stated_max
"""

MIN_NIGHTS_POLICY_SQL = _DELIVERED + """
SELECT run_label, neighbourhood_group,
  CASE WHEN minimum_nights IS NULL THEN 'null'
       WHEN minimum_nights BETWEEN 1 AND 29 THEN 'short'
       WHEN minimum_nights BETWEEN 30 AND 365 THEN 'long'
       ELSE 'invalid' END AS policy,
  count(*) AS row_count
FROM d GROUP BY 1, 2, 3
"""

TOP_REVIEWED_PER_NEIGHBOURHOOD_SQL = """
WITH r AS (SELECT DISTINCT run_label, neighbourhood, id, reviews_per_month FROM listing_snapshots
           WHERE id IS NOT NULL AND neighbourhood IS NOT NULL AND reviews_per_month IS NOT NULL
             AND NOT isnan(reviews_per_month)),
k AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY run_label, neighbourhood ORDER BY reviews_per_month DESC) AS INTEGER) AS rank FROM r)
SELECT * FROM k WHERE rank <= 3
"""

GEO_GRID_DENSITY_SQL = """
SELECT run_label, CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       count(DISTINCT id) AS listings
FROM listing_snapshots WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3
"""

RUN_HEALTH_SUMMARY_SQL = _DELIVERED + """
, raw AS (SELECT run_label, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_ids,
            count(*) FILTER (WHERE ingested_at > strptime(run_label, '%Y%m%d_%H%M%S') + INTERVAL 24 HOUR) AS late_rows
          FROM listing_snapshots GROUP BY run_label),
v AS (SELECT run_label, id, count(*) AS n FROM d WHERE id IS NOT NULL GROUP BY 1, 2),
ids AS (SELECT run_label, count(*) AS distinct_ids, count(*) FILTER (WHERE n >= 2) AS conflicting_ids FROM v GROUP BY 1),
rows AS (SELECT run_label, count(*) AS distinct_rows FROM d GROUP BY 1)
SELECT raw.run_label, row_count, distinct_rows, null_ids, coalesce(distinct_ids, 0) AS distinct_ids,
       coalesce(conflicting_ids, 0) AS conflicting_ids, late_rows
FROM raw JOIN rows USING (run_label) LEFT JOIN ids USING (run_label)
"""

DUPLICATE_ROW_REPORT_SQL = f"""
SELECT run_label, {_COLS}, count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM listing_snapshots GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_ID_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT run_label, {_COLS} FROM listing_snapshots WHERE id IS NOT NULL),
g AS (SELECT run_label, id, count(*) AS versions,
  list_filter([{", ".join(f"CASE WHEN count(DISTINCT {c}) + (count(*) FILTER (WHERE {c} IS NULL) > 0)::INT > 1 THEN '{c}' END" for c in sorted(LISTING_ATTRIBUTES))}], lambda x: x IS NOT NULL) AS differing_columns
  FROM d GROUP BY run_label, id)
SELECT * FROM g WHERE versions >= 2
"""

LATE_ROW_REPORT_SQL = """
WITH starts AS (SELECT run_label, min(ingested_at) AS s FROM listing_snapshots GROUP BY run_label)
SELECT r.run_label, r.id, r.ingested_at,
       (SELECT max(run_label) FROM starts WHERE starts.s < r.ingested_at) AS overtaken_by
FROM listing_snapshots r
WHERE EXISTS (SELECT 1 FROM starts WHERE starts.run_label > r.run_label AND starts.s < r.ingested_at)
"""

HOST_NAME_VARIANTS_SQL = f"""
SELECT host_id, list_sort(list(DISTINCT host_name)) AS spellings, count(DISTINCT host_name) AS spelling_count,
       count(DISTINCT {_FOLD.format(x='host_name')}) AS folded_count, count(*) AS row_count
FROM listing_snapshots WHERE host_id IS NOT NULL AND host_name IS NOT NULL
GROUP BY host_id HAVING count(DISTINCT host_name) >= 2
"""

NEIGHBOURHOOD_SPELLING_VARIANTS_SQL = f"""
WITH v AS (SELECT neighbourhood, count(*) AS n FROM listing_snapshots WHERE neighbourhood IS NOT NULL GROUP BY 1)
SELECT {_FOLD.format(x='neighbourhood')} AS folded, list_sort(list(neighbourhood)) AS spellings,
       sum(n)::BIGINT AS row_count, arg_min(neighbourhood, (-n, neighbourhood)) AS top_spelling
FROM v GROUP BY 1 HAVING count(*) >= 2
"""

LISTING_CHURN_PER_RUN_SQL = f"""
WITH {_RUNS},
p AS (SELECT DISTINCT run_label, id FROM listing_snapshots WHERE id IS NOT NULL),
pr AS (SELECT p.id, runs.run_no FROM p JOIN runs USING (run_label)),
lab AS (SELECT run_label, run_no, lag(run_label) OVER (ORDER BY run_no) AS previous_run FROM runs)
SELECT lab.run_label, lab.previous_run,
  (SELECT count(*) FROM pr c WHERE c.run_no = lab.run_no
     AND NOT EXISTS (SELECT 1 FROM pr q WHERE q.run_no = lab.run_no - 1 AND q.id = c.id)) AS new_listings,
  (SELECT count(*) FROM pr q WHERE q.run_no = lab.run_no - 1
     AND NOT EXISTS (SELECT 1 FROM pr c WHERE c.run_no = lab.run_no AND q.id = c.id)) AS removed_listings,
  (SELECT count(*) FROM pr c WHERE c.run_no = lab.run_no
     AND EXISTS (SELECT 1 FROM pr q WHERE q.run_no = lab.run_no - 1 AND q.id = c.id)) AS retained_listings
FROM lab
"""

PRICE_CHANGE_BETWEEN_RUNS_SQL = f"""
WITH {_RUNS},
p AS (SELECT run_label, id, max(price) AS price FROM listing_snapshots WHERE id IS NOT NULL GROUP BY 1, 2),
pr AS (SELECT p.*, runs.run_no FROM p JOIN runs USING (run_label))
SELECT c.run_label, q.run_label AS previous_run, c.id, q.price AS old_price, c.price AS new_price,
       CASE WHEN q.price <> 0 THEN (c.price - q.price) / q.price * 100 END AS pct_change
FROM pr c JOIN pr q ON q.id = c.id AND q.run_no = c.run_no - 1
WHERE c.price IS NOT NULL AND q.price IS NOT NULL AND c.price <> q.price
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_RUNS},
v AS (SELECT DISTINCT run_label, id, {_ATTRS} FROM listing_snapshots WHERE id IS NOT NULL),
vr AS (SELECT v.*, runs.run_no FROM v JOIN runs USING (run_label)),
lab AS (SELECT run_label, run_no, lag(run_label) OVER (ORDER BY run_no) AS previous_run FROM runs),
pairs AS (SELECT l.run_label, l.previous_run, l.run_no, i.id FROM lab l
          JOIN (SELECT DISTINCT run_no, id FROM vr UNION SELECT DISTINCT run_no + 1, id FROM vr) i ON i.run_no = l.run_no
          WHERE l.previous_run IS NOT NULL),
cur AS (SELECT run_no, id, {_ATTRS} FROM vr),
prev AS (SELECT run_no + 1 AS run_no, id, {_ATTRS} FROM vr),
sets AS (
  SELECT p.run_label, p.previous_run, p.id,
    EXISTS (SELECT 1 FROM cur WHERE cur.run_no = p.run_no AND cur.id = p.id) AS in_cur,
    EXISTS (SELECT 1 FROM prev WHERE prev.run_no = p.run_no AND prev.id = p.id) AS in_prev,
    EXISTS (SELECT {_ATTRS} FROM cur WHERE cur.run_no = p.run_no AND cur.id = p.id
            EXCEPT SELECT {_ATTRS} FROM prev WHERE prev.run_no = p.run_no AND prev.id = p.id)
    OR EXISTS (SELECT {_ATTRS} FROM prev WHERE prev.run_no = p.run_no AND prev.id = p.id
            EXCEPT SELECT {_ATTRS} FROM cur WHERE cur.run_no = p.run_no AND cur.id = p.id) AS differs
  FROM pairs p)
SELECT run_label, previous_run, id,
  CASE WHEN in_cur AND NOT in_prev THEN 'inserted' WHEN in_prev AND NOT in_cur THEN 'deleted' ELSE 'updated' END AS change
FROM sets WHERE NOT (in_cur AND in_prev AND NOT differs)
"""

LISTING_LIFESPAN_SQL = f"""
WITH {_RUNS},
p AS (SELECT DISTINCT run_label, id FROM listing_snapshots WHERE id IS NOT NULL),
pr AS (SELECT p.id, p.run_label, runs.run_no FROM p JOIN runs USING (run_label))
SELECT id, min(run_label) AS first_run, max(run_label) AS last_run, count(*) AS runs_present,
       max(run_no) - min(run_no) + 1 - count(*) AS runs_missing,
       max(run_label) = (SELECT max(run_label) FROM listing_snapshots) AS active
FROM pr GROUP BY id
"""
