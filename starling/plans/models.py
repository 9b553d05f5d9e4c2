"""Learned and graph models over the listing snapshots.

* host clusters: host accounts linked through shared listing ids, as
  connected components;
* geographic clusters: k-means over listing positions on the unit sphere;
* a price model: ridge regression on log price from area, room type,
  minimum nights, reviews and availability;
* room type imputation: a classifier trained on the four standard room types
  fills NULL or irregular values.

The models are fitted with MLlib on the executors; only model parameters (a
few centroids or trees) reach the driver.  Every model reads the latest row
of each listing, so a listing counts once however many runs it appears in.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.graph import connected_components
from starling.session import checkpoint_dir
from starling.sources import tables
from starling.streaming.listings import newest_rows

# The four standard room types of the listing data.
STANDARD_ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room", "Hotel room"]

SEED = 17


def latest_listings(snapshots: DataFrame) -> DataFrame:
    """The newest row of every listing id, with its run label."""
    return newest_rows(snapshots)


# ---------------------------------------------------------------------------
# Host clusters.

def host_clusters(snapshots: DataFrame) -> DataFrame:
    """(host_id, cluster_id, cluster_size): hosts linked by a shared listing id, in any run.

    A host with no shared listing is its own cluster of one.
    """
    hosts = snapshots.where(F.col("host_id").isNotNull()).select("host_id").distinct()
    edges = snapshots.where(F.col("host_id").isNotNull() & F.col("id").isNotNull()).select(
        "host_id", F.col("id").alias("listing")
    )
    linked = connected_components(edges, "host_id", "listing")
    return hosts.join(linked, "host_id", "left").select(
        "host_id",
        F.coalesce(F.col("component"), F.col("host_id")).alias("cluster_id"),
        F.coalesce(F.col("component_size"), F.lit(1)).cast("long").alias("cluster_size"),
    )


# ---------------------------------------------------------------------------
# Geographic clusters.

def _on_sphere(frame: DataFrame) -> DataFrame:
    """Add ``features``: the position as a unit vector, so distances are chords."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    with_xyz = frame.select(
        "*", (F.cos(lat) * F.cos(lon)).alias("_x"), (F.cos(lat) * F.sin(lon)).alias("_y"), F.sin(lat).alias("_z")
    )
    return VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="features").transform(with_xyz)


def listing_geo_clusters(snapshots: DataFrame, k: int = 8, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(assignments, centroids) of k-means over the latest position of every listing.

    Positions are unit vectors on the sphere, so clusters do not stretch with
    longitude and behave the same anywhere on the globe.  Assignments are
    (id, latitude, longitude, cluster); centroids are (cluster, latitude,
    longitude, listings), the centroid projected back onto the sphere.
    """
    placed = latest_listings(snapshots).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("id", "latitude", "longitude")
    points = _on_sphere(placed)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(points)
    assigned = model.transform(points).select("id", "latitude", "longitude", F.col("cluster").cast("int"))
    rows = [
        (i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())
    ]
    spark = snapshots.sparkSession
    centres = spark.createDataFrame(rows, "cluster int, x double, y double, z double")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("listings"))
    centroids = centres.join(sizes, "cluster", "left").select(
        "cluster",
        F.degrees(F.atan2("z", F.sqrt(F.col("x") ** 2 + F.col("y") ** 2))).alias("latitude"),
        F.degrees(F.atan2("y", "x")).alias("longitude"),
        F.coalesce("listings", F.lit(0)).alias("listings"),
    )
    return assigned, centroids


# ---------------------------------------------------------------------------
# Price model.

PRICE_FEATURES_NUMERIC = [
    "minimum_nights", "number_of_reviews", "reviews_per_month", "availability_365",
    "calculated_host_listings_count",
]


def _finite(column: str) -> Column:
    """The column as a double; NULL, NaN and infinite values are 0, since models take finite inputs only."""
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value).otherwise(F.lit(0.0))


def _price_frame(listings: DataFrame) -> DataFrame:
    """Model inputs: area and room type as text, counts as log1p of their value (missing ones as 0)."""
    return listings.select(
        "id", "run_label", "price",
        F.coalesce("neighbourhood_group", F.lit("(none)")).alias("area"),
        F.coalesce(F.trim(F.lower("room_type")), F.lit("(none)")).alias("kind"),
        *[F.log1p(F.greatest(_finite(c), F.lit(0.0))).alias(c) for c in PRICE_FEATURES_NUMERIC],
    )


def price_pipeline(reg: float = 0.05) -> Pipeline:
    """One-hot area and room type, assemble with the counts, then ridge regression on log1p(price).

    Room type is compared after trimming and lower-casing, so spelling
    variants of a type share its coefficient.
    """
    cats = ["area", "kind"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + PRICE_FEATURES_NUMERIC, outputCol="features")
    ridge = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, ridge])


def trainable_prices(frame: DataFrame) -> DataFrame:
    """Rows with a positive price, labelled with log1p(price)."""
    return frame.where(F.col("price") > 0).withColumn("label", F.log1p(F.col("price").cast("double")))


def fit_price_model(training: DataFrame, reg: float = 0.05) -> PipelineModel:
    return price_pipeline(reg).fit(trainable_prices(training))


def predict_prices(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """(id, run_label, price, predicted_price) for every row of ``frame``."""
    scored = model.transform(frame)
    return scored.select(
        "id", "run_label", "price",
        F.round(F.expm1(F.col("prediction")), 2).alias("predicted_price"),
    )


def listing_price_model(snapshots: DataFrame) -> DataFrame:
    """Fit on the latest row of every listing with a positive price; predict for every listing."""
    checkpoint_dir(snapshots.sparkSession)
    frame = _price_frame(latest_listings(snapshots)).checkpoint()  # every fitting stage reads it
    return predict_prices(fit_price_model(frame), frame)


# ---------------------------------------------------------------------------
# Room type imputation.

ROOM_FEATURES_NUMERIC = [
    "price", "minimum_nights", "number_of_reviews", "reviews_per_month", "availability_365",
    "calculated_host_listings_count",
]


def _room_frame(listings: DataFrame) -> DataFrame:
    return listings.select(
        "id", "run_label", "room_type",
        F.coalesce("neighbourhood_group", F.lit("(none)")).alias("area"),
        *[_finite(c).alias(c) for c in ROOM_FEATURES_NUMERIC],
    )


def room_type_pipeline(trees: int = 60) -> Pipeline:
    area = StringIndexer(inputCol="area", outputCol="area_ix", handleInvalid="keep")
    label = StringIndexer(inputCol="room_type", outputCol="label", stringOrderType="alphabetAsc",
                          handleInvalid="keep")
    # One 0/1 column per area: trees then need no bin per area, however many there are.
    areas = OneHotEncoder(inputCol="area_ix", outputCol="areas", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["areas", *ROOM_FEATURES_NUMERIC], outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=8,
                                    seed=SEED)
    return Pipeline(stages=[area, label, areas, assembler, forest])


def standard_rows(frame: DataFrame) -> DataFrame:
    """Rows whose room type is exactly one of the four standard values."""
    return frame.where(F.col("room_type").isin(STANDARD_ROOM_TYPES))


def fit_room_type_model(training: DataFrame, trees: int = 60) -> PipelineModel:
    return room_type_pipeline(trees).fit(standard_rows(training))


def predict_room_types(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Add ``predicted_room_type`` to every row of ``frame``."""
    labels = model.stages[1].labels
    scored = model.transform(frame)
    named = IndexToString(inputCol="prediction", outputCol="predicted_room_type", labels=labels).transform(scored)
    return named.drop("features", "area_ix", "areas", "label", "rawPrediction", "probability", "prediction")


def room_type_imputation(snapshots: DataFrame) -> DataFrame:
    """(id, run_label, room_type, room_type_filled, imputed) for the latest row of every listing.

    A standard room type is kept; a NULL or irregular one (other case, extra
    spaces, unknown text) is replaced by the classifier's prediction.
    """
    checkpoint_dir(snapshots.sparkSession)
    frame = _room_frame(latest_listings(snapshots)).checkpoint()  # every fitting stage reads it
    scored = predict_room_types(fit_room_type_model(frame), frame)
    standard = F.col("room_type").isin(STANDARD_ROOM_TYPES)
    return scored.select(
        "id", "run_label", "room_type",
        F.when(standard, F.col("room_type")).otherwise(F.col("predicted_room_type")).alias("room_type_filled"),
        F.coalesce(~standard, F.lit(True)).alias("imputed"),
    )


# ---------------------------------------------------------------------------
# Registered forms over the landed tables.

def host_clusters_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return host_clusters(tables.listing_snapshots(spark, base))


def listing_geo_clusters_from_tables(spark: SparkSession, base: str) -> DataFrame:
    assigned, _ = listing_geo_clusters(tables.listing_snapshots(spark, base))
    return assigned


def listing_price_model_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return listing_price_model(tables.listing_snapshots(spark, base))


def room_type_imputation_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return room_type_imputation(tables.listing_snapshots(spark, base))


HOST_CLUSTERS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT a.host_id AS src, b.host_id AS dst
  FROM listing_snapshots a JOIN listing_snapshots b ON a.id = b.id
  WHERE a.id IS NOT NULL AND a.host_id IS NOT NULL AND b.host_id IS NOT NULL),
hosts AS (SELECT DISTINCT host_id FROM listing_snapshots WHERE host_id IS NOT NULL),
reach(host_id, other) AS (
  SELECT host_id, host_id FROM hosts
  UNION
  SELECT r.host_id, e.dst FROM reach r JOIN edges e ON e.src = r.other)
SELECT host_id, min(other) AS cluster_id, CAST(count(DISTINCT other) AS BIGINT) AS cluster_size
FROM reach GROUP BY host_id
"""
