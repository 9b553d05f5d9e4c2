"""Models checked by brute force and on held-out listings."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.operators.graph import connected_components
from starling.plans import models
from starling.sources import tables


def test_components_follow_chains_and_stars(spark):
    # Made-up edges: a chain 1-2-3-4 through items, a star around item 9, and a loner.
    edges = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (5, 9), (6, 9), (7, 9), (8, 13)]
    frame = spark.createDataFrame(edges + [(None, 10), (4, None)], "node long, item long")
    got = {r.node: (r.component, r.component_size) for r in connected_components(frame, "node", "item").collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 3), 6: (5, 3), 7: (5, 3), 8: (8, 1)}


def test_a_long_chain_is_one_component(spark):
    # Made-up hosts in a row, each sharing one item with the next, with shuffled ids.
    ids = [(i * 379) % 1000 for i in range(1000)]
    edges = [(ids[i + k], i) for i in range(999) for k in (0, 1)]
    found = connected_components(spark.createDataFrame(edges, "node long, item long"), "node", "item").collect()
    assert len(found) == 1000 and {(r.component, r.component_size) for r in found} == {(0, 1000)}


def test_room_types_can_be_learned_over_hundreds_of_areas(spark):
    # Made-up listings: 500 areas, and room types that follow from the price.
    rows = [(i, "r1", ["Private room", "Entire home/apt"][i % 2], f"area {i % 500}", 50.0 + 200 * (i % 2)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "id long, run_label string, room_type string, area string, price double")
    for column in models.ROOM_FEATURES_NUMERIC[1:]:
        frame = frame.withColumn(column, F.lit(1.0))
    found = models.predict_room_types(models.fit_room_type_model(frame, trees=10), frame)
    assert found.where("room_type <> predicted_room_type").count() < 20


def _with_odd_review_rates(spark, data_root):
    """Listings of which some have a review rate that is not a number or infinite, as made up for the test."""
    rate = F.expr("CASE id % 10 WHEN 0 THEN double('NaN') WHEN 1 THEN double('Infinity') WHEN 2 THEN NULL ELSE reviews_per_month END")
    return tables.listing_snapshots(spark, f"{data_root}/sf0.001").withColumn("reviews_per_month", rate)


def test_prices_are_predicted_despite_review_rates_that_are_no_numbers(spark, data_root):
    snapshots = _with_odd_review_rates(spark, data_root)
    predicted = models.listing_price_model(snapshots)
    assert predicted.where("abs(predicted_price) < double('Infinity')").count() == models.latest_listings(snapshots).count()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_geo_clusters_assign_each_listing_to_its_nearest_centroid(spark, data_root, folder):
    snapshots = tables.listing_snapshots(spark, f"{data_root}/{folder}")
    assigned, centroids = models.listing_geo_clusters(snapshots, k=5)
    centres = {r.cluster: r for r in centroids.collect()}
    assert len(centres) == 5

    def unit(lat, lon):
        p, q = math.radians(lat), math.radians(lon)
        return np.array([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)])

    c_vecs = {c: unit(r.latitude, r.longitude) for c, r in centres.items()}
    rows = assigned.collect()
    for r in rows:
        v = unit(r.latitude, r.longitude)
        dists = {c: np.linalg.norm(v - cv) for c, cv in c_vecs.items()}
        assert dists[r.cluster] <= min(dists.values()) + 1e-9
    assert sum(r.listings for r in centres.values()) == len(rows)


def _held_out(frame):
    """Split by a hash of the id: about one listing in five is held out."""
    bucket = F.abs(F.xxhash64("id")) % 5
    return frame.where(bucket != 0), frame.where(bucket == 0)


def test_price_model_beats_the_mean_on_held_out_listings(spark, data_root):
    snapshots = tables.listing_snapshots(spark, f"{data_root}/sf0.01")
    frame = models._price_frame(models.latest_listings(snapshots))
    train, test = _held_out(frame)
    model = models.fit_price_model(train)
    scored = models.predict_prices(model, models.trainable_prices(test))
    rows = scored.collect()
    mean = models.trainable_prices(train).agg(F.avg("label")).first()[0]
    truth = np.array([math.log1p(r.price) for r in rows])
    pred = np.array([math.log1p(r.predicted_price) for r in rows])
    model_rmse = float(np.sqrt(np.mean((truth - pred) ** 2)))
    mean_rmse = float(np.sqrt(np.mean((truth - mean) ** 2)))
    assert model_rmse < mean_rmse


def test_room_type_classifier_beats_the_majority_class(spark, data_root):
    snapshots = tables.listing_snapshots(spark, f"{data_root}/sf0.01")
    frame = models._room_frame(models.latest_listings(snapshots))
    train, test = _held_out(models.standard_rows(frame))
    model = models.fit_room_type_model(train)
    rows = models.predict_room_types(model, test).select("room_type", "predicted_room_type").collect()
    accuracy = sum(r.room_type == r.predicted_room_type for r in rows) / len(rows)
    counts = {}
    for r in train.select("room_type").collect():
        counts[r.room_type] = counts.get(r.room_type, 0) + 1
    majority = max(counts, key=counts.get)
    baseline = sum(r.room_type == majority for r in rows) / len(rows)
    assert accuracy > baseline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_room_type_imputation_fills_every_irregular_value(spark, data_root, folder):
    out = models.room_type_imputation_from_tables(spark, f"{data_root}/{folder}").collect()
    for r in out:
        assert r.room_type_filled in models.STANDARD_ROOM_TYPES
        assert r.imputed == (r.room_type not in models.STANDARD_ROOM_TYPES)
        if not r.imputed:
            assert r.room_type_filled == r.room_type


def test_room_types_are_filled_despite_review_rates_that_are_no_numbers(spark, data_root):
    snapshots = _with_odd_review_rates(spark, data_root)
    filled = models.room_type_imputation(snapshots).where(F.col("room_type_filled").isin(models.STANDARD_ROOM_TYPES))
    assert filled.count() == models.latest_listings(snapshots).count()
