"""Approximate reports stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

import pytest

from starling.plans import approximate
from tests.oracle import run_duckdb

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_hosts_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {
        (r.run_label, r.neighbourhood_group): r.hosts_estimate
        for r in approximate.approx_distinct_hosts_from_tables(spark, data_dir).collect()
    }
    _, exact = run_duckdb(
        data_dir,
        "SELECT run_label, neighbourhood_group, count(DISTINCT host_id) FROM listing_snapshots "
        "WHERE host_id IS NOT NULL GROUP BY 1, 2",
    )
    want = {(r[0], r[1]): r[2] for r in exact}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= math.ceil(0.05 * n), (key, got[key], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = approximate.approx_price_quantiles_from_tables(spark, data_dir).collect()
    _, exact = run_duckdb(
        data_dir,
        "SELECT run_label, room_type, list(price) FROM listing_snapshots "
        "WHERE price IS NOT NULL AND room_type IS NOT NULL GROUP BY 1, 2",
    )
    prices = {(r[0], r[1]): r[2] for r in exact}
    assert {(r.run_label, r.room_type) for r in got} == set(prices)
    for r in got:
        values = prices[(r.run_label, r.room_type)]
        n = len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitter_hosts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {
        r.host_id: r.rows_estimate
        for r in approximate.approx_heavy_hitter_hosts_from_tables(spark, data_dir).collect()
    }
    _, exact = run_duckdb(
        data_dir, "SELECT host_id, count(*) FROM listing_snapshots WHERE host_id IS NOT NULL GROUP BY 1"
    )
    counts = dict(exact)
    total = sum(counts.values())
    for host, n in counts.items():
        if n >= 0.01 * total:
            assert host in got, (host, n, total)
        if n < 0.009 * total:
            assert host not in got, (host, n, total)
    for host, estimate in got.items():
        assert abs(estimate - counts[host]) <= 0.001 * total


def test_heavy_hitters_with_one_hot_key(spark):
    # Made-up values: key 7 holds a third of the rows, the rest are spread thin.
    rows = [(7,)] * 4000 + [(i % 3000 + 100,) for i in range(8000)] + [(None,)] * 50
    frame = spark.createDataFrame(rows, "host_id long").repartition(8)
    found = approximate.approx_heavy_hitter_hosts(frame)
    got = {r.host_id: r.rows_estimate for r in found.collect()}
    assert set(got) == {7}
    assert abs(got[7] - 4000) <= 0.001 * 12000
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
