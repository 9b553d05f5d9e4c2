"""Overlaps, level shifts, similar names, name periods and body drift against plain versions."""

from __future__ import annotations

import itertools
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from starling.operators.spelling import one_edit_apart
from starling.plans import areas, drift, hosts, reports
from starling.schemas import LISTING_ATTRIBUTES, LISTING_COLUMNS, LISTING_SCHEMA
from tests.oracle import assert_same, run_duckdb

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_host_overlap_is_within_its_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {row[:4]: row[4:] for row in run_duckdb(data_dir, areas.AREA_HOSTS_EXACT_SQL)[1]}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in areas.area_host_overlap_from_tables(spark, data_dir).collect()}
    assert got.keys() == want.keys() and want
    for key, (either, both) in want.items():
        allowed = math.ceil(0.05 * either)
        assert abs(got[key][0] - either) <= allowed and abs(got[key][1] - both) <= allowed


def test_host_overlap_of_many_hosts(spark):
    hosts_of = {"a": range(0, 60_000), "b": range(40_000, 90_000)}
    rows = spark.range(90_000).selectExpr("'r1' run_label", "id host_id", "explode(array('a', 'b')) neighbourhood_group").where("if(neighbourhood_group = 'a', host_id < 60000, host_id >= 40000)")
    got = areas.area_host_overlap(areas.host_sketches(rows), rows).first()
    assert abs(got.hosts_either - 90_000) < 4500 and abs(got.hosts_both - len(set(hosts_of["a"]) & set(hosts_of["b"]))) < 4500


def _cheapest(values):
    n = len(values)
    options = []
    for cuts in itertools.product((0, 1), repeat=n - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [n]
        parts = [values[a:b] for a, b in zip([0, *ends], ends)]
        cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + 0.01 for p in parts)
        options.append((round(cost, 10), len(ends), ends))
    return min(options)[2]


def test_level_segments_equal_exhaustive_search():
    pick = random.Random(5)
    for n in (1, 2, 3, 6, 9):
        for _ in range(12):
            values = [pick.choice((4.0, 4.0, 4.3)) + pick.choice((0, 0, 0.05)) for _ in range(n)]
            assert [end for _, end in areas.level_segments(values)] == _cheapest(values)


def test_planted_price_shift(spark):
    rows = [(f"r{run:02}", "north", 100 + extra if run < 5 else 150 + extra) for run in range(9) for extra in (-5, 0, 5)]
    rows += [("r01", None, 5), ("r01", "north", 0), ("r03", "south", 80)]
    got = areas.area_price_level_shifts(spark.createDataFrame(rows, "run_label string, neighbourhood_group string, price long")).collect()
    found = sorted((r.neighbourhood_group, r.from_run, r.to_run, r.runs, round(r.price_level, 6), r.change and round(r.change, 6)) for r in got)
    assert found == [("north", "r00", "r04", 5, 100.0, None), ("north", "r05", "r08", 4, 150.0, 0.5), ("south", "r03", "r03", 1, 80.0, None)]


def _one_edit(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_one_edit_apart_equals_all_pairs(spark):
    pick = random.Random(6)
    texts = {"".join(pick.choices("abé😀", k=pick.randint(0, 5))) for _ in range(250)} | {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    got = one_edit_apart(spark.createDataFrame([(t,) for t in [*texts, None]], "t string"), "t").collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a in texts for b in texts if a < b and _one_edit(a, b))


@pytest.mark.parametrize("folder", FOLDERS)
def test_similar_host_names(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, rows = run_duckdb(data_dir, "SELECT DISTINCT host_name, host_id FROM listing_snapshots WHERE host_name IS NOT NULL AND host_id IS NOT NULL")
    used: dict[str, set[int]] = {}
    for name, host in rows:
        used.setdefault(" ".join(name.lower().split()), set()).add(host)
    used.pop("", None)
    want = [(a, b, len(used[a]), len(used[b]), len(used[a] & used[b])) for a in used for b in used if a < b and _one_edit(a, b)]
    assert sorted(map(tuple, hosts.similar_host_names_from_tables(spark, data_dir).collect())) == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_names_of_listing_versions(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(hosts.listing_version_host_names_from_tables(spark, data_dir), data_dir, hosts.LISTING_VERSION_HOST_NAMES_SQL)


def test_listing_versions_are_worked_out_once(spark):
    # Made-up versions: host 1 has most of them, one has no host, and some periods only touch that of a name.
    worked_out = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            worked_out.add(len(batch))
            yield batch

    columns = "host_id long, valid_from string, valid_to string"
    rows = [(i, 1 if i < 900 else i % 3 or None, "r2", "r4" if i % 2 else None) for i in range(1000)]
    versions = spark.createDataFrame(rows, f"id long, {columns}").mapInPandas(counted, f"id long, {columns}")
    names = [("a", 1, "r1", "r2"), ("b", 1, "r2", "r3"), ("c", 1, "r4", None), ("d", 2, "r3", None), ("e", None, "r1", None)]
    got = hosts.listing_version_host_names(versions, spark.createDataFrame(names, f"host_name string, {columns}")).collect()
    want = [
        (i, start, since, host, name, max(start, since), min(filter(None, (end, until)), default=None))
        for i, host, start, end in rows for name, of, since, until in names
        if host and host == of and (end is None or since < end) and (until is None or start < until)
    ]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert worked_out.value == len(rows)


def test_drift_of_made_up_bodies(spark):
    bodies = [
        ("r1", {"name": "a", "size": 1, "tags": [{"id": 1}, {"id": "x"}]}), ("r1", {"name": None, "size": 2.5, "tags": []}),
        ("r2", {"name": "a", "size": "1", "tags": [True]}), ("r4", [1, [2]]),
    ]
    rows = [(run, json.dumps(body)) for run, body in bodies] + [("r2", None), ("r2", "{'a': 1}"), ("r2", "NaN")]
    got = drift.body_schema_drift(spark.createDataFrame(rows, "run_label string, body string")).collect()
    found = {tuple(r)[:3]: (r.bodies, r.previous_bodies, r.change) for r in got}
    assert found["r1", "$", "object"] == (2, 0, "added") and found["r2", "$", "object"] == (1, 2, "kept")
    assert found["r2", "$", "invalid"] == (3, 0, "added") and found["r4", "$", "invalid"] == (0, 3, "removed")
    assert found["r1", "$.size", "number"] == (2, 0, "added") and found["r2", "$.size", "number"] == (0, 2, "removed") and found["r2", "$.size", "string"] == (1, 0, "added")
    assert found["r1", "$.tags[].id", "string"] == (1, 0, "added") and found["r2", "$.tags[]", "boolean"] == (1, 0, "added")
    assert found["r1", "$.name", "null"] == (1, 0, "added") and found["r4", "$[][]", "number"] == (1, 0, "added")
    assert len(found) == len(got) and all(key[0] != "r3" for key in found)


def test_versions_have_one_digest_exactly_if_their_attributes_are_equal(spark):
    # Made-up listings: pairs that count as equal, and pairs that differ only in where a text or a NULL stands.
    empty = dict.fromkeys(LISTING_ATTRIBUTES)
    same = [({"latitude": 0.0}, {"latitude": -0.0}), ({"reviews_per_month": float("nan")},) * 2]
    different = [({"name": "a"}, {"host_name": "a"}), ({"name": ""}, {}), ({"name": "-"}, {}), ({"name": "a1:b"}, {"name": "a", "host_name": "b"})]
    rows = [tuple({"id": i, **empty, **row}[c] for c in LISTING_COLUMNS) for i, pair in enumerate(same + different) for row in pair]
    frame = spark.createDataFrame(rows, LISTING_SCHEMA)
    found = frame.select("id", reports._version_digest(frame)).groupBy("id").agg(F.countDistinct("version")).collect()
    assert dict(found) == {i: 1 if i < len(same) else 2 for i in range(len(same + different))}
