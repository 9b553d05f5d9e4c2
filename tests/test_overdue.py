"""Overdue keys against plain SQL, and over restarts with either stream ahead."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from starling.streaming import overdue
from starling.streaming.arrivals import read_arrivals
from tests.oracle import assert_same

LISTS = "list_id long, keys string, created_at timestamp_ntz"
RESPONSES = "list_id long, key string, status int, fetched_at timestamp_ntz"
START = dt.datetime(2025, 3, 1)


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overdue_keys(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(overdue.overdue_fetch_keys_from_tables(spark, data_dir), data_dir, overdue.OVERDUE_FETCH_KEYS_SQL)


LIST_WAVES = [[(1, "a,b,b, c,,d", _at(0)), (2, "", _at(0))], [(3, "a,z", _at(20))], [(4, "late", _at(90))]]
RESPONSE_WAVES = [
    [(1, "a", 200, _at(1)), (1, "b", 500, _at(2)), (1, "b", 404, _at(3)), (1, "d", 500, _at(4)), (1, "other", 500, _at(4))],
    [(1, "d", 200, _at(24)), (1, " c", 200, _at(24.001)), (3, "a", 503, _at(30))],
    [(1, "b", 200, _at(40)), (3, "z", 200, _at(43)), (3, "a", 200, _at(45)), (1, "b", 500, _at(80)), (3, "a", 500, _at(95))],
]
WANT = [(1, "", _at(24), 0), (1, " c", _at(24), 0), (1, "b", _at(24), 2), (3, "a", _at(44), 1)]


@pytest.mark.parametrize("order", [["LR", "LR", "LR"], ["LLL", "RRR"], ["RRR", "LLL"]])
def test_restarts_with_either_stream_ahead(spark, scratch, order):
    folder = tempfile.mkdtemp(prefix="overdue-", dir=scratch)
    waves = {"L": iter(LIST_WAVES), "R": iter(RESPONSE_WAVES)}
    schemas = {"L": LISTS, "R": RESPONSES}
    for side in "LR":
        spark.createDataFrame([], schemas[side]).write.parquet(f"{folder}/{side}")
    for landed in order:
        for side in landed:
            spark.createDataFrame(next(waves[side]), schemas[side]).write.mode("append").parquet(f"{folder}/{side}")
        lists, responses = (
            read_arrivals(spark, f"{folder}/{s}", spark.createDataFrame([], schemas[s]).schema, column) for s, column in (("L", "created_at"), ("R", "fetched_at"))
        )
        overdue.report_overdue_keys(spark, lists, responses, f"{folder}/log", f"{folder}/progress")
    assert sorted(map(tuple, overdue.reported_keys(spark, f"{folder}/log").collect())) == WANT
