"""The arrival source over a table that grows, and alerts raised, withdrawn and removed again."""

from __future__ import annotations

import datetime as dt
import tempfile

from starling.streaming import alerts
from starling.streaming.arrivals import read_arrivals
from starling.streaming.listings import run_to_end

SCHEMA = "id long, run_label string, ingested_at timestamp_ntz"
RUNS = ["20250101_000000", "20250201_000000", "20250301_000000", "20250401_000000", "20250501_000000"]


def _arrival(run: str, days: int = 0, seconds: int = 5) -> dt.datetime:
    return dt.datetime.strptime(run, "%Y%m%d_%H%M%S") + dt.timedelta(days=days, seconds=seconds)


def test_every_row_once_over_restarts(spark, scratch):
    folder = tempfile.mkdtemp(prefix="arrivals-", dir=scratch)
    path, schema = f"{folder}/table", spark.createDataFrame([], SCHEMA).schema
    rows = [(i, RUNS[0], _arrival(RUNS[0], seconds=i // 3)) for i in range(400)]  # several rows at one time
    spark.createDataFrame(rows[:300], SCHEMA).repartition(5).write.parquet(path)
    for until in (_arrival(RUNS[0], seconds=40), _arrival(RUNS[0], seconds=40), None, None):
        stream = read_arrivals(spark, path, schema, "ingested_at", until)
        run_to_end(stream.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start())
        got = sorted(r.id for r in spark.read.schema(SCHEMA).parquet(f"{folder}/out").collect())
        assert got == [i for i, _, at in rows[: 300 if len(got) <= 300 else 400] if until is None or at <= until]
        if until is None and len(got) == 300:
            spark.createDataFrame(rows[300:], SCHEMA).write.mode("append").parquet(path)
    assert len(got) == 400


def test_alerts_come_and_go(spark, scratch):
    folder = tempfile.mkdtemp(prefix="alerts-", dir=scratch)
    path, schema = f"{folder}/table", spark.createDataFrame([], SCHEMA).schema

    def land(*rows):
        spark.createDataFrame([(i, RUNS[r], _arrival(RUNS[r if late is None else late], days=0 if late is None else 1)) for i, r, late in rows], SCHEMA).write.mode("append").parquet(path)
        alerts.bring_alerts_up_to_date(spark, read_arrivals(spark, path, schema, "ingested_at"), f"{folder}/log", f"{folder}/progress")
        return sorted((r.id, r.last_seen[:6], r.returned_in and r.returned_in[:6]) for r in alerts.vanished_alerts(spark, f"{folder}/log").collect())

    assert land((1, 0, None), (2, 0, None), (3, 0, None), (None, 0, None)) == []
    assert land((1, 1, None)) == []  # 31 days later: not long enough
    assert land((1, 2, None)) == [(2, "202501", None), (3, "202501", None)]
    assert land((1, 3, None), (2, 3, None)) == [(2, "202501", "202504"), (3, "202501", None)]
    # A row of February arrives late: the gap of listing 3 now starts there, and that of 2 is still too long.
    assert land((3, 1, 3), (2, 1, 3)) == [(2, "202502", "202504"), (3, "202502", None)]
    assert land((2, 2, 4), (1, 4, 4)) == [(3, "202502", None)]


def test_listings_share_their_state(spark, scratch):
    folder = tempfile.mkdtemp(prefix="alerts-", dir=scratch)
    path, schema, listings = f"{folder}/table", spark.createDataFrame([], SCHEMA).schema, 5 * alerts.GROUPS
    rows = [(i, RUNS[0], _arrival(RUNS[0])) for i in range(listings)] + [(0, RUNS[2], _arrival(RUNS[2]))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    query = alerts.start_vanished_alerts(spark, read_arrivals(spark, path, schema, "ingested_at"), f"{folder}/log", f"{folder}/progress")
    try:
        query.processAllAvailable()
        kept = max(state["numRowsTotal"] for progress in query.recentProgress for state in progress["stateOperators"])
    finally:
        query.stop()
    assert 0 < kept < listings
    found = alerts.vanished_alerts(spark, f"{folder}/log")
    assert found.count() == listings and found.where("returned_in IS NOT NULL").count() == 1
