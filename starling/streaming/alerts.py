"""Alerts for listings that vanished, kept up to date while snapshot rows arrive.

The state holds the runs that each listing was seen in, for many listings at a time, since a
call for every single one would take most of the time.  A timer in arrival time
goes off when one was not seen for ``ABSENCE``, and raises the alert.  A later run that
holds the listing withdraws it, and a late row that fills the gap removes it.
Every change is appended to a log with a version, so a batch that is repeated after a
failure changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from starling.functions.dates import run_time

ABSENCE = dt.timedelta(days=45)
ALERTS = "array<struct<last_seen: string, returned_in: string>>"
LOG = f"id long, version long, newest_run string, alerts {ALERTS}"
GROUPS = 1024  # of listings that share a state; a checkpoint keeps the number it began with
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@cache
def _time(run: str) -> dt.datetime:
    return dt.datetime.strptime(run, "%Y%m%d_%H%M%S").replace(tzinfo=dt.timezone.utc)


@cache
def due_ms(run: str) -> int:
    """When a listing last seen in ``run`` counts as vanished."""
    return int((_time(run) + ABSENCE).timestamp() * 1000)


def newest(runs: str) -> str:
    return runs.rpartition(",")[2]


def gaps(runs: list[str], now_ms: int) -> list[dict[str, str | None]]:
    """The runs after which the listing was away for too long, and the run it came back in."""
    found = []
    for run, following in zip(runs, [*runs[1:], None]):
        if due_ms(run) < int(_time(following).timestamp() * 1000) if following else due_ms(run) <= now_ms:
            found.append({"last_seen": run, "returned_in": following})
    return found


class Sightings(StatefulProcessor):
    """State of a group of listings: their ids, the runs of each in order, joined by commas, and the number of changes reported."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "ids array<bigint>, runs array<string>, version bigint")

    def _known(self) -> tuple[dict[int, str], int]:
        ids, runs, version = self.seen.get() if self.seen.exists() else ((), (), 0)
        return dict(zip(ids, runs)), version

    def _wake(self, runs: Iterable[str], now_ms: int) -> None:
        """Set a timer for the first of these listings that is due later; when it goes off, it sets the next one."""
        later = [due for due in {due_ms(newest(r)) for r in runs} if due > now_ms]
        if later:
            self.handle.registerTimer(min(later))

    @staticmethod
    def _report(changed: dict[int, str], version: int, now_ms: int) -> pd.DataFrame:
        alerts = [gaps(runs.split(","), now_ms) for runs in changed.values()]
        return pd.DataFrame({"id": list(changed), "version": version, "newest_run": [newest(r) for r in changed.values()], "alerts": alerts})

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known, version = self._known()
        arrived = defaultdict(set)
        for batch in rows:
            pairs = batch[["id", "run_label"]].drop_duplicates()
            for listing, run in zip(pairs["id"].tolist(), pairs["run_label"]):
                arrived[listing].add(run)
        merged = {i: ",".join(sorted(runs.union(known[i].split(",") if i in known else ()))) for i, runs in arrived.items()}
        changed = {i: runs for i, runs in merged.items() if runs != known.get(i)}
        if not changed:
            return
        known |= changed
        self.seen.update((list(known), list(known.values()), version + 1))
        now = timerValues.getCurrentWatermarkInMs()
        self._wake(changed.values(), now)
        yield self._report(changed, version + 1, now)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        known, version = self._known()
        now, since = timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs()
        self._wake(known.values(), now)
        vanished = {i: runs for i, runs in known.items() if since <= due_ms(newest(runs)) <= now}
        if vanished:  # else all were seen again meanwhile
            self.seen.update((list(known), list(known.values()), version + 1))
            yield self._report(vanished, version + 1, now)

    def close(self) -> None:
        pass


def start_vanished_alerts(spark: SparkSession, arrivals: DataFrame, log: str, checkpoint: str, every: str = "0 seconds") -> StreamingQuery:
    """Follow the stream ``arrivals`` until stopped, and append changes of alerts to ``log``.

    ``arrivals`` has id, run_label and ingested_at, in order of ingested_at.  Rows without an
    id are left out.  Timers need the RocksDB state store, which is set for the session.
    """
    spark.conf.set(STATE_STORE, ROCKS_DB)
    group = F.pmod(F.xxhash64("id"), F.lit(GROUPS)).alias("group")
    rows = arrivals.where("id IS NOT NULL").select(group, "id", "run_label", F.col("ingested_at").cast("timestamp").alias("at"))
    changes = rows.withWatermark("at", "0 seconds").groupBy("group").transformWithStateInPandas(Sightings(), LOG, "Append", "EventTime")
    return changes.writeStream.format("parquet").option("path", log).option("checkpointLocation", checkpoint).outputMode("append").trigger(processingTime=every).start()


def bring_alerts_up_to_date(spark: SparkSession, arrivals: DataFrame, log: str, checkpoint: str) -> None:
    """Take in what has arrived, let the timers go off that are due by the newest arrival, and stop."""
    query = start_vanished_alerts(spark, arrivals, log, checkpoint)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def vanished_alerts(spark: SparkSession, log: str) -> DataFrame:
    """The alerts as of now: id, last_seen, alert_at, and returned_in for those that were withdrawn.

    An alert counts once there is a run later than its time.
    """
    changes = spark.read.schema(LOG).parquet(log)
    newest = changes.agg(run_time(F.max("newest_run")).alias("now"))
    latest = changes.groupBy("id").agg(F.max_by("alerts", "version").alias("alerts"))
    alerts = latest.select("id", F.explode("alerts").alias("alert")).select("id", "alert.*")
    timed = alerts.withColumn("alert_at", run_time(F.col("last_seen")) + F.lit(ABSENCE)).join(F.broadcast(newest))
    return timed.where("alert_at < now").select("id", "last_seen", "alert_at", "returned_in")
