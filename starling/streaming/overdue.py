"""Keys of fetch lists that got no accepted answer in time, found while lists and responses arrive.

Both streams are read by arrival time, and either may run ahead of the other.  The clock is
that of the responses: once one is later than a key's due time, no answer in time can
follow, and the key is reported if it is still open.

State is kept by list and by one of ``PARTS`` parts of its keys, so that a very long list is
spread over tasks.  A part holds the open keys only: an accepted answer removes a key, and so
does its report.  Responses that come before their list wait for it.  What remains of a list
in the end is its due time, by which later responses are known to matter no more.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from starling.session import scratch_root
from starling.sources import tables
from starling.streaming.alerts import ROCKS_DB, STATE_STORE
from starling.streaming.arrivals import read_arrivals

GRACE = dt.timedelta(days=1)
PARTS = 16
REPORT = "list_id long, key string, due long, attempts long"
Response = tuple[str, int, bool]  # key, time in microseconds, accepted


class OpenKeys(StatefulProcessor):
    """State: the list's due time in microseconds, its open keys with their attempts, and early responses."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.due = handle.getValueState("due", "due long")
        self.open = handle.getMapState("open", "key string", "attempts long")
        self.early = handle.getListState("early", "key string, at long, accepted boolean")

    def _take(self, responses: list[Response], due: int) -> None:
        in_time = [(key, accepted) for key, at, accepted in responses if at <= due]
        answered = {key for key, accepted in in_time if accepted}
        for key, attempts in Counter(key for key, _ in in_time).items():
            if self.open.containsKey((key,)):
                if key in answered:
                    self.open.removeKey((key,))
                else:
                    self.open.updateValue((key,), (self.open.getValue((key,))[0] + attempts,))

    def _report(self, list_id: int, due: int) -> Iterator[pd.DataFrame]:
        rows = [(list_id, key[0], due, attempts[0]) for key, attempts in self.open.iterator()]
        self.open.clear()
        if rows:
            yield pd.DataFrame(rows, columns=["list_id", "key", "due", "attempts"])

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        due = self.due.get()[0] if self.due.exists() else None
        for batch in rows:
            is_list = batch["due"].notna()
            responses = list(batch.loc[~is_list, ["key", "at_micros", "accepted"]].itertuples(index=False, name=None))
            responses = [(text, int(at), bool(accepted)) for text, at, accepted in responses]
            if due is None and is_list.any():
                arrived = batch[is_list].iloc[0]
                due = int(arrived["due"])
                self.due.update((due,))
                for text in arrived["keys"]:
                    self.open.updateValue((text,), (0,))
                self.handle.registerTimer(due // 1000 + 1)
                if self.early.exists():
                    self._take([tuple(r) for r in self.early.get()], due)
                    self.early.clear()
            if due is not None:
                self._take(responses, due)
            elif responses:
                self.early.appendList(responses)
        if due is not None and due // 1000 < timerValues.getCurrentWatermarkInMs():
            yield from self._report(key[0], due)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._report(key[0], self.due.get()[0])

    def close(self) -> None:
        pass


def overdue_keys(lists: DataFrame, responses: DataFrame) -> DataFrame:
    """Streams of lists (list_id, keys, created_at) and responses (list_id, key, status, fetched_at) to a stream of ``REPORT``.

    A list's keys are separated by commas and taken as they are; the empty text has none.
    Of lists with the same id the first to arrive counts.  Rows without an id or key are left out.
    """
    def part(key):
        return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")

    keys = F.array_distinct(F.split("keys", ",", -1))
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.struct(p.alias("part"), F.filter(keys, lambda k: part(k) == p).alias("keys")))
    due = F.unix_micros((F.col("created_at") + F.lit(GRACE)).cast("timestamp"))
    asked = lists.where("keys <> '' AND list_id IS NOT NULL").select("list_id", due.alias("due"), F.inline(parts))
    at = F.col("fetched_at").cast("timestamp")
    answers = responses.where("list_id IS NOT NULL AND key IS NOT NULL").select(
        "list_id", part("key").alias("part"), "key", at.alias("at"), F.unix_micros(at).alias("at_micros"), (F.col("status") == 200).alias("accepted")
    )
    both = answers.unionByName(asked, allowMissingColumns=True).withWatermark("at", "0 seconds")
    return both.groupBy("list_id", "part").transformWithStateInPandas(OpenKeys(), REPORT, "Append", "EventTime")


def report_overdue_keys(spark: SparkSession, lists: DataFrame, responses: DataFrame, log: str, checkpoint: str) -> None:
    """Take in what has arrived on both streams, append the keys found overdue to ``log``, and stop.

    Timers need the RocksDB state store, which is set for the session.
    """
    spark.conf.set(STATE_STORE, ROCKS_DB)
    writer = overdue_keys(lists, responses).writeStream.format("parquet").option("path", log).option("checkpointLocation", checkpoint)
    query = writer.outputMode("append").start()
    try:
        query.processAllAvailable()  # unlike an availableNow run, it also lets the last batch's timers go off
    finally:
        query.stop()


def reported_keys(spark: SparkSession, log: str) -> DataFrame:
    """The reports so far: list_id, key, due_at and the number of attempts until then."""
    return spark.read.schema(REPORT).parquet(log).select("list_id", "key", F.timestamp_micros("due").cast("timestamp_ntz").alias("due_at"), "attempts")


def overdue_fetch_keys_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Overdue keys of all lists, with both tables read as streams in order of arrival."""
    def stream(name: str, arrival: str, columns: list[str]) -> DataFrame:
        schema = tables.read_table(spark, base, name).select(*columns, arrival).schema
        return read_arrivals(spark, f"{base.rstrip('/')}/{name}.parquet", schema, arrival)

    root = scratch_root(spark, "overdue-keys")
    lists = stream("fetch_lists", "created_at", ["list_id", "keys"])
    responses = stream("species_responses", "fetched_at", ["list_id", "key", "status"])
    report_overdue_keys(spark, lists, responses, f"{root}/log", f"{root}/checkpoint")
    return reported_keys(spark, f"{root}/log")


OVERDUE_FETCH_KEYS_SQL = """
WITH asked AS (
  SELECT DISTINCT list_id, unnest(string_split(keys, ',')) AS key, created_at + INTERVAL 1 DAY AS due_at
  FROM fetch_lists WHERE keys <> '')
SELECT a.list_id, a.key, a.due_at, count(r.response_id) AS attempts
FROM asked a LEFT JOIN species_responses r ON r.list_id = a.list_id AND r.key = a.key AND r.fetched_at <= a.due_at
WHERE a.due_at < (SELECT max(fetched_at) FROM species_responses)
GROUP BY ALL HAVING count(*) FILTER (WHERE r.status = 200) = 0
"""
