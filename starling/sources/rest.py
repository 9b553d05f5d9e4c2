"""Keyed REST lookups: split key lists, build URLs, fetch one GET per key occurrence.

The fetch runs on executors through ``mapInPandas``: requests are spread over
``partitions`` tasks, which also bounds how many requests are in flight at
once.  The transport is an argument, so a job can use HTTP, an in-process fake
in tests, or recorded responses.  Responses must be stored once (written or
checkpointed) before they are split into accepted and rejected rows; a lazy
fetch read twice would request every key twice.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.schemas import RESPONSE_SCHEMA

# The status of a request that got no answer at all.
NO_ANSWER = 0

DEFAULT_URL_TEMPLATE = "https://api.example.test/v2/species/{key}"


def split_keys(lists: DataFrame, column: str = "keys", keep: list[str] | None = None) -> DataFrame:
    """One row per key occurrence: ``keep`` columns, position (0-based) and key.

    Splits at every comma without trimming or removing repeats; the empty
    string gives no keys, and a string with k commas gives k+1 keys.
    """
    keep = list(keep or ["list_id"])
    parts = F.split(F.col(column), ",", -1)
    return (
        lists.where(F.col(column) != "")
        .select(*keep, F.posexplode(parts).alias("position", "key"))
        .withColumn("position", F.col("position").cast("int"))
    )


def with_urls(keys: DataFrame, template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """Add ``url``: the template with ``{key}`` replaced by the key as is."""
    head, sep, tail = template.partition("{key}")
    if not sep:
        raise ValueError("the URL template needs a {key} placeholder")
    return keys.withColumn("url", F.concat(F.lit(head), F.col("key"), F.lit(tail)))


Transport = Callable[[str], "tuple[int, str | None]"]


class HttpTransport:
    """GET over HTTP with a timeout; any HTTP status is returned, not raised.

    A request that gets no answer has the
    status ``NO_ANSWER`` and the reason as its body, so one bad key or a timeout
    does not end the run.
    """

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def __call__(self, url: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return err.code, body
        except (OSError, ValueError, http.client.HTTPException) as err:
            return NO_ANSWER, str(err)


def request_url(url: str, key: str) -> str:
    """The address to ask: ``url`` with its key percent-encoded, blanks and accents included."""
    if not key or key not in url:
        return url
    head, _, tail = url.rpartition(key)
    return f"{head}{urllib.parse.quote(key, safe='')}{tail}"


def fetch(requests: DataFrame, transport: Transport, partitions: int = 8) -> DataFrame:
    """Call the transport once per request row and record status and body.

    The transport gets the URL with the key encoded; the recorded one is as configured.

    ``requests`` holds list_id, position, key and url.  The output has the
    columns of ``RESPONSE_SCHEMA``.  Each partition's requests run one after
    another inside its task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies = [], []
            for url, key in zip(batch["url"], batch["key"]):
                status, body = transport(request_url(url, key))
                statuses.append(int(status))
                bodies.append(body)
            yield batch.assign(status=pd.array(statuses, dtype="int32"), body=bodies)

    shaped = requests.select("list_id", "position", "key", "url").repartition(partitions)
    return shaped.mapInPandas(run, RESPONSE_SCHEMA)


def replay(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Answer requests from recorded responses of the same (list_id, position).

    A recorded response stands for the service only when it was made for the
    same URL.  A request without one gets no answer and stays, with the status
    ``NO_ANSWER``.
    """
    answers = recorded.select("list_id", "position", "url", "status", "body")
    joined = requests.join(answers, ["list_id", "position", "url"], "left")
    status = F.coalesce("status", F.lit(NO_ANSWER)).alias("status")
    return joined.select("list_id", "position", "key", "url", status, "body")


def split_by_status(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): status exactly 200, and (list_id, position, key, status) of the rest."""
    accepted = responses.where(F.col("status") == 200)
    rejected = responses.where(F.col("status") != 200).select("list_id", "position", "key", "status")
    return accepted, rejected
