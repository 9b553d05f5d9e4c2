"""The species ELT job: key list -> REST responses -> raw snapshot -> staging -> refined.

A run is a sequence of steps, each of which fully replaces its own target:

1. ``fetch``: one GET per key occurrence of the key string (split at every
   comma, untrimmed); the responses are written once to
   ``<root>/responses/<run label>/`` so that neither later steps nor a restart
   request an answered key again, and the rejected keys (status other than 200) are reported;
2. ``snapshot``: the accepted bodies are flattened strictly (a body that is not
   a JSON object holding name, height, weight and types fails the run here,
   before staging changes) and written as CSV to the run's own raw folder;
3. ``staging``: the staging table is reloaded from that snapshot by a full
   refresh;
4. ``refined``: the title-cased, deduplicated refined table is rebuilt.

A run stopped after any step and started again rewrites the same targets, so
it ends in the same state as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.plans import species
from starling.schemas import RESPONSE_SCHEMA, SPECIES_SCHEMA
from starling.session import checkpoint_dir, scratch_root
from starling.sources import catalog, ledger, rest, snapshots, tables

STEPS = ("fetch", "snapshot", "staging", "refined")

SPECIES_DATASET = "species"
BATCH_REQUESTS = 10_000  # requests whose answers are recorded together

# Maps request rows (list_id, position, key, url) to response rows.
Responder = Callable[[DataFrame], DataFrame]


@dataclass
class SpeciesRun:
    """What a species run leaves behind."""

    run_label: str
    rejected: DataFrame
    refined: DataFrame | None


def http_responder(transport: rest.Transport | None = None, partitions: int = 8) -> Responder:
    """Answer requests by calling the service, ``partitions`` requests in flight at most."""
    chosen = transport or rest.HttpTransport()
    return lambda requests: rest.fetch(requests, chosen, partitions)


def recorded_responder(recorded: DataFrame) -> Responder:
    """Answer requests from recorded responses made for the same URL.

    Requests come in batches of bounded size, so they are sent to the recorded responses, and
    only the bodies that answer one of them are moved.
    """
    def respond(requests: DataFrame) -> DataFrame:
        asked = F.broadcast(requests.select("list_id", "position"))
        return rest.replay(requests, recorded.join(asked, ["list_id", "position"], "left_semi"))

    return respond


def key_requests(spark: SparkSession, keys: str, url_template: str, list_id: int = 0) -> DataFrame:
    """One request row per key occurrence of ``keys``."""
    lists = spark.createDataFrame([(list_id, keys)], "list_id long, keys string")
    return rest.with_urls(rest.split_keys(lists), url_template)


def stored_answers(spark: SparkSession, folder: str) -> DataFrame | None:
    """All responses kept in ``folder``, with the time ``fetched_at`` at which each batch was complete."""
    versions = ledger.recorded(spark, f"{folder}/_versions")
    if not versions:
        return None
    times = spark.createDataFrame(list(versions.items()), "_version string, _at string")
    rows = spark.read.parquet(*[f"{folder}/{v}" for v in versions])
    rows = rows.withColumn("_version", F.regexp_extract("_metadata.file_path", "(v-[0-9a-f]+)/[^/]*$", 1))
    at = F.col("_at").cast("timestamp_ntz").alias("fetched_at")
    return rows.join(F.broadcast(times), "_version").select(*RESPONSE_SCHEMA.names, "response_id", at)


def answered_requests(
    spark: SparkSession, requests: DataFrame, respond: Responder, folder: str, batch: int = BATCH_REQUESTS, last_id: int = 0
) -> DataFrame:
    """The responses to ``requests``, asking only for those that ``folder`` has no answer to.

    Requests go out in batches of about ``batch``.  Each adds a version to the folder and is
    recorded when complete, so a run that was stopped repeats its last batch at most.
    A request that got no answer is asked again the next time.  New responses get
    ids above ``last_id``.
    """
    request = ["list_id", "position", "url"]
    stored, known = stored_answers(spark, folder), None
    if stored is not None:
        known = stored.where(F.col("status") != rest.NO_ANSWER).join(requests.select(*request), request, "left_semi")
        requests = requests.join(known, request, "left_anti")
    checkpoint_dir(spark)
    waiting = requests.checkpoint()
    count = waiting.count()
    if known is not None and not count:
        return known.select(*RESPONSE_SCHEMA.names)
    parts, versions = -(-count // batch) or 1, []
    for part in range(parts):
        version = f"v-{uuid.uuid4().hex[:12]}"
        answers = respond(waiting.where(F.pmod(F.xxhash64("list_id", "position"), F.lit(parts)) == part))
        answers.withColumn("response_id", F.monotonically_increasing_id() + (last_id + 1)).write.parquet(f"{folder}/{version}")
        ledger.record(spark, f"{folder}/_versions", {version: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()})
        versions.append(f"{folder}/{version}")
        last_id = spark.read.parquet(versions[-1]).agg(F.max("response_id")).first()[0] or last_id
    new = spark.read.parquet(*versions).select(*RESPONSE_SCHEMA.names)
    return new if known is None else known.select(*RESPONSE_SCHEMA.names).unionByName(new)


def table_names(database: str) -> dict[str, str]:
    return {"staging": f"{database}.stg_species", "refined": f"{database}.species_refined"}


def run_species_job(
    spark: SparkSession,
    keys: str,
    url_template: str,
    root: str,
    run_label: str,
    responder: Responder | None = None,
    list_id: int = 0,
    database: str = "species",
    until: str | None = None,
) -> SpeciesRun:
    """Run the species job for one key string.

    ``root`` is shared storage for responses, snapshots and table versions;
    ``until`` names the last step to run.  The returned rejected report holds
    each rejected key occurrence once, read from the stored responses.
    """
    if until is not None and until not in STEPS:
        raise ValueError(f"unknown step {until!r}; steps are {STEPS}")
    last = STEPS.index(until) if until else len(STEPS) - 1
    root = root.rstrip("/")
    respond = responder or http_responder()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = table_names(database)

    stored = answered_requests(spark, key_requests(spark, keys, url_template, list_id), respond, f"{root}/responses/{run_label}")
    _, rejected = rest.split_by_status(stored)
    if last < STEPS.index("snapshot"):
        return SpeciesRun(run_label, rejected, None)

    flat = species.staging_rows(stored, strict=True)
    snapshots.write_snapshot(flat, f"{root}/raw", SPECIES_DATASET, run_label)
    if last < STEPS.index("staging"):
        return SpeciesRun(run_label, rejected, None)

    landed = snapshots.read_snapshot(spark, f"{root}/raw", SPECIES_DATASET, run_label, SPECIES_SCHEMA)
    staging = catalog.full_refresh_load(spark, landed, names["staging"], f"{root}/warehouse", run_label)
    if last < STEPS.index("refined"):
        return SpeciesRun(run_label, rejected, None)

    refined = catalog.materialize_table(
        spark, species.species_refined(staging), names["refined"], f"{root}/warehouse", run_label
    )
    return SpeciesRun(run_label, rejected, refined)


# ---------------------------------------------------------------------------
# Registered forms: the list with the most recorded responses, answered from
# its recorded responses.

def _list_config(spark: SparkSession, base: str) -> tuple[int, str, str, DataFrame]:
    responses = tables.species_responses(spark, base)
    list_id = tables.busiest_list(responses)
    row = tables.fetch_lists(spark, base).where(F.col("list_id") == list_id).select("keys", "run_label").first()
    recorded = responses.where(F.col("list_id") == list_id)
    return list_id, row["keys"], row["run_label"], recorded


def species_api_elt_from_tables(spark: SparkSession, base: str) -> DataFrame:
    list_id, keys, run_label, recorded = _list_config(spark, base)
    root = scratch_root(spark, "species-elt")
    database = f"species_{root.rsplit('-', 1)[-1]}"
    run = run_species_job(
        spark, keys, rest.DEFAULT_URL_TEMPLATE, root, run_label,
        recorded_responder(recorded), list_id, database,
    )
    return run.refined


def api_elt_rerun_after_stop_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """The job stopped after each step in turn, then run to the end."""
    list_id, keys, run_label, recorded = _list_config(spark, base)
    root = scratch_root(spark, "species-elt")
    database = f"species_{root.rsplit('-', 1)[-1]}"
    respond = recorded_responder(recorded)
    for step in STEPS[:-1]:
        run_species_job(spark, keys, rest.DEFAULT_URL_TEMPLATE, root, run_label, respond, list_id, database, until=step)
    return run_species_job(
        spark, keys, rest.DEFAULT_URL_TEMPLATE, root, run_label, respond, list_id, database
    ).refined


def species_fetch_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """The fetch step for every configured list, answered from recorded responses.

    One request per key occurrence of every list; each request gets the
    recorded status and body made for its URL.
    """
    lists = tables.fetch_lists(spark, base)
    requests = rest.with_urls(rest.split_keys(lists), rest.DEFAULT_URL_TEMPLATE)
    return rest.replay(requests, tables.species_responses(spark, base))


# ---------------------------------------------------------------------------
# Fetches that ask only for what no earlier one has answered.

def missing_answers(lists: DataFrame, responses: DataFrame, template: str = rest.DEFAULT_URL_TEMPLATE) -> DataFrame:
    """Per list and distinct key: the latest accepted answer stored before the list was made, or the address to ask.

    Each list takes the last answer before it on its own day or, if there is none, the
    last one of the days before.  So exact times are put in order for one key and day
    only, and a key with very many answers counts once a day beyond that.
    """
    keys = rest.split_keys(lists, keep=["list_id", "created_at"]).groupBy("list_id", "created_at", "key").agg(
        F.count("*").alias("occurrences")
    )
    answer = F.struct("fetched_at", "response_id")
    asked = keys.select("key", F.col("created_at").alias("_at"), F.lit(0).alias("_kind"), "list_id", "occurrences",
                        F.lit(None).cast("struct<fetched_at:timestamp_ntz,response_id:bigint>").alias("_answer"))
    answered = responses.where(F.col("status") == 200).select(
        "key", F.col("fetched_at").alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("list_id"),
        F.lit(None).cast("long").alias("occurrences"), answer.alias("_answer"),
    )
    events = asked.unionByName(answered).withColumn("_day", F.to_date("_at"))
    earlier = Window.partitionBy("key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("key", "_day").agg(F.max("_answer").alias("_answer"), F.min("_kind").alias("_kind"))
    carried = days.withColumn("_carried", F.max("_answer").over(earlier)).where("_kind = 0").select("key", "_day", "_carried")
    before = Window.partitionBy("key", "_day").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    today = events.withColumn("_today", F.max("_answer").over(before)).where("_kind = 0")
    latest = today.join(carried, ["key", "_day"]).withColumn("_latest", F.coalesce("_today", "_carried"))
    encoded = F.url_encode("key")
    for form, plain in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):  # where forms and addresses differ
        encoded = F.replace(encoded, F.lit(form), F.lit(plain))
    head, _, tail = template.partition("{key}")
    return latest.select(
        "list_id", "key", "occurrences", F.col("_latest.response_id").alias("response_id"),
        F.when(F.col("_latest").isNull(), F.concat(F.lit(head), encoded, F.lit(tail))).alias("request_url"),
    )


def species_incremental_fetch_job(
    spark: SparkSession, lists: DataFrame, responses: DataFrame, respond: Responder, folder: str
) -> DataFrame:
    """Ask once for each key that a list lacks an answer to, keep the answers in ``folder``, and return the report.

    ``responses`` are answers stored elsewhere.  Those in ``folder`` count as well, so a list made
    after a key was answered doesn't ask for it again.  A request that fails is kept
    as a rejected key, and a restart asks only for what has no answer yet.
    """
    columns = ["key", "status", "fetched_at", "response_id"]
    stored, own = responses.select(*columns), stored_answers(spark, folder)
    if own is not None:
        stored = stored.unionByName(own.select(*columns))
    report = missing_answers(lists, stored)
    missing = report.where("request_url IS NOT NULL").select("list_id", "key")
    keys = rest.split_keys(lists).groupBy("list_id", "key").agg(F.min("position").alias("position"))
    requests = rest.with_urls(keys.join(missing, ["list_id", "key"], "left_semi")).select("list_id", "position", "key", "url")
    last_id = stored.agg(F.max("response_id")).first()[0] or 0
    answered_requests(spark, requests, respond, folder, last_id=last_id)
    return report


def species_incremental_fetch_from_tables(spark: SparkSession, base: str) -> DataFrame:
    responses = tables.species_responses(spark, base)
    folder = f"{scratch_root(spark, 'incremental-fetch')}/responses"
    lists = tables.fetch_lists(spark, base)
    return species_incremental_fetch_job(spark, lists, responses, recorded_responder(responses), folder)


# ---------------------------------------------------------------------------
# Current species table merged from every fetch run.

CURRENT_COLUMNS = ["name", "height", "weight", "types", "first_fetched_at", "last_fetched_at", "fetch_count"]


def species_current_upsert_job(spark: SparkSession, responses: DataFrame, name: str, root: str) -> DataFrame:
    """Merge ``responses`` into the current species table ``name`` and return it.

    Kept beside the table is one partial row per species and fetch list.  A call
    makes the partial rows of the lists it is given anew, in one pass, and leaves
    other lists' as they are; the table is their aggregate.  So a list can be
    merged again at any time, also with responses that came in since.  Give all
    responses of a list, not only the latest ones.
    """
    root = root.rstrip("/")
    book = f"{root}/partial/_versions"
    partial = species.species_current_with_order(responses, ["list_id"])
    before = ledger.recorded(spark, book).get("partial")
    if before is not None:
        lists = responses.select("list_id").distinct()
        kept = spark.read.parquet(f"{root}/partial/{before}").join(lists, "list_id", "left_anti")
        partial = kept.unionByName(partial)
    version = f"v-{uuid.uuid4().hex[:12]}"
    partial.write.parquet(f"{root}/partial/{version}")
    ledger.record(spark, book, {"partial": version})
    merged = species.merge_species_current(spark.read.parquet(f"{root}/partial/{version}"))
    return catalog.materialize_table(spark, merged.select(*CURRENT_COLUMNS), name, root)


def species_current_upsert_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Merge the older half of the lists, then all lists, which includes merging some again."""
    responses = tables.species_responses(spark, base)
    root = scratch_root(spark, "species-current")
    database = f"species_{root.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"{database}.species_current"
    half = responses.agg(F.percentile_approx("list_id", 0.5)).first()[0]
    species_current_upsert_job(spark, responses.where(F.col("list_id") <= half), name, root)
    return species_current_upsert_job(spark, responses, name, root)


# Reference SQL (DuckDB).

SPECIES_API_ELT_SQL = species.SPECIES_REFINED_SQL
API_ELT_RERUN_AFTER_STOP_SQL = species.SPECIES_REFINED_SQL

SPECIES_CURRENT_UPSERT_SQL = """
WITH ok AS (
  SELECT json_extract_string(body, '$.name') AS name,
         CAST(json_extract(body, '$.height') AS BIGINT) AS height,
         CAST(json_extract(body, '$.weight') AS BIGINT) AS weight,
         array_to_string(json_extract_string(body, '$.types[*].type.name'), ', ') AS types,
         fetched_at, response_id
  FROM species_responses WHERE status = 200),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, response_id DESC) AS rn,
         min(fetched_at) OVER (PARTITION BY name) AS first_fetched_at,
         max(fetched_at) OVER (PARTITION BY name) AS last_fetched_at,
         count(*) OVER (PARTITION BY name) AS fetch_count
  FROM ok WHERE name IS NOT NULL)
SELECT name, height, weight, types, first_fetched_at, last_fetched_at, CAST(fetch_count AS BIGINT) AS fetch_count
FROM ranked WHERE rn = 1
"""

SPECIES_INCREMENTAL_FETCH_SQL = """
WITH keys AS (
  SELECT list_id, created_at, key, count(*) AS occurrences
  FROM (SELECT list_id, created_at, unnest(string_split(keys, ',')) AS key FROM fetch_lists WHERE keys <> '')
  GROUP BY ALL),
answers AS (
  SELECT k.list_id, k.key, k.occurrences, arg_max(r.response_id, (r.fetched_at, r.response_id)) AS response_id
  FROM keys k LEFT JOIN species_responses r ON r.key = k.key AND r.status = 200 AND r.fetched_at < k.created_at
  GROUP BY ALL)
SELECT list_id, key, occurrences, response_id,
       CASE WHEN response_id IS NULL THEN 'https://api.example.test/v2/species/' || url_encode(key) END AS request_url
FROM answers
"""
