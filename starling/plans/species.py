"""Species models and reports over recorded REST responses.

A fetch run requests one URL per key occurrence of a configured key list; the
responses table holds one row per request.  Status 200 bodies are JSON
objects with at least name, height, weight and types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.json import flatten_species, joined_type_names
from starling.functions.text import title_case
from starling.operators.dimensional import distinct_rows
from starling.schemas import SPECIES_COLUMNS
from starling.sources import tables


def accepted(responses: DataFrame) -> DataFrame:
    """Responses whose status is exactly 200."""
    return responses.where(F.col("status") == 200)


def rejected(responses: DataFrame) -> DataFrame:
    """Every response whose status is not 200, one row per key occurrence."""
    return responses.where(F.col("status") != 200).select("list_id", "position", "key", "status")


def staging_rows(responses: DataFrame, keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Flat staging rows of accepted responses; an empty type list is NULL.

    The empty joined string becomes NULL exactly as a CSV snapshot round trip
    turns it into a missing field.  Models built over already-landed responses
    read a body that is not a JSON object as NULL fields; the fetch job passes
    ``strict`` so that such a body stops the run before anything is stored.
    """
    flat = flatten_species(accepted(responses), keep=keep, strict=strict)
    return flat.withColumn("types", F.when(F.col("types") != "", F.col("types")))


def stg_species(source: DataFrame) -> DataFrame:
    """name, height, weight and types of the loaded flat table, unchanged."""
    return source.select(*SPECIES_COLUMNS)


def species_refined(staging: DataFrame) -> DataFrame:
    """Title-case name and types, rename to nombre/altura/peso/tipos, then deduplicate."""
    cased = staging.select(
        title_case("name").alias("nombre"),
        F.col("height").alias("altura"),
        F.col("weight").alias("peso"),
        title_case("types").alias("tipos"),
    )
    return distinct_rows(cased)


def species_refined_per_list(staging: DataFrame) -> DataFrame:
    """The refined rows of every list at once, deduplicated within each list."""
    cased = staging.select(
        "list_id",
        title_case("name").alias("nombre"),
        F.col("height").alias("altura"),
        F.col("weight").alias("peso"),
        title_case("types").alias("tipos"),
    )
    return distinct_rows(cased)


def write_species_refined(staging: DataFrame, folder: str) -> DataFrame:
    """Write the refined rows of every list to ``folder``, one partition per list, and read them back.

    Partition folders without rows do not exist, so with no rows at all there is
    still an empty table to read.
    """
    refined = species_refined_per_list(staging)
    refined.hint("rebalance", "list_id").write.partitionBy("list_id").parquet(folder)
    return staging.sparkSession.read.schema(refined.schema).parquet(folder).select(*refined.columns)


def list_responses(spark: SparkSession, base: str, list_id: int | None = None) -> DataFrame:
    responses = tables.species_responses(spark, base)
    chosen = tables.busiest_list(responses) if list_id is None else list_id
    return responses.where(F.col("list_id") == chosen)


# ---------------------------------------------------------------------------
# Latest accepted response per species.

def latest_values(responses: DataFrame, schema: T.StructType) -> DataFrame:
    """(name, value) of each species' latest accepted response; value is the body's one field in ``schema``.

    The species is the body's name; the latest response has the greatest
    fetched_at, ties to the greatest response_id.  Only the wanted field leaves
    the map side, not bodies of several kilobytes, and only one per name and task.
    """
    field = schema.fieldNames()[0]
    named = accepted(responses).select(
        F.get_json_object("body", "$.name").alias("name"), "fetched_at", "response_id",
        F.from_json("body", schema)[field].alias("value"),
    ).where(F.col("name").isNotNull())
    latest = named.groupBy("name").agg(F.max_by("value", F.struct("fetched_at", "response_id")).alias("value"))
    return latest.select("name", "value")


_TYPES = T.StructType([T.StructField("types", T.ArrayType(T.StructType([
    T.StructField("type", T.StructType([T.StructField("name", T.StringType())]))])))])


def species_type_counts(responses: DataFrame) -> DataFrame:
    """(type_name, species): distinct species holding each type, by latest response."""
    latest = latest_values(responses, _TYPES)
    types = latest.select(
        "name",
        F.explode(
            F.array_distinct(
                F.transform("value", lambda t: t["type"]["name"])
            )
        ).alias("type_name"),
    )
    return types.groupBy("type_name").agg(F.count_distinct("name").alias("species"))


def species_type_pairs(responses: DataFrame) -> DataFrame:
    """(type_a, type_b, species) for unordered pairs of types held together.

    A species holds a handful of types, so its pairs come from a self-product
    of that small array, never from a join across species.
    """
    latest = latest_values(responses, _TYPES)
    names = latest.select(
        "name",
        F.array_sort(
            F.array_distinct(
                F.transform("value", lambda t: t["type"]["name"])
            )
        ).alias("t"),
    )
    pairs = names.select(
        "name",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("t"),
                    lambda a, i: F.transform(
                        F.slice(F.col("t"), i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("type_a"), b.alias("type_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy("p.type_a", "p.type_b").agg(F.count_distinct("name").alias("species"))


_STATS = T.StructType([T.StructField("stats", T.ArrayType(T.StructType([
    T.StructField("base_stat", T.StringType()),
    T.StructField("stat", T.StructType([T.StructField("name", T.StringType())])),
])))])

STAT_COLUMNS = {
    "hp": "hp",
    "attack": "attack",
    "defense": "defense",
    "special_attack": "special-attack",
    "special_defense": "special-defense",
    "speed": "speed",
}


def species_stats_wide(responses: DataFrame) -> DataFrame:
    """One row per species: the six base stats of its latest response and their total."""
    latest = latest_values(responses, _STATS).select("name", F.col("value").alias("s"))

    def stat(stat_name: str):
        first = F.get(F.filter("s", lambda e: e["stat"]["name"] == stat_name), 0)["base_stat"]
        return F.when(first.rlike(r"^-?[0-9]+$"), first.cast("long"))

    wide = latest.select("name", *[stat(v).alias(k) for k, v in STAT_COLUMNS.items()])
    total = F.col("hp")
    for k in list(STAT_COLUMNS)[1:]:
        total = total + F.col(k)
    return wide.withColumn("total", total)


_MOVES = T.StructType([T.StructField("moves", T.ArrayType(T.StructType([
    T.StructField("move", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("learned_at", T.LongType()),
])))])


def species_moves_explode(responses: DataFrame) -> DataFrame:
    """One row per element of the latest response's moves array, in order."""
    latest = latest_values(responses, _MOVES).select("name", F.col("value").alias("m"))
    return latest.select("name", F.posexplode("m").alias("move_index", "mv")).select(
        "name",
        F.col("move_index").cast("int"),
        F.col("mv.move.name").alias("move_name"),
        F.col("mv.learned_at").alias("learned_at"),
    )


# ---------------------------------------------------------------------------
# Fetch-list reports.

def fetch_status_summary(lists: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests per list by status class, with the success rate; every list kept."""
    per_list = responses.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if(F.col("status") == 429).alias("throttled"),
        F.count_if(F.col("status").between(500, 599)).alias("server_error"),
    )
    joined = lists.select("list_id", "run_label").join(per_list, "list_id", "left")
    counts = ["requested", "ok", "not_found", "throttled", "server_error"]
    filled = joined.select("list_id", "run_label", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return filled.select(
        *filled.columns[:-1],
        "server_error",
        (F.col("requested") - F.col("ok") - F.col("not_found") - F.col("throttled") - F.col("server_error")).alias("other"),
        F.when(F.col("requested") > 0, F.col("ok") / F.col("requested")).alias("success_rate"),
    ).select("list_id", "run_label", *counts, "other", "success_rate")


def repeated_fetch_keys(responses: DataFrame) -> DataFrame:
    """(list_id, key) asked for at two or more positions, with their span."""
    return (
        responses.groupBy("list_id", "key")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
        .where(F.col("occurrences") >= 2)
    )


def key_hygiene_report(responses: DataFrame) -> DataFrame:
    """Keys that cannot match a name as written: stray spaces, capitals, or a 404."""
    key = F.col("key")
    issue = (
        F.when(key.rlike(r"^\s|\s$"), F.lit("whitespace"))
        .when(key != F.lower(key), F.lit("case"))
        .when(F.col("status") == 404, F.lit("unknown"))
    )
    return responses.select("list_id", "position", "key", "status", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def retry_candidates(responses: DataFrame) -> DataFrame:
    """(list_id, key) never accepted but hit by a 429 or 5xx, with attempts and last status."""
    grouped = responses.groupBy("list_id", "key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == 200).alias("_ok"),
        F.count_if((F.col("status") == 429) | F.col("status").between(500, 599)).alias("_transient"),
        F.max(F.struct("fetched_at", "response_id", "status")).alias("_last"),
    )
    return grouped.where((F.col("_ok") == 0) & (F.col("_transient") > 0)).select(
        "list_id", "key", "attempts", F.col("_last.status").alias("last_status")
    )


def merge_species_current(partial: DataFrame) -> DataFrame:
    """One row per name from partial rows of :func:`species_current_with_order`.

    The latest response wins whatever order the partial rows come in.
    """
    merged = partial.groupBy("name").agg(
        F.max(F.struct("_latest", "height", "weight", "types")).alias("_w"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.sum("fetch_count").cast("long").alias("fetch_count"),
    )
    return merged.select(
        "name", "_w.height", "_w.weight", "_w.types", "first_fetched_at", "last_fetched_at", "fetch_count"
    )


def species_current_with_order(responses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per name, and per value of ``by``: the latest accepted response, first and last fetch, and their number."""
    named = flatten_species(accepted(responses), keep=[*by, "fetched_at", "response_id"], strict=False).where(
        F.col("name").isNotNull()
    )
    grouped = named.groupBy(*by, "name").agg(
        F.max(F.struct(F.struct("fetched_at", "response_id").alias("_latest"), "height", "weight", "types")).alias("_l"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("fetch_count"),
    )
    return grouped.select(
        *by, "name", "_l._latest", "_l.height", "_l.weight", "_l.types",
        "first_fetched_at", "last_fetched_at", "fetch_count",
    )


# ---------------------------------------------------------------------------
# Queries over the landed tables.  A list-scoped query uses the list with the
# most recorded responses.

def stg_species_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """The species staging view over the loaded rows of the busiest list.

    The view is SQL text over the loaded table's name, so it follows its reloads.
    """
    from starling.session import scratch_root
    from starling.sources.catalog import full_refresh_load, publish_view

    root = scratch_root(spark, "species-source")
    source = f"species_source_{root.rsplit('-', 1)[-1]}"
    full_refresh_load(spark, staging_rows(list_responses(spark, base)), source, root)
    return publish_view(spark, "stg_species", f"SELECT name, height, weight, types FROM {source}")


def species_refined_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return species_refined(staging_rows(list_responses(spark, base)))


def species_refined_all_lists_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every list's refined rows, written partitioned by list and read back."""
    from starling.session import scratch_root

    staging = staging_rows(tables.species_responses(spark, base), keep=["list_id"])
    return write_species_refined(staging, f"{scratch_root(spark, 'species-refined')}/species_refined")


def fetch_key_split_from_tables(spark: SparkSession, base: str) -> DataFrame:
    from starling.sources.rest import split_keys, with_urls

    return with_urls(split_keys(tables.fetch_lists(spark, base)))


def fetch_rejects_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return rejected(tables.species_responses(spark, base))


def species_json_flatten_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return flatten_species(accepted(tables.species_responses(spark, base)), keep=["list_id", "position"])


def species_type_counts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return species_type_counts(tables.species_responses(spark, base))


def species_type_pairs_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return species_type_pairs(tables.species_responses(spark, base))


def species_stats_wide_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return species_stats_wide(tables.species_responses(spark, base))


def species_moves_explode_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return species_moves_explode(tables.species_responses(spark, base))


def fetch_status_summary_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return fetch_status_summary(tables.fetch_lists(spark, base), tables.species_responses(spark, base))


def repeated_fetch_keys_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return repeated_fetch_keys(tables.species_responses(spark, base))


def key_hygiene_report_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return key_hygiene_report(tables.species_responses(spark, base))


def retry_candidates_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return retry_candidates(tables.species_responses(spark, base))


# Reference SQL (DuckDB) for the species queries.
BUSIEST_LIST_SQL = (
    "(SELECT list_id FROM species_responses GROUP BY list_id ORDER BY count(*) DESC, list_id LIMIT 1)"
)

_FLAT_SQL = """
SELECT list_id, position, body->>'$.name' AS name,
       CAST(body->>'$.height' AS BIGINT) AS height,
       CAST(body->>'$.weight' AS BIGINT) AS weight,
       array_to_string(json_extract_string(body, '$.types[*].type.name'), ', ') AS types
FROM species_responses WHERE status = 200
"""

_TITLE = (
    "array_to_string(list_transform(regexp_extract_all({x}, '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'),"
    " lambda t: upper(left(t, 1)) || lower(substr(t, 2))), '')"
)

SPECIES_JSON_FLATTEN_SQL = _FLAT_SQL

STG_SPECIES_SQL = f"""
SELECT name, height, weight, nullif(types, '') AS types
FROM ({_FLAT_SQL}) WHERE list_id = {BUSIEST_LIST_SQL}
"""

SPECIES_REFINED_SQL = f"""
SELECT DISTINCT {_TITLE.format(x='name')} AS nombre, height AS altura, weight AS peso,
       {_TITLE.format(x="nullif(types, '')")} AS tipos
FROM ({_FLAT_SQL}) WHERE list_id = {BUSIEST_LIST_SQL}
"""

SPECIES_REFINED_ALL_LISTS_SQL = f"""
SELECT DISTINCT list_id, {_TITLE.format(x='name')} AS nombre, height AS altura, weight AS peso,
       {_TITLE.format(x="nullif(types, '')")} AS tipos
FROM ({_FLAT_SQL})
"""

FETCH_KEY_SPLIT_SQL = """
SELECT list_id, CAST(p.pos - 1 AS INTEGER) AS position, p.k AS key,
       'https://api.example.test/v2/species/' || p.k AS url
FROM fetch_lists,
     LATERAL (SELECT unnest(string_split(keys, ',')) AS k,
                     generate_subscripts(string_split(keys, ','), 1) AS pos) p
WHERE keys <> ''
"""

FETCH_REJECTS_SQL = "SELECT list_id, position, key, status FROM species_responses WHERE status <> 200"

_LATEST_SQL = """
WITH named AS (
  SELECT body->>'$.name' AS name, fetched_at, response_id, body
  FROM species_responses WHERE status = 200),
latest AS (
  SELECT name, arg_max(body, (fetched_at, response_id)) AS body
  FROM named WHERE name IS NOT NULL GROUP BY name)
"""

SPECIES_TYPE_COUNTS_SQL = _LATEST_SQL + """
, t AS (SELECT DISTINCT name, unnest(json_extract_string(body, '$.types[*].type.name')) AS type_name FROM latest)
SELECT type_name, count(DISTINCT name) AS species FROM t GROUP BY type_name
"""

SPECIES_TYPE_PAIRS_SQL = _LATEST_SQL + """
, t AS (SELECT DISTINCT name, unnest(json_extract_string(body, '$.types[*].type.name')) AS type_name FROM latest)
SELECT a.type_name AS type_a, b.type_name AS type_b, count(DISTINCT a.name) AS species
FROM t a JOIN t b ON a.name = b.name AND a.type_name < b.type_name
GROUP BY 1, 2
"""

SPECIES_STATS_WIDE_SQL = _LATEST_SQL + """
, st AS (
  SELECT name, unnest(json_extract(body, '$.stats[*]')) AS e,
         unnest(range(CAST(json_array_length(body, '$.stats') AS BIGINT))) AS i
  FROM latest),
pick AS (
  SELECT l.name,
    (SELECT TRY_CAST(e->>'$.base_stat' AS BIGINT) FROM st WHERE st.name = l.name AND e->>'$.stat.name' = 'hp' ORDER BY i LIMIT 1) AS hp,
    (SELECT TRY_CAST(e->>'$.base_stat' AS BIGINT) FROM st WHERE st.name = l.name AND e->>'$.stat.name' = 'attack' ORDER BY i LIMIT 1) AS attack,
    (SELECT TRY_CAST(e->>'$.base_stat' AS BIGINT) FROM st WHERE st.name = l.name AND e->>'$.stat.name' = 'defense' ORDER BY i LIMIT 1) AS defense,
    (SELECT TRY_CAST(e->>'$.base_stat' AS BIGINT) FROM st WHERE st.name = l.name AND e->>'$.stat.name' = 'special-attack' ORDER BY i LIMIT 1) AS special_attack,
    (SELECT TRY_CAST(e->>'$.base_stat' AS BIGINT) FROM st WHERE st.name = l.name AND e->>'$.stat.name' = 'special-defense' ORDER BY i LIMIT 1) AS special_defense,
    (SELECT TRY_CAST(e->>'$.base_stat' AS BIGINT) FROM st WHERE st.name = l.name AND e->>'$.stat.name' = 'speed' ORDER BY i LIMIT 1) AS speed
  FROM latest l)
SELECT *, hp + attack + defense + special_attack + special_defense + speed AS total FROM pick
"""

SPECIES_MOVES_EXPLODE_SQL = _LATEST_SQL + """
, m AS (
  SELECT name, unnest(json_extract_string(body, '$.moves[*].move.name')) AS move_name,
         unnest(CAST(json_extract(body, '$.moves[*].learned_at') AS BIGINT[])) AS learned_at,
         unnest(range(CAST(json_array_length(body, '$.moves') AS BIGINT))) AS move_index
  FROM latest)
SELECT name, CAST(move_index AS INTEGER) AS move_index, move_name, learned_at FROM m
"""

FETCH_STATUS_SUMMARY_SQL = """
WITH r AS (
  SELECT list_id, count(*) AS requested,
         count(*) FILTER (WHERE status = 200) AS ok,
         count(*) FILTER (WHERE status = 404) AS not_found,
         count(*) FILTER (WHERE status = 429) AS throttled,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_error
  FROM species_responses GROUP BY list_id)
SELECT l.list_id, l.run_label,
       coalesce(requested, 0) AS requested, coalesce(ok, 0) AS ok, coalesce(not_found, 0) AS not_found,
       coalesce(throttled, 0) AS throttled, coalesce(server_error, 0) AS server_error,
       coalesce(requested, 0) - coalesce(ok, 0) - coalesce(not_found, 0) - coalesce(throttled, 0)
         - coalesce(server_error, 0) AS other,
       CASE WHEN coalesce(requested, 0) > 0 THEN ok / requested END AS success_rate
FROM fetch_lists l LEFT JOIN r USING (list_id)
"""

REPEATED_FETCH_KEYS_SQL = """
SELECT list_id, key, count(*) AS occurrences, min(position) AS first_position, max(position) AS last_position
FROM species_responses GROUP BY list_id, key HAVING count(*) >= 2
"""

KEY_HYGIENE_REPORT_SQL = """
SELECT list_id, position, key, status,
  CASE WHEN regexp_matches(key, '^\\s|\\s$') THEN 'whitespace'
       WHEN key <> lower(key) THEN 'case'
       WHEN status = 404 THEN 'unknown' END AS issue
FROM species_responses
WHERE regexp_matches(key, '^\\s|\\s$') OR key <> lower(key) OR status = 404
"""

RETRY_CANDIDATES_SQL = """
SELECT list_id, key, count(*) AS attempts, arg_max(status, (fetched_at, response_id)) AS last_status
FROM species_responses GROUP BY list_id, key
HAVING count(*) FILTER (WHERE status = 200) = 0
   AND count(*) FILTER (WHERE status = 429 OR status BETWEEN 500 AND 599) > 0
"""
