"""The species job against an in-process service: one request per key, strict bodies, safe staging."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from starling.plans import species_elt
from starling.sources import rest, tables
from tests.oracle import assert_same

TEMPLATE = "http://species.invalid/{key}"


def make_service(log_path: str, bodies: dict[str, str]):
    """A transport answering from ``bodies`` (404 otherwise) that logs every URL it is asked for."""

    def transport(url: str):
        with open(log_path, "a", encoding="utf-8") as log:
            log.write(url + "\n")
        key = url.rsplit("/", 1)[-1]
        if key in bodies:
            return 200, bodies[key]
        return 404, '{"detail": "not found"}'

    return transport


def body(name, height, weight, types):
    return json.dumps({
        "name": name, "height": height, "weight": weight,
        "types": [{"slot": i + 1, "type": {"name": t}} for i, t in enumerate(types)],
        "extra": {"ignored": True},
    })


# Made-up species records for the tests.
BODIES = {
    "alpha": body("alpha-one", 7, 69, ["grass", "poison"]),
    "beta": body("BETA two", 10, 130, []),
    "gamma": body("gamma", None, 40, ["fire"]),
}


def run_job(spark, root, keys, bodies, run_label, database, **kwargs):
    fd, log_path = tempfile.mkstemp(prefix="calls-", dir=root)
    os.close(fd)
    responder = species_elt.http_responder(make_service(log_path, bodies), partitions=3)
    result = species_elt.run_species_job(
        spark, keys, TEMPLATE, root, run_label, responder, database=database, **kwargs
    )
    with open(log_path, encoding="utf-8") as log:
        calls = [line.strip() for line in log]
    return result, calls


def test_each_key_occurrence_is_requested_once(spark, scratch):
    root = tempfile.mkdtemp(prefix="species-", dir=scratch)
    keys = "alpha,beta,alpha,,nope,gamma"
    result, calls = run_job(spark, root, keys, BODIES, "20250101_000000", "species_once")
    assert sorted(calls) == sorted(TEMPLATE.format(key=k) for k in keys.split(","))
    rejected = sorted((r.position, r.key, r.status) for r in result.rejected.collect())
    assert rejected == [(3, "", 404), (4, "nope", 404)]
    refined = sorted(tuple(r) for r in result.refined.collect())
    assert refined == sorted([
        ("Alpha-One", 7, 69, "Grass, Poison"),
        ("Beta Two", 10, 130, None),
        ("Gamma", None, 40, "Fire"),
    ], key=str)


def test_malformed_body_fails_before_staging_changes(spark, scratch):
    root = tempfile.mkdtemp(prefix="species-", dir=scratch)
    database = "species_strict"
    run_job(spark, root, "alpha,beta", BODIES, "20250101_000000", database)
    before = sorted(tuple(r) for r in spark.table(f"{database}.stg_species").collect())
    # A made-up accepted body that is not a JSON object.
    broken = dict(BODIES, gamma="[1, 2, 3]")
    with pytest.raises(Exception, match="malformed species body"):
        run_job(spark, root, "alpha,gamma", broken, "20250102_000000", database)
    after = sorted(tuple(r) for r in spark.table(f"{database}.stg_species").collect())
    assert after == before


def test_restart_after_each_step_ends_like_one_run(spark, scratch):
    root = tempfile.mkdtemp(prefix="species-", dir=scratch)
    database = "species_restart"
    for step in species_elt.STEPS[:-1]:
        run_job(spark, root, "alpha,beta,beta", BODIES, "20250101_000000", database, until=step)
    result, _ = run_job(spark, root, "alpha,beta,beta", BODIES, "20250101_000000", database)
    assert spark.table(f"{database}.stg_species").count() == 3
    assert result.refined.count() == 2


def test_restart_requests_only_what_has_no_answer(spark, scratch):
    root = tempfile.mkdtemp(prefix="species-", dir=scratch)
    keys = "alpha, beta,élan"
    _, calls = run_job(spark, root, keys, BODIES, "r1", "species_again", until="fetch")
    assert sorted(calls) == sorted(TEMPLATE.format(key=k) for k in ("alpha", "%20beta", "%C3%A9lan"))
    result, calls = run_job(spark, root, keys, BODIES, "r1", "species_again")
    assert calls == []
    assert sorted((r.key, r.status) for r in result.rejected.collect()) == [(" beta", 404), ("élan", 404)]


def test_a_later_list_reuses_answers(spark, scratch):
    root = tempfile.mkdtemp(prefix="species-", dir=scratch)
    log_path = f"{root}/calls"
    respond = species_elt.http_responder(make_service(log_path, BODIES), partitions=2)
    nothing = spark.createDataFrame([], "key string, status int, fetched_at timestamp_ntz, response_id long")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def ask(list_id, keys, created):
        open(log_path, "w").close()
        lists = spark.createDataFrame([(list_id, keys, created)], "list_id long, keys string, created_at timestamp_ntz")
        report = species_elt.species_incremental_fetch_job(spark, lists, nothing, respond, f"{root}/answers").collect()
        with open(log_path, encoding="utf-8") as log:
            return sorted(line.strip().rsplit("/", 1)[1] for line in log), {r.key for r in report if r.response_id is not None}

    first = ask(1, "alpha,beta,alpha,nope", now - dt.timedelta(hours=1))
    assert first == (["alpha", "beta", "nope"], set())
    assert ask(1, "alpha,beta,alpha,nope", now - dt.timedelta(hours=1)) == ([], set())  # started again
    assert ask(2, "beta,gamma,nope", now + dt.timedelta(hours=1)) == (["gamma", "nope"], {"beta"})


def test_a_stopped_fetch_repeats_its_last_batch_only(spark, scratch):
    folder = tempfile.mkdtemp(prefix="species-", dir=scratch) + "/answers"
    requests = species_elt.key_requests(spark, ",".join(f"k{n}" for n in range(40)), TEMPLATE)
    asked = []

    def respond(rows, stop_at=None):
        if len(asked) == stop_at:
            raise ConnectionError("stopped for the test")
        asked.append({r.position for r in rows.collect()})
        return rows.selectExpr("*", "200 AS status", "'{}' AS body")

    with pytest.raises(ConnectionError):
        species_elt.answered_requests(spark, requests, lambda rows: respond(rows, 2), folder, batch=10)
    before = set().union(*asked)
    got = species_elt.answered_requests(spark, requests, respond, folder, batch=10)
    assert 0 < len(before) < 40 and before.isdisjoint(set().union(*asked[2:]))
    assert sorted(r.position for r in got.collect()) == list(range(40))
    ids = [r.response_id for r in species_elt.stored_answers(spark, folder).collect()]
    assert len(set(ids)) == 40


def test_a_failed_connection_is_a_rejected_key(spark):
    # No name ends in .invalid, so these made-up requests cannot connect.
    requests = rest.with_urls(rest.split_keys(spark.createDataFrame([(1, "a b,ü")], "list_id long, keys string")), TEMPLATE)
    responses = rest.fetch(requests, rest.HttpTransport(timeout=2), 1)
    accepted, rejected = rest.split_by_status(responses.checkpoint())
    assert accepted.isEmpty()
    assert sorted(tuple(r) for r in rejected.collect()) == [(1, 0, "a b", rest.NO_ANSWER), (1, 1, "ü", rest.NO_ANSWER)]


def test_unrecorded_requests_stay_in_a_replay(spark):
    requests = rest.with_urls(rest.split_keys(spark.createDataFrame([(1, "a,b")], "list_id long, keys string")), TEMPLATE)
    recorded = requests.where("key = 'a'").selectExpr("*", "200 AS status", "'{}' AS body")
    got = {r.key: r.status for r in rest.replay(requests, recorded).collect()}
    assert got == {"a": 200, "b": rest.NO_ANSWER}


def test_late_responses_of_a_merged_list_are_counted(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    responses = tables.species_responses(spark, data_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS species_late")
    root = tempfile.mkdtemp(prefix="species-", dir=scratch)
    species_elt.species_current_upsert_job(spark, responses.where("position % 2 = 0"), "species_late.now", root)
    for _ in range(2):
        current = species_elt.species_current_upsert_job(spark, responses, "species_late.now", root)
        assert_same(current, data_dir, species_elt.SPECIES_CURRENT_UPSERT_SQL)


def test_only_bodies_that_answer_a_request_are_moved(spark, data_root):
    recorded = tables.species_responses(spark, f"{data_root}/sf0.001")
    requests = recorded.select("list_id", "position", "key", "url").limit(5)
    answers = species_elt.recorded_responder(recorded)(requests)
    assert answers.where("status > 0").count() == 5
    assert "LeftSemi, BuildRight" in answers._jdf.queryExecution().toString()
