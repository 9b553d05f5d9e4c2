"""Which stored answer a key list reuses, against a plain search over all answers."""

from __future__ import annotations

import datetime as dt
import random

from starling.plans.species_elt import missing_answers


def test_latest_answer_before_the_list(spark):
    pick = random.Random(3)
    start = dt.datetime(2025, 5, 1)

    def when():  # on few days and hours, so that ties and answers on the list's own day are common
        return start + dt.timedelta(days=pick.randrange(6), hours=pick.randrange(0, 24, 6))

    lists = [(n, ",".join(pick.choices("abcdé", k=4)), when()) for n in range(40)]
    answers = [(n, pick.choice("abcd"), pick.choice((200, 200, 404)), when()) for n in range(30)]
    got = missing_answers(
        spark.createDataFrame(lists, "list_id long, keys string, created_at timestamp_ntz"),
        spark.createDataFrame(answers, "response_id long, key string, status int, fetched_at timestamp_ntz"),
    ).collect()
    want = {}
    for list_id, keys, created in lists:
        for key in set(keys.split(",")):
            stored = [(at, n) for n, k, status, at in answers if k == key and status == 200 and at < created]
            want[list_id, key] = (keys.split(",").count(key), max(stored)[1] if stored else None)
    assert {(r.list_id, r.key): (r.occurrences, r.response_id) for r in got} == want and len(got) == len(want)
    assert all((r.request_url is None) == (r.response_id is not None) for r in got)
    assert {r.request_url.rsplit("/", 1)[1] for r in got if r.key == "é"} == {"%C3%A9"}
