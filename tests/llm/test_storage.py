"""Shards, archives and vector search: exact round trips and brute force."""

from __future__ import annotations

import gzip
import os
import tempfile
from hashlib import sha256

import numpy as np

from starling.llm import vector_search
from starling.llm.archives import build_index, find_captures, read_captures, url_key, write_archives
from starling.llm.sharding import write_shuffled_shards
from starling.llm.vector_search import nearest


def _folder(scratch):
    return tempfile.mkdtemp(prefix="out-", dir=scratch) + "/new"


def test_shards_hold_every_row_once(documents, odd_rows, scratch):
    rows = odd_rows + [(i, f"text {i}") for i in range(100, 400)]
    written = write_shuffled_shards(documents(rows), _folder(scratch), shards=7, bucket_bytes=2000).collect()
    assert sorted(((r.doc_id, r.text) for r in written), key=str) == sorted(rows, key=str)
    slots = [sorted(r.slot for r in written if r.shard == s) for s in range(7)]
    assert all(own == list(range(len(own))) for own in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    order = [r.doc_id for r in sorted(written, key=lambda r: (r.shard, r.slot)) if r.doc_id and r.doc_id >= 100]
    followers = sum(b == a + 1 for a, b in zip(order, order[1:]))
    assert followers < 10  # of 299 in the order they came in


def test_shards_are_the_same_again_and_may_be_empty(documents, odd_rows, scratch):
    first, second = (sorted(map(tuple, write_shuffled_shards(documents(odd_rows), _folder(scratch)).collect()), key=str) for _ in range(2))
    assert first == second
    assert write_shuffled_shards(documents([]), _folder(scratch)).count() == 0


# Made-up pages: equal payloads, one of them short, a null page, an address with line breaks and none at all.
PAGES = [
    (1, "http://a.example.org/x?y=1#z", "<p>" + "é" * 100), (2, "https://B.example.org", "<p>" + "é" * 100),
    (3, None, None), (4, "no address\r\n\r\nat all", ""), (5, "http://a.example.org/x?y=1", "small"), (6, "http://c.test/", "small"),
    (7, "http://c.test/", "WARC/1.1\r\n\r\n\r\n\x1f" * 5000), (8, "http://c.test/", "<p>" + "é" * 100),
]


def test_archives_give_back_every_page(spark, scratch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    folder = _folder(scratch)
    write_archives(pages, folder)
    index = build_index(spark, folder)
    got = {r.page_id: r for r in read_captures(spark, folder, index).collect()}
    assert sorted(got) == [p[0] for p in PAGES]
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if page_id in (2, 8) else ("response", None))
        assert r.payload == (None if page_id in (2, 8) else payload)
    assert sorted(c.page_id for c in find_captures(spark, folder, index, "http://c.test/")) == [6, 7, 8]
    assert sorted(c.page_id for c in find_captures(spark, folder, index, PAGES[0][1])) == [1, 5]
    assert find_captures(spark, folder, index, "http://nowhere.test/") == []
    text = b"".join(gzip.open(f"{folder}/{name}").read() for name in os.listdir(folder) if name.startswith("part-"))
    assert text.count(b"WARC-Record-ID: ") == len(PAGES)
    write_archives(pages.where("false"), empty := _folder(scratch))
    assert read_captures(spark, empty, build_index(spark, empty)).count() == 0


def test_address_keys():
    assert url_key("http://user@A.example.org:80/x y?q#part") == "org,example,a:80)/x%20y?q"
    assert url_key("https://example.org") == "org,example)/"
    assert url_key(None) == ""


def _exact(rows, query, k):
    vectors = {i: np.array(v, float) for i, v in rows}
    scores = sorted((-float(vectors[query] @ v), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


def test_vector_search_finds_most_neighbours(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(8, 24))
    rows = [(i, (centres[i % 8] + random.normal(size=24)).tolist()) for i in range(3000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 3000, 50):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert [r[2] for r in own] == sorted((r[2] for r in own), reverse=True)
        hits += len({r[1] for r in own} & set(_exact(rows, query, 10)))
    assert hits / 600 >= 0.9


def test_vector_search_finds_neighbours_of_isolated_vectors(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(8, 24))
    rows = [(i, (random.normal(size=24) if i % 10 == 0 else centres[i % 8] + 0.1 * random.normal(size=24)).tolist()) for i in range(4000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 50 IN (0, 1)"), k=10).collect()
    for part in (0, 1):
        queries = range(part, 4000, 50)
        hits = sum(len({r.vec_id for r in found if r.query_id == query} & set(_exact(rows, query, 10))) for query in queries)
        assert hits / (10 * len(queries)) >= 0.9


def test_vector_search_over_many_small_clusters_and_split_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    random = np.random.default_rng(5)
    centres = random.normal(size=(300, 24))
    points = centres[np.arange(6000) % 300] + 0.2 * random.normal(size=(6000, 24))
    points[::3] = points[0] + 1e-3 * random.normal(size=(2000, 24))  # a third of all rows in one cell
    points /= np.sqrt((points**2).sum(axis=1, keepdims=True))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 100 = 1"), k=10).collect()
    queries = range(1, 6000, 100)
    hits = sum(len({r.vec_id for r in found if r.query_id == query} & set(_exact(rows, query, 10))) for query in queries)
    assert hits / (10 * len(queries)) >= 0.9


def test_vector_search_over_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 2.0]), (5, [-1.0, 0.5]),
        (6, None), (7, [0.0, 0.0]), (8, [1.0, None]), (9, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (11, []), (12, [3.0]), (None, [1.0, 1.0]),
    ]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nearest(vectors, vectors.where("vec_id IN (2, 4, 6, 7)"), k=20).collect())
    assert got == [
        (2, 1, 1, 1.0), (2, 2, 3, 1.0), (2, 3, 4, 0.0), (2, 4, 5, -1.0),
        (4, 1, 5, 1.0), (4, 2, 1, 0.0), (4, 3, 2, 0.0), (4, 4, 3, 0.0),
    ]
    assert nearest(vectors.where("false"), vectors.where("false")).count() == 0
