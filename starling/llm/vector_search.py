"""Approximate search for the largest inner products, by multiprobe p-stable hashing.

Vectors are projected on a few random directions and the projections cut into
steps, so that each table sorts them into cells.  A neighbour's projections
differ from the query's by normal noise of known width, which gives every cell
around the query the probability that it holds the neighbour.  A query visits
these cells in that order until the chosen probability is reached.  The
candidates of all tables are then ranked by their exact inner products.

A query whose neighbours turn out to lie farther away than a step is asked again
with steps twice as wide, four times, and so on.  So the cells that a query visits
depend on nothing but its own place, and no list of occupied cells is needed.

Inner products become distances by one more component, which brings all stored
vectors to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import product
from math import ceil, erf, log2, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starling.llm.storage import stored
from starling.sources.tables import read_table

TABLES, DIRECTIONS = 2, 4
RECALL = 0.98
SHARD_ROWS = 20_000
REACH = 3  # steps on each direction that probing goes away from a query; farther cells are hardly ever likely
BLOCK = 4  # cells that stand together, so many on each direction, share a shard
SAMPLE_QUERIES = 64
ROUNDING = 1e-9
PLACED = "shard long, query boolean, vec_id long, cells array<long>, vector array<double>"
FOUND = "query_id long, vec_id long, score double"

_normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))), otypes=[float])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a non-zero vector of finite numbers, as ``vec_id`` and ``vector``."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").where(finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Hashing(NamedTuple):
    """Tables of random directions; at level n the steps are 2**n times as wide."""

    longest: float
    width: float
    directions: np.ndarray
    shifts: np.ndarray
    shards: int

    @classmethod
    def of(cls, size: int, rows: int, longest: float, distance: float, seed: int = 11) -> Hashing:
        """Steps as wide as the distance of the neighbours looked for."""
        random = np.random.default_rng(seed)
        directions = random.normal(size=(TABLES, size + 1, DIRECTIONS))
        return cls(longest, distance, directions, random.uniform(size=(TABLES, DIRECTIONS)), -(-rows // SHARD_ROWS))

    @property
    def last_level(self) -> int:
        """From here on a step is longer than the largest distance: a query visits everything."""
        return ceil(log2(2 * self.longest / self.width)) + 1

    def project(self, x: np.ndarray, table: int, level: int, queries: bool = False) -> np.ndarray:
        length = np.sqrt((x**2).sum(axis=1, keepdims=True))
        if queries:
            whole = np.c_[x * self.longest / length, np.zeros(len(x))]
        else:
            whole = np.c_[x, np.sqrt(np.maximum(self.longest**2 - length**2, 0))]
        return whole @ self.directions[table] / (self.width * 2**level) + self.shifts[table]

    def shard(self, steps: np.ndarray, table: int) -> np.ndarray:
        """The shard of each cell: that of its block, by a hash."""
        mixed = _code(steps // BLOCK).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return table * self.shards + ((mixed >> np.uint64(32)) % np.uint64(self.shards)).astype(np.int64)

    def visited(self, x: np.ndarray, noise: np.ndarray, table: int, level: int, success: float) -> Iterator[np.ndarray]:
        """For each query, the steps of the cells to look into: the likeliest, up to the wanted probability.

        ``noise`` is the distance of each query's neighbours, in steps.
        """
        at = self.project(x, table, level, queries=True)
        own = np.floor(at)
        edges = _normal((own[:, :, None] + np.arange(-REACH, REACH + 2) - at[:, :, None]) / noise[:, None, None])
        near = np.diff(edges, axis=2)
        chance = np.einsum("qa,qb,qc,qd->qabcd", *near.transpose(1, 0, 2)).reshape(len(x), -1)
        order = np.argsort(-chance, axis=1)
        needed = 1 + (np.cumsum(np.take_along_axis(chance, order, 1), axis=1) < success).sum(axis=1)
        for i, n in enumerate(needed):
            yield own[i].astype(np.int64) + AROUND[order[i, :n]]


AROUND = np.array(list(product(range(-REACH, REACH + 1), repeat=DIRECTIONS)))


def neighbour_distance(vectors: DataFrame, k: int, longest: float) -> float:
    """How far the k-th nearest vector lies, for three quarters of up to 64 sample queries, by a full scan."""
    sample = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id")).select("vector").limit(SAMPLE_QUERIES).collect()]
    queries = np.array(sample)
    queries /= np.sqrt((queries**2).sum(axis=1, keepdims=True))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((len(queries), k + 1), -np.inf)
        for batch in batches:
            if len(batch):
                top = np.sort(np.c_[top, queries @ _matrix(batch["vector"]).T], axis=1)[:, -k - 1 :]
        number = np.repeat(np.arange(len(queries), dtype=np.int32), k + 1)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(top.ravel())], ["query", "score"])

    scores = vectors.select("vector").mapInArrow(best, "query int, score double").where(F.col("score") > -np.inf)
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score")))
    last = scores.withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("query").agg(F.min("score").alias("score"))
    distances = [sqrt(max(2 * longest**2 - 2 * longest * r["score"], 0)) for r in last.collect()]
    return max(float(np.quantile(distances, 0.75)), 1e-3 * longest)


def _row(names: dict[str, pa.DataType], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, names.values())], list(names))


PLACED_TYPES = {"shard": pa.int64(), "query": pa.bool_(), "vec_id": pa.int64(), "cells": pa.list_(pa.int64()), "vector": pa.list_(pa.float64())}


def _place_vectors(batches: Iterator[pa.RecordBatch], hashing: Hashing, level: int) -> Iterator[pa.RecordBatch]:
    """Each stored vector with its cell and shard in every table."""
    for batch in batches:
        for table in range(TABLES if len(batch) else 0):
            steps = np.floor(hashing.project(_matrix(batch["vector"]), table, level)).astype(np.int64)
            cells = pa.ListArray.from_arrays(np.arange(len(steps) + 1, dtype=np.int32), _code(steps))
            yield _row(PLACED_TYPES, hashing.shard(steps, table), np.zeros(len(steps), bool), batch["vec_id"], cells, batch["vector"])


def _place_queries(batches: Iterator[pa.RecordBatch], hashing: Hashing, level: int, success: float) -> Iterator[pa.RecordBatch]:
    """Each query once for every shard with cells it visits; at the last level for all shards, without cells."""
    for batch in batches:
        for some in (batch.slice(i, 200) for i in range(0, len(batch), 200)):
            x, ids, rows = _matrix(some["vector"]), some["vec_id"].to_numpy(), []
            if level >= hashing.last_level:
                rows = [(shard, True, i, None, vector) for i, vector in zip(ids, x) for shard in range(hashing.shards)]
                yield _row(PLACED_TYPES, *zip(*rows))
                continue
            for table in range(TABLES):
                for i, steps in enumerate(hashing.visited(x, some["noise"].to_numpy(), table, level, success)):
                    cells, shards = _code(steps), hashing.shard(steps, table)
                    rows += [(shard, True, ids[i], cells[shards == shard], x[i]) for shard in np.unique(shards)]
            yield _row(PLACED_TYPES, *zip(*rows))


def _code(steps: np.ndarray) -> np.ndarray:
    """One number for the steps on all directions, in lexical order."""
    return ((steps + (1 << 14)) << np.arange(15 * (DIRECTIONS - 1), -1, -15)).sum(axis=1)


def _best(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best candidates of each query in each shard; stored vectors come before queries."""
    shard, stored, known = None, [], None
    names = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    for batch in batches:
        shards = batch["shard"].to_numpy()
        asked = batch["query"].to_numpy(zero_copy_only=False)
        bounds = np.flatnonzero(np.r_[True, (np.diff(shards) != 0) | (asked[1:] != asked[:-1]), True]) if len(batch) else []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if shards[a] != shard:
                shard, stored, known = shards[a], [], None
            part = batch.slice(a, b - a)
            if not asked[a]:
                stored.append((part["vec_id"].to_numpy(), part["cells"].flatten().to_numpy(), _matrix(part["vector"])))
                continue
            if not stored:
                continue
            if known is None:
                ids, cell, x = (np.concatenate(s) for s in zip(*stored))
                known, cell = np.unique(cell, return_inverse=True)
            for some in (part.slice(i, 200) for i in range(0, len(part), 200)):
                queries, own = _matrix(some["vector"]), some["vec_id"].to_numpy()
                scores = queries @ x.T
                visits = np.zeros((len(own), len(known)), bool)
                for i, inside in enumerate(some["cells"]):
                    visits[i] = True if not inside.is_valid else np.isin(known, inside.values.to_numpy())
                scores[~visits[:, cell] | (own[:, None] == ids)] = -np.inf
                last = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
                bound = np.where(last > -np.inf, last - ROUNDING * np.abs(last), np.finfo(float).min)
                found = []
                for i, score in enumerate(scores):
                    near = np.flatnonzero(score >= bound[i])  # with ties that rounding hides
                    exact = np.einsum("ij,j->i", x[near], queries[i])
                    order = np.lexsort((ids[near], -exact))[:k]
                    found.append((np.full(len(order), own[i]), ids[near[order]], exact[order]))
                yield _row(names, *(np.concatenate(column) for column in zip(*found)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` stored vectors of largest inner product with each query: query_id, rank, vec_id, score.

    Both inputs have ``vec_id`` and ``embedding``; other columns are left out.
    A vector of the query's own id is no candidate.  Of equal scores the smaller
    id comes first, repeated rows count once, and a query with fewer than ``k``
    candidates gets them all.  Vectors that are null, zero, not finite or of
    another length than the longest ones take no part.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    result = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], result)
    vectors, queries = (v.where(F.size("vector") == size) for v in (vectors, queries))
    longest, rows = vectors.agg(F.max(norm), F.count("*")).first()
    hashing = Hashing.of(size, rows, longest, neighbour_distance(vectors, k, longest))
    success = 1 - (1 - recall) ** (1 / TABLES)

    def search(queries: DataFrame, level: int) -> DataFrame:
        """The best candidates of each query in every shard it visits; crowded shards are split."""
        placed = stored(vectors.mapInArrow(partial(_place_vectors, hashing=hashing, level=level), PLACED), "placed-vectors")
        crowded = placed.groupBy("shard").count().where(F.col("count") > 2 * SHARD_ROWS)
        parts = F.broadcast(crowded.select("shard", F.ceil(F.col("count") / SHARD_ROWS).alias("parts")))  # one row per 40,000 vectors at most
        asked = queries.mapInArrow(partial(_place_queries, hashing=hashing, level=level, success=success), PLACED)
        split = F.coalesce("parts", F.lit(1))
        dealt = placed.join(parts, "shard", "left").withColumn("part", F.pmod("vec_id", split))
        asked = asked.join(parts, "shard", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), split - 1)))
        shards = dealt.unionByName(asked).repartition("shard", "part").sortWithinPartitions("shard", "part", "query")
        return shards.select((F.col("shard") * (1 << 24) + F.col("part")).alias("shard"), "query", "vec_id", "cells", "vector").mapInArrow(
            partial(_best, k=k), FOUND
        )

    def ranked(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = stored(ranked(search(queries.withColumn("noise", F.lit(1.0)), 0)), "near-vectors")
    waiting, level = queries, 0
    while level < hashing.last_level:
        # The k-th vector found is never nearer than the true one, so its distance is enough for all neighbours.
        last = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
        distance = F.sqrt(F.greatest(2 * longest**2 - 2 * longest * F.col("score") / norm, F.lit(0.0))) / hashing.width
        # Without k vectors nothing is known but that steps have to be wider.
        wanted = F.when(distance.isNull(), level + 2).otherwise(F.greatest(F.ceil(F.log2(distance)), F.lit(0)))
        far = waiting.select("vec_id", "vector").join(last, "vec_id", "left").withColumn("level", F.least(wanted, F.lit(hashing.last_level)))
        far = far.withColumn("noise", F.least(distance, F.lit(2.0) ** F.col("level")) / F.lit(2.0) ** F.col("level"))
        waiting = stored(far.where(F.col("level") > level).fillna(1.0, ["noise"]), "far-queries")
        level = waiting.agg(F.min("level")).first()[0]
        if level is None:
            break
        more = search(waiting.where(F.col("level") == level), level)
        found = stored(ranked(found.select("query_id", "vec_id", "score").unionAll(more)), "near-vectors")
    return found


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, base, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
