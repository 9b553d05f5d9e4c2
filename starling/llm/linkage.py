"""Groups of similar documents from the buckets they share, without comparing all pairs.

Documents that may be similar share a bucket.  There each one is first paired with
the least and with its neighbours in an order that is the same for all buckets, so
that the same pairs come up again and again: large groups of close copies are
joined at little cost.  Where a bucket still holds several groups, all its
documents of different groups are compared: by small sketches, then exactly, once
for each family of documents whose sketches are close.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starling.llm.storage import stored
from starling.llm.words import ragged_index
from starling.operators.graph import linked_components

BUCKET_PART = 2000
TILE_DOCUMENTS, TILE_RUNS = 8000, 1 << 19


Runs = Callable[[DataFrame], DataFrame]


class Likeness(NamedTuple):
    """How documents are compared.

    ``estimate`` tells from rows of sketch bytes how similar documents may be.  Below
    ``least`` they are apart, from ``sure`` on alike.  Between, their runs of words are
    counted; ``similarity`` is the share of common ones that counts.
    """

    estimate: Callable[[np.ndarray, np.ndarray], np.ndarray]
    least: float
    sure: float
    similarity: float

    def enough(self, both, union):
        return both >= self.similarity * union - 1e-9


def candidate_pairs(rows: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, from (doc_id, bucket): the least document and two neighbours for each one.

    In buckets of up to three documents these are all pairs.  Buckets with many
    documents are split into parts; the least document ties the parts together.
    """
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    at = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31))
    part = F.floor(at * F.ceil(F.col("n") / BUCKET_PART) / (1 << 31))
    members = rows.join(shared, "bucket").select("doc_id", "bucket", "least", part.alias("part"), at.alias("at"))
    order = W.partitionBy("bucket", "part").orderBy("at", "doc_id")
    others = F.array("least", F.lag("doc_id", 1).over(order), F.lag("doc_id", 2).over(order))
    pairs = members.withColumn("others", others).select("doc_id", F.explode("others").alias("other")).where("other IS NOT NULL AND other <> doc_id")
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


Verify = Callable[[DataFrame, Runs, Likeness], DataFrame]


def estimated_pairs(pairs: DataFrame, sketches: DataFrame, likeness: Likeness) -> DataFrame:
    """The pairs that may be similar, with the estimate."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                share = likeness.estimate(_sketches(batch["x"]), _sketches(batch["y"]))
                found = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(share)], ["a", "b", "estimate"])
                yield found.filter(pa.array(share >= likeness.least))

    x = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x"))
    y = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, estimate double")


def similar_pairs(pairs: DataFrame, runs_of: Runs, likeness: Likeness) -> DataFrame:
    """The pairs (a, b) whose documents share enough runs, counted exactly."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(runs.as_py(), np.uint64) for runs in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                close.append(likeness.enough(both, len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    runs = runs_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    x = runs.select(F.col("doc_id").alias("a"), F.col("runs").alias("x"))
    y = runs.select(F.col("doc_id").alias("b"), F.col("runs").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def tiled(rows: DataFrame, limit: int) -> DataFrame:
    """Deal the rows of each ``place`` to tiles, so that any two of different ``known`` groups meet in one.

    Places with a single group are left out.  A place of up to ``limit`` (the sum
    of ``size``) is one tile.  In a larger one the greatest group is cut into
    blocks that meet only those of the other groups.
    """
    groups = rows.groupBy("place", "known").agg(F.sum("size").alias("size"))
    places = groups.groupBy("place").agg(F.max(F.struct("size", "known")).alias("main"), F.sum("size").alias("total"), F.count("*").alias("n"))
    small = F.col("total") <= limit
    others = F.when(small, 1).otherwise(F.ceil((F.col("total") - F.col("main.size")) / limit))
    places = places.where("n > 1").select(
        "place", F.col("main.known").alias("main"), others.alias("others"), F.when(small, 0).otherwise(F.ceil(F.col("main.size") / limit)).alias("mains")
    )
    at = F.xxhash64("doc_id", "place")
    apart = (F.col("known") == F.col("main")) & (F.col("mains") > 0)
    block = F.when(apart, F.col("others") + F.pmod(at, "mains")).otherwise(F.pmod(at, "others"))
    dealt = rows.join(places, "place").withColumn("block", block).withColumn("blocks", F.col("others") + F.col("mains"))
    met = F.sequence(F.lit(0).cast("long"), F.when(F.col("block") < F.col("others"), F.col("blocks")).otherwise(F.col("others")) - 1)
    tiles = F.transform(met, lambda other: F.least("block", other) * F.col("blocks") + F.greatest("block", other))
    return dealt.select(*rows.columns, F.explode(tiles).alias("tile"))


def joining_links(known: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar rows, as few as join all that any chain of similar rows joins.

    ``similar(x, others)`` tells which others are similar to row x.  Rows of one
    ``known`` group are joined already.  A row is compared with all rows that are
    not yet joined to it.
    """
    left, links = np.arange(len(known)), []
    while len(left):
        own = known[left] == known[left[0]]
        reached, left = left[own].tolist(), left[~own]
        while reached and len(left):
            x = reached.pop()
            near = left[similar(x, left)]
            if len(near):
                groups, one = np.unique(known[near], return_index=True)
                links += [(x, y) for y in near[one].tolist()]
                own = np.isin(known[left], groups)
                reached, left = reached + left[own].tolist(), left[~own]
    return links


def _linked(table: pa.Table, column: str, similar: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """The joining links of a tile, between the values of ``column``."""
    links = np.array(joining_links(table["known"].to_numpy(), similar), np.int64).reshape(-1, 2)
    names = table[column].to_numpy()
    return pa.table({"a": names[links[:, 0]], "b": names[links[:, 1]]})


def exact_links(likeness: Likeness) -> Callable[[pa.Table], pa.Table]:
    """Joining links (a, b) between the documents of a tile, by counting common runs."""

    def link(table: pa.Table) -> pa.Table:
        runs = [np.frombuffer(r, np.uint64) for r in table["runs"].to_pylist()]
        n = np.array([len(r) for r in runs])
        first = np.cumsum(n) - n
        values, number = np.unique(np.concatenate(runs), return_inverse=True)

        def similar(x: int, others: np.ndarray) -> np.ndarray:
            found = np.zeros(len(others), bool)
            fit = np.flatnonzero(likeness.enough(np.minimum(n[others], n[x]), np.maximum(n[others], n[x])))
            if len(fit):
                own = np.zeros(len(values), bool)
                own[number[first[x] : first[x] + n[x]]] = True
                size = n[others[fit]]
                both = np.add.reduceat(own[number[ragged_index(first[others[fit]], size)]], np.cumsum(size) - size, dtype=np.int64)
                found[fit] = likeness.enough(both, size + n[x] - both)
            return found

        return _linked(table, "doc_id", similar)

    return link


def _with_runs(documents: DataFrame, runs_of: Runs) -> DataFrame:
    return documents.join(runs_of(documents.select("doc_id")), "doc_id").withColumn("size", F.expr("octet_length(runs) div 8")).where("size > 0")


def similar_in_families(pairs: DataFrame, runs_of: Runs, likeness: Likeness) -> DataFrame:
    """Links (a, b) that join whatever ``similar_pairs`` joins, with each document's runs sent once.

    Documents joined by pairs are a family and meet in one tile.  A large family is cut
    into several, each with the family's least document; pairs that are then still apart
    are compared one by one.
    """
    families = stored(linked_components(pairs, "a", "b").select(F.col("node").alias("doc_id"), F.col("component").alias("place")), "pair-families")
    sized = stored(_with_runs(families, runs_of), "sized-runs")
    tiles = sized.groupBy("place").agg(F.ceil(F.sum("size") / TILE_RUNS).cast("int").alias("tiles"))
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int"))
    tile = F.when(F.col("doc_id") == F.col("place"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(own)
    dealt = sized.join(tiles, "place").select("place", F.explode(tile).alias("tile"), F.col("doc_id").alias("known"), "doc_id", "runs")
    links = stored(dealt.groupBy("place", "tile").applyInArrow(exact_links(likeness), "a long, b long"), "family-links")
    cut = families.join(tiles.where("tiles > 1"), "place").select("doc_id")
    if cut.isEmpty():
        return links
    known = linked_components(links, "a", "b")
    a, b = (known.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab")
    apart = pairs.join(cut.withColumnRenamed("doc_id", "a"), "a", "left_semi").join(a, "a", "left").join(b, "b", "left")
    apart = stored(apart.where("coalesce(of_a, a) <> coalesce(of_b, b)").select("a", "b"), "pairs-apart")
    return links.unionAll(similar_pairs(apart, runs_of, likeness))


def remaining_links(sketches: DataFrame, buckets: DataFrame, groups: DataFrame, runs_of: Runs, likeness: Likeness) -> DataFrame:
    """Links (a, b) between the ``groups`` found so far, from all documents that share a bucket."""

    def close(table: pa.Table) -> pa.Table:
        codes = _sketches(table["sketch"])
        return _linked(table, "known", lambda x, others: likeness.estimate(codes[others], codes[x : x + 1]) >= likeness.least)

    known = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("known"))
    own = F.coalesce("known", "doc_id").alias("known")
    rows = stored(buckets.join(known, "doc_id", "left").select("doc_id", own, F.col("bucket").alias("place")), "members")
    mixed_up = rows.groupBy("place").agg(F.count("*").alias("n"), F.min("known").alias("least"), F.max("known").alias("most")).where("n > 3 AND least < most")
    crowded = rows.join(mixed_up.select("place"), "place").withColumn("size", F.lit(1))
    once = sketches.select("doc_id", "sketch").dropDuplicates(["doc_id", "sketch"])
    tiles = tiled(crowded, TILE_DOCUMENTS).join(once, "doc_id").select("place", "tile", "known", "sketch")
    near = stored(tiles.groupBy("place", "tile").applyInArrow(close, "a long, b long").distinct(), "close-groups")
    if near.isEmpty():
        return near
    families = linked_components(near, "a", "b").select(F.col("node").alias("known"), F.col("component").alias("place"))
    relatives = stored(rows.select("doc_id", "known").distinct().join(families, "known"), "families")
    sized = _with_runs(relatives, runs_of)
    return tiled(sized, TILE_RUNS).select("place", "tile", "known", "doc_id", "runs").groupBy("place", "tile").applyInArrow(exact_links(likeness), "a long, b long")


def similar_groups(sketches: DataFrame, buckets: DataFrame, ties: DataFrame, runs_of: Runs, likeness: Likeness, verify: Verify = similar_pairs) -> DataFrame:
    """(node, component) of all documents that have a similar one in a bucket, or are tied to another.

    ``sketches`` is (doc_id, sketch), ``buckets`` (doc_id, bucket), ``ties`` pairs (a, b) that
    belong together in any case.  ``runs_of`` gives a table (doc_id, runs) for a table
    of ids, each value the distinct 64-bit hashes of a document's runs of words.
    ``verify`` counts them: ``similar_pairs`` where estimates leave few pairs open, else
    ``similar_in_families``.  A component is named by its least document.
    """
    pairs = stored(estimated_pairs(candidate_pairs(buckets), sketches, likeness), "pairs")
    sure = F.col("estimate") >= likeness.sure
    links = stored(pairs.where(sure).select("a", "b").unionAll(verify(pairs.where(~sure), runs_of, likeness)).unionAll(ties), "links")
    groups = stored(linked_components(links, "a", "b"), "groups")
    more = stored(remaining_links(sketches, buckets, groups, runs_of, likeness), "remaining-links")
    return groups if more.isEmpty() else linked_components(links.unionAll(more), "a", "b")
