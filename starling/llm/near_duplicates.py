"""Near-duplicate documents by minwise hashing with darts, banded into buckets.

A document is a weighted set: its runs of five words, each a region as wide as
its weight.  Hashing throws darts at the regions, at random but always alike for
the same region, each with a moment and one of K coordinates.  The earliest dart
on each coordinate is the signature.  Two documents agree on a coordinate with
the probability of their weighted Jaccard similarity.  Only about K log K darts
have to be thrown however long the document is, so signatures cost little more
than reading.

Documents that agree on a whole band of coordinates share a bucket, and those of a
bucket are compared: by their signatures, and exactly where these are too close
to call.  Linked documents form a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.linkage import Likeness, similar_groups
from starling.llm.storage import stored, with_likely
from starling.llm.words import blocks, find_words, mixed, ragged_index, span_hashes, word_hashes
from starling.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 250
BANDS, BAND_ROWS = 25, 5  # two documents of similarity 0.8 miss each other in all bands once in 20,000 times
UNSURE = 0.12  # more than four standard errors of a similarity estimated from 250 coordinates
TEXTS_AT_ONCE = 500
SIGNATURES = "doc_id long, copy binary, signature binary, bands array<long>"


def shingles(texts: list[bytes], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words of each text, and where each text's begin.

    A text of fewer words has one run, of all its words; one without words has none.
    """
    words = find_words(texts)
    hashes = word_hashes(words)
    n = np.diff(words.first)
    runs = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
    start = ragged_index(words.first[:-1], runs)
    end = np.minimum(start + width, np.repeat(words.first[1:], runs))
    return span_hashes(hashes, start, end), np.r_[0, np.cumsum(runs)]


def dart_signatures(elements: np.ndarray, first: np.ndarray, weights: np.ndarray | None = None, k: int = COORDINATES) -> np.ndarray:
    """One row of ``k`` dart hashes per set ``elements[first[i]:first[i + 1]]``; zeros for an empty one.

    An element that occurs twice counts once, with the greater weight.
    """
    sets = len(first) - 1
    weights = np.ones(len(elements)) if weights is None else weights
    owner = np.repeat(np.arange(sets), np.diff(first))
    total = np.bincount(owner, weights, sets)
    signature = np.zeros((sets, k), np.uint64)
    waiting = total > 0
    expected = k * (np.log(k) + 2)
    while waiting.any():
        own = np.flatnonzero(waiting[owner] & (weights > 0))
        # A region is made of cells one wide, the last of them cut short.
        cells = np.ceil(weights[own]).astype(np.int64)
        number = ragged_index(np.zeros(len(own), np.int64), cells)
        width = np.repeat(weights[own], cells) - number
        cell = mixed(np.repeat(elements[own], cells) + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        of = np.repeat(owner[own], cells)
        limit = (expected / np.maximum(total, 1e-300))[of]
        moment = np.zeros(len(cell))
        thrown = []
        throw = 0
        while len(cell):
            throw += 1
            dart = mixed(cell + np.uint64(throw * 0xD1342543DE82EF95 % 2**64))
            moment = moment - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
            early = moment <= limit
            cell, of, limit, moment, width, dart = (x[early] for x in (cell, of, limit, moment, width, dart))
            dart = mixed(dart ^ np.uint64(0xA0761D6478BD642F))
            hit = (dart >> np.uint64(40)).astype(float) * 2.0**-24 < width
            slot = of[hit] * k + (dart[hit] % np.uint64(k)).astype(np.int64)
            thrown.append((slot, moment[hit] / limit[hit], dart[hit]))
        slot, when, dart = (np.concatenate(x) for x in zip(*thrown))
        order = np.argsort(slot.astype(np.uint64) << np.uint64(36) | (when * (2**36 - 1)).astype(np.uint64))
        slot, dart = slot[order], dart[order]
        earliest = np.r_[True, slot[1:] != slot[:-1]]
        found = np.zeros(sets * k, np.uint64)
        found[slot[earliest]] = dart[earliest] | np.uint64(1)
        found = found.reshape(sets, k)
        full = waiting & (found > 0).all(axis=1)
        signature[full] = found[full]
        waiting &= ~full
        expected *= 2
    return signature


def sign_documents(docs: DataFrame) -> DataFrame:
    """Signature (one byte a coordinate) and band hashes of every document with words.

    ``copy`` is equal for equal texts.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.array(batch["doc_id"].to_pylist(), np.int64)
            at = 0
            for texts in blocks(batch["text"]):
                for some in range(0, len(texts), TEXTS_AT_ONCE):
                    blobs = [t.encode() for t in texts[some : some + TEXTS_AT_ONCE]]
                    elements, first = shingles(blobs)
                    own = np.flatnonzero(np.diff(first))
                    signature = dart_signatures(elements, first)[own]
                    start = np.arange(0, signature.size, COORDINATES)[:, None] + np.arange(BANDS) * BAND_ROWS
                    bands = span_hashes(signature.ravel(), start.ravel(), start.ravel() + BAND_ROWS)
                    bands = mixed(bands.reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                    codes = (signature >> np.uint64(8)).astype(np.uint8)
                    columns = [
                        pa.array(ids[at + own]),
                        pa.array([md5(blobs[i]).digest() for i in own], pa.binary()),
                        pa.array([c.tobytes() for c in codes], pa.binary()),
                        pa.array(list(bands), pa.list_(pa.int64())),
                    ]
                    at += len(blobs)
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "signature", "bands"])

    return docs.selectExpr("bigint(doc_id) doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(sign, SIGNATURES)


def agreement(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Similarities that signatures suggest, less what their bytes agree on by chance."""
    return (np.count_nonzero(x == y, axis=1) / COORDINATES - 1 / 256) / (1 - 1 / 256)


def run_hashes(docs: DataFrame, wanted: DataFrame, split: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]] = shingles) -> DataFrame:
    """(doc_id, runs): the distinct hashes that ``split`` finds in the documents in ``wanted``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for texts in blocks(batch["text"]):
                elements, first = split([t.encode() for t in texts])
                runs += [np.unique(elements[i:j]).tobytes() for i, j in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, pa.binary())], ["doc_id", "runs"])

    wanted = stored(wanted, "close-documents")
    likely = with_likely(docs.selectExpr("bigint(doc_id) doc_id", "text"), wanted, "doc_id", "likely").where("likely")
    named = likely.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    return stored(named.mapInArrow(collect, "doc_id long, runs binary"), "word-runs")


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id) for every document id: near-duplicates share a group, named by its least id.

    Equal texts are compared once.  A null text or one without words is alone in
    its group.  Rows without an id are left out, repeated ones give one row, and
    an id with several texts joins the groups of all of them.
    """
    signed = stored(sign_documents(docs), "signatures")
    copies = signed.groupBy("copy").agg(F.min_by(F.struct("doc_id", "signature", "bands"), "doc_id").alias("one"))
    distinct = stored(copies.select("copy", "one.*"), "distinct-texts")
    same = signed.select("doc_id", "copy").join(distinct.select("copy", F.col("doc_id").alias("first")), "copy")
    repeated = same.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    likeness = Likeness(agreement, similarity - UNSURE, similarity + UNSURE, similarity)
    sketches = distinct.select("doc_id", F.col("signature").alias("sketch"))
    groups = similar_groups(sketches, distinct.select("doc_id", F.explode("bands").alias("bucket")), repeated, lambda wanted: run_hashes(docs, wanted), likeness)
    ids = docs.selectExpr("bigint(doc_id) doc_id").where("doc_id IS NOT NULL").distinct()
    grouped = ids.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return grouped.select("doc_id", F.coalesce("component", "doc_id").alias("group_id"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, base, "documents"))
