"""Text quality by regularised quadratic discriminant analysis of document statistics.

Every text becomes a few numbers: shares of letters, capitals, digits and signs,
lengths of words and lines, repetition.  Each class is one normal distribution
over them, with its covariance drawn towards the diagonal.  A text's score is
the probability of class 1, from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.language import held_out
from starling.llm.storage import stored
from starling.llm.words import blocks, find_words, word_hashes
from starling.sources.tables import read_table

STATISTICS = "doc_id long, stats array<double>"
SHRINKAGE = 0.05
GOOD = 0.7

SIGNS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-()", b"!", b" ", b"\n"]
CLASS = np.full(256, len(SIGNS), np.int64)
for number, signs in enumerate(SIGNS):
    CLASS[list(signs)] = number
CLASS[128:] = len(SIGNS) + 1
CLASSES = len(SIGNS) + 2

# A short text says little about its shares.  So that much ordinary text is added to each one:
# signs with the usual shares of the classes above, and different words of the usual length and spread.
USUAL_SIGNS = 100
USUAL_SHARES = np.array([0.76, 0.02, 0.005, 0.03, 0.001, 0.15, 0.006, 0.005, 0.02])
USUAL_WORDS, USUAL_LENGTH, USUAL_SPREAD = 20, 5.5, 3.0


def statistics(texts: list[str]) -> np.ndarray:
    """One row of statistics per text; an empty text has those of no signs at all."""
    blobs = [t.encode() for t in texts]
    words = find_words(blobs)
    begins = np.cumsum([1, *(len(b) + 1 for b in blobs)])
    kinds = CLASS[words.data]
    counts = np.empty((len(texts), CLASSES))
    for k in range(CLASSES):
        counts[:, k] = np.diff(np.r_[0, np.cumsum(kinds == k)][begins])
    counts[:, SIGNS.index(b"\n")] -= 1  # the line end that follows each text in a block
    size = np.array([len(b) for b in blobs], float)
    n = np.diff(words.first).astype(float)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes = word_hashes(words)
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    different = np.bincount(owner[order][new], minlength=len(texts))
    length = (words.end - words.start).astype(float)
    total = np.bincount(owner, length, len(texts))
    apart = np.bincount(owner, (length - (total / np.maximum(n, 1))[owner]) ** 2, len(texts))
    lines = [t.split("\n") for t in texts]
    again = np.array([1 - len(set(x)) / len(x) for x in lines])
    return np.c_[
        np.log((counts + USUAL_SIGNS * USUAL_SHARES) / (size + USUAL_SIGNS * USUAL_SHARES.sum())[:, None]),
        np.log((total + USUAL_WORDS * USUAL_LENGTH) / (n + USUAL_WORDS)),
        np.log((apart + USUAL_WORDS * USUAL_SPREAD**2) / (n + USUAL_WORDS)) / 2,
        np.log1p(n),
        np.log((different + USUAL_WORDS) / (n + USUAL_WORDS)),
        np.log(again + 0.1),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for texts in blocks(batch["text"]) for row in statistics(texts)]
            stats = pa.array(rows, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], stats], ["doc_id", "stats"])

    return docs.selectExpr("bigint(doc_id) doc_id", "text").mapInArrow(measure, STATISTICS)


class Discriminant(NamedTuple):
    """Per class: log share, mean, inverse Cholesky factor of the covariance, its log determinant."""

    classes: list[tuple[float, np.ndarray, np.ndarray, float]]

    def scores(self, stats: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(stats), 0.5)
        density = []
        for share, mean, inverse, log_det in self.classes:
            distance = (((stats - mean) @ inverse.T) ** 2).sum(axis=1)
            density.append(share - 0.5 * (distance + log_det))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both classes on all rows with ``stats`` and ``label`` (0 or 1).

    Tasks send sums of the statistics and of their products, never rows.  With
    rows of one class only there is nothing to tell apart: every score is 0.5.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels).tolist() if len(labels) else []:
                own = batch.filter(pa.array(labels == label))["stats"].flatten().to_numpy()
                x = own.reshape(int((labels == label).sum()), -1)
                x = np.c_[np.ones(len(x)), x]
                sums[label] = sums.get(label, 0) + x.T @ x
        for label, total in sums.items():
            flat = total.ravel()
            columns = [pa.array(np.full(len(flat), label, np.int32)), pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)]
            yield pa.RecordBatch.from_arrays(columns, ["label", "at", "value"])

    rows = labelled.select(F.col("label").cast("int").alias("label"), "stats").where("label IN (0, 1)")
    sums = rows.mapInArrow(add_up, "label int, at int, value double").groupBy("label", "at").agg(F.sum("value").alias("value"))
    found: dict[int, dict[int, float]] = {}
    for row in sums.collect():
        found.setdefault(row["label"], {})[row["at"]] = row["value"]
    classes = []
    everything = sum(own[0] for own in found.values())
    for _, own in sorted(found.items()):
        width = round(len(own) ** 0.5)
        moments = np.array([own[i] for i in range(width * width)]).reshape(width, width)
        n, mean = moments[0, 0], moments[0, 1:] / moments[0, 0]
        covariance = moments[1:, 1:] / n - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(covariance), 0) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(width - 1))
        classes.append((np.log(n / everything), mean, np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum()))
    return Discriminant(classes)


def score_quality(stats: DataFrame, model: Discriminant) -> DataFrame:
    """Score (0 to 1) and verdict for each row of ``document_statistics``, in any order, repeated rows included."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(np.stack(batch["stats"].to_numpy(zero_copy_only=False))) if len(batch) else np.empty(0)
            good = pa.array((found >= GOOD).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found), good], ["doc_id", "score", "predicted"])

    return stats.select("doc_id", "stats").mapInArrow(score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score every document from quality labels outside the held-out quarter."""
    stats = stored(document_statistics(read_table(spark, base, "documents")), "statistics")
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(stats.where(~held_out(4, 2)).join(labels, "doc_id"))
    return score_quality(stats, model).select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")
