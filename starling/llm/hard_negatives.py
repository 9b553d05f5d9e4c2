"""Hard negatives for contrastive training, found by Fagin's threshold algorithm.

For every anchor the rows of its own label with the greatest inner products are
its positives.  A hard negative of such a pair has another label and a score in
a window below the positive's.  Scores are whole numbers, so results are exact.

Rows are dealt to blocks.  A block keeps one list per dimension, sorted by the
component.  An anchor reads each list from the end that suits the sign of its own
component, scores every row that turns up, and knows a threshold that no unread
row can exceed: the sum over the components read last.  It stops when every
window has its k rows and the threshold is strictly below the last of them, so
that ties are settled too.  The best rows of all blocks are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starling.llm.storage import stored
from starling.sources.tables import read_table

SCALE = 256
BLOCK_ROWS, ANCHORS_AT_ONCE = 16384, 1024
FIRST_STEP = 64
EXACT_IN_DOUBLES = 1 << 53


class Block:
    """Rows with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(self.vectors.T, self.lists, axis=1)
        self.greatest = int(np.abs(self.vectors).max(initial=0))

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        if len(anchor) * self.greatest * int(np.abs(anchor).max(initial=0)) < EXACT_IN_DOUBLES:
            return (self.vectors[rows].astype(float) @ anchor.astype(float)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int | None, int | None]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least, greatest score), the k best ``wanted`` rows in it: places and scores."""
        used = np.flatnonzero(anchor)
        ahead = anchor[used] > 0
        read = np.zeros(len(self.ids), bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, FIRST_STEP
        while True:
            until = min(depth + step, len(self.ids))
            turned_up = np.zeros(len(self.ids), bool)
            turned_up[self.lists[used[~ahead], depth:until]] = True
            turned_up[self.lists[used[ahead], len(self.ids) - until : len(self.ids) - depth]] = True
            fresh = np.flatnonzero(turned_up & ~read & wanted)
            read |= turned_up
            rows, scores = np.r_[rows, fresh], np.r_[scores, self.scores(fresh, anchor)]
            last = np.where(ahead, self.sorted[used, len(self.ids) - until], self.sorted[used, until - 1])
            threshold = int(last @ anchor[used])
            done = until == len(self.ids) and len(used) > 0
            if not len(used):  # a zero anchor scores 0 with every row
                rows, done = np.flatnonzero(wanted), True
                scores = np.zeros(len(rows), np.int64)
            found = []
            for least, greatest in windows:
                inside = np.ones(len(rows), bool)
                if least is not None:
                    inside = (scores >= least) & (scores <= greatest)
                own, points = rows[inside], scores[inside]
                order = np.lexsort((own, -points))[:k]
                found.append((own[order], points[order]))
            settled = (least is not None and threshold < least or len(points) == k and threshold < points[-1] for (least, _), (_, points) in zip(windows, found))
            if done or all(settled):
                return found
            depth, step = until, step * 2


def usable_rows(embeddings: DataFrame, relabel: int | None = 7, labels: int = 10) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, components in whole 256ths.

    Left out are rows without an id, label or vector, and those with a null or
    non-finite component.  Repeated ids count once, by their greatest row.  Where
    ``relabel`` divides the id, the label is moved on by one, as label noise.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    label = F.col("label").cast("long")
    if relabel:
        label = F.when(F.col("vec_id") % relabel == 0, F.pmod(label + 1, F.lit(labels))).otherwise(label)
    vector = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    whole = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(label.alias("label"), vector.alias("vector")).alias("row"))
    return whole.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("dimensions"))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), -1)


def _search(anchors: DataFrame, rows: DataFrame, windows: str, k: int, same_label: bool) -> DataFrame:
    """The k best rows of each block for every anchor and each of its ``windows``: anchor_id, window, vec_id, score."""
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    parts = -(-anchors.count() // ANCHORS_AT_ONCE) or 1
    result = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"

    def meet(asked: pa.Table, stored_rows: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[] for _ in range(5)]
        if len(asked) and len(stored_rows):
            block = Block(stored_rows["vec_id"].to_numpy(), stored_rows["label"].to_numpy(), _matrix(stored_rows))
            vectors = _matrix(asked)
            for i, anchor in enumerate(asked.select(["vec_id", "label", "windows"]).to_pylist()):
                wanted = (block.labels == anchor["label"]) == same_label
                wanted[block.ids == anchor["vec_id"]] = False
                found = block.best(vectors[i], wanted, [(w["least"], w["greatest"]) for w in anchor["windows"]], k)
                for window, (places, scores) in zip(anchor["windows"], found):
                    values = (anchor["vec_id"], window["positive_id"] or 0, window["positive_score"] or 0)
                    for column, value in zip(columns, (*(np.full(len(places), v) for v in values), block.ids[places], scores)):
                        column.append(value)
        names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        return pa.table({n: np.concatenate(c).astype(np.int64) if c else pa.array([], pa.int64()) for n, c in zip(names, columns)})

    part, block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    own = [F.col(c).alias(c) for c in ("vec_id", "label", "vector", "dimensions")]  # new names apart from those of the same rows on the other side
    asked = anchors.select(*own, F.expr(windows).alias("windows"), part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = rows.select("vec_id", "label", "vector", "dimensions", block.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    keys = ["dimensions", F.col("part").cast("int").alias("part"), "block"]
    return asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(meet, result)


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(W.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, greatest: int = 90
) -> DataFrame:
    """Negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    Both inputs have vec_id, label, vector (whole numbers) and dimensions.  A negative's score is
    between ``least`` and ``greatest`` percent of the positive's.  Equal scores go by
    smaller id.  Only vectors of equal length meet.  An anchor alone with its label
    has no row, nor has a positive without any negative in its window.
    """
    no_window = "array(named_struct('positive_id', null, 'positive_score', null, 'least', null, 'greatest', null))"
    near = _ranked(_search(anchors, rows, no_window, positives, same_label=True), ["anchor_id"], positives)
    pairs = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("pairs"))
    asked = stored(anchors.join(pairs, "vec_id"), "anchors-with-positives")
    windows = f"""transform(pairs, p -> named_struct('positive_id', p.positive_id, 'positive_score', p.positive_score,
        'least', -((-{least} * p.positive_score) div 100) + int(({least} * p.positive_score) > 0 AND ({least} * p.positive_score) % 100 <> 0),
        'greatest', ({greatest} * p.positive_score) div 100 - int({greatest} * p.positive_score < 0 AND ({greatest} * p.positive_score) % 100 <> 0)))"""
    found = _ranked(_search(asked, rows, windows, negatives, same_label=False), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, among all others."""
    rows = stored(usable_rows(read_table(spark, base, "embeddings")), "whole-vectors")
    return mine_hard_negatives(rows, rows.where("vec_id % 100 = 0"))
