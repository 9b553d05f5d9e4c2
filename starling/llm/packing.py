"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters to a packing, and there are no
more lengths than tokens in a sequence, so the plan is made from that histogram
however large the corpus is.  A configuration is a set of lengths that fits one
sequence.  The linear program over all configurations is solved by
multiplicative weights: lengths still short of cover weigh more, and a knapsack
dynamic program finds the configuration of greatest weight.  The solution is
rounded down to whole sequences, and what is left over goes where it fits best.
Sequences that rounding left too empty are taken apart first, if that saves some.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starling.llm.bpe import encoder
from starling.llm.storage import stored
from starling.llm.token_counts import vocabulary
from starling.llm.words import blocks
from starling.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
CLASSES = 512
LARGE_FIRST = 1.1  # small pieces are kept for the gaps: a size weighs a little more than its tokens


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The token pieces of every text: its ids and ``end_id``, cut only where longer than ``capacity``.

    ``part`` is the task that made a piece and ``nth`` its number among the
    pieces of equal length there, which together number all pieces of a length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, at = [], 0
            ids = batch["doc_id"].to_pylist()
            for texts in blocks(batch["text"]):
                tokens = encode(texts)
                for a, b in zip(tokens.first[:-1].tolist(), tokens.first[1:].tolist()):
                    own = np.append(tokens.ids[a:b], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        taken = own[start : start + capacity]
                        rows.append((ids[at], piece, start, len(taken), crc32(taken.tobytes()), part, seen[len(taken)]))
                        seen[len(taken)] += 1
                    at += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.selectExpr("bigint(doc_id) doc_id", "text").mapInArrow(cut, PIECES)


def _heaviest(weights: np.ndarray) -> np.ndarray:
    """The sizes, with repeats, of greatest total weight that fit ``len(weights) - 1`` units."""
    room = len(weights) - 1
    best = np.zeros(room + 1)
    taken = np.zeros(room + 1, np.int64)
    for c in range(1, room + 1):
        values = best[:c] + weights[c:0:-1]  # the largest size first, which wins ties
        last = int(values.argmax())
        taken[c], best[c] = c - last, values[last]
    sizes = []
    while room > 0:
        sizes.append(taken[room])
        room -= taken[room]
    return np.array(sizes)


def configurations(demand: np.ndarray, rounds: int = 1200, rate: float = 12.0) -> dict[tuple[int, ...], float]:
    """Fractional use of each configuration that covers ``demand`` items of every size class."""
    wanted = demand > 0
    cover = np.zeros(len(demand))
    used: dict[tuple[int, ...], int] = {}
    size = np.arange(len(demand))
    expected = (demand * size).sum() / (len(demand) - 1) / rounds  # sequences that a round stands for
    share = expected / np.maximum(demand, 1)
    for _ in range(rounds):
        weights = np.where(wanted, np.exp(-rate * (cover - cover[wanted].min())) * size**LARGE_FIRST, 0)
        taken = _heaviest(weights)
        taken = taken[wanted[taken]]
        np.add.at(cover, taken, share[taken])
        key = tuple(sorted(taken.tolist(), reverse=True))
        used[key] = used.get(key, 0) + 1
    return {key: n * expected for key, n in used.items()}


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Groups of equal sequences, as (how many, lengths inside), that hold every piece once."""
    unit = max(1, -(-capacity // CLASSES))
    units = capacity // unit
    left = dict(histogram)
    classes: list[list[int]] = [[] for _ in range(units + 2)]
    demand = np.zeros(units + 1)
    for length in sorted(left):
        u = -(-length // unit)
        if u <= units:
            classes[u].append(length)
            demand[u] += left[length]
    groups: list[tuple[int, int, list[int]]] = []  # room left, how many, lengths
    for sizes, times in configurations(demand).items() if demand.any() else ():
        times = int(times)
        while times > 0:
            need: dict[int, int] = {}
            for u in sizes:
                if classes[u]:
                    need[classes[u][-1]] = need.get(classes[u][-1], 0) + 1
            if sum(need.values()) < len(sizes):
                break
            many = min(times, *(left[length] // n for length, n in need.items()))
            if not many:  # fewer of a length are left than one sequence takes: use the next length as well
                need = {}
                for u in sizes:
                    free = [x for x in reversed(classes[u]) if left[x] > need.get(x, 0)]
                    if not free:
                        break
                    need[free[0]] = need.get(free[0], 0) + 1
                if sum(need.values()) < len(sizes):
                    break
                many = 1
            inside = [length for length, n in need.items() for _ in range(n)]
            groups.append((capacity - sum(inside), many, inside))
            times -= many
            for length, n in need.items():
                left[length] -= n * many
                if not left[length]:
                    classes[-(-length // unit)].remove(length)
    return min((_best_fit(*_without_gaps(groups, left, gap), capacity) for gap in (capacity, 4 * unit, unit, 0)), key=_sequences)


def _sequences(groups: list[tuple[int, list[int]]]) -> int:
    return sum(many for many, _ in groups)


def _without_gaps(groups: list[tuple[int, int, list[int]]], left: dict[int, int], gap: int) -> tuple[list[tuple[int, int, list[int]]], dict[int, int]]:
    """Take sequences with more room than ``gap`` apart: their pieces are left over again."""
    left = dict(left)
    for _, many, inside in (group for group in groups if group[0] > gap):
        for length in inside:
            left[length] += many
    return [group for group in groups if group[0] <= gap], left


def _best_fit(groups: list[tuple[int, int, list[int]]], left: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Place the pieces left over, longest first, into the least room that takes them."""
    by_room: list[list[tuple[int, list[int]]]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []
    for room, many, inside in groups:
        by_room[room].append((many, inside))
    for length in sorted((x for x, n in left.items() if n), reverse=True):
        count = left[length]
        rooms = [r for r in range(length, capacity + 1) if by_room[r]]
        heapify(rooms)
        while count:
            while rooms and not by_room[rooms[0]]:
                heappop(rooms)
            room = rooms[0] if rooms else capacity
            many, inside = by_room[room].pop() if rooms else (-(-count // (capacity // length)), [])
            each = min(room // length, max(1, count // many))
            taken = min(many, count // each)
            if taken < many and inside:
                by_room[room].append((many - taken, inside))
            by_room[room - each * length].append((taken, inside + [length] * each))
            if room - each * length >= length:
                heappush(rooms, room - each * length)
            count -= taken * each
    return [group for groups_ in by_room for group in groups_]


def placements(groups: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first number, first sequence, offset): pieces of a length, numbered, go to successive sequences."""
    rows, numbered, sequence = [], {}, 0
    for many, inside in groups:
        offset = 0
        for length in inside:
            first = numbered.get(length, 0)
            rows.append((length, first, sequence, offset))
            numbered[length] = first + many
            offset += length
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's token pieces with their sequence and place in it.

    A null or empty text is one piece that holds ``end_id`` alone.  Repeated
    rows are packed as often as they occur, null ids stay null, other columns
    are left out, and an empty table gives an empty result.
    """
    pieces = stored(cut_pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = placements(plan_sequences(histogram, capacity))
    scale = max(histogram.values(), default=0) + 1
    keys = table[:, 0] * scale + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy()
            row = np.searchsorted(keys, batch["length"].to_numpy() * scale + number, "right") - 1
            sequence = table[row, 2] + number - table[row, 1]
            kept = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(table[row, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    earlier = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).withColumn("number", F.col("before") + F.col("nth"))
    return numbered.mapInArrow(place, PLACED)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    return pack(read_table(spark, base, "documents"), vocabulary())
