"""Hard negatives against all inner products."""

from __future__ import annotations

import math
import random

import pytest

from starling.llm import hard_negatives
from starling.llm.hard_negatives import mine_hard_negatives, usable_rows

ROWS = "vec_id long, embedding array<float>, label int, score string, rank int"


def _expected(rows, anchors):
    usable = {}
    for vec_id, vector, label in rows:
        if vec_id is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        label = (label + 1) % 10 if vec_id % 7 == 0 else label
        usable[vec_id] = max(usable.get(vec_id, (-99, [])), (label, [math.floor(256 * x) for x in vector]))
    result = []
    for a in anchors:
        if a not in usable:
            continue
        label, own = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in usable.items() if i != a and len(v) == len(own))
        for p, positive, _ in [row for row in scored if row[2] == label][:5]:
            inside = [(n, i) for n, i, other in scored if other != label and -30 * p <= -100 * n <= -90 * p][:10]
            result += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside, 1)]
    return sorted(result)


def _vectors(seed, count, size, spread):
    pick = random.Random(seed)
    return [(i, [round(pick.gauss(0, spread) * 8) / 8 for _ in range(size)], pick.randrange(4)) for i in range(count)]


@pytest.mark.parametrize("block,step", [(16384, 64), (100, 4)])
def test_negatives_equal_brute_force(spark, monkeypatch, block, step):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 5)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", step)
    rows = _vectors(1, 600, 8, 0.5)  # coarse components, so that many scores are equal
    rows += [(700 + i, rows[40][1], i % 4) for i in range(60)]  # one vector many times
    rows += [rows[20], (20, rows[21][1], 3), (None, [1.0] * 8, 1), (800, None, 1), (801, [], 1), (802, [0.0] * 8, 2), (803, [1.0] * 8, None)]
    rows += [(804, [1.0] * 7 + [None], 1), (805, [float("nan")] * 8, 1), (806, [float("inf")] * 8, 1), (807, [3e4] * 8, 1), (820, [1.0] * 3, 1)]
    table = usable_rows(spark.createDataFrame([(*row, "x", 1) for row in rows], ROWS))
    got = mine_hard_negatives(table, table.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, got.collect())) == _expected(rows, range(0, 840, 20))


def test_no_rows_give_no_negatives(spark):
    table = usable_rows(spark.createDataFrame([], ROWS))
    assert mine_hard_negatives(table, table).count() == 0
