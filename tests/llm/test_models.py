"""Learned filters on held-out rows, and benchmark matches against hand-made cases."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starling.llm.decontamination import find_contamination, greedy_tiles
from starling.llm.language import UNKNOWN, document_languages, predict_language, reference_texts, suffix_automaton
from starling.llm.quality import document_quality, document_statistics, fit, score_quality
from starling.sources.tables import read_table


def test_automaton_knows_exactly_the_substrings():
    text = [2, 3, 2, 3, 4, 2, 2, 3]
    table = suffix_automaton(text, 5)
    inside = {tuple(text[a:b]) for a in range(8) for b in range(a + 1, 9)}

    def known(symbols):
        state = 1
        for symbol in symbols:
            state = table[state, symbol]
        return state != 0

    tries = {(a, b, c)[:n] for a in (2, 3, 4) for b in (2, 3, 4) for c in (2, 3, 4) for n in (1, 2, 3)}
    assert {t for t in tries if known(t)} == {t for t in inside if len(t) <= 3}


def test_languages_of_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    found = document_languages(spark, base).where("held_out").join(read_table(spark, base, "documents"), "doc_id")
    share = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97


def test_languages_of_odd_rows(spark, documents, odd_rows):
    samples = (("aa", "bako ritu mensol pia gre " * 50), ("bb", "xyz wvq zzx " * 90))
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(documents(odd_rows), samples).collect()}
    assert all(found[i] == (UNKNOWN, 0.0) for i in (1, 2, 3))
    assert all(found[i][0] == "aa" and 0.5 < found[i][1] <= 1 for i in (4, 5, 6, None))
    nothing = predict_language(documents(odd_rows), ()).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == [UNKNOWN]
    unlabelled = spark.createDataFrame([(1, "a b", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert reference_texts(unlabelled) == ()


def test_quality_of_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = read_table(spark, base, "labels")
    found = document_quality(spark, base).where("held_out").join(labels, "doc_id").where("quality IS NOT NULL")
    share = found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert share > 0.95


def test_quality_of_odd_rows(documents, odd_rows):
    stats = document_statistics(documents(odd_rows))
    labelled = stats.withColumn("label", F.when(F.size("stats") > 0, (F.col("doc_id") % 2).cast("int")))
    scores = [r.score for r in score_quality(stats, fit(labelled)).collect()]
    assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
    one_class = fit(labelled.where("label = 1"))
    assert {r.score for r in score_quality(stats, one_class).collect()} == {0.5}
    assert fit(labelled.where("false")).classes == []


def test_tiles_take_the_longest_run_first_and_never_overlap():
    # Windows of 2 words agree at these places: a run of 4 words, and one of 3 that overlaps it.
    mine, theirs = np.array([0, 1, 2, 2, 3]), np.array([5, 6, 7, 0, 1])
    assert greedy_tiles(mine, theirs, 2) == [(0, 5, 4)]


def _tiling(mine, theirs, width):
    """Greedy string tiling by looking at every pair of places again for each tile."""
    here, there, tiles = [False] * len(mine), [False] * len(theirs), []
    while True:
        best = (0, 0, 0)
        for i in range(len(mine)):
            for j in range(len(theirs)):
                n = 0
                while i + n < len(mine) and j + n < len(theirs) and mine[i + n] == theirs[j + n] and not here[i + n] and not there[j + n]:
                    n += 1
                best = min(best, (-n, i, j))
        n, i, j = -best[0], *best[1:]
        if n < width:
            return tiles
        here[i : i + n] = there[j : j + n] = [True] * n
        tiles.append(n)


def test_contamination_equals_plain_tiling(spark, documents):
    pick = random.Random(3)
    items = [(i, " ".join(pick.choices("abcd", k=pick.randint(1, 14)))) for i in range(30)]
    rows = [(i, " ".join(pick.choices("abcdefg", (6, 6, 6, 6, 1, 1, 1), k=pick.randint(0, 40)))) for i in range(40)]
    want = []
    for doc_id, text in rows:
        for item_id, item in items:
            words = item.split()
            tiles = _tiling(text.split(), words, min(3, len(words)))
            if sum(tiles) >= 0.5 * len(words):
                want.append((doc_id, item_id, len(words), sum(tiles), len(tiles)))
    got = find_contamination(documents(rows), spark.createDataFrame(items, "item_id long, text string"), seed_words=3).drop("coverage")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_contamination_by_short_items_and_unspaced_scripts(spark, documents):
    # Made-up items: one word, four words, a Chinese and a Thai sentence.
    items = [(1, "Zanzibar?"), (2, "Seven blue  old boats"), (3, "今天天气很好我们去公园散步"), (4, "วันนี้อากาศดีมาก")]
    rows = [(1, "Off to zanzibar."), (2, "seven blue, old boats sank"), (3, "seven blue boats"), (4, "他说今天天气很好我们去公园散步了"), (5, "เขาว่าวันนี้อากาศดีมากนะ"), (6, "今天下雨")]
    got = find_contamination(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 2), (4, 3), (5, 4)]


def test_contamination(spark, documents, odd_rows, prose):
    items = [(1, prose(50, 40)), (2, prose(51, 40)), (3, None), (None, "a b c d e f"), (4, "not there"), (5, prose(52, 40))]
    first, second = (" ".join(items[1][1].split()[a:b]) for a, b in ((0, 20), (20, 40)))
    rows = odd_rows + [
        (20, f"{prose(60, 50)} {items[0][1].upper()}, {prose(61, 50)}"),
        (21, f"{second} {prose(62, 30)} {first}"),  # reordered
        (22, " ".join(items[5][1].split()[:12])),  # a small part of an item
    ]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, coverage string")
    got = find_contamination(documents(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.covered_words, r.tiles) for r in got) == [(20, 1, 40, 1), (21, 2, 40, 2)]
    assert find_contamination(documents(rows), benchmark.where("false")).count() == 0
    assert find_contamination(documents([]), benchmark).count() == 0
