"""Repeated passages and near-duplicates against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starling.llm import linkage
from starling.llm.near_duplicates import dart_signatures, group_near_duplicates, shingles
from starling.llm.repeated_passages import remove_repeated_passages


def _without_repeats(rows):
    """Windows of 20 words, one by one, in order of ids; repeated rows count as one document."""
    seen, result = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                covered.update(range(start, start + 20))
            seen.add(window)
        result[doc_id] = (len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered))
    return result


@pytest.fixture(scope="module")
def shared_passages(prose):
    """Documents with copied passages, periodic text, and one passage that many of them hold."""
    pick = random.Random(9)
    passages = [prose(100 + i, pick.randint(15, 60)) for i in range(12)]
    rows = []
    for i in range(150):
        parts = [prose(1000 + i, pick.randint(0, 40)), *pick.choices(passages, k=pick.randint(0, 3)), passages[0] if i % 3 == 0 else ""]
        pick.shuffle(parts)
        rows.append((i, "\n".join(parts)))
    return rows + [(200, "a b " * 40), (201, "b a " * 15 + "c"), (202, "z " * 19), (203, "z " * 20), (204, "z " * 21)]


@pytest.mark.parametrize("limits", [{}, {"part_passages": 2}, {"shard_states": 60}, {"part_passages": 3, "shard_states": 200}])
def test_repeated_passages_go(documents, shared_passages, limits):
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(documents(shared_passages), **limits).collect()}
    assert got == _without_repeats(shared_passages)


def test_repeated_passages_in_odd_rows(documents, odd_rows):
    got = remove_repeated_passages(documents(odd_rows)).collect()
    want = _without_repeats(odd_rows)
    assert len(got) == len(odd_rows)
    for r in got:
        if r.doc_id is None:
            assert r.n_removed == 0 and r.n_words == 50
        else:
            assert (r.n_words, r.n_removed, r.text) == want[r.doc_id]
    assert remove_repeated_passages(documents([])).count() == 0


def _changed(text, count, seed):
    pick = random.Random(seed)
    words = text.split()
    for at in pick.sample(range(len(words)), count):
        words[at] = f"new{pick.random()}"
    return " ".join(words)


def test_signatures_estimate_similarity(prose):
    text = prose(1, 600)
    texts = [text, *(_changed(text, n, n) for n in (3, 15, 40))]
    elements, first = shingles([t.encode() for t in texts])
    signature = dart_signatures(elements, first, k=2000)
    sets = [set(elements[a:b].tolist()) for a, b in zip(first, first[1:])]
    for other in (1, 2, 3):
        similarity = len(sets[0] & sets[other]) / len(sets[0] | sets[other])
        assert abs((signature[0] == signature[other]).mean() - similarity) < 0.05


def test_signatures_follow_weights():
    elements = np.arange(200, dtype=np.uint64) * np.uint64(7919)
    a, b = np.tile([2.5, 1, 3, 0.5], 50), np.tile([1.5, 1, 4, 0.25], 50)
    signature = dart_signatures(np.r_[elements, elements], np.array([0, 200, 400]), np.r_[a, b], k=4000)
    assert abs((signature[0] == signature[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_near_duplicates_share_a_group(documents, prose):
    rows = [(i, prose(i, 200)) for i in range(60)]  # all different
    rows += [(100 + i, _changed(rows[i][1], 2, i)) for i in range(20)]  # near copies
    rows += [(200 + i, rows[5][1]) for i in range(50)]  # many exact copies of one
    groups = {r.doc_id: r.group_id for r in group_near_duplicates(documents(rows)).collect()}
    assert groups == {i: i if i < 100 else i - 100 if i < 200 else 5 for i, _ in rows}


@pytest.mark.parametrize("tile", [(8000, 1 << 19), (60, 20_000)])
def test_near_duplicates_in_a_family_of_pages(documents, prose, monkeypatch, tile):
    """Variants of one page, most of them just below the limit: against all pairs."""
    monkeypatch.setattr(linkage, "TILE_DOCUMENTS", tile[0])
    monkeypatch.setattr(linkage, "TILE_RUNS", tile[1])
    page = prose(1, 400)
    rows = [(i, _changed(page, 6, i)) for i in range(500)]
    elements, first = shingles([text.encode() for _, text in rows])
    runs, at = np.unique(elements, return_inverse=True)
    held = np.zeros((len(rows), len(runs)), np.float32)
    held[np.repeat(np.arange(len(rows)), np.diff(first)), at] = 1
    both, n = held @ held.T, held.sum(axis=1)
    similar = both >= 0.8 * (n[:, None] + n - both)
    want = np.arange(len(rows))
    while (want != (least := np.where(similar, want, len(rows)).min(axis=1))).any():
        want = least
    got = {r.doc_id: r.group_id for r in group_near_duplicates(documents(rows)).collect()}
    assert len(set(want)) < 450
    assert got == dict(enumerate(want.tolist()))


def test_near_duplicates_in_odd_rows(documents, odd_rows):
    got = group_near_duplicates(documents(odd_rows)).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (7, 7)]
    assert group_near_duplicates(documents([])).count() == 0
