"""Components of nearly equal shingle sets against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starling.llm import linkage, shingle_join
from starling.llm.shingle_join import join_similar_sets


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _components(rows):
    sets = {}
    for doc_id, text in rows:
        if doc_id is not None:
            sets.setdefault(doc_id, _set(text))
    least = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1 :] if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) > 0]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            one = min(least[a], least[b])
            changed |= least[a] != one or least[b] != one
            least[a] = least[b] = one
    return {i: (len(sets[i]), least[i]) for i in ids}


def _edited(text, edits, pick):
    words = text.split()
    for _ in range(edits):
        at = pick.randrange(len(words))
        words[at : at + pick.randint(0, 1)] = [f"new{pick.random()}"] * pick.randint(0, 2)
    return " ".join(words)


@pytest.fixture(scope="module")
def families(prose):
    """Texts of all lengths with copies around the limit, in families small and large, and passages that many share."""
    pick = random.Random(4)
    passage = prose(5, 60)
    rows = [prose(10 + i, pick.randint(1, 300)) for i in range(120)]
    rows += [f"{prose(500 + i, 40)} {passage} {prose(700 + i, 20)}" for i in range(80)]
    for size, copies, edits in ((9, 8, 1), (11, 20, 1), (21, 30, 1), (60, 60, 2), (150, 90, 5), (400, 20, 12)):
        text = prose(size, size)
        rows += [_edited(text, pick.randint(0, edits), pick) for _ in range(copies)]
    rows += [rows[3].upper(), "one two", "One  TWO", "É one", "é one"]
    pick.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("rare,tile,runs", [(50, 8000, 1 << 19), (3, 20, 3000)])
def test_components_equal_all_pairs(documents, families, monkeypatch, rare, tile, runs):
    monkeypatch.setattr(shingle_join, "RARE", rare)
    monkeypatch.setattr(linkage, "TILE_DOCUMENTS", tile)
    monkeypatch.setattr(linkage, "TILE_RUNS", runs)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar_sets(documents(families)).collect()}
    assert got == _components(families)


def test_components_in_odd_rows(documents, odd_rows):
    got = join_similar_sets(documents(odd_rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(odd_rows)
    assert len(got) == 7
    assert join_similar_sets(documents([])).count() == 0


@pytest.mark.parametrize("size", [9, 10, 16, 17, 60, 91, 92, 300, 445, 2000])
def test_sets_just_similar_enough_share_a_combination_wherever_they_differ(size):
    pick = np.random.default_rng(size)
    for extra in (0.0, 0.5, 1.0):
        union = size * 10 // 9
        apart = union // 10
        level = next(limit for limit in shingle_join.SIZE_LIMITS if limit > union - apart)
        classes = ((level - 1) // 9 + 1) * 3 // 2
        tokens = np.unique(pick.integers(0, 1 << 63, union * 20, dtype=np.uint64))
        _, each = np.unique(tokens % np.uint64(classes), return_index=True)
        differing = tokens[each[:apart]]  # every one of them in another class
        common = pick.permutation(np.setdiff1d(tokens, differing))[: union - apart]
        cut = int(apart * extra)
        a, b = (shingle_join.token_combinations(np.union1d(common, own), 90) for own in (differing[:cut], differing[cut:]))
        assert len(np.intersect1d(a, b))


def test_documents_with_a_common_passage_are_not_compared(documents, prose):
    passage = prose(1, 60)
    rows = [(i, f"{prose(100 + i, 100)} {passage} {prose(300 + i, 100)}") for i in range(60)]
    rows.append((60, f"{rows[7][1]} end"))
    sets = shingle_join.token_sets(documents(rows), 90)
    assert {r.doc_id for r in shingle_join.shared_buckets(sets).collect()} == {7, 60}
