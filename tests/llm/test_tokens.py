"""Token counts and packed pieces equal what the tokenizers library gives."""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starling.llm.bpe import BatchEncoder
from starling.llm.packing import pack, placements, plan_sequences
from starling.llm.token_counts import count_tokens, vocabulary
from starling.llm.words import blocks


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary())


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_librarys(library):
    # Made-up texts: runs, contractions, digits, accents, odd blanks, other scripts, special strings.
    pick = random.Random(5)
    signs = "aaabcàéÉ Σσς'İ\x1c\x85\xa0 \t\n12٣½—_!?漢字が🙂​\x00ſK"
    texts = ["", "a" * 50, "<|endoftext|>x <|ENDOFTEXT|>", "it's I'M we've o'clock"]
    texts += ["".join(pick.choices(signs, k=pick.randint(0, 60))) for _ in range(1500)]
    tokens = BatchEncoder(vocabulary()).encode(texts)
    for text, a, b in zip(texts, tokens.first, tokens.first[1:]):
        assert tokens.ids[a:b].tolist() == _ids(library, text), repr(text)


def test_counts(documents, odd_rows, library):
    got = count_tokens(documents(odd_rows), vocabulary(), limit=100).collect()
    want = [(i, len((t or "").encode()), len(_ids(library, t)), len(_ids(library, t)) > 100) for i, t in odd_rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(documents([]), vocabulary()).count() == 0


def test_packing_holds_every_token_once(documents, odd_rows, library):
    rows = odd_rows + [(i, "word " * (i % 300)) for i in range(100, 400)]
    pieces = pack(documents(rows), vocabulary(), capacity=512).collect()
    want = []
    for doc_id, text in rows:
        ids = np.array([*_ids(library, text), 1], "<u4")
        want += [(doc_id, k, a, len(ids[a : a + 512]), crc32(ids[a : a + 512].tobytes())) for k, a in enumerate(range(0, len(ids), 512))]
    assert sorted((tuple(p)[:5] for p in pieces), key=str) == sorted(want, key=str)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 512
    assert len(filled) <= 1.02 * sum(p.length for p in pieces) / 512 + 1


def test_packing_an_empty_table(documents):
    assert pack(documents([]), vocabulary()).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plans_place_each_piece_once(seed):
    pick = random.Random(seed)
    histogram = {pick.randint(1, 100): pick.randint(1, 5000) for _ in range(40)}
    groups = plan_sequences(histogram, 100)
    placed = {}
    for many, inside in groups:
        assert many > 0 and sum(inside) <= 100
        for length in inside:
            placed[length] = placed.get(length, 0) + many
    assert placed == histogram
    assert len(placements(groups)) == sum(len(inside) for _, inside in groups)


def _best_fit_decreasing(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        insort(rooms, room - length)
    return len(rooms)


@pytest.mark.parametrize("spread", ["even", "narrow", "skewed", "long"])
def test_plans_need_no_more_sequences_than_best_fit(spread):
    random = np.random.default_rng(8)
    lengths = {
        "even": random.integers(1, 4097, 20_000),
        "narrow": random.integers(1200, 1500, 20_000),
        "skewed": np.clip(random.lognormal(6, 1.2, 20_000).astype(int), 1, 4096),
        "long": 1 + (4095 * random.beta(5, 2, 20_000)).astype(int),
    }[spread].tolist()
    groups = plan_sequences(Counter(lengths), 4096)
    assert sum(many for many, _ in groups) <= _best_fit_decreasing(lengths, 4096)
    placed = Counter()
    for many, inside in groups:
        assert many > 0 and sum(inside) <= 4096
        placed.update({length: many * n for length, n in Counter(inside).items()})
    assert placed == Counter(lengths)


def test_blocks_copy_texts_out_of_their_column_one_block_at_a_time():
    assert list(blocks(pa.array(["ab", None, "cde", "f"]), limit=4)) == [["ab", ""], ["cde", "f"]]
