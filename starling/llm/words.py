"""Words of many texts at once, as numpy arrays of byte positions and 64-bit hashes.

A word is a run of bytes other than ASCII white space.  Texts are handled in
blocks of about a megabyte, so that the arrays stay small whatever a task reads;
one text is never cut, so a very long one makes a block of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

BLANK, LETTER, NUMBER, OTHER = range(4)
BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Word ``i`` is ``data[start[i]:end[i]]``; text ``t`` has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[str]]:
    """The texts (null: empty), in order, in lists of about ``limit`` characters; others are not yet copied out."""
    block: list[str] = []
    size = 0
    for value in texts:
        text = value.as_py() or ""
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def find_words(texts: list[bytes]) -> Words:
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, start, end, np.searchsorted(start, begins))


@lru_cache(1)
def code_point_kinds() -> np.ndarray:
    """For every code point: ``BLANK``, ``LETTER``, ``NUMBER`` or ``OTHER``."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


@lru_cache(1)
def unspaced_letters() -> np.ndarray:
    """Which code points belong to scripts that put no blanks between words."""
    found = np.zeros(sys.maxunicode + 1, bool)
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    for run in regex.finditer(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+", every):
        found[run.start() : run.end()] = True
    return found


def letter_table() -> np.ndarray:
    return code_point_kinds() == LETTER


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, BLOCK_BYTES + 4096), base, np.uint64)
        factors[0] = 1
        known = np.cumprod(factors)
        if base not in _powers:
            _powers[base] = known[: BLOCK_BYTES + 4096].copy()  # those for one very long text are not kept
    return known[:count]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes, whose low bits depend on little of the input."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each ``codes[start:end]``: equal sequences hash alike wherever they stand."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * _powers_of(_INVERSE, len(codes) + 1)[start])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(BYTE_CODES[words.data], words.start, words.end)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` consecutive words."""
    start = np.arange(max(0, len(hashes) - width + 1))
    return span_hashes(hashes, start, start + width)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, one index of each, and for every element its place among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.cumsum(new) - 1
    return ordered[new], order[new], inverse


def ragged_index(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices ``start[i] ... start[i] + length[i] - 1`` of all spans, end to end."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(start - (ends - length), length) + np.arange(total)
