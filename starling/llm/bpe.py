"""Byte-pair encoding of whole batches of words with numpy, for lower-casing word-end vocabularies.

Texts repeat their words, so each distinct word is encoded once per batch and
kept for later ones.  New words are cut into pre-tokens, whose symbols lie end
to end in one array.  Each round looks up the rank of every neighbouring pair,
takes the lowest in each pre-token and merges all those pairs at once; a
pre-token with no pair left is finished.
"""

from __future__ import annotations

import json
from functools import lru_cache
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import regex

from starling.llm.words import (
    BLANK,
    BYTE_CODES,
    NUMBER,
    Words,
    code_point_kinds,
    distinct,
    find_words,
    ragged_index,
    span_hashes,
    word_hashes,
)

APOSTROPHE = regex.compile(r"[^\s']*'\S*")
NO_MERGE = np.iinfo(np.int32).max
KEPT_WORDS = 1_000_000
PIPELINE = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]


class Tokens(NamedTuple):
    """Text ``t`` of a block has the ids ``ids[first[t]:first[t + 1]]``."""

    ids: np.ndarray
    first: np.ndarray


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BatchEncoder:
    """Gives the ids that the tokenizers library gives for the same vocabulary file.

    No begin or end tokens are added.  Texts that hold a special token's string
    are rare and go to that library whole, which treats them by its own rules.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = spec["normalizer"]["normalizers"] + spec["pre_tokenizer"]["pretokenizers"]
        if [s["type"] for s in steps] != PIPELINE:
            raise ValueError(f"{path}: only vocabularies prepared by {', '.join(PIPELINE)} are supported")
        model, vocab = spec["model"], spec["model"]["vocab"]
        end = model["end_of_word_suffix"]
        self.path = path
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.pre_tokens = regex.compile(steps[3]["pattern"]["Regex"])
        self.inner = np.array([vocab[c] for c in _byte_letters()], np.int64)
        self.final = np.array([vocab[c + end] for c in _byte_letters()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.at = np.empty(0, np.int64)
        self.length = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NO_MERGE)

    def merge(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pre-tokens, given as their bytes end to end and their sizes, and how many each one has."""
        last = np.cumsum(size) - 1
        symbols = self.inner[data]
        symbols[last] = self.final[data[last]]
        owner = np.repeat(np.arange(len(size)), size)
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.r_[starts, len(symbols)])
            going = np.repeat(lowest != NO_MERGE, lengths)
            if not going.all():
                done.append((owner[~going], symbols[~going]))
                lowest = np.repeat(lowest, lengths)[going]
                symbols, owner, ranks = symbols[going], owner[going], ranks[going]
            else:
                lowest = np.repeat(lowest, lengths)
            at = np.flatnonzero(ranks == lowest)
            if len(at) > 1 and (np.diff(at) == 1).any():
                # of a run like "aaaa", every other pair merges, from the left
                run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            symbols[at] = self.merged[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            at = at - np.arange(len(at))
            symbols, owner, ranks = symbols[stays], owner[stays], ranks[stays]
            near = np.concatenate([at, at[at > 0] - 1])
            ranks[near] = NO_MERGE
            near = near[near + 1 < len(symbols)]
            near = near[owner[near] == owner[near + 1]]
            ranks[near] = self._ranks(symbols[near], symbols[near + 1])
        if not done:
            return np.empty(0, np.int32), size
        owner = np.concatenate([o for o, _ in done])
        symbols = np.concatenate([s for _, s in done])
        return symbols[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(size))

    def _cut(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pre-tokens of some text begin and end, in bytes.

        They are runs of letters, single digits and runs of other signs; the
        contractions that the vocabulary's own pattern adds need an apostrophe.
        """
        text = data.tobytes().decode()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = code_point_kinds()[points]
        begins = np.r_[True, kind[1:] != kind[:-1]] | (kind == NUMBER)
        for word in APOSTROPHE.finditer(text):
            a, b = word.span()
            begins[a:b] = False
            begins[[m.start() for m in self.pre_tokens.finditer(text, a, b)]] = True
        begins |= kind == BLANK
        edges = np.flatnonzero(np.r_[begins, True])
        width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        at = np.r_[0, np.cumsum(width)][edges]
        solid = kind[edges[:-1]] != BLANK
        return at[:-1][solid], at[1:][solid]

    def _learn(self, words: Words, hashes: np.ndarray, which: np.ndarray) -> None:
        size = words.end[which] - words.start[which] + 1  # with the white space behind it
        data = words.data[ragged_index(words.start[which], size)]
        start, end = self._cut(data)
        _, example, inverse = distinct(span_hashes(BYTE_CODES[data], start, end))
        length = (end - start)[example]
        ids, sizes = self.merge(data[ragged_index(start[example], length)], length)
        counts = sizes[inverse]
        before = np.r_[0, np.cumsum(counts)]
        bounds = before[np.searchsorted(start, np.r_[0, np.cumsum(size)])]
        known = np.r_[self.known, hashes]
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.at = np.r_[self.at, bounds[:-1] + len(self.ids)][order]
        self.length = np.r_[self.length, np.diff(bounds)][order]
        self.ids = np.r_[self.ids, ids[ragged_index((np.cumsum(sizes) - sizes)[inverse], counts)]]

    def encode(self, texts: list[str]) -> Tokens:
        """The ids of each text; give a few megabytes of text at a time."""
        own = {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        plain = ["" if i in own else normalize("NFC", t).replace("Σ", "σ").lower() for i, t in enumerate(texts)]
        words = find_words([t.encode() for t in plain])
        values, example, inverse = distinct(word_hashes(words))
        if len(self.known) > KEPT_WORDS:
            self._forget()
        new = np.ones(len(values), bool)
        if len(self.known):
            new = self.known[np.minimum(np.searchsorted(self.known, values), len(self.known) - 1)] != values
        if new.any():
            self._learn(words, values[new], example[new])
        at = np.searchsorted(self.known, values)
        length = self.length[at][inverse]
        ids = self.ids[ragged_index(self.at[at][inverse], length)]
        first = np.r_[0, np.cumsum(length)][words.first]
        return self._with_own(texts, sorted(own), ids, first) if own else Tokens(ids, first)

    def _with_own(self, texts: list[str], own: list[int], ids: np.ndarray, first: np.ndarray) -> Tokens:
        tokenizer = _library_tokenizer(self.path)
        parts = [ids[a:b] for a, b in zip(first[:-1], first[1:])]
        for i in own:
            parts[i] = np.array(tokenizer.encode(texts[i], add_special_tokens=False).ids, np.int32)
        return Tokens(np.concatenate(parts), np.r_[0, np.cumsum([len(p) for p in parts])])


@lru_cache(1)
def _library_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(1)
def encoder(path: str) -> BatchEncoder:
    """One encoder per Python process, so that tasks share the words already encoded."""
    return BatchEncoder(path)
