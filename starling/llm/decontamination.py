"""Finding benchmark passages in documents, also where they were cut up and reordered.

Text is compared by its words: runs of letters and digits in lower case, and single
letters in scripts that put no blanks between words.  Every
window of a few words in a document is looked up, by its rolling hash, among
those of the benchmark.  Where an item shares such seeds with a document, greedy
string tiling takes the longest common run of words, marks it in both, and goes
on with what is unmarked until no run of that length is left.  The share of the
item's words that got marked does not depend on their order in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starling.llm.words import LETTER, NUMBER, blocks, code_point_kinds, ragged_index, span_hashes, unspaced_letters, window_hashes
from starling.sources.tables import read_table

SEED_WORDS = 5
COVERAGE = 0.5
BLOCK_CHARS = 16 << 20
MATCHES = "doc_id long, item_id long, item_words int, covered_words int, tiles int, coverage double"


def text_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words begin and end among them."""
    texts = [t.lower() for t in texts]
    points = np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32)
    kinds = code_point_kinds()[points]
    inside = np.r_[False, (kinds == LETTER) | (kinds == NUMBER), False]
    alone = np.r_[False, unspaced_letters()[points], False] & inside
    cut = (inside[1:] != inside[:-1]) | alone[1:] | alone[:-1]
    start, end = np.flatnonzero(cut & inside[1:]), np.flatnonzero(cut & inside[:-1])
    first = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    return span_hashes(points.astype(np.uint64), start, end), first


def seeds(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and position of every window of words that lies inside one text."""
    windows = window_hashes(hashes, width)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(windows)]
    at = np.arange(len(windows))
    whole = at + width <= first[1:][text]
    return windows[whole], text[whole], (at - first[:-1][text])[whole]


def greedy_tiles(mine: np.ndarray, theirs: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Tiles (start here, start there, words) from all places where windows of ``width`` words agree.

    Of tiles of equal length the one that starts first is taken.
    """
    order = np.lexsort((mine, mine - theirs))
    a, b = mine[order], theirs[order]
    breaks = np.flatnonzero(np.r_[True, (np.diff(a) != 1) | (np.diff(a - b) != 0)])
    lengths = np.diff(np.r_[breaks, len(a)]) + width - 1
    heap = [(-n, i, j) for n, i, j in zip(lengths.tolist(), a[breaks].tolist(), b[breaks].tolist())]
    heapify(heap)
    here: set[int] = set()
    there: set[int] = set()
    tiles = []
    while heap:
        n, i, j = heappop(heap)
        free = [k for k in range(-n) if i + k not in here and j + k not in there]
        if len(free) == -n:
            tiles.append((i, j, -n))
            here.update(range(i, i - n))
            there.update(range(j, j - n))
            continue
        runs = np.split(np.array(free, int), np.flatnonzero(np.diff(free) != 1) + 1) if free else []
        for run in runs:
            if len(run) >= width:
                heappush(heap, (-len(run), i + int(run[0]), j + int(run[0])))
    return tiles


class Benchmark(NamedTuple):
    """Items with their word counts, and their seeds sorted by hash."""

    ids: list[int]
    words: np.ndarray
    width: int
    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]], width: int) -> list[Benchmark]:
        """The items by the width of their seeds: an item shorter than ``width`` words is one seed as a whole."""
        hashes, first = text_words([text for _, text in rows])
        words = np.diff(first)
        result = []
        for size in range(1, width + 1):
            found, item, at = seeds(hashes, first, size)
            own = np.minimum(words, width)[item] == size
            found, item, at = found[own], item[own], at[own]
            order = np.argsort(found, kind="stable")
            if len(found):
                result.append(cls([i for i, _ in rows], words, size, found[order], item[order], at[order]))
        return result

    def matches(self, texts: list[str], coverage: float) -> list[tuple[int, int, int, int, int, float]]:
        """(text, item id, item words, covered words, tiles, coverage) of every item that a text covers enough."""
        hashes, text, at = seeds(*text_words(texts), self.width)
        low = np.searchsorted(self.hashes, hashes)
        hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes)
        many = np.searchsorted(self.hashes, hashes[hit], "right") - low[hit]
        seed = ragged_index(low[hit], many)
        text, at = np.repeat(text[hit], many), np.repeat(at[hit], many)
        order = np.lexsort((self.item[seed], text))
        text, at, seed = text[order], at[order], seed[order]
        item = self.item[seed]
        bounds = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(item) != 0), True]) if len(text) else []
        found = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            total = int(self.words[item[a]])
            reach = np.unique(self.at[seed[a:b]][:, None] + np.arange(self.width)).size
            if reach < coverage * total:
                continue  # not even overlapping matches cover enough
            tiles = greedy_tiles(at[a:b], self.at[seed[a:b]], self.width)
            covered = sum(n for _, _, n in tiles)
            if covered >= coverage * total:
                found.append((int(text[a]), self.ids[item[a]], total, covered, len(tiles), covered / total))
        return found


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seed_words: int = SEED_WORDS, coverage: float = COVERAGE
) -> DataFrame:
    """Pairs of a document and a benchmark item of whose words it holds at least the share ``coverage``.

    The benchmark is sent to the tasks in blocks of bounded size, usually one;
    each block is held against all documents.  Null texts and ids match nothing,
    repeated documents and items give repeated pairs, and other columns are left
    out.  An item of fewer than ``seed_words`` words has to occur as a whole.
    """
    rows = docs.selectExpr("bigint(doc_id) doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")

    def against(items: list[Benchmark]) -> DataFrame:
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, before, found = batch["doc_id"].to_pylist(), 0, []
                for texts in blocks(batch["text"]):
                    found += [(ids[before + t], *rest) for part in items for t, *rest in part.matches(texts, coverage)]
                    before += len(texts)
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
                columns = zip(*found) if found else [[]] * len(types)
                names = ["doc_id", "item_id", "item_words", "covered_words", "tiles", "coverage"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        return rows.mapInArrow(match, MATCHES)

    items = benchmark.selectExpr("bigint(item_id) item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    parts: list[list[Benchmark]] = []
    block: list[tuple[int, str]] = []
    size = 0
    for row in items.toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_CHARS:
            parts.append(Benchmark.of(block, seed_words))
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        parts.append(Benchmark.of(block, seed_words))
    found = [against(part) for part in parts if part]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], MATCHES)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item."""
    return find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
