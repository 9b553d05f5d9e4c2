"""Language of whole texts by cross-parsing: how few pieces of known text a text is made of.

For each language some labelled text is kept and turned into a suffix automaton,
which recognizes every substring of it.  A text is parsed from left to right,
each phrase being the longest match; text of the same language needs fewer
phrases.  Phrases end at word ends, so each distinct word of a batch is parsed
once, all words in step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.words import blocks, distinct, letter_table, span_hashes
from starling.sources.tables import read_table

UNKNOWN = "und"
REFERENCE_CHARS = 1 << 15  # an automaton has less than twice as many states, so 16 bits number them
SAMPLE_ROWS = 150
SAMPLE_CHARS = 160  # so that even 200 rows stay within an automaton
SCHEMA = "doc_id long, lang_pred string, score double"


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions ``table[state, symbol]`` from state 1, which stands for the empty match; 0 is none."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = 1
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        at = last
        while at and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[new] = link[target] = copy
                while at and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    table = np.zeros((len(moves), alphabet), np.uint16)
    for state, own in enumerate(moves):
        table[state, list(own)] = list(own.values())
    return table


class Parser(NamedTuple):
    """``codes`` turns code points into symbols: 0 no letter, 1 word end, 2 unseen letter, then the letters."""

    languages: tuple[str, ...]
    codes: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of a text, and where the runs of letters begin and end."""
        symbols = self.codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        inside = np.r_[False, symbols > 0, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return symbols, edges[::2], edges[1::2]

    def phrases(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Phrases that each word takes, with the word ends around it, in each language."""
        order = np.argsort(start - end, kind="stable")
        start, size = start[order], (end - start)[order]
        longer = np.searchsorted(-size, -np.arange(1, size[0] + 1 if len(size) else 1), "right")
        counts = np.ones((len(start), len(self.tables)))
        for k, table in enumerate(self.tables):
            state = np.full(len(start), table[1, 1])
            for at, n in enumerate(longer.tolist()):
                symbol = symbols[start[:n] + at]
                following = table[state[:n], symbol]
                broken = following == 0
                counts[:n, k] += broken
                state[:n] = np.where(broken, table[1, symbol], following)
            counts[:, k] += table[state, 1] == 0
        back = np.empty_like(counts)
        back[order] = counts
        return back


@lru_cache(1)
def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    """One parser per Python process, so that tasks share the automata."""
    letters = letter_table()
    cleaned = []
    for _, text in samples:
        points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
        cleaned.append(np.where(letters[points], points, 32)[:REFERENCE_CHARS])
    seen = np.unique(np.concatenate([*cleaned, [32]]))
    codes = np.where(letters, np.uint16(2), np.uint16(0))
    codes[seen] = np.arange(len(seen)) + 2
    codes[32] = 1
    tables = [suffix_automaton(codes[points].tolist(), len(seen) + 2) for points in cleaned]
    codes[32] = 0
    bits = np.log2([max(len(points), 2) for points in cleaned])
    return Parser(tuple(name for name, _ in samples), codes, tables, bits)


def reference_texts(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """Some text of every language among rows with ``doc_id``, ``text`` and ``lang``.

    At most about ``sample_rows`` rows of a language, chosen by a hash of their id,
    give up to ``sample_chars`` characters each, from their middle.  Of all that,
    ``REFERENCE_CHARS`` characters are learned.  So what reaches the driver is
    bounded by the number of languages.
    """
    rows = labelled.where("lang IS NOT NULL AND length(trim(text)) > 0")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return ()
    step = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, -(-n // sample_rows))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), step[F.col("lang")]) == 0)
    parts: dict[str, list[str]] = {lang: [] for lang in sorted(sizes)}
    middle = F.substring("text", F.greatest(F.lit(1), F.expr(f"(length(text) - {sample_chars}) div 2")).cast("int"), F.lit(sample_chars))
    for row in chosen.select("lang", middle.alias("text")).distinct().collect():
        parts[row["lang"]].append(row["text"])
    return tuple((lang, " ".join(sorted(texts, key=hash_of))) for lang, texts in parts.items() if texts)


def hash_of(text: str) -> int:
    """A fixed order that has nothing to do with what a text says."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return int(span_hashes(points, np.array([0]), np.array([len(points)]))[0])


def predict_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], keep: Sequence[str] = ()) -> DataFrame:
    """The language of every text among those of ``samples``, and how clear the choice is (0 to 1).

    One row per row of ``docs``, repeated rows and null ids included.  A text
    that is null or has no letter, and any text where no language was learned,
    is ``und`` with score 0.  Of languages that fit equally well the first in
    the alphabet is taken.  The columns in ``keep`` come back in the struct
    ``other``; others are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *([F.struct(*keep).alias("other")] if keep else []))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: list[str] = []
            scores: list[float] = []
            for texts in blocks(batch["text"]):
                best, score = _best(parser(samples), texts) if samples else ([UNKNOWN] * len(texts), [0.0] * len(texts))
                names += best
                scores += score
            columns = [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            others = [batch["other"]] if keep else []
            yield pa.RecordBatch.from_arrays(columns + others, ["doc_id", "lang_pred", "score", "other"][: 3 + len(others)])

    return rows.mapInArrow(predict, SCHEMA + (f", other {rows.schema['other'].dataType.simpleString()}" if keep else ""))


def _best(known: Parser, texts: list[str]) -> tuple[list[str], list[float]]:
    texts = [t.lower() for t in texts]
    symbols, start, end = known.words("\n".join(texts))
    if not len(start):
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    _, example, inverse = distinct(span_hashes(symbols.astype(np.uint64), start, end))
    counts = known.phrases(symbols, start[example], end[example])
    sums = np.zeros((len(start) + 1, len(known.languages) + 1))
    np.cumsum(np.c_[counts[inverse], end - start], axis=0, out=sums[1:])
    first = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    totals = np.diff(sums[first], axis=0)
    letters = totals[:, -1]
    cost = totals[:, :-1] * known.bits / np.maximum(letters, 1)[:, None]  # bits a letter
    weight = np.exp2(-8 * (cost - cost.min(axis=1, keepdims=True)))
    best = np.argmax(weight, axis=1)
    score = np.where(letters > 0, weight.max(axis=1) / weight.sum(axis=1), 0.0)
    return [known.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], score.tolist()


def held_out(parts: int, part: int):
    """Whether a row belongs to the part of the ids that nothing is learned from."""
    bucket = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))
    return F.coalesce(bucket == part, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict every document's language from labels outside the held-out fifth."""
    docs = read_table(spark, base, "documents")
    found = predict_language(docs, reference_texts(docs.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
