"""Removing passages that already stand earlier in the corpus.

A passage repeats if 20 consecutive words of it occur earlier.  Suffix automata
find that: one holds all substrings of the text it was given and tells, word by
word, how much of what was just read it has seen.  Text is sent only to automata
that can know it:

1. Every window of 20 words is named by the least hash of the five-word runs in
   it, its anchor.  Equal windows have equal anchors, and neighbouring windows
   mostly share theirs, so there are few.  An anchor that occurs once needs no
   further look.
2. Passages whose anchors occur again go to the reference shard of the document
   that has them first.
3. A shard reads its passages in document order, marks what its automaton knows
   and adds what is new.
4. Anchors with very many occurrences, and shards that outgrow a task's memory,
   are split.  The windows new to each part are then compared by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.storage import stored, with_likely
from starling.llm.words import Words, blocks, find_words, span_hashes, window_hashes, word_hashes
from starling.sources.tables import read_table

WINDOW = 20
ANCHOR_WORDS = 5
PART_PASSAGES = 2000
SHARD_STATES = 400_000
POSITION = np.uint64((1 << 24) - 1)
PASSAGES = "home long, parts int, part int, doc_id long, start int, words binary"
FINDINGS = "doc_id long, start int, end int, window long"
CLEANED = "doc_id long, n_words long, n_removed long, text string"


class SeenText:
    """A suffix automaton that grows by the words it is given, unless it knows them already."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _copy(self, at: int, symbol: int, target: int) -> int:
        """A state for the shorter strings of ``target`` that end in a move from ``at``."""
        new = len(self.moves)
        self.moves.append(dict(self.moves[target]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[target])
        self.link[target] = new
        while at >= 0 and self.moves[at].get(symbol) == target:
            self.moves[at][symbol] = new
            at = self.link[at]
        return new

    def read(self, words: list[int], enough: int) -> list[bool]:
        """For each word, whether at least ``enough`` words up to it were seen before in this order."""
        moves, link, length = self.moves, self.link, self.length
        known = []
        last = 0
        for word in words:
            target = moves[last].get(word)
            if target is not None:
                last = target if length[target] == length[last] + 1 else self._copy(last, word, target)
                known.append(length[last] >= enough)
                continue
            new = len(moves)
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and word not in moves[at]:
                moves[at][word] = new
                at = link[at]
            if at >= 0:
                target = moves[at][word]
                link[new] = target if length[target] == length[at] + 1 else self._copy(at, word, target)
            seen = length[link[new]] >= enough
            known.append(seen)
            last = link[new] if seen else new  # what was seen need not be added again
        return known


def anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text, first window, end, and the anchor's hash."""
    total = len(hashes) - WINDOW + 1
    if total < 1:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    grams = window_hashes(hashes, ANCHOR_WORDS)
    least = grams & ~POSITION | np.arange(len(grams), dtype=np.uint64) & POSITION
    width = 1
    while width < WINDOW - ANCHOR_WORDS + 1:
        step = min(width, WINDOW - ANCHOR_WORDS + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:total]
    whole = np.arange(total) + WINDOW <= words.first[1:][text]
    new = np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])]
    start = np.flatnonzero(new)
    end = np.r_[start[1:], total]
    start, end = start[whole[start]], end[whole[start]]
    at = start & ~int(POSITION) | (least[start] & POSITION).astype(np.int64)
    return text[start], start, end, grams[at]


def whole_text_hashes(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with at least one window, and a hash of all their words."""
    long = np.flatnonzero(np.diff(words.first) >= WINDOW)
    return long, ~span_hashes(hashes, words.first[:-1][long], words.first[1:][long])


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, before = batch["doc_id"].to_numpy(), 0
        for texts in blocks(batch["text"]):
            words = find_words([t.encode() for t in texts])
            hashes = word_hashes(words)
            text, _, _, anchor = anchors(words, hashes)
            whole, copy = whole_text_hashes(words, hashes)
            owner = ids[before + np.r_[text, whole]]
            before += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.r_[anchor, copy].view(np.int64))], ["doc_id", "anchor"])


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages with shared anchors; a document that is all a copy gives one row without words."""
    for batch in batches:
        rows = []
        for doc_id, text, shared in zip(*(batch[c] for c in ("doc_id", "text", "shared"))):
            doc_id, fields = doc_id.as_py(), shared.values
            anchor, home, parts = (fields.field(c).to_numpy() for c in ("anchor", "home", "parts"))
            order = np.argsort(anchor)
            anchor, home, parts = anchor[order], home[order], parts[order]
            words = find_words([text.as_py().encode()])
            hashes = word_hashes(words)
            copy = whole_text_hashes(words, hashes)[1].view(np.int64)
            at = min(int(np.searchsorted(anchor, copy[0])), len(anchor) - 1)
            if anchor[at] == copy[0] and home[at] != doc_id:
                rows.append((doc_id, 1, 0, doc_id, 0, None))
                continue
            _, start, end, own = anchors(words, hashes)
            own = own.view(np.int64)
            at = np.minimum(np.searchsorted(anchor, own), len(anchor) - 1)
            found = anchor[at] == own
            start, end, home, parts = start[found], end[found], home[at[found]], parts[at[found]]
            if not len(start):
                continue
            apart = (start[1:] != end[:-1]) | (home[1:] != home[:-1]) | (parts[1:] != parts[:-1])
            first = np.flatnonzero(np.r_[True, apart])
            last = np.r_[first[1:], len(start)] - 1
            codes = hashes.astype(np.uint32)
            for a, b, h, p in zip(start[first].tolist(), end[last].tolist(), home[first].tolist(), parts[first].tolist()):
                rows.append((h, p, doc_id % p, doc_id, a, codes[a : b + WINDOW - 1].tobytes()))
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
        columns = zip(*rows) if rows else [[]] * len(types)
        names = ["home", "parts", "part", "doc_id", "start", "words"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _read_shards(batches: Iterator[pa.RecordBatch], most_states: int) -> Iterator[pa.RecordBatch]:
    """Known spans of words; of split shards also every window new to a part, by its hash."""
    shard, place, seen, split = None, None, SeenText(), False
    fresh: list[tuple[int, np.ndarray, np.ndarray]] = []

    def findings(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        known = np.array(rows, np.int64).reshape(-1, 3)
        parts = fresh if split else []
        owner = np.concatenate([known[:, 0], *(np.full(len(start), doc_id) for doc_id, start, _ in parts)])
        start = np.concatenate([known[:, 1], *(start for _, start, _ in parts)])
        end = np.concatenate([known[:, 2], *(start + WINDOW for _, start, _ in parts)])
        window = np.concatenate([np.zeros(len(known), np.int64), *(hashes.view(np.int64) for *_, hashes in parts)])
        if split:
            fresh.clear()
        arrays = [pa.array(owner), pa.array(start, pa.int32()), pa.array(end, pa.int32())]
        window = pa.array(window, mask=np.arange(len(window)) < len(known))
        return pa.RecordBatch.from_arrays([*arrays, window], ["doc_id", "start", "end", "window"])

    for batch in batches:
        rows: list[tuple[int, int, int]] = []
        columns = (batch[c].to_pylist() for c in ("home", "parts", "part", "doc_id", "start", "words"))
        for home, parts, part, doc_id, start, data in zip(*columns):
            if data is None:
                rows.append((doc_id, 0, 2**31 - 1))
                continue
            if (home, parts, part) != shard:
                if split:
                    yield findings([])
                shard, seen, split = (home, parts, part), SeenText(), parts > 1
                fresh.clear()
            elif (doc_id, start) == place:
                continue  # the same row delivered again
            elif len(seen.moves) > most_states:
                seen, split = SeenText(), True
            place = doc_id, start
            codes = np.frombuffer(data, np.uint32)
            known = np.array(seen.read(codes.tolist(), WINDOW))[WINDOW - 1 :]
            edges = np.flatnonzero(np.diff(np.r_[False, known, False].astype(np.int8)))
            rows += [(doc_id, start + a, start + b + WINDOW - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
            new = np.flatnonzero(~known)
            fresh.append((doc_id, start + new, window_hashes(codes.astype(np.uint64), WINDOW)[new]))
            if split and len(fresh) >= 1000:
                yield findings([])
        yield findings(rows)
    if split:
        yield findings([])


def _remove(batches: Iterator[pa.RecordBatch], tidy: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words = find_words([(text or "").encode()])
            total = len(words.start)
            change = np.zeros(total + 1, np.int64)
            for span in spans or ():
                change[min(span["start"], total)] += 1
                change[min(span["end"], total)] -= 1
            kept = np.cumsum(change)[:total] == 0
            if not tidy and kept.all():
                rows.append((total, 0, text))
                continue
            # Keep the bytes of kept words and one blank behind each.
            inside = np.zeros(len(words.data) + 1, np.int8)
            inside[words.start[kept]] = 1
            inside[words.end[kept] + 1] -= 1
            data = words.data.copy()
            data[words.end] = 32
            cleaned = data[np.cumsum(inside[:-1], dtype=np.int8) > 0].tobytes()[:-1].decode()
            rows.append((total, total - int(kept.sum()), cleaned))
        columns = zip(*rows) if rows else [[]] * 3
        arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.string()])]
        names = ["doc_id", "n_words", "n_removed", "text", "other"]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays, batch["other"]], names)


def remove_repeated_passages(
    docs: DataFrame,
    part_passages: int = PART_PASSAGES,
    shard_states: int = SHARD_STATES,
    keep: Sequence[str] = ("doc_id",),
    tidy: bool = True,
) -> DataFrame:
    """Every document without the words that stand in a window of 20 found earlier in the corpus.

    Earlier means in a document of smaller id, or further up in the same one.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words
    with single blanks, and ``other``, a struct of the columns in ``keep``.  Texts
    that lose nothing stay as they are unless ``tidy`` is set.  Words are separated by ASCII white space; a null text
    has none.  Rows without an id are kept whole.  An id must name one text: rows
    delivered twice count as one document and each get its result.

    An anchor with more than ``part_passages`` occurrences is split over tasks,
    and an automaton of more than ``shard_states`` states makes way for a new one.
    Neither changes the result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*keep).alias("other"))
    named = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = stored(named.mapInArrow(_find_anchors, "doc_id long, anchor long"), "anchors")
    again = found.groupBy("anchor").agg(F.min("doc_id").alias("home"), F.count("*").alias("n")).where("n > 1")
    again = again.select("anchor", "home", F.ceil(F.col("n") / part_passages).cast("int").alias("parts"))
    shared = found.distinct().join(again, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "home", "parts")).alias("shared"))
    shared = stored(shared, "shared-anchors")
    likely = with_likely(named, shared, "doc_id", "likely").where("likely")  # other texts need not travel
    passages = likely.join(shared, "doc_id").select("doc_id", "text", "shared").mapInArrow(_cut_passages, PASSAGES)
    shard = ["home", "parts", "part"]
    ordered = passages.repartition(*shard).sortWithinPartitions(*shard, "doc_id", "start")
    findings = stored(ordered.mapInArrow(lambda rows: _read_shards(rows, shard_states), FINDINGS), "repeated-spans")

    new = findings.where("window IS NOT NULL")
    first = new.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = new.join(first, "window").where(F.struct("doc_id", "start") != F.col("first"))
    spans = findings.where("window IS NULL").unionByName(later.select(*findings.columns))
    by_document = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    by_document = stored(by_document, "spans")
    marked = with_likely(texts, by_document, "doc_id", "likely")
    whole = marked.where("NOT likely").withColumn("spans", F.lit(None).cast(by_document.schema["spans"].dataType))
    changed = marked.where("likely").join(by_document, "doc_id", "left")
    columns = ["doc_id", "text", "other", "spans"]
    marked = changed.select(*columns).unionAll(whole.select(*columns))
    return marked.mapInArrow(lambda rows: _remove(rows, tidy), f"{CLEANED}, other {texts.schema['other'].dataType.simpleString()}")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words each document keeps, with a digest of the kept text."""
    cleaned = remove_repeated_passages(read_table(spark, base, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
