"""Documents whose sets of word runs are nearly equal, found by token-combination prefixes.

A document is the set of its runs of three words, its tokens.  Of two sets that share
nine tenths of their union, the tokens that only one of them has number at most a
ninth of the smaller set.  Each set is dealt by hash to more classes than that, and the
tokens of a class are one combination.  A token that only one set has changes one
combination, so some stay common.  Each set's combinations are ordered alike, those of
many tokens first, and as many as may be common at least, but one, are left out at the
end: those kept still hold a common one.  No pair is missed, and since a combination
mostly has several tokens, few documents share one without being similar.

Documents that meet in a bucket are then verified: by their sizes and the parity of
their tokens in 2048 classes, which bound how similar they can be, and by counting.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.linkage import Likeness, similar_groups, similar_in_families
from starling.llm.near_duplicates import run_hashes, shingles
from starling.llm.storage import stored, with_likely
from starling.llm.words import blocks, mixed
from starling.sources.tables import read_table

SHINGLE_WORDS = 3
PERCENT = 90
RARE = 50
SIZE_LIMITS = [1]  # sets whose sizes lie between the same two limits have the same number of classes
while SIZE_LIMITS[-1] < 1 << 40:
    SIZE_LIMITS.append(SIZE_LIMITS[-1] * 3 // 2 + 1)
CLASSES = 2048
NEVER = 2.0
SETS = "doc_id long, copy binary, n long, combinations array<long>, sketch binary"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of three words of each text, A to Z in lower case, and where each text's begin."""
    return shingles([t.translate(LOWER) for t in texts], SHINGLE_WORDS)


def token_combinations(own: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of combinations of the distinct tokens ``own``; any two sets of the wanted similarity have a common one.

    A set is also dealt to the classes of smaller sizes if a similar set may have such a size.
    """
    found = []
    least = -(-len(own) * percent // 100)
    for level in range(bisect_right(SIZE_LIMITS, least), bisect_right(SIZE_LIMITS, len(own)) + 1):
        kept = (SIZE_LIMITS[level] - 1) * (100 - percent) // percent + 1
        classes = kept + kept // 2
        of = (own % np.uint64(classes)).astype(np.int64)
        count = np.bincount(of, minlength=classes)
        sums = np.r_[np.uint64(0), np.cumsum(own[np.argsort(of, kind="stable")])]
        end = np.cumsum(count)
        first = np.argsort(-count, kind="stable")[:kept]
        found.append(mixed(sums[end[first]] - sums[(end - count)[first]] + mixed((first + (level << 40)).astype(np.uint64))))
    return np.concatenate(found) if found else own[:0]


def token_sets(docs: DataFrame, percent: int) -> DataFrame:
    """Size, token combinations and token parities of every document's set; ``copy`` is equal for equal sets."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            at = 0
            for texts in blocks(batch["text"]):
                elements, first = tokens([t.encode() for t in texts])
                rows = []
                for doc_id, i, j in zip(ids[at:], first, first[1:]):
                    own = np.unique(elements[i:j])
                    parity = np.packbits(np.bincount((own % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES) % 2 == 1)
                    combinations = token_combinations(own, percent).view(np.int64)
                    rows.append((doc_id, md5(own.tobytes()).digest(), len(own), combinations, np.int64(len(own)).tobytes() + parity.tobytes()))
                at += len(texts)
                types = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "copy", "n", "combinations", "sketch"])

    return docs.selectExpr("bigint(doc_id) doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(collect, SETS)


def greatest_similarity(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """No two sets are more similar than this: sizes and parities differ at most where a token is in only one of them."""
    n, m = (np.ascontiguousarray(side[:, :8]).view(np.int64)[:, 0] for side in (x, y))
    apart = np.maximum(np.bitwise_count(x[:, 8:] ^ y[:, 8:]).sum(axis=1, dtype=np.int64), np.abs(n - m))
    return (n + m - apart) / np.maximum(n + m + apart, 1)


def shared_buckets(sets: DataFrame) -> DataFrame:
    """(doc_id, bucket) such that any two sets of the wanted similarity share a bucket: a combination that both have."""
    held = sets.select("doc_id", F.explode("combinations").alias("bucket"))
    holders = stored(held.groupBy("bucket").agg(F.count("*").alias("holders")).where("holders > 1"), "shared-combinations")
    shared = with_likely(held, holders, "bucket", "shared").where("shared")
    # Frequent ones are told where they are read, so that no task gets all documents of a large group.
    marked = with_likely(shared, holders.where(F.col("holders") > RARE), "bucket", "frequent")
    rare = marked.where("NOT frequent").join(holders, "bucket", "left_semi")
    return stored(marked.where("frequent").select("doc_id", "bucket").unionAll(rare.select("doc_id", "bucket")), "buckets")


def join_similar_sets(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked, directly or through others, by nearly equal sets.

    Two documents are linked if they share at least ``percent`` of the union of their
    runs of three words; a text of fewer words has one run.  A component is named by its
    least document.  Null, empty and blank texts have no run and are alone.  Rows without an id
    are left out, repeated rows give one row, and an id with several texts has the
    greatest of their sizes and the links of all.
    """
    sets = stored(token_sets(docs, percent), "token-sets")
    copies = sets.where("n > 0").groupBy("copy").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    several = stored(copies.where("rows > 1").select("copy", "first"), "repeated-sets")
    marked = with_likely(sets.where("n > 0"), several, "copy", "again")
    again = marked.where("again").drop("again").join(several, "copy", "left")
    firsts = stored(again.where("first IS NULL OR doc_id = first").drop("first").dropDuplicates(["copy", "doc_id"]), "first-copies")
    distinct = marked.where("NOT again").drop("again").unionByName(firsts)
    repeated = sets.select("doc_id", "copy").join(several, "copy").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    # A smaller set shares too little with any other than its own copies: one further token is too much.
    large = distinct.where(F.col("n") * (100 - percent) >= percent).select("doc_id", "combinations", "sketch")
    likeness = Likeness(greatest_similarity, percent / 100 - 1e-9, NEVER, percent / 100)
    groups = similar_groups(large, shared_buckets(large), repeated, lambda wanted: run_hashes(docs, wanted, tokens), likeness, similar_in_families)
    sizes = sets.groupBy("doc_id").agg(F.max("n").alias("n_shingles"))
    grouped = sizes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_set_documents(spark: SparkSession, base: str) -> DataFrame:
    """The component of every document."""
    return join_similar_sets(read_table(spark, base, "documents"))
