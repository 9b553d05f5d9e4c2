"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the documents that its predecessor kept and returns documents
with the same columns; the last one returns the packed pieces.  Each result is
written to shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.decontamination import find_contamination
from starling.llm.language import UNKNOWN, predict_language, reference_texts
from starling.llm.near_duplicates import group_near_duplicates
from starling.llm.packing import pack
from starling.llm.repeated_passages import remove_repeated_passages
from starling.llm.storage import stored
from starling.llm.token_counts import vocabulary
from starling.sources.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language and label the others by their text."""
    found = predict_language(docs, reference_texts(docs), keep=docs.columns).where(F.col("lang_pred") != UNKNOWN)
    return found.select("other.*", "lang_pred").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near-duplicates, once.

    An id names one document: of several texts under one id, one is kept.  Rows
    without an id can't be told apart from others and all stay.
    """
    first = group_near_duplicates(docs).where("doc_id = group_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.unionAll(docs.where("doc_id IS NULL"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that stand in an earlier document, and documents of which nothing is left."""
    others = [c for c in docs.columns if c != "text"]
    cleaned = remove_repeated_passages(docs, keep=others, tidy=False).where("n_removed < n_words OR n_words = 0")
    result = cleaned.select("other.*", "text")
    return result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    leaked = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack(docs, vocabulary())


STAGES = [
    ("language", with_known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
