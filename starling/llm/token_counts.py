"""Token counts of whole texts, to budget training runs and find texts over a model's limit."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starling.llm.bpe import encoder
from starling.llm.words import blocks
from starling.sources.tables import read_table

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per row of ``docs``, repeated rows and null ids included; a null
    text counts as empty, with no tokens.  Other columns are left out.  The file
    ``tokenizer`` must exist on every machine.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            sizes, tokens = [], []
            for texts in blocks(batch["text"]):
                sizes += [len(t.encode()) for t in texts]
                tokens.append(np.diff(encode(texts).first))
            n = np.concatenate(tokens) if tokens else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(n, pa.int64()), pa.array(n > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.selectExpr("bigint(doc_id) doc_id", "text").mapInArrow(count, SCHEMA)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    return count_tokens(read_table(spark, base, "documents"), vocabulary())
