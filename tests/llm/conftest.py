"""Odd rows that every operator over documents must take."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, bucket string, part int, score string, slot string"


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences of made-up words: ``prose(seed, words)``."""
    syllables = ["ba", "ko", "ri", "tu", "men", "sol", "pia", "gre"]

    def make(seed: int, words: int) -> str:
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(words))

    return make


@pytest.fixture()
def documents(spark):
    """A table of (doc_id, text) rows with further columns, named like those that operators use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, 1, "x", "y") for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture()
def odd_rows(prose):
    """Null, empty, blank, repeated and very long texts, and a row without an id."""
    long = prose(1, 60_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, prose(2, 80)), (4, prose(2, 80)), (5, prose(2, 80)), (6, long), (None, prose(3, 50)), (7, "é" * 5000)]
