"""Texts that are one typing error apart, found without comparing all pairs.

Two texts that differ by one inserted, deleted or replaced character, or by two
neighbours that swapped places, become equal when the right character is left out of
one or both.  So each text is joined by the hashes of itself and of all its
variants that lack one character, and only texts that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(texts: DataFrame, column: str) -> DataFrame:
    """Unordered pairs (a, b), a < b, of different texts that a single edit turns into each other.

    Characters are code points.  ``texts`` may repeat; nulls are left out.
    """
    each = texts.select(F.col(column).alias("text")).where("text IS NOT NULL").distinct()
    lacking = """
        transform(sequence(0, length(text)), i -> named_struct('at', i, 'variant',
            xxhash64(if(i = 0, text, concat(left(text, i - 1), substring(text, i + 1))))))
    """
    variants = each.select("text", F.explode(F.expr(lacking)).alias("v")).select("text", "v.*")
    a, b = (variants.select(F.col("text").alias(side), F.col("at").alias(f"at_{side}"), "variant") for side in "ab")
    met = a.join(b, "variant").where("a < b")
    swapped = """
        length(a) = length(b) AND abs(at_a - at_b) = 1 AND least(at_a, at_b) > 0
        AND b = concat(left(a, least(at_a, at_b) - 1), substring(a, least(at_a, at_b) + 1, 1), substring(a, least(at_a, at_b), 1), substring(a, least(at_a, at_b) + 2))
    """
    return met.where(f"levenshtein(a, b, 1) = 1 OR ({swapped})").select("a", "b").distinct()
