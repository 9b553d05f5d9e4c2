"""Text expressions: word-wise title case and case/space folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and decimal digits; everything
# else is a separator run.  Splitting into both kinds keeps the separators.
_WORD_OR_SEPARATOR = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def title_case(col: Column | str) -> Column:
    """Upper-case the first character of each letter/digit run, lower-case the rest.

    Unlike ``initcap``, which starts a word only after a space, a word starts
    after any character that is not a letter or digit: 'mr-mime' -> 'Mr-Mime',
    "farfetch'd" -> "Farfetch'D", '2nd x2y' -> '2nd X2y'.  NULL stays NULL and
    the empty string stays empty.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.regexp_extract_all(c, F.lit(_WORD_OR_SEPARATOR), 0)
    cased = F.transform(
        pieces,
        lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2)))),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def fold_spacing(col: Column | str) -> Column:
    """Lower-case, trim white space at both ends and collapse inner white-space runs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"^\s+|\s+$", ""), r"\s+", " ")
