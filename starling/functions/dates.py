"""Free-text review dates: ISO yyyy-MM-dd and month-first MM/dd/yyyy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _real_date(text: Column, fmt: str) -> Column:
    # try_to_date returns NULL for impossible dates such as 2025-02-30; the
    # round trip through date_format rejects lenient parses.
    parsed = F.try_to_date(text, fmt)
    return F.when(F.date_format(parsed, fmt) == text, parsed)


def iso_date(text: Column) -> Column:
    return F.when(text.rlike(ISO_SHAPE), _real_date(text, "yyyy-MM-dd"))


def us_date(text: Column) -> Column:
    return F.when(text.rlike(US_SHAPE), _real_date(text, "MM/dd/yyyy"))


def review_date(text: Column) -> Column:
    """The date named by ``text`` in either accepted shape, else NULL."""
    return F.coalesce(iso_date(text), us_date(text))


def run_time(run_label: Column) -> Column:
    """A run label ``yyyyMMdd_HHmmss`` read as a UTC timestamp without zone."""
    return F.to_timestamp_ntz(run_label, F.lit("yyyyMMdd_HHmmss"))
