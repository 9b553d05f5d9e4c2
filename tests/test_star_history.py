"""The star schema over all runs against plain SQL, and versions of very frequent keys."""

from __future__ import annotations

import tempfile

import pytest
from starling.plans import star_history
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_schema_history(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(star_history.listing_star_schema_history_from_tables(spark, data_dir), data_dir, star_history.LISTING_STAR_SCHEMA_HISTORY_SQL)
