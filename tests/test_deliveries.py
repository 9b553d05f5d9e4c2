"""Validated loads and join checks against row-by-row counts."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import pytest
from starling.plans import deliveries
from starling.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_integrity_report_equals_the_joins(spark, data_root, folder):
    snapshots = tables.listing_snapshots(spark, f"{data_root}/{folder}")
    rows = snapshots.collect()
    got = {(r.run_label, r.dimension): tuple(r)[2:] for r in deliveries.star_schema_integrity_report(snapshots).collect()}
    want = {}
    for name, (columns, key) in deliveries.DIMENSIONS.items():
        members = defaultdict(set)
        for r in rows:
            if r[key[-1]] is not None:
                members[r.run_label].add(tuple(r[c] for c in columns))
        places = [columns.index(c) for c in key]
        for run in {r.run_label for r in rows}:
            matching = Counter(tuple(m[i] for i in places) for m in members[run])
            counts = [0 if None in (own := tuple(r[c] for c in key)) else matching[own] for r in rows if r.run_label == run]
            want[run, name] = (len(members[run]), len(counts), counts.count(0), sum(n > 1 for n in counts), sum(counts))
    assert got == want
