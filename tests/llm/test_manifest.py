"""The manifest against a tree built node by node."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starling.llm.manifest import digest_of, lower_case, prove_rows


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _parents(nodes):
    return [_hash(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]


def _root(nodes):
    while len(nodes) > 1:
        nodes = _parents(nodes)
    return nodes[0]


def _siblings(nodes, at):
    found = []
    while len(nodes) > 1:
        first = at - at % 16
        found += nodes[first:at] + nodes[at + 1 : first + 16]
        nodes, at = _parents(nodes), at // 16
    return found


def _proofs(rows):
    """(key, leaf, subroot, root, proof, folded root) of every row, each tree built anew for a changed one."""
    groups = {}
    for key, part, leaf, changed in rows:
        groups.setdefault(part, []).append((key is not None, key or 0, leaf, changed))
    names = sorted(groups, key=lambda part: (part is not None, (part or "").encode()))
    leaves = {part: sorted(groups[part], key=lambda row: row[:3]) for part in names}
    tops = [_root([row[2] for row in leaves[part]]) for part in names]
    result = []
    for g, part in enumerate(names):
        nodes = [row[2] for row in leaves[part]]
        for i, (known, key, leaf, changed) in enumerate(leaves[part]):
            folded = _root(tops[:g] + [_root(nodes[:i] + [changed] + nodes[i + 1 :])] + tops[g + 1 :]) if changed else _root(tops)
            proof = _siblings(nodes, i) + _siblings(tops, g)
            result.append((key if known else None, leaf, tops[g], _root(tops), _hash(proof), folded, proof))
    return result


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1, "": 16, "é": 257}, {"big": 4200, "b": 3}, {f"part {i}": 1 for i in range(40)}])
def test_proofs_lead_to_the_root(spark, sizes):
    rows = [(i, part, _hash([str(part), str(i)]), _hash(["changed", str(i)]) if i % 400 == 3 else None) for part, n in sizes.items() for i in range(n)]
    rows += [(None, "a", _hash(["no key"]), None), (0, "a", _hash(["a", "0"]), None)]  # no key, and a repeated row
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "key long, part string, leaf string, changed string, tree string, place int")
    got = [tuple(r) for r in prove_rows(table, keep_siblings=True).collect()]
    assert sorted(got, key=str) == sorted(_proofs(rows), key=str)


def test_empty_dataset_has_no_proofs(spark):
    assert prove_rows(spark.createDataFrame([], "key long, part string, leaf string, changed string")).count() == 0


def test_digests_tell_null_from_text(spark):
    rows = [(1, None), (1, "-"), (1, ""), (None, "1é")]
    table = spark.createDataFrame(rows, "a long, b string")
    got = [r[0] for r in table.select(digest_of([F.col("a"), F.col("b")])).collect()]
    assert got == [_hash([t]) for t in ("1:1-", "1:11:-", "1:10:", "-3:1é")]
    assert table.select(lower_case(F.lit("AZÉ İb"))).first()[0] == "azÉ İb"
