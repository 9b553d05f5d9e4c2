"""A manifest of a dataset: a tree of SHA-256 digests that proves every row.

Rows are the leaves, one tree per group; the roots of the groups are the leaves
of one more tree, whose root stands for the whole dataset.  Every ``FAN_OUT``
neighbours are hashed into one parent.  A parent keeps copies of its hash state,
one from before each child.  To see what root a changed row would give, hashing
goes on from the copy at its place: only the changed digest and the siblings to
its right are hashed, up to the root.

Trees are built in blocks of ``BLOCK`` neighbours, a few levels at a time, so
that no task holds more than a block however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.storage import stored
from starling.operators.dimensional import number_distributed
from starling.sources.tables import read_table

FAN_OUT = 16
LEVELS = 3
BLOCK = FAN_OUT**LEVELS
NODE = "tree string, place long, size long, digest string"
PATH = "tree string, place long, subroot string, root string, above array<struct<left: string, right: string>>"
PROOF = "key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, siblings array<string>"


def digest_of(columns: Iterable[Column]) -> Column:
    """SHA-256 of values written one after the other, so that different rows never read alike.

    A value is its length in UTF-8 bytes, a colon and its text; null is a dash.
    """
    text = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


class Branch:
    """Neighbouring nodes and all that lies between them and their common ancestor."""

    def __init__(self, digests: list[str], size: int):
        """``size`` is the number of nodes on this level of the whole tree."""
        self.levels, self.states = [[d.encode() for d in digests]], []
        while size > 1 and len(self.states) < LEVELS:
            nodes, parents, states = self.levels[-1], [], []
            for first in range(0, len(nodes), FAN_OUT):
                state = sha256()
                for digest in nodes[first : first + FAN_OUT]:
                    states.append(state.copy())
                    state.update(digest)
                parents.append(state.hexdigest().encode())
            self.levels.append(parents)
            self.states.append(states)
            size = -(-size // FAN_OUT)
        self.top = self.levels[-1][0].decode()

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """What stands left and right of a node among its parent's children, level by level."""
        found = []
        for nodes in self.levels[:-1]:
            first = place - place % FAN_OUT
            found.append((b"".join(nodes[first:place]), b"".join(nodes[place + 1 : first + FAN_OUT])))
            place //= FAN_OUT
        return found

    def fold(self, place: int, digest: str, siblings: list[tuple[bytes, bytes]]) -> str:
        """The ancestor's digest if the node at ``place`` had this ``digest``."""
        for states, (_, right) in zip(self.states, siblings):
            digest = resume(states[place], digest, right)
            place //= FAN_OUT
        return digest


def resume(state, digest: str, right: bytes) -> str:
    """The parent's digest, from its state before the child on."""
    state = state.copy()
    state.update(digest.encode())
    state.update(right)
    return state.hexdigest()


def _branch(table: pa.Table) -> tuple[pa.Table, Branch]:
    table = table.sort_by("place")
    return table, Branch(table["digest"].to_pylist(), table["size"][0].as_py())


def _climb(table: pa.Table) -> pa.Table:
    table, branch = _branch(table)
    first = table.slice(0, 1).to_pylist()[0]
    size = -(-first["size"] // BLOCK)
    return pa.table({"tree": [first["tree"]], "place": [first["place"] // BLOCK], "size": [size], "digest": [branch.top]})


def _descend(table: pa.Table, parent: pa.Table) -> pa.Table:
    """Each node's siblings up to the root: those in its branch, then those of the branch's ancestor."""
    table, branch = _branch(table)
    parent = parent.to_pylist()[0]
    rows = []
    for i, (tree, place) in enumerate(zip(table["tree"].to_pylist(), table["place"].to_pylist())):
        own = [{"left": left.decode(), "right": right.decode()} for left, right in branch.siblings(i)]
        rows.append({"tree": tree, "place": place, "subroot": parent["subroot"], "root": parent["root"], "above": own + parent["above"]})
    return pa.Table.from_pylist(rows, PATH_TYPE)


def _prove(table: pa.Table, parent: pa.Table, keep_siblings: bool) -> pa.Table:
    table, branch = _branch(table)
    parent = parent.to_pylist()[0]
    above = [(step["left"].encode(), step["right"].encode()) for step in parent["above"]]
    states = [(sha256(left), right) for left, right in above]
    rows = []
    for i, row in enumerate(table.select(["key", "digest", "changed"]).to_pylist()):
        siblings = branch.siblings(i)
        beside = b"".join(left + right for left, right in siblings + above)
        folded = branch.fold(i, row["changed"] or row["digest"], siblings)
        for state, right in states:
            folded = resume(state, folded, right)
        beside_text = beside.decode()
        rows.append({
            "key": row["key"], "leaf": row["digest"], "subroot": parent["subroot"], "root": parent["root"],
            "proof_sha256": sha256(beside).hexdigest(), "folded_root": folded,
            "siblings": [beside_text[at : at + 64] for at in range(0, len(beside), 64)] if keep_siblings else None,
        })
    return pa.Table.from_pylist(rows, PROOF_TYPE)


_STEP = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
PATH_TYPE = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("subroot", pa.string()), ("root", pa.string()), ("above", _STEP)])
PROOF_TYPE = pa.schema([("key", pa.int64()), *((c, pa.string()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")), ("siblings", pa.list_(pa.string()))])


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then every ``LEVELS``-th level above them, up to where each tree has one node."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        blocks = levels[-1].select("tree", "place", "size", "digest", F.expr(f"place div {BLOCK}").alias("block")).groupBy("tree", "block")
        levels.append(stored(blocks.applyInArrow(_climb, NODE), "manifest-level"))
    return levels


def _meeting(nodes: DataFrame, parents: DataFrame):
    """Blocks of nodes, each with its ancestor."""
    blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")
    return blocks.cogroup(parents.withColumn("block", F.col("place")).groupBy("tree", "block"))


def prove_rows(rows: DataFrame, keep_siblings: bool = False) -> DataFrame:
    """Build the manifest of ``rows`` and each row's proof.

    ``rows`` has ``key`` (long), ``part`` (the group, text), ``leaf`` (a digest) and
    ``changed`` (the digest of an altered row, or null).  In a group, leaves stand in
    order of key, null first, then digest; groups in order of their text, null
    first.  Result: key, leaf, the root of the group and of all (``subroot``,
    ``root``), the digest of the siblings that prove the row (``proof_sha256``; the
    siblings themselves in ``siblings`` if kept) and ``folded_root``, the root that the
    changed row would give.  Repeated rows are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("="), "part"), F.lit("")).alias("tree")
    numbered = number_distributed(rows.select(tree, "key", F.col("leaf").alias("digest"), "changed"), ["tree", "key", "digest"], "number", nulls_last=False)
    trees = stored(numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("size")), "manifest-trees")
    leaves = numbered.join(trees, "tree").withColumn("place", F.col("number") - F.col("first"))
    levels = _grown(leaves)

    subroots = number_distributed(levels[-1].select("tree", "digest"), ["tree"], "number")
    groups = subroots.select(F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), F.lit(trees.count()).alias("size"), "digest", F.col("tree").alias("of"))
    tops = _grown(groups)
    paths = tops[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<struct<left: string, right: string>>").alias("above"))
    for level in reversed(tops[:-1]):
        paths = _meeting(level.select("tree", "place", "size", "digest"), paths).applyInArrow(_descend, PATH)
    paths = stored(paths, "manifest-paths").drop("tree", "subroot").join(groups.select("place", F.col("digest").alias("subroot"), F.col("of").alias("tree")), "place")
    paths = paths.select("tree", F.lit(0).cast("long").alias("place"), "subroot", "root", "above")
    for level in reversed(levels[1:-1]):
        paths = stored(_meeting(level, paths).applyInArrow(_descend, PATH), "manifest-paths")
    return _meeting(leaves.select("tree", "place", "size", "digest", "key", "changed"), paths).applyInArrow(
        lambda nodes, parent: _prove(nodes, parent, keep_siblings), PROOF
    )


def lower_case(text: str) -> Column:
    """A to Z in lower case, every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of all documents, one group per source, and what it says about altered texts.

    Of each document whose id has a checksum divisible by five, the text is altered
    to lower case; ``verified`` tells whether the root still comes out.
    """
    docs = read_table(spark, base, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    leaf = digest_of([*map(F.col, columns), F.col("text")])
    altered = digest_of([*map(F.col, columns), lower_case("text")])
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.col("source").alias("part"), leaf.alias("leaf"), F.when(chosen, altered).alias("changed"))
    proofs = prove_rows(rows).withColumnRenamed("key", "doc_id").drop("siblings")
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
