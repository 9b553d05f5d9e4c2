"""Connected components of large graphs, by rewiring links towards the least node.

Two steps alternate until no link changes (the "large star" and "small star" of
Kiveris et al., 2014).  In the first every node hands its larger neighbours to
the least node it knows; in the second it does so with its smaller ones and
itself.  Distances shrink with every round, so that a chain of thousands of
links settles in a few, and at the end each node is linked to the least node of
its component alone.

The least neighbour is an aggregate joined back to the links, never a window, so
a node with very many links is combined before the shuffle and its rows can be
split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import checkpoint_dir


def _towards_least(links: DataFrame, smaller: bool) -> DataFrame:
    """Rewire each node's larger (or smaller) neighbours to its least neighbour or itself."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    known = links.join(least, "a")
    if not smaller:
        return known.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = known.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b")))


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``links``; ``component`` is its component's least node.

    Links with a NULL end are left out; a node linked only to itself is its own
    component.  Each round is checkpointed, so a lost executor repeats one round.
    """
    checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        handed = _towards_least(both, smaller=False).distinct()
        links = _towards_least(handed, smaller=True).where("a > b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = links.select(F.col("a").alias("node"), F.col("b").alias("least"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("least", "node").alias("component"))


def connected_components(edges: DataFrame, node: str, item: str) -> DataFrame:
    """(node, component, component_size) where nodes that share an item are linked.

    Each node is linked to the least node of its items only: an item with m
    nodes gives m links, not m^2.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(item).alias("i")).where("n IS NOT NULL AND i IS NOT NULL").distinct()
    least = pairs.groupBy("i").agg(F.min("n").alias("least"))
    found = linked_components(pairs.join(least, "i"), "n", "least")
    sizes = found.groupBy("component").agg(F.count("*").alias("component_size"))
    return found.join(sizes, "component").select(F.col("node").alias(node), "component", "component_size")
