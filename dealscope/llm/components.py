"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as (node, root): each linked node with the least node it is connected to.

    Large-star and small-star steps alternate: each node hands its neighbours to
    the least of them, until every node hangs directly from its root.  That takes
    a number of rounds logarithmic in the longest path.  A round aggregates and
    joins by node, never gathers the neighbours of one, and is stored, so a lost
    executor doesn't repeat earlier rounds.  NULL ends and loops are ignored.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(
        links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
        .select(high.alias("node"), low.alias("root")).distinct(),
        "links",
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("root", "node"))
        large = _rehung(both, both.where("root > node"))
        edges = stored(_rehung(large, large, with_itself=True), "links")
    return edges


def _digest(edges: DataFrame) -> tuple:
    value = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count("*"), F.bit_xor(value), F.sum(F.shiftright(value, 24))).first())


def _rehung(neighbours: DataFrame, moved: DataFrame, with_itself: bool = False) -> DataFrame:
    """Hang the ``moved`` neighbours of each node (and the node) from its least neighbour or itself."""
    least = stored(neighbours.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least")), "least")
    edges = moved.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    if with_itself:
        edges = edges.union(least.select("node", "least"))
    return edges.where("node <> root").distinct()
