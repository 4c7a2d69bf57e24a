"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.session import checkpoint_reliably


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member of the component of every node that has an edge.

    ``edges`` has two columns of nodes of one type.  Returns ``node, root``;
    the root itself is included.  Edges to and from null and loops are ignored.
    Large-star and small-star steps alternate: each replaces a node's edges by
    edges to its smallest neighbour, until every component is a star.  The number
    of edges never grows, and every round is written to the checkpoint folder.
    """
    a, b = edges.columns
    edges = edges.select(F.least(a, b).alias("b"), F.greatest(a, b).alias("a")).select("a", "b")
    edges = checkpoint_reliably(edges.filter("a <> b").distinct())
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = checkpoint_reliably(small.filter("a <> b").distinct())
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
