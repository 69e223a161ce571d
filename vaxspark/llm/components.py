"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxspark.llm.tables import saved


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` with the smallest ``b`` of each ``a`` beside them.  The
    minimum is combined before the shuffle and joined back, so that a node
    with very many links isn't gathered in one task."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for each node of ``links(a, b)``: the smallest
    node that it can reach, itself included.

    Large-star and small-star steps alternate: every node links its larger,
    then its smaller neighbours to the smallest one it knows, until only
    stars are left.  The number of rounds grows with the logarithm of the
    longest chain.  Each round is written to the checkpoint folder.
    """
    edges, before = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = _to_smallest(large.distinct())
        edges = saved(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b")))
            .where("a != b")
            .distinct()
        )
