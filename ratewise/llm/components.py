"""Connected components of an undirected graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import materialize


def _hang_on_least(edges: DataFrame) -> DataFrame:
    """Replace each edge (node, other) by (other, least neighbour of node, itself included)."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").select("node", "other", F.least("node", "least").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to the least node of its component.

    ``edges`` has two long columns, ``node`` and ``other``, in any direction; loops,
    repeats and nulls are ignored.  Each round hangs larger neighbours, then smaller ones, on the
    least node seen (large-star and small-star), which takes a logarithmic number of
    rounds even on long chains.  Returns ``node, component``; without edges it is empty.
    """
    edges = materialize(edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                        .where("node <> other").distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select("other", "other").distinct())
        state = now
        both = edges.union(edges.select("other", "node"))
        large = (_hang_on_least(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _hang_on_least(large)
        edges = materialize(small.select("node", F.col("least").alias("other"))
                            .union(small.where("other <> least").select("other", "least")).distinct(), "edges")
