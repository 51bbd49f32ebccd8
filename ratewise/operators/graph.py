"""Undirected graphs and clique listing on an edge table.

Cliques are found on edges oriented from the lower to the higher node in the
order (degree, id).  Every node then has at most about sqrt(2m) out-neighbours,
whatever its degree, so the wedge join that proposes triangles stays bounded even
for a hub linked to a large share of all nodes; each clique is produced exactly
once, from its lowest node in that order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct (a, b) with a < b; self-loops dropped, repeats and reversals collapsed."""
    return (edges.where(F.col(src) != F.col(dst))
                 .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
                 .distinct())


def node_degrees(und: DataFrame) -> DataFrame:
    """(node, degree): distinct neighbours of every node of an undirected edge table."""
    ends = und.select(F.col("a").alias("node")).unionAll(und.select(F.col("b").alias("node")))
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def oriented_edges(und: DataFrame) -> DataFrame:
    """(u, v): each edge once, from the endpoint lower in (degree, node) order."""
    deg = node_degrees(und)
    da = deg.select(F.col("node").alias("a"), F.col("degree").alias("_da"))
    db = deg.select(F.col("node").alias("b"), F.col("degree").alias("_db"))
    e = und.join(da, "a").join(db, "b")
    a_first = F.struct("_da", "a") < F.struct("_db", "b")
    return e.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"))


def triangles(oriented: DataFrame) -> DataFrame:
    """(x, y, z) in orientation order: x->y, x->z, y->z."""
    e1 = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    e2 = oriented.select(F.col("u").alias("x"), F.col("v").alias("z"))
    wedges = e1.join(e2, "x").where(F.col("y") != F.col("z"))
    closing = oriented.select(F.col("u").alias("y"), F.col("v").alias("z"))
    return wedges.join(closing, ["y", "z"], "left_semi").select("x", "y", "z")


def four_cliques(oriented: DataFrame, tri: DataFrame) -> DataFrame:
    """(x, y, z, w): a triangle x->y->z extended by w with z->w, x->w and y->w."""
    ext = oriented.select(F.col("u").alias("z"), F.col("v").alias("w"))
    cand = tri.join(ext, "z")
    xw = oriented.select(F.col("u").alias("x"), F.col("v").alias("w"))
    yw = oriented.select(F.col("u").alias("y"), F.col("v").alias("w"))
    return cand.join(xw, ["x", "w"], "left_semi").join(yw, ["y", "w"], "left_semi").select("x", "y", "z", "w")


def cliques(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every 3-clique and 4-clique once: (size, n1 < n2 < n3 [< n4])."""
    oriented = oriented_edges(undirected_edges(edges, src, dst)).persist(StorageLevel.MEMORY_AND_DISK)
    tri = triangles(oriented).persist(StorageLevel.MEMORY_AND_DISK)
    quad = four_cliques(oriented, tri)
    t = tri.select(F.lit(3).alias("size"), F.array_sort(F.array("x", "y", "z")).alias("_n"))
    q = quad.select(F.lit(4).alias("size"), F.array_sort(F.array("x", "y", "z", "w")).alias("_n"))
    both = t.unionByName(q)
    return both.select("size", *[F.try_element_at(F.col("_n"), F.lit(i)).alias(f"n{i}") for i in range(1, 5)])
