"""The friendship graph: distinct undirected edges with node degrees, and cliques."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import graph as g
from ratewise.tables import read_table


def undirected_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct undirected edges (kind edge) and every node with its degree (kind node)."""
    und = g.undirected_edges(read_table(spark, folder, "friend_edges")).persist()
    edges = und.select(F.lit("edge").alias("kind"), "a", "b", F.lit(None).cast("bigint").alias("degree"))
    nodes = g.node_degrees(und).select(F.lit("node").alias("kind"), F.col("node").alias("a"),
                                       F.lit(None).cast("bigint").alias("b"), "degree")
    return edges.unionByName(nodes)


def cliques(spark: SparkSession, folder: str) -> DataFrame:
    """Every triangle and every 4-clique of the friendship graph, as sorted node tuples."""
    return g.cliques(read_table(spark, folder, "friend_edges"))


_EDGES = """
e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_edges WHERE src <> dst)"""

UNDIRECTED_GRAPH_SQL = "WITH" + _EDGES + """,
ends AS (SELECT a AS node FROM e UNION ALL SELECT b FROM e)
SELECT 'edge' AS kind, a, b, NULL::BIGINT AS degree FROM e
UNION ALL
SELECT 'node', node, NULL::BIGINT, count(*) FROM ends GROUP BY node"""

CLIQUES_SQL = "WITH" + _EDGES + """,
t AS (SELECT e1.a AS n1, e1.b AS n2, e2.b AS n3 FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b
      JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b),
q AS (SELECT t.n1, t.n2, t.n3, x.b AS n4 FROM t JOIN e x ON x.a = t.n3
      JOIN e y ON y.a = t.n1 AND y.b = x.b JOIN e z ON z.a = t.n2 AND z.b = x.b)
SELECT 3 AS size, n1, n2, n3, NULL::BIGINT AS n4 FROM t
UNION ALL SELECT 4, n1, n2, n3, n4 FROM q"""
