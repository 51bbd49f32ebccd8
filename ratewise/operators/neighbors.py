"""Neighbourhood models: per-pair aggregates over a member's history weighted by
item-item or user-user similarity, and blocked exact nearest neighbours of vectors.

Similarities are counted in blocks of items or members (see ``similarity``), which also
score the asked pairs: neither all pairs of items nor the asked pairs' histories become rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators import similarity as sim
from ratewise.operators.joins import entity_join
from ratewise.tables import written

RANK_DIGITS = sim.RANK_DIGITS


def item_links(history: DataFrame, value: str | None = None, weights: DataFrame | None = None) -> sim.Links:
    """Items linked by the members who have them (rows unique on user_id and item_id)."""
    return sim.number_links(history, "user_id", "item_id", value, weights)


def history_scores(pairs: DataFrame, links: sim.Links, similarity, k: int | None = None) -> DataFrame:
    """``pairs`` with top, total, weighted and n of ``score_by_history``; null without a similar item in the member's history."""
    asked = pairs.select(F.col("user_id").alias("key"), F.col("item_id").alias("name"))
    scores = sim.score_by_history(links, asked, similarity, k).withColumnsRenamed({"key": "user_id", "name": "item_id"})
    return pairs.join(scores, ["user_id", "item_id"], "left")


def history_similarity(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """(user_id, item_id, max_sim, mean_sim, n_hist): Jaccard of the pair's item with the
    user's other history items; the mean counts zero similarities; 0 without history."""
    history = written(history.select("user_id", "item_id"), "history")
    out = history_scores(pairs, item_links(history), sim.jaccard)
    counts = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("_all"))
    out = entity_join(written(out, "history-scores"), counts, "user_id").join(history.withColumn("_own", F.lit(1)), ["user_id", "item_id"], "left")
    n_hist = F.coalesce("_all", F.lit(0)) - F.coalesce("_own", F.lit(0))
    return out.select(*pairs.columns, F.coalesce("top", F.lit(0.0)).alias("max_sim"),
                      F.coalesce(F.try_divide(F.col("total"), n_hist), F.lit(0.0)).alias("mean_sim"), n_hist.alias("n_hist"))


def item_jaccard_cf(train: DataFrame, pairs: DataFrame, mu: float) -> DataFrame:
    """mean_i + sum s_ij (r_uj - mean_j) / sum s_ij over the user's other training items."""
    rated = written(train.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")), "ratings")
    means = written(rated.groupBy("item_id").agg(F.avg("rating").alias("mean_i")), "item-means")
    moved = entity_join(rated, means, "item_id").select("user_id", "item_id", (F.col("rating") - F.col("mean_i")).alias("e"))
    out = entity_join(written(history_scores(pairs, item_links(moved, "e"), sim.jaccard), "history-scores"), means, "item_id")
    pred = (F.when(F.col("mean_i").isNull(), F.lit(mu))
             .when(F.col("total") > 0, F.col("mean_i") + F.col("weighted") / F.col("total"))
             .otherwise(F.col("mean_i")))
    return out.select(*pairs.columns, pred.alias("prediction"))


def item_cosine_cf(train: DataFrame, pairs: DataFrame, mu: float) -> DataFrame:
    """sum_j cos(i, j) r_uj / sum_j cos(i, j) over all the user's training items; mu otherwise."""
    rated = written(train.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")), "ratings")
    out = history_scores(pairs, item_links(rated, "rating", sim.norms(rated, "item_id", "rating")), sim.cosine)
    pred = F.when(F.col("total") > 0, F.col("weighted") / F.col("total")).otherwise(F.lit(mu))
    return out.select(*pairs.columns, pred.alias("prediction"))


def top_k(df: DataFrame, group: str, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order`` with their 1-based rank.

    ``row_number() <= k`` runs as a per-partition group limit before the final
    window, so a group with many candidates is cut early.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def user_knn_cf(train: DataFrame, pairs: DataFrame, mu: float, k: int = 20) -> DataFrame:
    """Weighted mean of the item's positive ratings by the user's k nearest users
    (rating cosine, the user included), or mu."""
    rows = written(train.select("user_id", "item_id", F.col("rating").cast("double").alias("_v")), "ratings")
    links = sim.number_links(rows, "item_id", "user_id", "_v", sim.norms(rows, "user_id", "_v"))
    nbrs = sim.nearest(links, sim.cosine, k, pairs.select(F.col("user_id").alias("name")), itself=True, above=None) \
        .select(F.col("a").alias("user_id"), F.col("b").alias("v"), F.col("sim").alias("cos"))
    rated = rows.where(F.col("_v") > 0).select(F.col("user_id").alias("v"), "item_id", F.col("_v").alias("r"))
    exp = pairs.select("user_id", "item_id").join(nbrs, "user_id") \
        .join(rated, ["v", "item_id"])
    agg = exp.groupBy("user_id", "item_id").agg(F.sum(F.col("cos") * F.col("r")).alias("_num"),
                                                F.sum("cos").alias("_den"))
    out = pairs.join(agg, ["user_id", "item_id"], "left")
    pred = F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).otherwise(F.lit(mu))
    return out.select(*pairs.columns, pred.alias("prediction"))


def most_similar(history: DataFrame, queries: DataFrame | None = None, k: int = 10) -> DataFrame:
    """(query_item, item_id, sim, rank): the k items most similar by Jaccard with sim > 0, by
    (sim rounded, item_id descending), for each item of the history or of ``queries``."""
    wanted = None if queries is None else queries.select(F.col("item_id").alias("name"))
    near = sim.nearest(item_links(history), sim.jaccard, k, wanted, last_first=True)
    return near.select(F.col("a").alias("query_item"), F.col("b").alias("item_id"), "sim", "rank")


# ---------------------------------------------------------------- vector neighbours

_NEIGHBOR_SCHEMA = T.StructType([
    T.StructField("query_item", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("cosine", T.DoubleType())])


def _block_topk(k: int):
    def run(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_item": [], "item_id": [], "cosine": []})
        a = np.vstack(left["q_vec"].to_numpy()).astype(float)
        b = np.vstack(right["c_vec"].to_numpy()).astype(float)
        na = np.linalg.norm(a, axis=1)
        nb = np.linalg.norm(b, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            cos = (a @ b.T) / np.outer(na, nb)
        cos = np.where(np.isfinite(cos), cos, 0.0)
        qa = left["q_item"].to_numpy()
        cb = right["c_item"].to_numpy()
        cb_rank = np.argsort(np.argsort(cb, kind="stable"), kind="stable")
        out_q, out_c, out_s = [], [], []
        rounded = np.round(cos, RANK_DIGITS)
        for r in range(len(qa)):
            keep = cb != qa[r]
            ids, vals, keys = cb[keep], cos[r, keep], rounded[r, keep]
            order = np.lexsort((cb_rank[keep], -keys))[:k]
            out_q.extend([qa[r]] * len(order))
            out_c.extend(ids[order])
            out_s.extend(vals[order])
        return pd.DataFrame({"query_item": out_q, "item_id": out_c, "cosine": out_s})
    return run


def vector_neighbors(vectors: DataFrame, key: str, vec: str, k: int = 10, block_rows: int = 2000) -> DataFrame:
    """Exact top-k neighbours by cosine of array vectors, the query excluded; ties by id
    ascending after rounding; a zero vector has cosine 0 with all.

    Vectors are hashed into blocks of about ``block_rows``; every (query block,
    candidate block) cell is scored as one dense matrix product in a task, keeping
    its local top k per query, and the final top k merges those.  A task holds two
    blocks, never the whole table; the driver holds nothing but the block count.
    """
    v = vectors.select(F.col(key).alias("item_id"), F.col(vec).alias("vec")).persist(StorageLevel.MEMORY_AND_DISK)
    n = v.count()
    nblocks = max(1, -(-n // block_rows))
    tagged = v.withColumn("_blk", F.pmod(F.xxhash64("item_id"), F.lit(nblocks)).cast("int"))
    left = tagged.select(F.explode(F.sequence(F.lit(0), F.lit(nblocks - 1))).alias("_cb"),
                         F.col("_blk").alias("_qb"), F.col("item_id").alias("q_item"), F.col("vec").alias("q_vec"))
    right = tagged.select(F.explode(F.sequence(F.lit(0), F.lit(nblocks - 1))).alias("_qb"),
                          F.col("_blk").alias("_cb"), F.col("item_id").alias("c_item"), F.col("vec").alias("c_vec"))
    local = left.groupBy("_qb", "_cb").cogroup(right.groupBy("_qb", "_cb")).applyInPandas(
        _block_topk(k), _NEIGHBOR_SCHEMA)
    return top_k(local, "query_item", [F.desc(F.round("cosine", RANK_DIGITS)), F.asc("item_id")], k) \
        .select("query_item", "item_id", "cosine", F.col("rank").cast("int"))


QUERIES_AT_ONCE, DOCS_AT_ONCE, DENSE_ROWS = 32_768, 65_536, 2000


def _sparse_block_topk(k: int, dim: int):
    schema = pa.schema([("query_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.float64())])

    def dense(rows: pa.Table, at: int) -> np.ndarray:
        part = rows.slice(at, DENSE_ROWS).combine_chunks()
        out = np.zeros((part.num_rows, dim))
        row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["ids"]).to_numpy())
        out[row, pc.list_flatten(part["ids"]).to_numpy()] = pc.list_flatten(part["vals"]).to_numpy()
        return out

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, docs = left["id"].to_numpy(), right["id"].to_numpy()
        best = [(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))] * -(-len(ids) // DENSE_ROWS)
        least = np.zeros(len(ids))  # of a query's k best scores so far
        for at in range(0, len(docs) if len(ids) else 0, DENSE_ROWS):
            d = dense(right, at)
            rough_d, longest = d.astype(np.float32), np.sqrt((d * d).sum(axis=1).max())
            for n, start in enumerate(range(0, len(ids), DENSE_ROWS)):
                q = dense(left, start)
                span = slice(start, start + len(q))
                # Rough products find the candidates, exact ones rank them.
                rough = q.astype(np.float32) @ rough_d.T
                slack = 1e-5 * longest * np.sqrt((q * q).sum(axis=1)) + 10.0 ** -RANK_DIGITS
                bound = least[span]
                if len(d) > k + 1:  # one of them may be the query itself
                    bound = np.maximum(bound, np.partition(rough, len(d) - k - 1, axis=1)[:, len(d) - k - 1] - slack)
                row, col = np.nonzero((rough >= (bound - slack)[:, None]) & (rough > -slack[:, None]))
                score = np.concatenate([np.zeros(0), *((q[row[i:i + 5000]] * d[col[i:i + 5000]]).sum(axis=1) for i in range(0, len(row), 5000))])
                kept = (score > 0) & (docs[at + col] != ids[start + row])
                row, doc, score = (np.r_[old, new[kept]] for old, new in zip(best[n], (row, docs[at + col], score)))
                first, rank = sim._first_of(row, score, doc, k)
                best[n] = row[first], doc[first], score[first]
                least[start + row[first[rank == k]]] = score[first[rank == k]]
        found = [np.concatenate([np.zeros(0, kind), *parts]) for kind, parts in
                 ((np.int64, [ids[n * DENSE_ROWS + b[0]] for n, b in enumerate(best)]), (np.int64, [b[1] for b in best]), (float, [b[2] for b in best]))]
        return pa.table(found, schema=schema)
    return run


def sparse_dot_topk(queries: DataFrame, docs: DataFrame, dim: int, k: int = 10) -> DataFrame:
    """Exact top-k documents by dot product for every query, other than itself and
    with a positive score; ties by id ascending after rounding.

    ``queries`` and ``docs`` hold (id bigint, ids array<int>, vals array<double>):
    sparse rows over ``dim`` columns.  Both sides are hashed into blocks; each (query block,
    document block) cell is one task's work, which multiplies small dense parts and keeps the
    best k per query, and a final top k merges the cells.  Blocks are large, since every document
    travels once per query block and every query has k results per document block.
    """
    n = docs.count()
    nq = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    few = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // DENSE_ROWS))
    nd = max(1, few, -(-n // DOCS_AT_ONCE))
    left = queries.select(F.explode(F.sequence(F.lit(0), F.lit(nd - 1))).alias("_db"), F.pmod(F.xxhash64("id"), F.lit(nq)).cast("int").alias("_qb"), *[F.col(c).alias(c) for c in ("id", "ids", "vals")])
    right = docs.select(F.explode(F.sequence(F.lit(0), F.lit(nq - 1))).alias("_qb"), F.pmod(F.xxhash64("id"), F.lit(nd)).cast("int").alias("_db"), *[F.col(c).alias(c) for c in ("id", "ids", "vals")])
    local = left.groupBy("_qb", "_db").cogroup(right.groupBy("_qb", "_db")).applyInArrow(_sparse_block_topk(k, dim), "query_id long, doc_id long, score double")
    return top_k(local, "query_id", [F.desc(F.round("score", RANK_DIGITS)), F.asc("doc_id")], k)
