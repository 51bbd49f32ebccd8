"""Words are counted in batches, and texts stay in place while repeated reviews are found."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.functions.text import tokens
from ratewise.operators import joins
from ratewise.operators import neighbors as nb
from ratewise.operators import reviews as rv


def test_review_ids_are_dealt_before_they_are_counted(spark):
    rows = spark.range(0, 100, 1, 1).select(F.col("id").alias("review_id"), F.lit("a").alias("review_text"))
    assert "RepartitionByExpression [review_id" in rv.distinct_reviews(rows)._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_reviews_count_once_without_shuffling_the_others(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "c"), (None, "c")], "review_id long, review_text string")
    out = rv.distinct_reviews(rows)
    assert sorted(map(str, out.collect())) == sorted(map(str, rows.distinct().collect()))
    assert "LeftAnti" in out._jdf.queryExecution().optimizedPlan().toString()


def test_salted_join_of_rows_with_maps(spark):
    big = spark.range(50).select((F.col("id") % 3).alias("k"), "id", F.create_map(F.lit("a"), "id").alias("m"))
    small = spark.range(3).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    out = joins.entity_join(big, small, "k", max_broadcast_bytes=0, hot_threshold=5)
    assert out.count() == 50 and out.where("v <> 2 * k or v is null").count() == 0


@pytest.mark.parametrize("rows", [7, 25])
def test_top_products_over_several_parts(monkeypatch, rows):
    import pyarrow as pa
    monkeypatch.setattr(nb, "DENSE_ROWS", rows)
    x = np.random.default_rng(5).integers(0, 3, (60, 6)) * 1.0
    x[50:] = x[:10]  # equal texts
    table = pa.table({"id": np.arange(60), "ids": [np.arange(6, dtype=np.int32)] * 60, "vals": list(x)})
    found = {}
    for r in nb._sparse_block_topk(4, 6)(table.slice(3, 20), table).to_pylist():
        found.setdefault(r["query_id"], []).append((r["score"], r["doc_id"]))
    for q in range(3, 23):
        best = sorted((-(x[q] @ x[d]), d) for d in range(60) if d != q and x[q] @ x[d] > 0)[:4]
        assert sorted((-s, d) for s, d in found.get(q, [])) == best
