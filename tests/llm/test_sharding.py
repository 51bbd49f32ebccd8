"""Shards: equal counts, gapless slots and the same mixture everywhere."""

from collections import Counter

from pyspark.sql import functions as F

from ratewise.llm import sharding as S


def check(rows, shards):
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - (min(sizes.values()) if len(sizes) == shards else 0) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_every_shard_matches_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_RANGE", 700)
    docs = spark.range(5003).select("id", F.expr("case when id % 3 = 0 then 'hot' when id < 40 then null else concat('s', id % 7) end").alias("source"), F.lit(1).alias("rank"))
    rows = S.stratified_shards(docs.drop("rank"), 13, ["id"]).collect()
    assert sorted(r.id for r in rows) == list(range(5003))
    check(rows, 13)
    total = Counter(r.source for r in rows)
    by_shard = Counter((r.source, r.shard) for r in rows)
    assert all(abs(by_shard[s, k] - n / 13) < 2 for s, n in total.items() for k in range(13))
    assert {(r.id, r.shard) for r in rows} == {(r.id, r.shard) for r in S.stratified_shards(docs.drop("rank").repartition(3), 13, ["id"]).collect()}


def test_documents_and_odd_rows(spark, sf0001, odd_documents, no_documents):
    rows = S.document_shards(spark, sf0001).collect()
    assert len(rows) == 200 and {r.law for r in rows} == {"rows"}
    check(rows, 40)
    odd = S.stratified_shards(odd_documents.select("doc_id", "source"), 4, ["doc_id"]).collect()
    assert len(odd) == odd_documents.count()
    check(odd, 4)
    assert S.stratified_shards(no_documents.select("doc_id", "source"), 4, ["doc_id"]).collect() == []
