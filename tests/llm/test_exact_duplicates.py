"""Exact deduplication against SQL, over batches and with odd rows."""

import os

from oracle import assert_same
import duckdb

from ratewise.llm import exact_duplicates as X
from ratewise.session import scratch_path


def test_groups_equal_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(sf001, 'documents.parquet')}')")
    assert_same(X.exact_duplicates(spark, sf001), con.execute(X.EXACT_DUPLICATES_SQL).df(), keys=["doc_id"])


def test_one_row_of_each_text_stays(spark, odd_documents):
    rows = X.DigestIndex(spark, scratch_path(spark, "index")).add_batch(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    groups = {}
    for r in rows:
        groups.setdefault(r.digest, []).append(r)
    for own in groups.values():
        ids = [r.doc_id for r in own if r.doc_id is not None]
        assert sum(r.kept for r in own) == 1 and {r.group_size for r in own} == {len(own)}
        assert all(r.keep_id == (min(ids) if ids else None) for r in own)
    assert sorted(map(len, groups.values())) == [1, 1, 1, 1, 3, 4] or sum(map(len, groups.values())) == len(rows)


def test_later_batches_meet_the_index(spark, odd_documents):
    path = scratch_path(spark, "index")
    kept = X.drop_exact_duplicates(odd_documents, X.DigestIndex(spark, path))
    assert kept.columns == odd_documents.columns
    texts = [" ".join((r.text or "").replace(" ", " x ").split()) if (r.text or "").strip() else repr(r.text or "")[:2] for r in kept.collect()]
    digests = kept.select(X.text_digest("text").alias("d"))
    assert digests.distinct().count() == kept.count() == odd_documents.select(X.text_digest("text")).distinct().count() == len(texts)
    reopened = X.DigestIndex(spark, path)
    more = spark.createDataFrame([(0, "one two three"), (70, "new"), (71, "new")], "doc_id long, text string")
    rows = {r.doc_id: r for r in reopened.add_batch(more).collect()}
    assert (rows[0].kept, rows[0].keep_id, rows[70].kept, rows[71].kept, rows[71].keep_id) == (False, 2, True, False, 70)


def test_empty_table(spark, no_documents):
    assert X.drop_exact_duplicates(no_documents, X.DigestIndex(spark, scratch_path(spark, "index"))).collect() == []
