"""The corpus pipeline: every stage works on what the last one kept, and copies leave."""

from pyspark.sql import functions as F

import corpus_pipeline as C
from ratewise.llm.mixing import balanced_copies, document_sizes


def test_stages_keep_clean_documents_once(spark, sf0001, odd_documents):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    extra = odd_documents.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), "source", "n_chars").where("doc_id is null or doc_id > 4")
    docs = docs.unionByName(extra.withColumn("doc_id", F.col("doc_id") + 100_000))
    kept = {}
    for name, stage in C.STAGES:
        before, docs = docs, C.materialize(stage(spark, docs, sf0001), "stage")
        kept[name] = docs.count()
        if name != "packing":
            assert docs.schema.names == before.schema.names
    assert kept["language"] == 200 + extra.where(r"text rlike '\\p{L}'").count()
    assert kept["exact copies"] <= 191 + 3 and kept["near copies"] <= kept["exact copies"]
    assert kept["packing"] > 0


def test_run(spark, sf0001):
    assert C.run(spark, sf0001).columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def test_near_copies_of_a_repeated_id(spark):
    """Made-up texts: only near copies leave, not other texts of the same id, and one of each group stays."""
    text = lambda name, end="": " ".join(f"{name}{i}" for i in range(60)) + end
    rows = [(3, text("a")), (3, text("a", " more")), (5, text("a", " again")), (5, text("b")), (None, text("a", " end")),
            (None, text("c")), (None, text("c", " end")), (7, None)]
    kept = C.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((str(r.doc_id), (r.text or "-")[0]) for r in kept) == [("3", "a"), ("5", "b"), ("7", "-"), ("None", "c")]


def test_mixture_of_repeated_ids(spark):
    """Made-up texts: each row is drawn by itself, so sources meet their targets although ids repeat."""
    rows = [(i % 7 or None, f"t{i} " + "word " * (i % 50), "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source: r.target for r in balanced_copies(document_sizes(docs)).select("source", "target").distinct().collect()}
    taken = {r.source: r.size for r in document_sizes(C.mix_sources(spark, docs, "")).groupBy("source").agg(F.sum("size").alias("size")).collect()}
    assert all(abs(taken[s] - targets[s]) < 0.02 * targets[s] for s in targets), (taken, targets)
