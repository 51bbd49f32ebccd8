"""Language labels: held-out accuracy, the best path against brute force, odd rows."""

import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ratewise.llm import language_id as L


def test_best_paths_equal_brute_force():
    rng = np.random.default_rng(2)
    lengths = [0, 1, 6, 3, 0, 5]
    by_text = np.concatenate([[0], np.cumsum(lengths)])
    scores = rng.normal(size=(by_text[-1], 3)).astype(np.float32)
    found = L.best_paths(scores, by_text, 0.7)
    for a, b in zip(by_text[:-1], by_text[1:]):
        value = lambda path: sum(scores[a + i, k] for i, k in enumerate(path)) - 0.7 * sum(x != y for x, y in zip(path, path[1:]))
        if b > a:
            assert np.isclose(value(found[a:b]), max(map(value, itertools.product(range(3), repeat=int(b - a)))), atol=1e-5)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = L.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(rows) > 200 and (rows["lang_pred"] == rows["lang"]).mean() > 0.97


def test_spans_of_mixed_text(spark, sf001, odd_documents, no_documents):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = L.learn_languages(docs)
    plain = {r.lang: r.text for r in docs.where("length(text) between 300 and 900").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    text = f"{plain['en']} {plain['de']}"
    row = L.identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert {x.lang for x in row.spans} >= {"en", "de"} and row.spans[0].start >= 0 and row.spans[-1].end <= len(text)
    odd = L.identify_languages(odd_documents, model).collect()
    assert len(odd) == odd_documents.count()
    assert {r.language for r in odd if r.doc_id in (3, 4, 9)} == {"und"}
    assert all(r.language in model.languages for r in odd if r.doc_id in (1, 2, 5, 8))
    assert L.identify_languages(no_documents, model).collect() == []
    assert L.identify_languages(odd_documents.where("text is null"), L.learn_languages(docs.limit(0))).first().language == "und"


def test_only_letters_have_a_language(spark, sf001):
    model = L.learn_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    texts = ["\u3001\u3002", "\u00d7", "\u0661\u0662\u0663", "12 34", "\U0001f600", "\u00aa", "\U00010330", "\u0661 \u00e9t\u00e9", "x"]
    found = L.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    for text, r in zip(texts, found):
        assert (r.language == "und") == (not any(c.isalpha() for c in text)) and 0 <= r.score <= 1
        assert bool(r.spans) == (r.language != "und")


def test_scoring_words_takes_little_memory_beside_the_text():
    rng = np.random.default_rng(4)
    text = " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(5000))
    column = pa.array([text] * 100)
    model = L.LanguageModel(["a", "b"], rng.normal(size=(1 << L.BUCKET_BITS, 2)).astype(np.float32), np.ones(2, np.uint16))
    piece = next(L.slices(column, L.SLICE_BYTES))
    tracemalloc.start()
    L._label_slice(piece, model, L.SWITCH_COST)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * len(piece.data)
