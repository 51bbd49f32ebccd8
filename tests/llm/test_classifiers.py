"""Toxicity and quality scores: held-out accuracy, learned pairs of terms, odd rows."""

import numpy as np

from ratewise.llm import quality as Q
from ratewise.llm import toxicity as T


def held_out(spark, scored, folder, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").toPandas()
    return rows["predicted"].to_numpy(), rows[label].to_numpy()


def test_toxicity_held_out(spark, sf01):
    predicted, toxic = held_out(spark, T.document_toxicity(spark, sf01), sf01, "toxic")
    caught, false = predicted[toxic == 1].mean(), predicted[toxic == 0].mean()
    # About a tenth of the toxic labels belong to texts that lost their insults to noise.
    assert caught > 0.85 and false < 0.02, (caught, false)


def test_quality_held_out(spark, sf01):
    predicted, good = held_out(spark, Q.document_quality(spark, sf01), sf01, "quality")
    kept, false = predicted[good == 1].mean(), predicted[good == 0].mean()
    assert kept > 0.97 and false < 0.1, (kept, false)


def test_machine_learns_a_pair_of_terms():
    """Two terms that are harmless alone and toxic together."""
    rng = np.random.default_rng(0)
    present = (rng.random((3000, 6)) < 0.4).astype(np.float32)
    labels = present[:, 0] * present[:, 1]
    bias, weights, factors = T.fit_machine(present, labels, steps=600, decay=1e-5)
    sums = present @ factors
    margin = bias + present @ weights + 0.5 * ((sums ** 2).sum(1) - present @ (factors ** 2).sum(1))
    assert ((margin > 0) == labels).mean() > 0.99


def test_texts_that_only_a_pair_of_words_makes_toxic(spark):
    """Made-up texts: one ambiguous word is toxic beside any of 30 words that are common in clean texts."""
    rng = np.random.default_rng(0)
    beside, filler = [f"{a}o{b}" for a in "bdfgkl" for b in "mnprt"], [f"{a}{b}e{c}" for a in "bcdfgp" for b in "lr" for c in "mnpst"]

    def texts(n):
        for toxic in rng.random(n) < 0.01:
            own = [beside[rng.integers(30)]] if toxic or rng.random() < 0.25 else []
            if toxic or not own and rng.random() < 0.017:
                own.append("zuk")
            yield " ".join(rng.permutation(own + list(rng.choice(filler, 8)))), int(toxic)

    model = T.learn_toxicity(spark.createDataFrame(list(texts(20_000)), "text string, label int"))
    fresh = spark.createDataFrame([(*r, i) for i, r in enumerate(texts(20_000))], "text string, label int, doc_id long")
    rows = T.score_toxicity(fresh, model).join(fresh, "doc_id").toPandas()
    caught, false = ((rows["score"] >= 0.5)[rows["label"] == k].mean() for k in (1, 0))
    assert caught > 0.8 and false < 0.005, (caught, false)


def test_prior_of_a_known_mixture():
    rng = np.random.default_rng(0)
    good = lambda n: rng.normal(3, 1, n)
    assert abs(Q.estimate_prior(good(5000), np.concatenate([good(7000), rng.normal(-3, 1, 3000)])) - 0.7) < 0.03


def test_prior_counts_all_unlabelled_texts(spark):
    """Made-up texts: the sample is half good, all unlabelled texts are four fifths good."""
    good = [(f"A plain sentence about day {i} and what the weather was like.",) for i in range(400)]
    bad = [(f"$$$ {i} {i} ### BUY BUY BUY {i} %%%",) for i in range(400)]
    table = lambda rows: spark.createDataFrame(rows, "text string")
    model = Q.learn_quality(table(good), table(good[:200] + bad[:200]), table(good * 2 + bad[:200]))
    assert abs(model.prior - 0.8) < 0.05, model.prior


def test_odd_rows(spark, odd_documents, no_documents):
    samples = spark.createDataFrame([("you awful thing", 1), ("a fine day", 0), (None, 0), ("awful", 1), ("so awful", 1), ("fine", 0)] * 9, "text string, label int")
    for model, score in ((T.learn_toxicity(samples), T.score_toxicity), (T.learn_toxicity(samples.limit(0)), T.score_toxicity),
                         (Q.learn_quality(samples, odd_documents), Q.score_quality), (Q.learn_quality(samples.limit(0), odd_documents), Q.score_quality)):
        rows = score(odd_documents, model).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
        assert score(no_documents, model).collect() == []
