"""Fingerprints: equal for equal texts, little moved by edits, near zero for other texts."""

import random

import pyarrow as pa

from ratewise.llm import fingerprints as P


def made_up_text(rng, n):
    return "".join(rng.choices("abcdefgh ée\n", k=n))


def test_containment_follows_edits():
    rng = random.Random(1)
    text, other = made_up_text(rng, 20_000), made_up_text(rng, 20_000)
    cases = [text, "xy" + text, text[:15_000] + other[:5_000], text[5_000:9_000], other, text, "", None, "short"]
    prints = list(P.text_fingerprints(pa.array(cases)))
    assert prints[0] == prints[5] and prints[6] == prints[7] == ""
    alone = [next(P.text_fingerprints(pa.array([case], pa.string()))) for case in cases]
    assert alone == prints
    likeness = [P.containment(prints[0], x) for x in prints]
    assert likeness[0] == 1 and likeness[1] > 0.98 and 0.72 < likeness[2] < 0.78 and likeness[3] > 0.95
    assert likeness[4] < 0.01 and likeness[6] == 0 and P.containment("", "") == 1


def test_columns(spark, odd_documents, no_documents):
    rows = P.fingerprint_columns(odd_documents.selectExpr("doc_id", "text", "upper(text) as shouted", "source"), ["text", "shouted"], [("text", "shouted")])
    assert rows.columns == ["doc_id", "source", "text", "shouted", "text_shouted"]
    found = rows.collect()
    assert len(found) == odd_documents.count() and all(0 <= r.text_shouted <= 1 for r in found)
    assert all(r.text_shouted == 1 for r in found if not r.text)
    assert P.fingerprint_columns(no_documents.select("doc_id", "text"), ["text"]).collect() == []
