"""Packing: an exact round trip of token ids, bounds and gapless sequences."""

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from ratewise.llm import packing as P

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_equals_whole_text_encoding():
    """Made-up strings of words and white space of every kind."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    encode = P.token_encoder(VOCABULARY)
    rng = random.Random(4)
    parts = [" ", " ", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "a", ".", ",", "\0", "\n", "²", "Ab", "don't", "'s", "12", "!?", "É", "中", "<|endoftext|>", "\U0001f600"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_and_full_sequences(spark, odd_documents):
    rows = P.pack_documents(odd_documents, VOCABULARY, capacity=64, with_ids=True).collect()
    encode = P.token_encoder(VOCABULARY)
    whole = {}
    for r in sorted(rows, key=lambda r: r.start):
        if r.doc_id in (1, 2, 3, 4, 8, 9):
            assert len(whole.setdefault(r.doc_id, [])) == r.start and r.length == len(r.ids)
            whole[r.doc_id] += r.ids
    for r in odd_documents.collect():
        if r.doc_id in whole:
            assert whole[r.doc_id] == [*np.frombuffer(encode([r.text or ""])[0], "<u4"), 2]
    check_sequences(rows, 64)
    assert len(rows) - sum(r.piece > 0 for r in rows) == odd_documents.count()


def check_sequences(rows, capacity):
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for r in own:
            assert r.offset == at
            at += r.length
        assert at <= capacity


def test_partitions_exchange_pieces_until_certified(spark, sf0001, monkeypatch):
    monkeypatch.setattr(P, "PIECES_PER_PARTITION", 8)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = P.pack_documents(docs, VOCABULARY, capacity=512).collect()
    check_sequences(rows, 512)
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_bound_and_best_fit_against_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([10, 17, 30])
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 7))])
        fewest = next(n for n in range(1, 8) if any(
            all(sum(x for x, b in zip(lengths, into) if b == k) <= capacity for k in range(n))
            for into in itertools.product(range(n), repeat=len(lengths))))
        place, offset = P.best_fit(lengths, capacity)
        assert P.least_sequences(lengths, capacity) <= fewest <= place.max() + 1
        assert all(lengths[place == k].sum() <= capacity for k in range(place.max() + 1))


def test_empty_table(spark, no_documents):
    assert P.pack_documents(no_documents, VOCABULARY).collect() == []
