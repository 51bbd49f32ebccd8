"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ratewise.llm import phrases
from ratewise.llm.phrases import count_phrases, enumerate_phrases, mine_collocations


def plain_counts(rows, longest):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts, total


def plain_collocations(rows, least, best):
    out = []
    counts, total = plain_counts(rows, 4)
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_phrases_of_one_index():
    draw = random.Random(3)
    for _ in range(100):
        codes = [0, *(draw.randrange(4) for _ in range(draw.randint(0, 40))), 0]
        expected = Counter(tuple(codes[i:i + n]) for n in range(1, 6) for i in range(len(codes) - n + 1) if 0 not in codes[i:i + n])
        found = {}
        for level in enumerate_phrases(np.array(codes, np.int64), 5, lambda a, b: np.ones(len(a), bool)):
            found |= {tuple(int(x[i]) for x in level.words): int(c) for i, c in enumerate(level.counts) if c}
        assert found == expected


def rows_of(seed, n):
    draw = random.Random(seed)
    words = ["New", "york", "city", "the", "of", "Éa", "éa", "a b", "x-1"]
    return [(draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ", ", "\n", ". "])
                                                      for _ in range(draw.randint(0, 60)))) for _ in range(n)]


def test_collocations_match_plain_counting(spark, monkeypatch):
    rows = [*rows_of(5, 150), ("en", None), (None, ""), ("en", "..."), ("fr", "new york " * 3000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, length int, phrase string")
    for least, best in ((3, 1000), (20, 7)):
        found = mine_collocations(docs, least=least, best=best)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, best)


def test_small_shards_and_a_full_bitmap_change_nothing(spark, monkeypatch):
    rows = rows_of(6, 100)
    docs = spark.createDataFrame(rows, "lang string, text string")
    expected = plain_counts(rows, 3)[0]
    expected = {(lang, " ".join(p)): c for lang, f in expected.items() for p, c in f.items() if c >= 5}
    monkeypatch.setattr(phrases, "LEAST_BITS", 15)
    monkeypatch.setattr(phrases, "MOST_BITS", 15)
    found = count_phrases(docs, longest=3, least=5, shard_bytes=300).where("length > 0")
    assert {(r.lang, r.phrase): r["count"] for r in found.collect()} == expected


def test_empty_table(spark, no_documents):
    assert mine_collocations(no_documents, lang_col="source").count() == 0
