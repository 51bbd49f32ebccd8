"""Near-duplicate components against brute force over small made-up documents."""

import itertools
import random
import re

import pytest

from ratewise.llm import near_duplicates as N
from ratewise.llm.components import connected_components


def brute_force(rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            parent[root(j)] = root(i)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[root(i)] = min(key, least.get(root(i), key))
    return sorted(((key, len(s), least.get(root(i), key)) for i, ((key, _), s) in enumerate(zip(rows, sets))), key=str)


def made_up_documents(seed):
    """Invented texts: copies with edits of many strengths, shared passages, blank and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 6, 40, 90]))]
        if rng.random() < 0.4:
            base = base[:10] + passage + base[10:]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3, 8])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy) if rng.random() < 0.2 else " ".join(copy).upper().replace("É", "é"))
    texts += ["", None, "  \t", "one", "ONE ", " ".join(passage), " ".join(passage), " ".join(passage * 400)]
    rng.shuffle(texts)
    return [*((i, t) for i, t in enumerate(texts)), (3, texts[3]), (3, "another text under a repeated id"), (None, texts[5])]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr("ratewise.llm.tables.BROADCAST_ROWS", 0 if seed == 2 else 1000)
    if seed == 3:  # without the links found through bands, the prefix join has to find every one
        calls = []
        monkeypatch.setattr(N, "_true_links", lambda *a, f=N._true_links: calls.append(1) or f(*a).where(str(len(calls) > 1)))
    rows = made_up_documents(seed)
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, node int, component string")
    got = sorted((tuple(r) for r in N.near_duplicate_components(docs).collect()), key=str)
    assert got == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert N.near_duplicate_components(docs).collect() == []


def test_prefix_join_finds_links_between_components(spark):
    """The prefix rule alone, over all pairs: no linked pair shares fewer matches than asked."""
    import numpy as np
    import pyarrow as pa
    rows = made_up_documents(5)
    sets = [s for s in N.shingle_sets(pa.array([t for _, t in rows]), 5) if len(s)]
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    common, often = tokens[counts > 2], counts[counts > 2].astype(float)
    chosen = [N.choose_prefix(s, N.text_counts(s, common, often), 80) for s in sets]
    assert len({need for _, need in chosen}) > 1
    for i, j in itertools.combinations(range(len(sets)), 2):
        shared = len(np.intersect1d(sets[i], sets[j]))
        if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
            assert len(np.intersect1d(chosen[i][0], chosen[j][0])) >= min(chosen[i][1], chosen[j][1])


def test_edits_that_are_not_near_enough_give_no_candidates(spark, monkeypatch):
    """Many strong edits of one made-up text: every pair shares most shingles, yet none has to be verified."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"{w}x{n}" if i in places else w for i, w in enumerate(base))
             for n in range(60) for places in [set(rng.sample(range(0, 150, 5), 5))]]
    seen = []
    monkeypatch.setattr(N, "_open_pairs", lambda *a, f=N._open_pairs: seen.append(f(*a)) or seen[0])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in N.near_duplicate_components(docs).collect()}
    assert got == {i: i for i in range(60)} and seen[0].count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "node long, other long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_texts_near_one_are_compared_in_several_cells(spark, monkeypatch):
    monkeypatch.setattr(N, "PAIRS_PER_CELL", 3)
    words = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join([*words[:59], f"edit{k}"])) for k in range(40)] + [(99, "far from all of them")]
    found = {r.doc_id: r.component_id for r in N.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**dict.fromkeys(range(40), 0), 99: 99}


def test_place_size_and_need_of_a_posting_fit_one_long(spark):
    most = (1 << N.PLACE_BITS) - 1
    rows = [(5, 0, 1), (most, most - 1, N.MOST_MATCHES)]
    df = spark.createDataFrame(rows, "n long, place int, need int")
    stand = N._stand(*(df[c] for c in df.columns))
    assert [tuple(r) for r in df.select(*N._size_place_need(stand)).collect()] == rows
