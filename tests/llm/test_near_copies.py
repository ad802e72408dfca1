from __future__ import annotations

import random
import re

import numpy as np

from sellcast.llm.components import components
from sellcast.llm.near_copies import document_groups, near_copies
from sellcast.llm.signature_tree import connect
from tests.llm.conftest import make


def shingles(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def brute(rows, percent=85, width=4):
    sets = {d: shingles(t, width) for d, t in rows}
    group = {d: d for d in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x
    docs = sorted(sets, key=lambda d: len(sets[d]))
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            if percent * len(sets[b]) > 100 * len(sets[a]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {(d, len(s), find(d)) for d, s in sets.items()}


def edited(draw, text, share):
    return " ".join(f"x{draw.randint(0, 10**6)}" if draw.random() < share else w for w in text.split(" "))


def texts():
    draw = random.Random(3)
    bases = [" ".join(f"w{draw.randint(0, 400)}" for _ in range(n)) for n in (60, 90, 200, 400)]
    return bases + [edited(draw, draw.choice(bases), draw.choice([0.005, 0.01, 0.03])) for _ in range(150)]


def result(df):
    return {(r.doc_id, r.n_shingles, r.component_id) for r in df.collect()}


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(make(spark, [*texts(), "One two\tTHREE", "one two three"], 100))
    want = brute([(r.doc_id, r.text) for r in docs.collect()])
    assert result(near_copies(docs)) == want
    assert near_copies(no_docs).count() == 0


def test_wider_shingles_and_lower_threshold(spark, odd_docs):
    docs = odd_docs.unionByName(make(spark, [*texts(), "one two three four", "One two three FOUR"], 100))
    want = brute([(r.doc_id, r.text) for r in docs.collect()], 80, 5)
    assert result(near_copies(docs, percent=80, width=5)) == want


def test_large_neighbourhoods_are_split(spark):
    docs = make(spark, texts())
    assert result(near_copies(docs, part=10)) == brute([(r.doc_id, r.text) for r in docs.collect()])


def test_signature_tree_matches_all_pairs():
    draw = np.random.default_rng(5)
    for _ in range(40):
        bases = [draw.integers(0, 1 << 60, draw.integers(5, 80), dtype=np.uint64) for _ in range(4)]
        sets = [np.unique(np.append(b[draw.random(len(b)) > 0.06], draw.integers(0, 1 << 60, draw.integers(1, 3), dtype=np.uint64)))
                for b in (bases[draw.integers(4)] for _ in range(60))]
        sizes = np.array([len(s) for s in sets])
        got = connect(np.concatenate(sets), np.cumsum(sizes) - sizes, 85)
        want = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j in range(i):
                both = len(np.intersect1d(a, sets[j]))
                if 100 * both >= 85 * (len(a) + len(sets[j]) - both):
                    x, y = want[i], want[j]
                    want = [min(x, y) if w in (x, y) else w for w in want]
        assert got.tolist() == want


def test_components_of_paths_and_rings(spark):
    links = [(i, i + 1) for i in range(20)] + [(30 + i, 30 + (i + 1) % 7) for i in range(7)] + [(50, 50), (61, 60)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 30 for i in range(31, 37)}, 61: 60}


def test_all_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert result(document_groups(spark, sf0001)) == brute([(r.doc_id, r.text) for r in rows])
