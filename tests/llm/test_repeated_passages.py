from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from sellcast.llm import repeated_passages
from sellcast.llm.repeated_passages import document_repeats, remove_repeats, repeated_spans
from sellcast.llm.suffixes import suffix_ranks
from tests.llm.conftest import make


def brute(texts, length):
    """Per text: removed runs and the bytes that stay."""
    often = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, int)
        for i in range(len(t) - length + 1):
            if often[t[i:i + length]] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        cut = np.cumsum(gone)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[0], cut, [0]]))).tolist()
        out.append((edges, bytes(np.frombuffer(t, np.uint8)[~cut])))
    return out


def odd_texts():
    draw = random.Random(9)

    def words(n):
        return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(n))

    shared = [words(60), words(25), words(90)]
    texts = [words(30) + draw.choice(shared) + words(20) + draw.choice(shared)[draw.randint(0, 30):] + words(5) for _ in range(40)]
    near = texts[0].split(" ")
    texts += [" ".join(draw.choice(["x", w]) if draw.random() < 0.02 else w for w in near) for _ in range(30)]
    return texts + ["th " * 300, "abc" * 500, shared[0], shared[0], "z" * 199, "z" * 200, "z" * 201, None, "", "short"]


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(make(spark, odd_texts(), 100))
    rows = docs.orderBy("doc_id").collect()
    want = {r.doc_id: w for r, w in zip(rows, brute([(r.text or "").encode() for r in rows], 200))}
    for r in remove_repeats(docs).collect():
        assert (r.bounds or [], bytes(r.kept)) == want[r.doc_id], r.doc_id
    assert remove_repeats(no_docs).count() == 0


def test_crowded_strings_are_compared_by_digest(spark):
    docs = make(spark, odd_texts()).selectExpr("doc_id AS key", "CAST(coalesce(text, '') AS binary) AS text")

    def covered(**options):
        return {(r.key, i) for r in repeated_spans(docs, 200, **options).collect() for i in range(r.start, r.stop)}
    assert covered(crowd=1) == covered()


def test_a_common_line_does_not_multiply_rows(spark, monkeypatch):
    draw = random.Random(4)

    def words(n):
        return " ".join(str(draw.randrange(10 ** 6)) for _ in range(n))

    line, made = words(14), []
    texts = [f"{words(60)} {line} {words(60)}" for _ in range(60)]
    docs = make(spark, texts).selectExpr("doc_id AS key", "CAST(text AS binary) AS text")

    def counted(df, write=repeated_passages.written):
        made.append((out := write(df)).count())
        return out
    monkeypatch.setattr(repeated_passages, "written", counted)
    assert repeated_spans(docs, 200, crowd=20).count() == 0
    assert max(made) <= 2 * made[0]


def test_all_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    want = brute([(r.text or "").encode() for r in rows], 200)
    for r, row, (edges, kept) in zip(document_repeats(spark, sf0001).orderBy("doc_id").collect(), rows, want):
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(row.text.encode()), len(row.text.encode()) - len(kept), len(edges) // 2)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_suffix_ranks():
    draw = np.random.default_rng(1)
    for _ in range(300):
        text = draw.integers(1, draw.integers(2, 6), draw.integers(0, 60))
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_ranks(text, 9)[order].tolist() == list(range(len(text)))
