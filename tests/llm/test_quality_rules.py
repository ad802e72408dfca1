from __future__ import annotations

import re
from collections import Counter

from sellcast.llm.quality_rules import document_quality, quality_rules, trusted_documents
from tests.llm.conftest import make

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_odd_rows(spark, odd_docs):
    eight = "a b c d e f g h"
    docs = odd_docs.unionByName(make(spark, [f"{eight} {eight}", eight, f"{eight} x {eight} y {eight[2:]} a b", "a\n\na\n \n#*", f"{eight} i"], 100))
    got = {r.doc_id: r for r in quality_rules(docs, docs.select("doc_id")).collect()}
    for r in docs.collect():
        assert [got[r.doc_id][c] for c in COUNTS] == brute(r.text), r.doc_id
        assert got[r.doc_id].base_failed == (brute(r.text)[0] < 20 or 100 * brute(r.text)[4] > 30 * brute(r.text)[0])


def test_empty(no_docs):
    assert quality_rules(no_docs, no_docs.select("doc_id")).count() == 0


def test_word_order_and_repeats_count(spark):
    words = [f"w{i}ing" for i in range(30)]
    said_often = [w for w in words[:6] for _ in range(5)]
    docs = make(spark, [" ".join(x) for x in (words, words[::-1], said_often) for _ in range(60)])
    kept = {r.doc_id for r in quality_rules(docs, docs.where("doc_id <= 60").select("doc_id")).where("kept").collect()}
    assert kept == set(range(1, 61))


def test_verdicts_agree_with_reviewers(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert trusted_documents(spark, sf001).count() == sum(labels.values())
    rows = [r for r in document_quality(spark, sf001).collect() if r.doc_id in labels]
    assert all(not r.kept for r in rows if r.base_failed)
    clean = [r.kept for r in rows if labels[r.doc_id] and not r.base_failed]
    poor = [not r.kept for r in rows if not labels[r.doc_id]]
    assert sum(clean) >= 0.99 * len(clean) and sum(poor) >= 0.9 * len(poor)
