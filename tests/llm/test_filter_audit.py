"""The filter audit against a version that applies every order to every document."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from sellcast.llm.filter_audit import FILTERS, document_filter_audit, filter_audit, position_counts


def plain_audit(docs, labels):
    """{(part, order, step): figures} of (doc_id, text, part) rows by applying the filters one after another."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))

    def fails(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {n for n, bad in zip(FILTERS, (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), first[text] < i)) if bad}

    parts = defaultdict(list)
    for i, text, part in docs:
        parts[part or ""].append((fails(i, text), *labels.get(i, (0, 0))))
    out, removed_by = {}, defaultdict(int)
    for part, rows in parts.items():
        for order in map("".join, permutations(FILTERS)):
            left = rows
            for step, name in enumerate(order, 1):
                gone, kept = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                failing = sum(name in r[0] for r in rows)
                out[part, order, step] = [len(kept), len(gone), failing - len(gone), sum(r[0] == {name} for r in rows),
                                          sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)]
                removed_by[part, name] += len(gone)
                left = kept
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def found_audit(frame):
    return {(r[0], r[1], r[2]): tuple(r[3:]) for r in frame.collect()}


def test_carry_save_counts():
    for size in (0, 1, 2, 3, 10, 1000):
        words = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
        assert position_counts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def test_odd_documents(spark):
    many = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", " \n", "a a a a", many, many, many + " #", "A" * 50 + many, "x " * 400, "Ünï " * 300, many, "tie", "tie"]
    docs = [(i, t, "en" if i % 3 else None) for i, t in enumerate(texts)]
    labels = {4: (1, 0), 5: (1, 1), 8: (0, 1), 11: (None, None)}
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, lang string, failed int").repartition(4)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    assert found_audit(filter_audit(frame, marks)) == plain_audit(docs, labels)
    assert filter_audit(frame.limit(0), marks).count() == 0


def test_rows_without_id_and_repeated_rows_are_no_copies(spark):
    frame = spark.createDataFrame([(None, "same", "en"), (None, "same", "en"), (1, "same", "en"), (1, "same", "en"), (2, "same", "en")],
                                  "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filter_audit(frame, marks).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row["kept"], row["removed"]) == (4, 1)


def test_all_documents(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r[0]: (r[1], r[2]) for r in spark.read.parquet(f"{sf0001}/labels.parquet").select("doc_id", "quality", "toxic").collect()}
    assert found_audit(document_filter_audit(spark, sf0001)) == plain_audit(docs, labels)
