from __future__ import annotations

from corpus_pipeline import STAGES, dissimilar_documents, distinct_documents
from sellcast.llm.common import written
from tests.llm.conftest import make


def test_stages_keep_clean_documents_and_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1").collect()}
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf0001))
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.collect()}
        if name == "quality rules":
            assert len(good & left) >= 0.85 * len(good)
        assert len(left) <= before
        before = len(left)
    packed = STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in packed.collect()} == left


def test_odd_rows(spark, odd_docs, no_docs, sf0001):
    for docs in (odd_docs, no_docs):
        for name, stage in STAGES:
            result = stage(spark, docs, sf0001)
            assert result.count() <= docs.count() or name == "packing"
            assert name == "packing" or result.columns == docs.columns


def test_copies_with_two_words_in_a_hundred_changed_are_dropped(spark, sf0001):
    words = [f"w{i}" for i in range(100)]
    changed = [f"new{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    docs = make(spark, [" ".join(words), " ".join(changed), " ".join(reversed(words))])
    assert {r.doc_id for r in dissimilar_documents(spark, docs, sf0001).collect()} == {1, 3}


def test_rows_with_repeated_and_missing_ids_are_told_apart(spark, sf0001):
    long = " ".join(f"w{i}" for i in range(100))
    near, other = long.replace("w50", "x"), " ".join(f"v{i}" for i in range(100))
    docs = make(spark, [long, other]).unionByName(make(spark, [long + " ", "mine alone"])).unionByName(make(spark, [long, "mine alone"], first=2))
    nameless = make(spark, [other, "nobody's", "nobody's", near]).selectExpr("CAST(NULL AS LONG) AS doc_id", *docs.columns[1:])
    left = distinct_documents(spark, docs.unionByName(nameless), sf0001)
    assert left.columns == docs.columns
    rows = sorted((r.doc_id or 0, r.text) for r in left.collect())
    assert rows == sorted([(1, long + " "), (2, other), (2, "mine alone"), (0, "nobody's"), (0, near)])
    assert sorted((r.doc_id or 0, r.text) for r in dissimilar_documents(spark, left, sf0001).collect()) == [r for r in rows if r != (0, near)]
