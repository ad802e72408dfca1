from __future__ import annotations

import hashlib

from sellcast.llm.exact_dedup import document_copies, exact_dedup

WHITE = str.maketrans("", "", " \t\n\x0b\x0c\r")


def brute(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault((text or "").translate(WHITE), []).append((-len(text or ""), doc))
    return {(doc, min(g)[1], len(g), doc == min(g)[1], hashlib.sha256(key.encode()).hexdigest())
            for key, g in groups.items() for _, doc in g}


def result(df):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_odd_rows(odd_docs):
    assert result(exact_dedup(odd_docs)) == brute([(r.doc_id, r.text) for r in odd_docs.collect()])


def test_tables_that_overflow_are_dealt_again(odd_docs):
    """A table that holds a single text at a time spills through several levels."""
    assert result(exact_dedup(odd_docs, table_bytes=1)) == result(exact_dedup(odd_docs))


def test_empty(no_docs):
    assert exact_dedup(no_docs).count() == 0


def test_null_id_loses(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "ab"), (None, "a  b")], "doc_id long, text string")
    rows = exact_dedup(docs.limit(2)).collect()
    assert {(r.doc_id, r.kept) for r in rows} == {(None, True), (5, False)}  # the longer text stays
    assert exact_dedup(docs.where("text != 'a  b'").selectExpr("doc_id", "'same' AS text")).where("kept").first().doc_id == 5


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert result(document_copies(spark, sf001)) == brute([(r.doc_id, r.text) for r in docs.collect()])
