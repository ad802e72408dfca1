"""Wavelet matrices against plain searches, and token files against the tokenizer."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellcast.llm.token_files import count_token, find_token, read_documents, stored_documents, write_tokens
from sellcast.llm.wavelet import WaveletMatrix
from tests.llm.conftest import make


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size, most", [(0, 1), (1, 1), (511, 2), (512, 9), (513, 1000), (5000, 60_000)])
def test_wavelet_matrix_answers_as_the_plain_sequence(size, most):
    numbers = np.random.default_rng(size).integers(0, most, size).astype(np.uint32)
    matrix = WaveletMatrix.of(numbers)
    assert (matrix.numbers() == numbers).all()
    assert (matrix.at(np.arange(size)) == numbers).all()
    for number in {*numbers[:5].tolist(), 0, most + 5, 1 << 20}:
        assert matrix.places(number).tolist() == np.flatnonzero(numbers == number).tolist()
        assert matrix.count(number, size // 3, size // 2) == (numbers[size // 3:size // 2] == number).sum()


def expected_ids(texts, end=2):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


def test_files_hold_every_document(spark, odd_docs, lake_dir):
    path = f"{lake_dir}/{uuid.uuid4().hex}"
    write_tokens(odd_docs.repartition(3), path, tokenizer_file(), shard_tokens=500)
    ids = expected_ids([r["text"] for r in odd_docs.orderBy("doc_id").collect()])
    rows = read_documents(spark, path).orderBy("doc_id").collect()
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == ids
    assert [r["start"] for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    assert spark.read.parquet(path).count() > 1
    token = ids[4][3]
    assert sorted(map(tuple, find_token(spark, path, token).collect())) == [
        (n, i) for n, row in enumerate(ids, 1) for i, x in enumerate(row) if x == token]
    assert count_token(spark, path, token) == sum(row.count(token) for row in ids)
    assert count_token(spark, path, 50_000) == 0


def test_empty_table_and_rows_without_id(spark, no_docs, lake_dir):
    path = f"{lake_dir}/{uuid.uuid4().hex}"
    write_tokens(no_docs, path, tokenizer_file())
    assert read_documents(spark, path).count() == 0 and count_token(spark, path, 2) == 0
    docs = make(spark, ["b", "a", "c"]).withColumn("doc_id", F.when(F.col("text") != "c", F.lit(None)).otherwise(F.col("doc_id")))
    write_tokens(docs, path + "x", tokenizer_file())
    rows = read_documents(spark, path + "x").orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in rows] == [(None, 0), (None, 2), (3, 4)]


def test_all_documents_are_read_back(spark, sf0001):
    rows = stored_documents(spark, sf0001).orderBy("doc_id").collect()
    texts = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()]
    assert [r["n_tokens"] for r in rows] == [len(x) for x in expected_ids(texts)]
    assert [r["start"] for r in rows] == np.cumsum([0, *[r["n_tokens"] for r in rows[:-1]]]).tolist()
