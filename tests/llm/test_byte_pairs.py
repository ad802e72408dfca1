from __future__ import annotations

import os
import random
import struct

import pytest
import tiktoken

from sellcast.llm.byte_pairs import SPLIT, decode_documents, document_round_trip, encode_documents, merge_word, parse_ranks


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, encoding="ascii") as file:
        return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=parse_ranks(file.read()), special_tokens={})


def test_odd_rows(odd_docs, no_docs, rank_file, library):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in decode_documents(encode_documents(odd_docs, rank_file), rank_file).collect():
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.ids == struct.pack(f"<{len(ids)}I", *ids) and r.decoded == texts[r.doc_id].encode()
    assert encode_documents(no_docs, rank_file).count() == 0


def test_words_merge_as_the_library_does(rank_file, library):
    with open(rank_file, encoding="ascii") as file:
        ranks = parse_ranks(file.read())
    draw = random.Random(4)
    for _ in range(2000):
        word = "".join(draw.choice("aeéinstñ中 ") for _ in range(draw.randint(1, 12))).encode()
        assert merge_word(word, ranks) == library._core_bpe.encode_single_piece(word)


def test_all_documents(spark, sf001, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_round_trip(spark, sf001).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {d: len(library.encode_ordinary(t)) for d, t in texts.items()}
