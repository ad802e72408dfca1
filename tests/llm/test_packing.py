from __future__ import annotations

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from sellcast.llm.encoder import file_encoder
from sellcast.llm.packing import fullest, pack_documents, packed_documents, plan_sequences


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(df, docs, tokenizer_file, capacity=2048):
    """Every token of every document once, in gapless sequences within capacity."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    rows = df.collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(struct.pack(f"<{len(part)}I", *part)) == r.ids_crc32
    assert set(pieces) == set(ids)
    for doc, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) == len(ids[doc])
        assert all(r.length == capacity for r in own[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences), sum(map(len, ids.values()))


def test_odd_rows(odd_docs, tokenizer_file):
    check(pack_documents(odd_docs, tokenizer_file, capacity=64), odd_docs, tokenizer_file, 64)


def test_empty(no_docs, tokenizer_file):
    assert pack_documents(no_docs, tokenizer_file).count() == 0


def test_all_documents(spark, sf001, tokenizer_file):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    made, tokens = check(packed_documents(spark, sf001), docs, tokenizer_file)
    assert made <= tokens / 2048 * 1.01 + 1


def test_fullest_matches_brute_force():
    draw = random.Random(5)
    for _ in range(200):
        supply = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(5)}
        target, sums = draw.randint(1, 60), {0}
        for length, n in supply.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = fullest(target, supply)
        assert all(n <= supply[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= target)


def test_plan_places_every_piece_once():
    histogram = {7: 5, 5: 9, 3: 40, 10: 2}
    places = plan_sequences(histogram, 10)
    for length, n in histogram.items():
        ranks = sorted((first, k) for x, first, k, *_ in places if x == length)
        assert [r[0] for r in ranks] == [sum(k for _, k in ranks[:i]) for i in range(len(ranks))]
        assert sum(k for _, k in ranks) == n


def test_encoder_matches_the_tokenizer(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encode = file_encoder(file.read(), most=50)
    tokenizer, draw = Tokenizer.from_file(tokenizer_file), random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choice(["a", "don't", "é", " ", "  ", "\n", "\t", " ", "　", "7", "!", "'s", "\x1c", "中"])
                       for _ in range(draw.randint(0, 14)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids), repr(text)


def test_words_of_a_large_vocabulary_are_encoded_once(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encode = file_encoder(file.read())
    text = " ".join(f"w{i:x}" for i in range(150_000))
    first = encode(text)
    kept, encode.after_blank.encode = encode.after_blank.encode, None  # a word that is encoded again fails
    try:
        assert encode(text) == first
    finally:
        encode.after_blank.encode = kept


def test_known_words_are_not_encoded_again_for_other_signs_and_lines(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encode = file_encoder(file.read(), most=1000)
    encode("some words, then others\nof them. ")
    kept, encode.after_blank.encode = encode.after_blank.encode, None  # a word that is encoded again fails
    try:
        ids = Tokenizer.from_file(tokenizer_file).encode(text := "some words. words, then\nof others.", add_special_tokens=False).ids
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    finally:
        encode.after_blank.encode = kept


def test_many_lines_without_a_blank(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encode = file_encoder(file.read())
    text = "\n".join(["word", "7,", "é", "", "a\tb"] * 1000 + ["end"] * 3000)
    ids = Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids
    assert encode(text) == struct.pack(f"<{len(ids)}I", *ids)
