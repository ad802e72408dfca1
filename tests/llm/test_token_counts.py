from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from sellcast.llm.token_counts import apply_edits, build, count_trees, leaves, masking_effect, recount


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_edits_match_a_full_count(count):
    draw = random.Random(6)

    def words(n):
        return "".join(draw.choice(["ab", " the", " ", "\n", " é", "'s", " 12", "ing", "  "]) for _ in range(n))

    for _ in range(300):
        text = words(draw.randint(0, 40))
        starts = leaves(text, 5)
        tree = build([count(text[a:b]) for a, b in zip(starts, [*starts[1:], len(text)])])
        for _ in range(3):  # later edits meet the tree that earlier ones left
            places = sorted(draw.randint(0, len(text)) for _ in range(2 * draw.randint(0, 3)))
            edits = [(a, b, words(draw.randint(0, 3))) for a, b in zip(places[::2], places[1::2])]
            text, encoded = apply_edits(text, starts, tree, edits, count)
            assert tree[1] == count(text) and starts == sorted(starts) and (encoded == 0 or edits)


def test_odd_rows(odd_docs, no_docs, tokenizer_file, count):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    edited = odd_docs.selectExpr("text", "array(struct(0 AS start, 1 AS end, 'zz' AS new)) AS edits").where("length(text) > 1")
    for r in recount(count_trees(odd_docs, tokenizer_file), edited, tokenizer_file).collect():
        text = texts[r.doc_id]
        assert r.n_tokens == count(text)
        assert r.n_tokens_after == (count("zz" + text[1:]) if len(text) > 1 else r.n_tokens)
    assert recount(count_trees(no_docs, tokenizer_file), edited, tokenizer_file).count() == 0


def test_all_documents(spark, sf001, count):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = masking_effect(spark, sf001).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {d: count(t) for d, t in texts.items()}
    assert any(r.n_edits and r.n_encoded < len(texts[r.doc_id]) for r in rows)
