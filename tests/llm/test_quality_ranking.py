from __future__ import annotations

import zlib

import numpy as np

from sellcast.llm.quality_ranking import document_ranking, fit_pairs, fit_table, rank_quality, score_at


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = document_ranking(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for r in rows)
    tested = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert len(tested) > 50 and sum(a == b for a, b in tested) >= 0.93 * len(tested)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "doc_id % 2")
    assert all(0 <= r.score <= 1 for r in rank_quality(odd_docs, labels).collect())
    assert {r.score for r in rank_quality(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert rank_quality(no_docs, labels).count() == 0


def test_weights_order_the_pairs():
    draw = np.random.default_rng(2)
    x = draw.normal(size=(500, 3))
    worth = x @ [2.0, -1.0, 0.0]
    weights = fit_pairs(x[worth > 0], x[worth <= 0])
    assert weights[0] > 0 > weights[1] and abs(weights[2]) < 0.2 * weights[0]


def test_every_labelled_row_counts(spark):
    draw = np.random.default_rng(3)
    x = draw.uniform(size=(600, 3))
    good = x @ [2.0, -1.0, 0.5] + draw.normal(size=600) > 0.7
    rows = spark.createDataFrame([(bool(g), [float(v) for v in r]) for g, r in zip(good, x)], "good boolean, x array<double>")
    exact = fit_pairs(x[good], x[~good])
    assert np.allclose(fit_table(rows, x.min(axis=0), x.max(axis=0)), exact, rtol=1e-3, atol=1e-3)
    assert not np.allclose(fit_pairs(x[good][:-50], x[~good]), exact, rtol=1e-3, atol=1e-3)


def test_score_at_a_rank(spark):
    values = [0.5] * 40 + [float(v) for v in np.random.default_rng(4).normal(size=3000)] + [1e6]
    scores = spark.createDataFrame([(v,) for v in values], "score double")
    assert all(abs(score_at(scores, k) - sorted(values)[k]) < 1e-9 for k in (0, 1500, 2120, 3040))
