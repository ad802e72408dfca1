"""Vector codes against a plain version that compares every entry in whole."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from sellcast.llm.vector_codes import codebooks_sha256, compress, compressed_embeddings, nearest, walsh, with_label_error


def plain(rows, parts, entries, rounds):
    """{id: (code, error)} and codebooks of (id, vector) rows, by Python integers alone."""
    size = len(rows[0][1]) // parts
    cut = [[tuple(math.floor(1024 * x) for x in v[p * size:(p + 1) * size]) for _, v in sorted(rows)] for p in range(parts)]
    books = [column[:entries] for column in cut]

    def assign(p):
        return [min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(books[p])) for v in cut[p]]

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v, (_, i) in zip(cut[p], assign(p)):
                members.setdefault(i, []).append(v)
            books[p] = [tuple(sum(c) // len(members[i]) for c in zip(*members[i])) if i in members else e for i, e in enumerate(books[p])]
    final = [assign(p) for p in range(parts)]
    codes = {i: ("".join(f"{f[n][1]:02x}" for f in final), sum(f[n][0] for f in final)) for n, (i, _) in enumerate(sorted(rows))}
    return codes, books


def test_transform_keeps_distances_and_sorts_by_sign_changes():
    rows = np.random.default_rng(1).integers(-500, 500, (40, 5))
    found = walsh(rows)
    assert found.shape == (40, 8)
    assert (((found[:20] - found[20:]) ** 2).sum(1) == 8 * ((rows[:20] - rows[20:]) ** 2).sum(1)).all()
    assert (found[:, 0] == rows.sum(1)).all()


def test_nearest_takes_the_first_of_equals():
    entries = np.array([[9, 9, 9], [1, 2, 3], [1, 2, 3], [3, 2, 1]])
    chosen, distance = nearest(walsh(np.array([[1, 2, 3], [2, 2, 2], [9, 9, 8]])), walsh(entries))
    assert chosen.tolist() == [1, 1, 0] and distance.tolist() == [0, 2, 1]


def test_codes_match_the_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(rng.permutation(300), rng.normal(size=(300, 24)) + rng.integers(0, 3, (300, 1)))]
    rows += [(1000 + i, v) for i, (_, v) in enumerate(rows[:20])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("label", F.col("vec_id") % 3).repartition(5)
    codes, books = compress(frame, entries=32)
    expected, plain_books = plain(rows, 4, 32, 4)
    assert {r["id"]: (r["code"], r["error"]) for r in codes.collect()} == expected
    text = ",".join(str(x) for book in plain_books for entry in book for x in entry)
    assert codebooks_sha256(books) == hashlib.sha256(text.encode()).hexdigest()


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0], 1, "x"), (2, None, 1, "x"), (3, [1.0, None, 3.0, 4.0], 1, "x"), (4, [float("nan")] * 4, 1, "x"),
            (5, [float("-inf"), 0.0, 0.0, 0.0], 1, "x"), (6, [], 1, "x"), (7, [1.0], 2, "x"), (8, [0.5, 2.0, 3.0, 4.0], None, "x"),
            (8, [0.5, 2.0, 3.0, 4.0], None, "x"), (None, [-0.0001, 2.0, 3.0, 4.0], 1, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    codes, _ = compress(frame, entries=2, rounds=1)
    found = sorted(map(tuple, with_label_error(codes).collect()), key=str)
    assert [r[0] for r in found] == [1, 8, 8, None]
    nulls = [r for r in found if r[1] is None]
    assert all(r[4] == sum(n[3] for n in nulls) for r in nulls)
    empty, books = compress(frame.limit(0))
    assert empty.count() == 0 and books is None


def test_embeddings_of_the_test_tables(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    found = compressed_embeddings(spark, sf0001)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    rows = found.collect()
    expected, _ = plain([(r[0], r[1]) for r in table.select("vec_id", "embedding").collect()], 4, 256, 4)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in rows} == expected
