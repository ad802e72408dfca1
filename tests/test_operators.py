"""Operator edge cases on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellcast.functions.columns import (
    municipality_from_calendar_id, parse_yyyymmdd, smape_term, store_key, whole_number,
)
from sellcast.operators.asof import asof_lookup
from sellcast.operators.features import apply_minmax, apply_ordinal, fit_ordinal, minmax_stats
from sellcast.operators.fill import carry_forward_back, hierarchical_fill, interpolate_linear
from sellcast.operators.intervals import expand_days, latest_per_key
from sellcast.operators.reshape import melt_numeric
from sellcast.plans.models import fit_per_step, predict_per_step, rollout
from sellcast.sources.lake import Lake

D = dt.date


def test_column_cleaning(spark):
    df = spark.createDataFrame(
        [(" 1000.0", "000123", "20240229", "BR123"), ("1001", "123", "20240230", "BRX1"),
         ("12.0.0", " ", "2024013", "US1"), (None, "12.5", None, " BR0042 "),
         ("1002 ", "9" * 25, "20241231", "BR")],
        "s string, p string, d string, c string")
    got = df.select(store_key("s").alias("s"), whole_number("p").alias("p"),
                    parse_yyyymmdd("d").alias("d"), municipality_from_calendar_id("c").alias("c")).collect()
    assert [r.s for r in got] == ["1000", "1001", "12.0", None, "1002"]
    assert [r.p for r in got] == [123, 123, None, None, None]
    assert [r.d for r in got] == [D(2024, 2, 29), None, None, None, D(2024, 12, 31)]
    assert [r.c for r in got] == ["123", None, None, "0042", None]


def test_smape_term(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 5.0), (10.0, 10.0), (-5.0, 5.0)], "a double, p double")
    got = [r[0] for r in df.select(smape_term("a", "p")).collect()]
    assert got == [0.0, 200.0, 0.0, 200.0]


def test_expand_days_rejects_bad_intervals(spark):
    df = spark.createDataFrame(
        [(1, D(2024, 1, 1), D(2024, 1, 3)), (2, D(2024, 1, 5), D(2024, 1, 5)),
         (3, D(2024, 1, 9), D(2024, 1, 8)), (4, None, D(2024, 1, 8)), (5, D(2024, 1, 1), None),
         (6, D(2023, 1, 1), D(2024, 12, 31))],
        "id int, s date, e date")
    got = expand_days(df, "s", "e").groupBy("id").count().orderBy("id").collect()
    assert [(r.id, r["count"]) for r in got] == [(1, 3), (2, 1), (6, 731)]


def test_latest_per_key_is_deterministic(spark):
    ts = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, ts, "a", 1), (1, ts, "b", 2), (1, ts - dt.timedelta(days=1), "z", 3), (2, None, "x", 4),
         (2, ts, None, 5)], "k int, u timestamp, d string, v int")
    got = latest_per_key(df, ["k"], [F.col("u").desc_nulls_last(), F.col("d").desc_nulls_last()])
    assert sorted((r.k, r.v) for r in got.collect()) == [(1, 2), (2, 5)]


def _cells(spark, rows):
    schema = ("store string, day date, ch string, type string, sub string, dist string, "
              "own double, has boolean")
    return spark.createDataFrame(rows, schema)


def test_hierarchical_fill_levels(spark):
    d = D(2024, 1, 1)
    rows = [
        ("a", d, "L", "T", "s1", "d1", -3.0, True),    # negative own value stays
        ("b", d, "L", "T", "s1", "d1", None, False),   # peers in s1: -3 -> median 0 after floor
        ("c", d, "L", "T", "s2", "d1", 10.0, True),
        ("e", d, "L", "T", "s2", "d1", 20.0, True),
        ("f", d, "L", "T", "s3", "d1", None, False),   # no subdistrict peers -> district median
        ("g", d, "L", "T", None, None, None, False),   # null areas match nothing
        ("h", d, "L", "T2", "s2", "d1", None, False),  # alone in its type
        ("i", d, "L", "T", None, "d1", 5.0, True),
        ("j", d, "L", "T", None, None, 7.0, True),     # null-area peer must not fill g
        ("k", d, "L", "T", "s2", "d1", None, False),   # even count 10, 20 -> 15
    ]
    out = hierarchical_fill(_cells(spark, rows), "own", "has", ["ch", "type", "day"],
                            [("subdistrict", "sub"), ("district", "dist")])
    got = {r.store: (r.value, r.fill_level) for r in out.collect()}
    assert got["a"] == (-3.0, "own")
    assert got["b"] == (0.0, "subdistrict")
    assert got["k"] == (15.0, "subdistrict")
    assert got["f"] == (7.5, "district")   # district d1: -3, 10, 20, 5 -> (5 + 10) / 2
    assert got["g"] == (None, "none")
    assert got["h"] == (None, "none")


def test_carry_forward_back_never_crosses_keys(spark):
    df = spark.createDataFrame(
        [("x", 1, None), ("x", 2, 5.0), ("x", 3, None), ("x", 4, 7.0), ("y", 1, None), ("y", 2, None),
         ("z", 1, 1.0)], "k string, t int, v double")
    got = {(r.k, r.t): r.v for r in carry_forward_back(df, ["k"], "t", "v").collect()}
    assert got == {("x", 1): 5.0, ("x", 2): 5.0, ("x", 3): 5.0, ("x", 4): 7.0,
                   ("y", 1): None, ("y", 2): None, ("z", 1): 1.0}


def test_interpolate_linear(spark):
    df = spark.createDataFrame(
        [("a", D(2024, 1, 1), 0.0), ("a", D(2024, 1, 5), 8.0), ("b", D(2024, 1, 3), 1.0)],
        "k string, day date, v double")
    got = {(r.k, r.day.day): r.value for r in interpolate_linear(df, ["k"], "day", "v").collect()}
    assert got == {("a", 1): 0.0, ("a", 2): 2.0, ("a", 3): 4.0, ("a", 4): 6.0, ("a", 5): 8.0,
                   ("b", 3): 1.0}


def test_asof_lookup_ties_and_earlier_days(spark):
    t = dt.datetime
    spine = spark.createDataFrame(
        [("a", t(2024, 1, 2, 23, 59, 59)), ("a", t(2024, 1, 1, 10)), ("b", t(2024, 1, 1, 12)),
         ("c", t(2024, 1, 3))], "k string, at timestamp")
    feats = spark.createDataFrame(
        [("a", t(2024, 1, 1, 9), 1.0), ("a", t(2024, 1, 2, 23, 59, 59), 2.0),
         ("a", t(2024, 1, 3), 3.0), ("b", t(2024, 1, 1, 13), 9.0)], "k string, ft timestamp, v double")
    got = {(r.k, r.at): r.value for r in asof_lookup(spine, feats, ["k"], "at", "ft", "v").collect()}
    assert got[("a", t(2024, 1, 2, 23, 59, 59))] == 2.0   # same instant counts
    assert got[("a", t(2024, 1, 1, 10))] == 1.0
    assert got[("b", t(2024, 1, 1, 12))] is None          # only a later feature
    assert got[("c", t(2024, 1, 3))] is None


def test_minmax_constant_and_unseen(spark):
    df = spark.createDataFrame(
        [("a", 1, 2.0), ("a", 2, 4.0), ("a", 3, 6.0), ("c", 1, 5.0), ("c", 2, 5.0), ("u", 9, 3.0)],
        "s string, t int, y double")
    per, overall = minmax_stats(df, ["s"], "y", F.col("t") < 3)
    got = {(r.s, r.t): (r.scaled, r.unseen) for r in apply_minmax(df, ["s"], "y", per, overall).collect()}
    assert got[("a", 3)] == (2.0, False)
    assert got[("c", 1)] == (0.0, False)
    assert got[("u", 9)][1] is True and math.isclose(got[("u", 9)][0], 1 / 3)


def test_ordinal_unseen_and_null(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("a",), (None,)], "v string")
    rows = spark.createDataFrame([("x", "a"), ("y", "b"), ("z", "q"), ("w", None)], "id string, v string")
    got = {r.id: r.code_v for r in apply_ordinal(rows, "v", fit_ordinal(fit, "v")).collect()}
    assert got == {"x": 0, "y": 1, "z": -1, "w": -1}


def test_melt_ignores_flags_and_casts(spark):
    from decimal import Decimal
    schema = T.StructType([
        T.StructField("day", T.DateType()), T.StructField("b", T.ByteType()),
        T.StructField("f", T.BooleanType()), T.StructField("d", T.DecimalType(10, 2)),
        T.StructField("i", T.IntegerType()), T.StructField("s", T.StringType())])
    df = spark.createDataFrame([(D(2024, 1, 1), 1, True, Decimal("1.50"), None, "x")], schema)
    got = sorted((r.metric, r.value) for r in melt_numeric(df, ["day"]).collect())
    assert got == [("d", 1.5)]


def test_failed_overwrite_keeps_previous_version(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    lake.overwrite(spark.createDataFrame([(1,)], "x int"), "t")
    bad = spark.createDataFrame([("1",), ("oops",)], "s string").select(
        F.assert_true(F.col("s") != "oops").alias("x"))
    with pytest.raises(Exception):
        lake.overwrite(bad, "t")
    assert [r.x for r in lake.read("t").collect()] == [1]


def test_append_widens_schema(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    lake.append(spark.createDataFrame([(1, "a")], "id int, s string"), "app")
    out = lake.append(spark.createDataFrame([(2, "b", 5)], "id int, s string, extra int"), "app")
    assert out.columns == ["id", "s", "extra"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", None), (2, "b", 5)]


def test_rollout_matches_recursion(spark):
    w = [1.0, 0.5, 0.25]
    df = spark.createDataFrame([("s", D(2024, 1, 1), [2.0, 4.0])], "store_code string, anchor date, h array<double>")
    got = [r.prediction for r in rollout(df, "h", w, 4).orderBy("h").collect()]
    hist, want = [2.0, 4.0], []
    for _ in range(4):
        nxt = w[0] + w[1] * hist[-1] + w[2] * hist[-2]
        want.append(nxt)
        hist.append(nxt)
    assert got == pytest.approx(want)


def test_per_step_models_recover_linear_targets(spark):
    rows = [(h, float(x), float(z), 3.0 + h * x - 2.0 * z) for h in (1, 2) for x in range(6) for z in range(4)]
    df = spark.createDataFrame(rows, "h int, x double, z double, y double")
    coefs = fit_per_step(df, ["x", "z"])
    pred = predict_per_step(df, coefs, ["x", "z"]).collect()
    assert max(abs(r.prediction - r.y) for r in pred) < 1e-6
