"""Forecasting models beside the global one: linear sub-models per horizon step, a linear
rule rolled forward, and a small model per store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellcast.config import HORIZON_DAYS, LAGS_VALIDATION
from sellcast.operators.features import apply_minmax, invert_minmax, minmax_stats
from sellcast.operators.horizon import SEASONS, horizon_frame
from sellcast.operators.partitions import spread
from sellcast.plans.series import default_cut, dense_target, resolve_window, series_rows
from sellcast.sources.lake import Lake
from sellcast.sources.tables import Sources


# --------------------------------------------------------------------------
# direct per-step models and recursive rollout
# --------------------------------------------------------------------------
_COEF_SCHEMA = T.StructType([T.StructField("h", T.IntegerType()),
                             T.StructField("beta", T.ArrayType(T.DoubleType()))])


def fit_per_step(train: DataFrame, cols: list[str], ridge: float = 1e-6) -> DataFrame:
    """One ridge linear model per horizon step, from sufficient statistics.

    X'X and X'y are summed per step in one aggregation (partial sums map-side)
    and each step's small system is solved in a grouped pandas function.
    """
    xs = [F.lit(1.0)] + [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]
    n = len(xs)
    prods = []
    for i in range(n):
        for j in range(i, n):
            prods.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        prods.append(F.sum(xs[i] * F.col("y")).alias(f"xy_{i}"))
    moments = train.filter(F.col("y").isNotNull()).groupBy("h").agg(*prods)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            a = np.zeros((n, n))
            b = np.zeros(n)
            for i in range(n):
                b[i] = r[f"xy_{i}"]
                for j in range(i, n):
                    a[i, j] = a[j, i] = r[f"xx_{i}_{j}"]
            a += ridge * np.eye(n)
            out.append((int(r["h"]), np.linalg.solve(a, b).tolist()))
        return pd.DataFrame(out, columns=["h", "beta"])

    return moments.groupBy("h").applyInPandas(solve, _COEF_SCHEMA)


def predict_per_step(rows: DataFrame, coefs: DataFrame, cols: list[str]) -> DataFrame:
    xs = [F.lit(1.0)] + [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]
    joined = rows.join(F.broadcast(coefs), "h")
    pred = xs[0] * F.element_at("beta", 1)
    for i, x in enumerate(xs[1:], start=2):
        pred = pred + x * F.element_at("beta", i)
    return joined.withColumn("prediction", pred).drop("beta")


def rollout(anchors: DataFrame, hist: str, weights: Sequence[float], horizon: int) -> DataFrame:
    """Recursive rollout of y(t) = w0 + sum_i w_i y(t - i) inside one SQL
    expression: the state is the last k values (oldest first)."""
    k = len(weights) - 1
    init = F.struct(F.col(hist).cast("array<double>").alias("w"),
                    F.array().cast("array<double>").alias("p"))

    def step(acc, _):
        nxt = F.lit(weights[0])
        for i in range(1, k + 1):
            nxt = nxt + F.lit(weights[i]) * F.coalesce(F.element_at(acc["w"], k - i + 1), F.lit(0.0))
        return F.struct(F.concat(F.slice(acc["w"], 2, k), F.array(nxt)).alias("w"),
                        F.concat(acc["p"], F.array(nxt)).alias("p"))

    out = anchors.withColumn("_r", F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step))
    return out.select("store_code", "anchor", F.posexplode("_r.p").alias("_pos", "prediction")
                      ).select("store_code", "anchor", (F.col("_pos") + 1).cast("int").alias("h"),
                               "prediction")


def direct_forecast(spark: SparkSession, base: str, group: str = "LOJA", start=None, end=None,
                    origin: dt.date | None = None, horizon: int = HORIZON_DAYS,
                    lags: int = LAGS_VALIDATION) -> DataFrame:
    """Per-store forecast from one linear sub-model per step h = 1..H, each trained on
    every day before the origin that has a whole history `h` days earlier."""
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    origin = origin or default_cut(end)
    dense = dense_target(src, group, start, end).checkpoint()
    per_store, overall = minmax_stats(dense, ["store_code"], "target", F.col("day") < F.lit(origin))
    series = spread(apply_minmax(dense, ["store_code"], "target", per_store, overall).checkpoint(), series_rows(src, start, end), "store_code")
    lo = start + dt.timedelta(days=max(max(SEASONS), lags))
    cols = [f"lag_{i}" for i in range(1, lags + 1)] + [f"season_{s}" for s in SEASONS]
    train = horizon_frame(series, "store_code", "day", "scaled", horizon, lags, anchors=F.col("anchor").between(F.lit(lo), F.date_sub(F.lit(origin), 1)))
    coefs = fit_per_step(train.filter(F.col("day") < F.lit(origin)), cols)
    at = horizon_frame(series, "store_code", "day", "scaled", horizon, lags, anchors=F.col("anchor") == F.lit(origin))
    scales = series.groupBy("store_code").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    scaled = predict_per_step(at, coefs, cols).withColumnRenamed("prediction", "scaled")
    return invert_minmax(scaled.join(scales, "store_code"), "scaled", "prediction").select("store_code", "h", "day", "prediction")


DEFAULT_RECURSIVE_WEIGHTS = (0.0, 0.4, 0.2, 0.1, 0.1, 0.2)


def recursive_forecast(spark: SparkSession, base: str, group: str = "LOJA", start=None, end=None,
                       origin: dt.date | None = None, horizon: int = HORIZON_DAYS,
                       weights: Sequence[float] = DEFAULT_RECURSIVE_WEIGHTS) -> DataFrame:
    """Roll a fixed-weight linear one-step model H days from the origin, per
    store, each step feeding its prediction back as lag 1."""
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    origin = origin or default_cut(end)
    dense = dense_target(src, group, start, end)
    k = len(weights) - 1
    past = [F.max(F.when(F.col("day") == F.date_sub(F.lit(origin), i), F.col("target"))) for i in range(k, 0, -1)]
    anchors = (dense.filter(F.col("day").between(F.date_sub(F.lit(origin), k), F.lit(origin))).groupBy("store_code")
               .agg(F.array(*past).alias("_hist"), F.max("day").alias("anchor")).filter(F.col("anchor") == F.lit(origin)))
    rolled = rollout(anchors, "_hist", weights, horizon)
    return rolled.select("store_code", "h", F.date_add("anchor", F.col("h") - 1).alias("day"),
                         "prediction")


# --------------------------------------------------------------------------
# per-store models
# --------------------------------------------------------------------------
_PER_STORE_SCHEMA = T.StructType([
    T.StructField("store_code", T.StringType()), T.StructField("h", T.IntegerType()),
    T.StructField("day", T.DateType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("model", T.StringType())])


def per_store_models(spark: SparkSession, base: str, group: str = "LOJA", start=None, end=None,
                     origin: dt.date | None = None, horizon: int = HORIZON_DAYS,
                     lags: int = 7, lake: Lake | None = None) -> DataFrame:
    """Fit a small ridge autoregression on each store's own series (days
    before the origin) and roll it over the horizon.

    Stores with too short a series get no forecast; the table store_models_skipped names them.

    Each group is one store's daily series, bounded by the window length;
    the fit is a few numpy operations inside the group's task.
    """
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    origin = origin or default_cut(end)
    dense = dense_target(src, group, start, end).filter(
        F.col("day") < F.lit(origin))

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        y = pdf["target"].to_numpy(dtype=float)
        code = pdf["store_code"].iloc[0]
        days = [origin + dt.timedelta(days=i) for i in range(horizon)]
        if len(y) <= lags + 1:
            preds = np.full(horizon, np.nan)
        else:
            x = np.column_stack([np.ones(len(y) - lags)] +
                                [y[lags - i:len(y) - i] for i in range(1, lags + 1)])
            t = y[lags:]
            beta = np.linalg.solve(x.T @ x + 1e-3 * np.eye(lags + 1), x.T @ t)
            state = list(y[-lags:])
            preds = []
            for _ in range(horizon):
                nxt = beta[0] + sum(beta[i] * state[-i] for i in range(1, lags + 1))
                preds.append(max(nxt, 0.0))
                state.append(nxt)
            preds = np.array(preds)
        return pd.DataFrame({"store_code": code, "h": np.arange(1, horizon + 1, dtype="int32"),
                             "day": days, "prediction": preds, "model": "store_ar"})

    found = dense.groupBy("store_code").applyInPandas(fit_one, _PER_STORE_SCHEMA).checkpoint()
    short = F.col("prediction").isNull() | F.isnan("prediction")
    (lake or Lake(spark)).overwrite(found.filter(short).select("store_code").distinct(), "store_models_skipped", keys=["store_code"])
    return found.filter(~short)
