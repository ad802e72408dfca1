"""Model features on long (member, day) series: lags, signed offsets,
min-max scaling and ordinal codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def offset_name(prefix: str, o: int) -> str:
    return f"{prefix}_{o}" if o >= 0 else f"{prefix}_m{-o}"


def add_lags(df: DataFrame, keys: Sequence[str], order: str, value: str, k: int,
             prefix: str = "lag") -> DataFrame:
    """lag_i = value i rows earlier of the same key (dense daily series: i days)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.select("*", *[F.lag(value, i).over(w).cast("double").alias(f"{prefix}_{i}")
                            for i in range(1, k + 1)])


def add_offsets(df: DataFrame, keys: Sequence[str], order: str, value: str,
                offsets: Sequence[int], prefix: str) -> DataFrame:
    """value at signed row offsets (positive = later) within each key."""
    w = Window.partitionBy(*keys).orderBy(order)
    cols = []
    for o in offsets:
        c = F.col(value) if o == 0 else (F.lead(value, o) if o > 0 else F.lag(value, -o)).over(w)
        cols.append(c.cast("double").alias(offset_name(prefix, o)))
    return df.select("*", *cols)


def minmax_stats(df: DataFrame, keys: Sequence[str], value: str, fit_filter) -> tuple[DataFrame, DataFrame]:
    """Per-key and global (lo, hi) of value over the rows selected by fit_filter."""
    fit = df.filter(fit_filter)
    per_key = fit.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    overall = fit.agg(F.min(value).alias("g_lo"), F.max(value).alias("g_hi"))
    return per_key, overall


def apply_minmax(df: DataFrame, keys: Sequence[str], value: str, per_key: DataFrame,
                 overall: DataFrame, out: str = "scaled") -> DataFrame:
    """Scale value to [0, 1] with its key's stats; keys without stats use the
    global ones and are flagged unseen.  A constant key scales to 0."""
    joined = (df.join(per_key, list(keys), "left").crossJoin(F.broadcast(overall))
              .withColumn("unseen", F.col("lo").isNull())
              .withColumn("lo", F.coalesce("lo", "g_lo"))
              .withColumn("hi", F.coalesce("hi", "g_hi"))
              .drop("g_lo", "g_hi"))
    rng = F.col("hi") - F.col("lo")
    return joined.withColumn(out, F.when(rng == 0, F.lit(0.0))
                             .otherwise((F.col(value) - F.col("lo")) / rng))


def invert_minmax(df: DataFrame, scaled: str, out: str) -> DataFrame:
    return df.withColumn(out, F.col(scaled) * (F.col("hi") - F.col("lo")) + F.col("lo"))


def fit_ordinal(fit: DataFrame, attribute: str) -> DataFrame:
    """Categories of one attribute, sorted by text, with 0-based codes."""
    cats = fit.select(F.col(attribute).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    return cats.select("_v", (F.row_number().over(Window.orderBy("_v")) - 1).alias("_code"))


def apply_ordinal(df: DataFrame, attribute: str, categories: DataFrame,
                  out: str | None = None) -> DataFrame:
    out = out or f"code_{attribute}"
    joined = df.join(F.broadcast(categories), F.col(attribute) == F.col("_v"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_code"), F.lit(-1)).cast("int")).drop("_v", "_code")
