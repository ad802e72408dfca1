"""Interval expansion and latest-version selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def expand_days(df: DataFrame, start: str, end: str, out: str = "day") -> DataFrame:
    """One row per day of [start, end] for every input row.

    Rows with a null bound or end before start give no row; there is no cap
    on the length.  Each row's days are generated inside its own task, so the
    expansion needs no join and no shuffle.
    """
    valid = df.filter(F.col(start).isNotNull() & F.col(end).isNotNull()
                      & (F.col(end) >= F.col(start)))
    return valid.withColumn(out, F.explode(F.sequence(F.col(start), F.col(end))))


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column]) -> DataFrame:
    """The first row of each key under a total order (e.g. newest version).

    `order` lists sort expressions, most significant first; ties beyond it
    are broken by every remaining column so the survivor is deterministic.
    One shuffle by the key.
    """
    rest = [F.col(f"`{c}`").desc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *rest)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def covered_days(intervals: DataFrame, keys: Sequence[str], start: str, end: str, first: Column, last: Column,
                 out: str = "day") -> DataFrame:
    """Each day of [first, last] that an interval of a key covers, once.

    Intervals are cut to the window and kept once per key and first day, so a key's rows
    are bounded by the window; each then gives only the days that earlier ones leave.
    Null and reversed intervals cover nothing.
    """
    cut = (intervals.filter(F.col(start) <= F.col(end))
           .select(*keys, F.greatest(F.col(start), first).alias("_from"), F.least(F.col(end), last).alias("_to"))
           .filter("_from <= _to").groupBy(*keys, "_from").agg(F.max("_to").alias("_to")))
    earlier = F.max("_to").over(Window.partitionBy(*keys).orderBy("_from").rowsBetween(Window.unboundedPreceding, -1))
    left = cut.withColumn("_from", F.greatest("_from", F.date_add(earlier, 1))).filter("_from <= _to")
    return left.select(*keys, F.explode(F.sequence("_from", "_to")).alias(out))
