"""Calendars and dense grids."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _date_lit(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d)).cast("date")


def calendar(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per day from start to end inclusive (empty when end < start).

    The row count is bounded by the window length, so it is safe to
    broadcast against fact-sized tables.
    """
    s, e = _date_lit(start), _date_lit(end)
    return (spark.range(1)
            .select(F.explode(F.when(s <= e, F.sequence(s, e))).alias(name)))


def calendar_columns(day: str = "day") -> list[Column]:
    """Weekday and ISO week as places on a circle, so that the last lies beside the
    first, and a flag for each quarter."""
    out = []
    for name, place, length in (("dow", F.weekday(day), 7), ("week", F.weekofyear(day) - 1, 52)):
        angle = place * (2 * math.pi / length)
        out += [F.round(F.sin(angle), 6).alias(f"{name}_sin"), F.round(F.cos(angle), 6).alias(f"{name}_cos")]
    return out + [(F.quarter(day) == q).cast("int").alias(f"quarter_{q}") for q in range(1, 5)]


CALENDAR_COLUMNS = ["dow_sin", "dow_cos", "week_sin", "week_cos", *(f"quarter_{q}" for q in range(1, 5))]


def month_starts(spark: SparkSession, first, last, name: str = "month") -> DataFrame:
    """First day of every month from the month of `first` to that of `last`."""
    s, e = F.trunc(_date_lit(first), "MM"), F.trunc(_date_lit(last), "MM")
    return (spark.range(1)
            .select(F.explode(F.when(s <= e, F.sequence(s, e, F.expr("interval 1 month"))))
                    .alias(name)))


def labels(spark: SparkSession, values: Sequence[str], name: str) -> DataFrame:
    """A fixed list of labels as a one-column frame."""
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def dense_grid(days: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Every day crossed with every member and every group.

    `days` and `groups` are small, parameter-bounded frames and are
    broadcast; the member side keeps its partitioning, so the product is
    generated inside each member task without a shuffle.
    """
    return members.crossJoin(F.broadcast(days)).crossJoin(F.broadcast(groups))
