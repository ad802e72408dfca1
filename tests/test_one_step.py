"""One-step models rolled over several days, and days covered by intervals."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellcast.operators.intervals import covered_days

FIRST = dt.date(2024, 1, 1)


def series_of(spark, values: dict[str, list[float | None]]):
    rows = [(k, FIRST + dt.timedelta(days=i), v, [float(i % 7)]) for k, vs in values.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "store string, day date, scaled double, known array<double>")


def test_covered_days_are_the_union_within_the_window(spark):
    rng, rows = random.Random(7), [("n", None, FIRST), ("n", FIRST, None), ("n", FIRST + dt.timedelta(days=5), FIRST)]
    for key in "ab":
        for _ in range(12):
            start = rng.randrange(-30, 60)
            rows.append((key, FIRST + dt.timedelta(days=start), FIRST + dt.timedelta(days=start + rng.randrange(-2, 9))))
    last = FIRST + dt.timedelta(days=40)
    expected = {(k, FIRST + dt.timedelta(days=i)) for k, a, b in rows if a and b for i in range(41) if a <= FIRST + dt.timedelta(days=i) <= b}
    found = [tuple(r) for r in covered_days(spark.createDataFrame(rows, "key string, a date, b date"), ["key"], "a", "b", F.lit(FIRST), F.lit(last)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
