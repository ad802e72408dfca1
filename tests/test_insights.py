"""Promotion uplift and delivered forecasts against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from sellcast.plans.insights import build_delivered_accuracy, build_promotion_uplift

START, END = dt.date(2024, 1, 3), dt.date(2024, 3, 20)


def test_promotion_uplift_matches_a_day_by_day_version(spark):
    rng, days = random.Random(4), [START + dt.timedelta(days=i) for i in range(-20, 100)]
    sales = {(p, d): float(rng.randrange(1, 50)) for p in range(1, 7) for d in days if START <= d <= END and rng.random() < 0.5}
    intervals = [(p, d, d + dt.timedelta(days=rng.randrange(-1, 9))) for p in range(1, 6) for d in rng.sample(days, 3)] + [(6, days[0], days[-1])]
    families = {1: "A", 2: "A", 3: "B", 4: "B", 6: "B"}
    promoted = {(p, d) for p, a, b in intervals for d in days if a <= d <= b}
    weeks = {(p, d - dt.timedelta(days=d.weekday())) for p, d in promoted}
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for p, day in promoted:
        if START <= day <= END:
            usual = [sales.get((p, d), 0.0) for d in days if START <= d <= END and d.weekday() == day.weekday() and (p, d - dt.timedelta(days=d.weekday())) not in weeks]
            row = expected[families.get(p, "NAO INFORMADO"), day]
            if usual:
                row[0], row[2], row[3] = row[0] + 1, row[2] + sales.get((p, day), 0.0), row[3] + sum(usual) / len(usual)
            else:
                row[1] += 1
    found = build_promotion_uplift(spark.createDataFrame([(*k, v) for k, v in sales.items()], "product long, day date, value double"),
                                   spark.createDataFrame(intervals, "product long, start date, end date"),
                                   spark.createDataFrame(list(families.items()), "product long, family string"), START, END).collect()
    assert len(found) == len(expected)
    for r in found:
        products, without, value, baseline = expected[r.family, r.day]
        assert (r.products, r.no_baseline) == (products, without)
        assert (r.sales, r.baseline, r.uplift) == (pytest.approx((value, baseline, value - baseline)) if products else (None, None, None))


def test_delivered_accuracy_by_lead_week(spark):
    run = dt.date(2024, 1, 29)
    rows = [("a", run, run + dt.timedelta(days=i), 10.0) for i in (0, 6, 7, 34, 60)]
    actual = [("a", run + dt.timedelta(days=i), 10.0 + i) for i in range(35)]
    found = build_delivered_accuracy(spark.createDataFrame(rows + rows[:2], "store_code string, run_date date, forecast_day date, prediction double"),
                                     spark.createDataFrame(actual, "store_code string, day date, target double")).collect()
    assert {(r.month, r.lead_week): (r.forecasts, round(r.rmse, 6)) for r in found} == {
        ("2024-01", 1): (1, 0.0), ("2024-02", 1): (1, 6.0), ("2024-02", 2): (1, 7.0), ("2024-03", 5): (1, 34.0)}
