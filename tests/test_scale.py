"""Steps that must hold on many stores: same rows in more parts, and no needless tables of all stores and days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellcast.operators import partitions
from sellcast.operators.intervals import latest_per_key
from sellcast.plans.models import DEFAULT_RECURSIVE_WEIGHTS, recursive_forecast
from sellcast.plans.series import (
    build_dense_grid, build_filled_sales, build_store_holidays, channel_target, densify, flag_holidays, interpolate_gaps, keyed_targets,
    lag_features, scale_roundtrip_query, time_split,
)
from sellcast.sources.tables import Sources
from tests.planted import planted_tables

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 3, 31)


def sales(store: int, day: dt.date) -> float:
    return 100.0 * (store + 1) + day.toordinal() % 11


@pytest.fixture(scope="module")
def planted(spark, sf0001, tmp_path_factory) -> str:
    return planted_tables(spark, sf0001, str(tmp_path_factory.mktemp("planted")), sales, FIRST, LAST)


def test_many_rows_get_more_parts(spark, planted, monkeypatch):
    src = Sources(spark, planted)

    def series():
        return build_filled_sales(src, FIRST, LAST), densify(src, channel_target(src, "LOJA", FIRST, LAST), FIRST, LAST)

    few = [sorted(map(tuple, df.collect()), key=str) for df in series()]
    monkeypatch.setattr(partitions, "PART_ROWS", 20)
    many = series()
    assert [sorted(map(tuple, df.collect()), key=str) for df in many] == few
    filled, dense = (df.rdd.getNumPartitions() for df in many)
    assert filled >= 3 * len(few[1]) / 20 and dense >= len(few[1]) / 20


def test_few_stores_make_their_days_in_several_parts(spark, planted, monkeypatch):
    src = Sources(spark, planted)
    tables = (build_dense_grid, build_store_holidays)
    few = [sorted(map(tuple, table(src, FIRST, LAST).collect())) for table in tables]
    monkeypatch.setattr(partitions, "PART_ROWS", 20)
    for table, rows in zip(tables, few):
        parts = table(src, FIRST, LAST).withColumn("part", F.spark_partition_id())
        assert parts.select("part").distinct().count() > 2
        assert sorted(map(tuple, parts.drop("part").collect())) == rows


def test_keyed_targets_lie_in_as_many_parts_as_they_need(spark, planted, monkeypatch):
    monkeypatch.setattr(partitions, "PART_ROWS", 20)
    targets = keyed_targets(Sources(spark, planted), FIRST, LAST)
    assert targets.rdd.getNumPartitions() >= targets.count() / 20
    assert "hashpartitioning(channel_group" in targets._jdf.queryExecution().executedPlan().toString()


def test_flagged_holidays_are_those_of_the_holiday_table(spark, planted):
    src = Sources(spark, planted)
    every = build_store_holidays(src, FIRST, LAST)
    got = flag_holidays(every, src, FIRST, LAST)
    assert got.filter("is_holiday IS NULL OR is_holiday != holiday").count() == 0
    assert got.count() == every.count() > 0
    elsewhere = every.limit(3).select(F.lit("no such store").alias("store_code"), "day")
    assert {r.is_holiday for r in flag_holidays(elsewhere, src, FIRST, LAST).collect()} == {0.0}


@pytest.mark.parametrize("job", [recursive_forecast, lag_features, time_split, scale_roundtrip_query])
def test_sales_are_filled_once_for_all_that_reads_them(spark, planted, job):
    rows = job(spark, planted)
    assert rows.count() > 0
    assert "parquet" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_recursive_forecast_reads_the_last_days(spark, planted):
    origin = dt.date(2024, 3, 1)
    got = {(r.store_code, r.h): r.prediction for r in recursive_forecast(spark, planted, origin=origin, horizon=3).collect()}
    stores = sorted({s for s, _ in got})
    assert len(got) == 3 * len(stores) == 18
    for i, store in enumerate(stores):
        past = [sales(i, origin - dt.timedelta(days=d)) for d in range(5, 0, -1)]
        for h in (1, 2, 3):
            past.append(DEFAULT_RECURSIVE_WEIGHTS[0] + sum(w * past[-k] for k, w in enumerate(DEFAULT_RECURSIVE_WEIGHTS[1:], 1)))
            assert got[store, h] == pytest.approx(past[-1])


def test_latest_per_key_takes_any_column_name(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], ["k", "v", "campaign:FESTIVAL 12.90"])
    assert [tuple(r) for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect()] == [(1, 2, "b")]
