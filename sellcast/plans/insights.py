"""What promotions and holidays brought, and how far forecasts can be trusted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.config import CHANNEL_GROUPS, DEFAULT_WORD
from sellcast.functions.columns import month_label, parse_yyyymmdd, smape_term
from sellcast.operators.calendar import calendar, labels
from sellcast.operators.intervals import covered_days
from sellcast.operators.partitions import spread
from sellcast.plans.evaluate import naive_backtest
from sellcast.plans.ingest import (active_stores, build_city_events, build_latest_promotion, build_latest_promotion_item, build_material_dim,
                                   build_national_holidays, build_sales_daily, build_sales_product)
from sellcast.plans.series import default_cut, resolve_window
from sellcast.sources.tables import Sources


def build_promotion_uplift(sales: DataFrame, intervals: DataFrame, families: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sales of promoted products per family and day beside their usual sales.

    `sales` has product, day and value once per product and day, `intervals` the product's
    promotions (product, start, end), `families` product and family.  A product's usual
    sales of a weekday are its mean over that weekday's days in weeks without a promotion
    of it.  Days without sales are counted, not generated.
    """
    lo, hi, week, weekday = F.lit(start), F.lit(end), F.trunc("day", "week"), F.weekday("day").alias("weekday")
    within = F.col("day").between(lo, hi)
    promoted = covered_days(intervals, ["product"], "start", "end", F.date_sub(lo, 6), F.date_add(hi, 6)).checkpoint()
    weeks = promoted.select("product", week.alias("week")).distinct()
    taken = (weeks.select("product", F.explode(F.sequence("week", F.date_add("week", 6))).alias("day")).filter(within)
             .groupBy("product", weekday).agg(F.count(F.lit(1)).alias("taken")))
    usual = (sales.filter(within).withColumn("week", week).join(weeks.select("product").distinct(), "product", "left_semi")
             .join(weeks, ["product", "week"], "left_anti").groupBy("product", weekday).agg(F.sum("value").alias("usual")))
    days = calendar(sales.sparkSession, lo, hi).groupBy(weekday).agg(F.count(F.lit(1)).alias("days"))
    free = F.col("days") - F.coalesce("taken", F.lit(0))
    rows = (promoted.filter(within).withColumn("weekday", F.weekday("day")).join(F.broadcast(days), "weekday").join(taken, ["product", "weekday"], "left")
            .join(usual, ["product", "weekday"], "left").join(sales, ["product", "day"], "left").join(families, "product", "left")
            .select(F.coalesce("family", F.lit(DEFAULT_WORD)).alias("family"), "day", F.coalesce("value", F.lit(0.0)).alias("value"),
                    F.when(free > 0, F.coalesce("usual", F.lit(0.0)) / free).alias("baseline")))
    known = F.col("baseline").isNotNull()
    return (rows.groupBy("family", "day").agg(F.count("baseline").alias("products"), F.count(F.when(~known, 1)).alias("no_baseline"),
                                              F.sum(F.when(known, F.col("value"))).alias("sales"), F.sum("baseline").alias("baseline"))
            .withColumn("uplift", F.col("sales") - F.col("baseline")))


def promotion_uplift(spark: SparkSession, base: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Daily sales of promoted products per family against the same weekday of weeks in
    which those products were not promoted."""
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    sales = (build_sales_product(src, start, end).groupBy(F.col("product_number").alias("product"), F.col("sale_date").alias("day"))
             .agg(F.coalesce(F.sum("net_value"), F.lit(0.0)).alias("value")))
    heads = build_latest_promotion(src.promotions).select("promo_id", parse_yyyymmdd("start_yyyymmdd").alias("start"), parse_yyyymmdd("end_yyyymmdd").alias("end"))
    items = build_latest_promotion_item(src.promotion_products).select("promo_id", F.col("product_code").alias("product"))
    families = build_material_dim(src.products).select(F.col("product_number").alias("product"), "family")
    return build_promotion_uplift(sales, heads.join(items, "promo_id"), families, start, end)


def build_delivered_accuracy(forecasts: DataFrame, actual: DataFrame, expected: int = 0) -> DataFrame:
    """Errors of delivered forecasts per month and weeks ahead, over all stores.

    `forecasts` has store_code, run_date, forecast_day and prediction; repeated rows count
    once, and every run's forecast of a day counts.  `actual` has store_code, day and
    target; days without it are left out.  `expected` forecasts, where they are many, are
    joined in as many parts as they need.
    """
    delivered = spread(forecasts.select("store_code", "run_date", F.col("forecast_day").alias("day"), "prediction"), expected, "store_code", "day")
    sold = spread(actual.select("store_code", "day", F.col("target").alias("actual")), expected, "store_code", "day")
    rows = delivered.distinct().join(sold, ["store_code", "day"])
    lead = (F.floor(F.datediff("day", "run_date") / 7) + 1).cast("int")
    return rows.groupBy(month_label("day").alias("month"), lead.alias("lead_week")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.sqrt(F.avg((F.col("actual") - F.col("prediction")) ** 2)).alias("rmse"),
        F.avg(smape_term("actual", "prediction")).alias("smape"))


def store_holiday_names(src: Sources, start: dt.date, end: dt.date) -> DataFrame:
    """National and municipal holidays of every active store, once per store, day and name.

    A holiday without a name keeps its day and has a null name."""
    stores = active_stores(src.shops).select("store_code", "municipality_code")
    within = F.col("day").between(F.lit(start), F.lit(end))
    national = build_national_holidays(src.national_holidays).select(F.col("holiday_date").alias("day"), F.col("holiday_name").alias("holiday")).filter(within).distinct()
    local = build_city_events(src.city_events).select("municipality_code", F.col("event_date").alias("day"), F.col("event_name").alias("holiday")).filter(within)
    both = stores.crossJoin(national).select("store_code", "day", "holiday").unionByName(
        stores.join(local, "municipality_code").select("store_code", "day", "holiday"))
    return both.withColumn("holiday", F.nullif("holiday", F.lit(""))).distinct()


def build_holiday_effect(sales: DataFrame, holidays: DataFrame, groups: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sales on holidays beside the same weekday of the two weeks before and after.

    `sales` has store_code, day, channel_group and value, one row each; `holidays` has
    store_code, day and holiday (a name or null).  Days that are holidays of the store
    themselves, or lie outside [start, end], are not compared with; a holiday left without
    any day to compare with is not counted.  Days without sales count as 0.
    """
    closed = holidays.select("store_code", "day").distinct()
    near = (closed.withColumn("shift", F.explode(F.array(*map(F.lit, (-14, -7, 0, 7, 14))))).withColumn("seen", F.expr("date_add(day, shift)"))
            .filter(F.col("seen").between(F.lit(start), F.lit(end)))
            .join(closed.select("store_code", F.col("day").alias("seen"), F.lit(True).alias("closed")), ["store_code", "seen"], "left")
            .filter((F.col("shift") == 0) | F.col("closed").isNull()))
    value, itself = F.coalesce("value", F.lit(0.0)), F.col("shift") == 0
    by_day = (near.crossJoin(F.broadcast(groups)).join(sales.withColumnRenamed("day", "seen"), ["store_code", "seen", "channel_group"], "left")
              .groupBy("store_code", "day", "channel_group")
              .agg(F.sum(F.when(itself, value)).alias("sales"), F.avg(F.when(~itself, value)).alias("baseline")).filter("baseline IS NOT NULL"))
    return (holidays.filter("holiday IS NOT NULL").join(by_day, ["store_code", "day"]).groupBy("holiday", "channel_group")
            .agg(F.count(F.lit(1)).alias("store_days"), F.sum("sales").alias("sales"), F.sum("baseline").alias("baseline"))
            .withColumn("ratio", F.when(F.col("baseline") > 0, F.col("sales") / F.col("baseline"))))


def holiday_effect(spark: SparkSession, base: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Which holidays raise or lower sales, per channel group."""
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    sales = build_sales_daily(src, start, end).select("store_code", F.col("sale_date").alias("day"), "channel_group", F.col("net_value").alias("value"))
    # read for the days themselves, for those beside them and for the names
    holidays = store_holiday_names(src, start, end).checkpoint()
    return build_holiday_effect(sales, holidays, labels(spark, CHANNEL_GROUPS, "channel_group"), start, end)


def build_forecast_range(rows: DataFrame, last_month: dt.date, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """A low and a high value around each forecast, from the store's errors known by then.

    `rows` are aligned forecasts (month of the origin, store_code, day, prediction, actual).
    An error is known to every origin after its day, up to `last_month`; each store has one
    a day and origin, so that a group's size is bounded by the days of the window.
    """
    later = F.add_months(F.trunc("day", "MM"), 1)
    known = (rows.filter(later <= F.lit(last_month))
             .select("store_code", (F.col("actual") - F.col("prediction")).alias("error"),
                     F.explode(F.sequence(later, F.lit(last_month), F.expr("interval 1 month"))).alias("origin"))
             .groupBy("store_code", month_label("origin").alias("month"))
             .agg(F.count("error").alias("errors"), F.percentile("error", F.array(F.lit(low), F.lit(high))).alias("bounds")))
    return (rows.join(known, ["store_code", "month"], "left")
            .select("month", "store_code", "day", "prediction", "actual", F.coalesce("errors", F.lit(0).cast("long")).alias("errors"),
                    (F.col("prediction") + F.col("bounds")[0]).alias("low"), (F.col("prediction") + F.col("bounds")[1]).alias("high")))


def forecast_range(spark: SparkSession, base: str, group: str = "LOJA", start: dt.date | None = None, end: dt.date | None = None,
                   months: int = 12) -> DataFrame:
    """Ranges around the weekly seasonal forecasts of the last months."""
    start, end = resolve_window(Sources(spark, base), start, end)
    rows = naive_backtest(spark, base, group, start, end, default_cut(end, months - 1)).filter("model = 'naive7'")
    return build_forecast_range(rows, end.replace(day=1))
