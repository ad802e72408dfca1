"""Planning with the current model: a store's coming month, its product families, and the
effect of a planned campaign."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellcast.config import CONTEXT_DAYS, DEFAULT_WORD, HORIZON_DAYS
from sellcast.plans.forecasting import forecast
from sellcast.plans.ingest import build_material_dim, build_sales_product
from sellcast.plans.releases import current_or_first, load_version
from sellcast.plans.scoring import days_ahead, default_run_date
from sellcast.plans.series import channel_target, resolve_window
from sellcast.plans.support import build_campaign_flags
from sellcast.sources.lake import Lake
from sellcast.sources.tables import Sources


def months_from(day: dt.date, months: int) -> dt.date:
    """First day of the month `months` after that of a day."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def store_month_outlook(spark: SparkSession, base: str, group: str = "LOJA", month: dt.date | None = None,
                        version: str | None = None, lake: Lake | None = None) -> DataFrame:
    """Each store's expected sales of a month beside the month before and a year earlier.

    Default: the month after the last sale date's.  The forecast reads target days before
    the month only; it starts after each store's last one and runs to the month's end.
    """
    src, lake = Sources(spark, base), lake or Lake(spark)
    start, end = resolve_window(src)
    month = month or months_from(end, 1)
    before, last = month - dt.timedelta(days=1), months_from(month, 1) - dt.timedelta(days=1)
    year_ago = months_from(month, -12)
    target = channel_target(src, group, max(start, year_ago), min(end, before)).checkpoint()
    model = load_version(spark, current_or_first(spark, base, group, version, lake))
    recent = target.filter(F.col("day") >= F.date_sub(F.lit(month), CONTEXT_DAYS))
    ahead = forecast(days_ahead(src, group, model, month, F.lit(last), target=recent), model).filter(F.col("day") >= F.lit(month))

    def month_sum(first: dt.date):
        return F.sum(F.when(F.trunc("day", "MM") == F.lit(first), F.col("target")))

    past = target.groupBy("store_code").agg(month_sum(months_from(month, -1)).alias("last_month"), month_sum(year_ago).alias("last_year"))
    return (ahead.groupBy("store_code").agg(F.sum("prediction").alias("forecast")).join(past, "store_code")
            .select("store_code", F.lit(f"{month:%Y-%m}").alias("month"), "forecast", "last_month", "last_year",
                    (F.col("forecast") < F.col("last_year")).alias("below_last_year")))


def family_demand_plan(spark: SparkSession, base: str, group: str = "LOJA", month: dt.date | None = None,
                       version: str | None = None, lake: Lake | None = None) -> DataFrame:
    """A month's expected sales per store and product family.

    A store's forecast is shared out by what each family sold in the same month a year
    earlier and in an average month since, returns not counted; where nothing was sold,
    equally among its families.  A store without product sales keeps one row.
    """
    src = Sources(spark, base)
    month = month or months_from(resolve_window(src)[1], 1)
    year_ago = months_from(month, -12)
    stores = store_month_outlook(spark, base, group, month, version, lake).select("store_code", "month", "forecast")
    families = build_material_dim(src.products).select("product_number", "family")
    value = F.coalesce("net_value", F.lit(0.0))
    sales = (build_sales_product(src, year_ago, month - dt.timedelta(days=1)).filter(F.col("channel_group") == group)
             .join(families, "product_number", "left").groupBy("store_code", F.coalesce("family", F.lit(DEFAULT_WORD)).alias("family"))
             .agg(F.sum(value).alias("year"), F.sum(F.when(F.col("sale_date") < F.lit(months_from(year_ago, 1)), value).otherwise(0.0)).alias("last_year")))
    weight = F.greatest("last_year", F.lit(0.0)) + F.greatest("year", F.lit(0.0)) / 12
    rows = (stores.join(sales.withColumn("weight", weight), "store_code", "left")
            .withColumn("total", F.sum("weight").over(Window.partitionBy("store_code"))).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("store_code"))))
    share = F.when(F.col("total") > 0, F.col("weight") / F.col("total")).otherwise(1 / F.col("n"))
    return rows.select("store_code", "month", F.coalesce("family", F.lit(DEFAULT_WORD)).alias("family"),
                       F.coalesce("last_year", F.lit(0.0)).alias("last_year"), (F.col("forecast") * share).alias("forecast"))


def busiest_campaign_group(src: Sources, start: dt.date, end: dt.date) -> str:
    """The campaign group with most campaign days, of equals the first by name."""
    row = build_campaign_flags(src, start, end).groupBy("campaign_group").agg(F.sum("flag").alias("n")).orderBy(F.desc("n"), "campaign_group").first()
    return row["campaign_group"] if row else ""


def campaign_scenario_forecast(spark: SparkSession, base: str, group: str = "LOJA", run_date: dt.date | None = None, horizon: int = HORIZON_DAYS,
                               planned: tuple[dt.date, dt.date] | None | str = "default", campaign: str | None = None,
                               version: str | None = None, lake: Lake | None = None) -> DataFrame:
    """Each store's forecast with and without a planned campaign, the greatest effect first.

    Both forecasts share all inputs but the campaign group's flag, which is 1 on the planned
    days (first and last; None: no day) or on no day of the horizon.  By default the
    campaign runs from the 8th to the 21st day, for the group that had most campaign days.
    """
    src, lake = Sources(spark, base), lake or Lake(spark)
    run_date = run_date or default_run_date(src)
    if planned == "default":
        planned = (run_date + dt.timedelta(days=7), run_date + dt.timedelta(days=20))
    campaign = campaign or busiest_campaign_group(src, resolve_window(src)[0], run_date - dt.timedelta(days=1))
    model = load_version(spark, current_or_first(spark, base, group, version, lake))
    place = model.inputs.metrics.index(f"campaign:{campaign}") if f"campaign:{campaign}" in model.inputs.metrics else -1
    runs = F.col("day").between(*map(F.lit, planned)) & F.col("scenario") if planned else F.lit(False)
    days = days_ahead(src, group, model, run_date, F.lit(run_date + dt.timedelta(days=horizon - 1)))
    both = days.withColumn("scenario", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn("support", F.transform(
        "support", lambda x, i: F.when((i == place) & (F.col("day") >= F.lit(run_date)), runs.cast("double")).otherwise(x)))
    found = forecast(both, model, ("scenario", "store_code")).filter(F.col("day") >= F.lit(run_date))
    # both sums add their days in one order, so that equal forecasts have no effect at all
    by_day = found.groupBy("store_code", "day").agg(F.max(F.when(~F.col("scenario"), F.col("prediction"))).alias("without_campaign"),
                                                    F.max(F.when(F.col("scenario"), F.col("prediction"))).alias("with_campaign"))
    sums = by_day.groupBy("store_code").agg(F.sum("without_campaign").alias("without_campaign"), F.sum("with_campaign").alias("with_campaign"))
    rows = sums.withColumn("effect", F.col("with_campaign") - F.col("without_campaign"))
    rank = F.row_number().over(Window.orderBy(F.desc("effect"), "store_code"))  # one row per store
    return rows.select(rank.alias("rank"), "store_code", "without_campaign", "with_campaign", "effect")
