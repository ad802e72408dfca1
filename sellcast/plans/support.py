"""Support features shared by all stores of a channel group: campaign and
promotion flags, national holidays, key dates and lagged market indicators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellcast.config import CHANNEL_GROUPS, HORIZON_DAYS, KEY_FEASTS
from sellcast.functions.columns import default_word, local_date_of_iso, parse_yyyymmdd, upper_trim, whole_number
from sellcast.operators.calendar import calendar, labels, month_starts
from sellcast.operators.fill import carry_forward_back
from sellcast.operators.intervals import covered_days, latest_per_key
from sellcast.operators.reshape import pivot_sum, unpivot_keep_nulls
from sellcast.plans.ingest import (
    ITEM_ORDER, PROMOTION_ORDER, build_campaign_intervals, build_latest_promotion, build_latest_promotion_item,
    build_material_dim, build_national_holidays,
)
from sellcast.plans.series import resolve_window
from sellcast.sources.lake import Lake
from sellcast.sources.tables import Sources


def _flag_grid(days: DataFrame, members: DataFrame, present: DataFrame, key: str) -> DataFrame:
    """days x members with flag 1 where (day, member) is present, else 0; `present` has no row twice."""
    grid = members.crossJoin(F.broadcast(days))
    hit = present.select("day", key).withColumn("flag", F.lit(1))
    return (grid.join(hit, ["day", key], "left")
            .select("day", key, F.coalesce("flag", F.lit(0)).alias("flag")))


def campaign_groups(src: Sources) -> DataFrame:
    return src.campaigns.select(F.trim("campaign_group").alias("campaign_group")).distinct()


def product_families(src: Sources) -> DataFrame:
    return src.products.select(default_word("family").alias("family")).distinct()


def group_intervals(src: Sources) -> DataFrame:
    """Intervals of the campaigns that have a product, by campaign group."""
    items = src.campaign_products.filter(whole_number("material_code").isNotNull()).select("campaign_code")
    return build_campaign_intervals(src.campaigns).join(items, "campaign_code", "left_semi")


def family_intervals(src: Sources, promotions: DataFrame, items: DataFrame, keys: list[str]) -> DataFrame:
    """Promotion intervals by product family; promotions and items hold one version per id,
    and of each of the `keys`."""
    mats = build_material_dim(src.products).select(F.col("product_number").alias("product_code"), "family")
    heads = promotions.select(*keys, "promo_id", parse_yyyymmdd("start_yyyymmdd").alias("start"), parse_yyyymmdd("end_yyyymmdd").alias("end"))
    return heads.join(items.select(*keys, "promo_id", "product_code"), [*keys, "promo_id"]).join(mats, "product_code")


def build_campaign_flags(src: Sources, start, end) -> DataFrame:
    present = covered_days(group_intervals(src), ["campaign_group"], "start", "end", F.lit(start), F.lit(end))
    return _flag_grid(calendar(src.spark, start, end, "day"), campaign_groups(src), present, "campaign_group")


def build_promotion_flags(src: Sources, start, end) -> DataFrame:
    intervals = family_intervals(src, build_latest_promotion(src.promotions), build_latest_promotion_item(src.promotion_products), [])
    present = covered_days(intervals, ["family"], "start", "end", F.lit(start), F.lit(end))
    return _flag_grid(calendar(src.spark, start, end, "day"), product_families(src), present, "family")


def build_holiday_key_dates(src: Sources, start, end) -> DataFrame:
    days = calendar(src.spark, start, end, "day")
    hol = build_national_holidays(src.national_holidays)
    per_day = (hol.groupBy(F.col("holiday_date").alias("day"))
               .agg(F.lit(1).alias("national_holiday"),
                    F.max(F.col("holiday_name").isin(*KEY_FEASTS).cast("int")).alias("key_date")))
    return (days.join(per_day, "day", "left")
            .select("day", F.coalesce("national_holiday", F.lit(0)).alias("national_holiday"),
                    F.coalesce("key_date", F.lit(0)).alias("key_date")))


def indicator_months(values: DataFrame) -> DataFrame:
    """(code, month, value) of non-null indicator values, month as written."""
    return (values.filter(F.col("value").isNotNull())
            .select(upper_trim("code").alias("code"),
                    F.trunc(local_date_of_iso("observed_at"), "MM").alias("month"),
                    F.col("value").cast("double").alias("value")))


def align_market_lags(src: Sources, months: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Indicator values by the month that they count for in each channel group, per `keys`."""
    lags = src.indicator_lags.select(upper_trim("channel_group").alias("channel_group"),
                                     upper_trim("indicator_code").alias("code"), "lag_months")
    return (months.join(lags, "code")
            .withColumn("shifted_month", F.add_months("month", F.col("lag_months")))
            .groupBy(*keys, "channel_group", "code", "shifted_month")
            .agg(F.sum("value").alias("value")))


def build_market_lag_align(src: Sources) -> DataFrame:
    return align_market_lags(src, indicator_months(src.indicator_values))


def build_market_daily(src: Sources, start, end) -> DataFrame:
    shifted = build_market_lag_align(src)
    days = calendar(src.spark, start, end, "day").withColumn("shifted_month", F.trunc("day", "MM"))
    return (shifted.join(F.broadcast(days), "shifted_month")
            .select("channel_group", "code", "day", "value"))


def build_support_features(src: Sources, start, end) -> DataFrame:
    """Long (channel_group, metric, day, value) support table."""
    groups = labels(src.spark, CHANNEL_GROUPS, "channel_group")
    camp = build_campaign_flags(src, start, end).select(
        F.concat(F.lit("campaign:"), "campaign_group").alias("metric"), "day",
        F.col("flag").cast("double").alias("value"))
    promo = build_promotion_flags(src, start, end).select(
        F.concat(F.lit("promotion:"), "family").alias("metric"), "day",
        F.col("flag").cast("double").alias("value"))
    hol = build_holiday_key_dates(src, start, end)
    nat = hol.select(F.lit("national_holiday").alias("metric"), "day",
                     F.col("national_holiday").cast("double").alias("value"))
    key = hol.select(F.lit("key_date").alias("metric"), "day",
                     F.col("key_date").cast("double").alias("value"))
    shared = camp.unionByName(promo).unionByName(nat).unionByName(key).crossJoin(F.broadcast(groups))
    market = (build_market_daily(src, start, end)
              .filter(F.col("channel_group").isin(*CHANNEL_GROUPS) & F.col("value").isNotNull())
              .select("channel_group", F.concat(F.lit("market:"), "code").alias("metric"), "day",
                      "value"))
    return shared.select("channel_group", "metric", "day", "value").unionByName(market)


def build_support_dense(support: DataFrame, spark: SparkSession, horizon: int = HORIZON_DAYS,
                        with_horizon: bool = True) -> DataFrame:
    """Per metric, every day from the first to the last support day (gaps 0),
    then the metric's value on the last day carried over the horizon."""
    bounds = support.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    metrics = support.select("metric").distinct()
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    grid = metrics.crossJoin(F.broadcast(days))
    dense = (grid.join(support.select("metric", "day", "value"), ["metric", "day"], "left")
             .withColumn("value", F.coalesce("value", F.lit(0.0))))
    if not with_horizon:
        return dense
    last_vals = (dense.join(F.broadcast(bounds.select(F.col("last").alias("day"))), "day")
                 .select("metric", F.col("day").alias("_last"), F.col("value").alias("_v")))
    ahead = last_vals.select("metric", F.explode(F.sequence(F.date_add("_last", 1),
                                                            F.date_add("_last", horizon))).alias("day"),
                             F.col("_v").alias("value"))
    return dense.unionByName(ahead)


def build_covariate_margin(dense: DataFrame, start: dt.date, end: dt.date,
                           months: int = 3) -> DataFrame:
    """Dense support on [start - months, end + months], edges from the nearest value."""
    lo = F.add_months(F.lit(start), -months)
    hi = F.add_months(F.lit(end), months)
    days = dense.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    metrics = dense.select("metric").distinct()
    grid = metrics.crossJoin(F.broadcast(days))
    joined = grid.join(dense.select("metric", "day", "value"), ["metric", "day"], "left")
    return carry_forward_back(joined, ["metric"], "day", "value").select("metric", "day", "value")


@dataclass(frozen=True)
class View:
    """The days that a forecast made at `origin` reads support inputs for."""

    origin: dt.date
    first: dt.date
    last: dt.date


def build_support_as_known(src: Sources, views: Sequence[View]) -> DataFrame:
    """Support features of each view's days, from what was known when its origin began.

    Promotions and their items count in the latest version stamped before the origin.
    Campaigns and national holidays are planned ahead and always known.  Indicators count
    up to the month before the origin's; a day takes the value of the latest shifted month
    not after its own.  Returns (origin, channel_group, metric, day, value).
    """
    spark = src.spark
    plan = F.array(*[F.struct(F.lit(v.origin).alias("origin"), F.lit(v.first).alias("first"), F.lit(v.last).alias("last")) for v in views])
    window, first, last = ["origin", "_view"], F.col("_view.first"), F.col("_view.last")

    def seen_by(rows: DataFrame, known) -> DataFrame:
        """Each row once for every view whose origin it was known at."""
        kept = rows.select("*", F.explode(F.filter(plan, known)).alias("_view"))
        return kept.withColumn("origin", F.col("_view.origin"))

    days = seen_by(spark.range(1), lambda v: F.lit(True)).select("origin", F.explode(F.sequence(first, last)).alias("day"))

    def flags(members: DataFrame, present: DataFrame, key: str, prefix: str) -> DataFrame:
        grid = members.crossJoin(F.broadcast(days))
        hit = present.select("origin", "day", key, F.lit(1.0).alias("value"))
        return (grid.join(hit, ["origin", "day", key], "left")
                .select("origin", F.concat(F.lit(prefix), key).alias("metric"), "day", F.coalesce("value", F.lit(0.0)).alias("value")))

    campaigns = covered_days(seen_by(group_intervals(src), lambda v: F.lit(True)), [*window, "campaign_group"], "start", "end", first, last)

    def stamped(v):
        return F.col("updated_at") < v["origin"]

    heads = latest_per_key(seen_by(src.promotions, stamped), ["origin", "promo_id"], [F.col(c).desc_nulls_last() for c in PROMOTION_ORDER])
    items = latest_per_key(seen_by(src.promotion_products.filter("promo_id IS NOT NULL AND product_code IS NOT NULL"), stamped),
                           ["origin", "promo_id", "product_code"], [F.col(c).desc_nulls_last() for c in ITEM_ORDER])
    families = covered_days(family_intervals(src, heads, items, window), [*window, "family"], "start", "end", first, last)
    holidays = F.broadcast(days).join(build_holiday_key_dates(src, min(v.first for v in views), max(v.last for v in views)), "day")
    shared = flags(campaign_groups(src), campaigns, "campaign_group", "campaign:").unionByName(flags(product_families(src), families, "family", "promotion:"))
    for name in ("national_holiday", "key_date"):
        shared = shared.unionByName(holidays.select("origin", F.lit(name).alias("metric"), "day", F.col(name).cast("double").alias("value")))

    known = seen_by(indicator_months(src.indicator_values), lambda v: F.col("month") < F.trunc(v["origin"], "MM"))
    shifted = align_market_lags(src, known, ["origin"])
    months = days.select("origin", F.trunc("day", "MM").alias("month")).distinct()
    latest = (shifted.join(F.broadcast(months), "origin").filter(F.col("shifted_month") <= F.col("month"))
              .groupBy("origin", "month", "channel_group", "code").agg(F.max_by("value", "shifted_month").alias("value")))
    market = (latest.join(F.broadcast(days.withColumn("month", F.trunc("day", "MM"))), ["origin", "month"])
              .filter(F.col("channel_group").isin(*CHANNEL_GROUPS))
              .select("origin", "channel_group", F.concat(F.lit("market:"), "code").alias("metric"), "day", "value"))
    return (shared.crossJoin(F.broadcast(labels(spark, CHANNEL_GROUPS, "channel_group")))
            .select("origin", "channel_group", "metric", "day", "value").unionByName(market))


# --------------------------------------------------------------------------
# indicators
# --------------------------------------------------------------------------
def indicator_codes(values: DataFrame) -> list[str]:
    """Distinct indicator codes (a catalog-sized list)."""
    return sorted(r[0] for r in values.select("code").distinct().collect())


def build_indicator_wide(values: DataFrame, codes: list[str]) -> DataFrame:
    long = values.select(local_date_of_iso("observed_at").alias("obs_date"), "code",
                         F.col("value").cast("double").alias("value"))
    long = long.filter(F.col("code").isin(*codes))
    present = long.filter(F.col("value").isNotNull()).select("obs_date").distinct()
    wide = pivot_sum(long, "obs_date", "code", codes, "value")
    return present.join(wide, "obs_date").select("obs_date", *[F.col(f"`{c}`") for c in codes])


def build_indicator_series(spark: SparkSession, path: str) -> DataFrame:
    """Long indicator table from per-code JSON envelope files.

    Each file holds {"value": [{"VALDATA": iso text, "VALVALOR": number}, ...]}
    and sits in a `code=<code>` folder, so the code comes from the file's
    folder by partition discovery.  One scan reads every file.
    """
    raw = (spark.read.option("multiLine", "true")
           .schema("value array<struct<VALDATA:string,VALVALOR:double>>, code string")
           .json(path))
    return (raw.select("code", F.explode("value").alias("v"))
            .select("code",
                    F.to_timestamp("v.VALDATA", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("observed_at"),
                    F.col("v.VALVALOR").cast("double").alias("value")))


def build_indicator_catalog(spark: SparkSession, path: str,
                            order=("sercodigo", "sernome", "pernome", "sernumerica")) -> DataFrame:
    """Catalog rows from a JSON envelope file, column names lower-cased."""
    raw = spark.read.option("multiLine", "true").json(path)
    items = raw.select(F.explode("value").alias("v")).select("v.*")
    lowered = items.toDF(*[c.lower() for c in items.columns])
    first = [c for c in order if c in lowered.columns]
    return lowered.select(*first, *[c for c in lowered.columns if c not in first])


def build_lag_spearman(monthly_sales: DataFrame, values: DataFrame,
                       max_lag: int = 6) -> DataFrame:
    """Spearman rho of monthly channel sales against each indicator at lags.

    Pairs are built per (channel, code, lag); ranks (average on ties) come
    from windows over each pair set, and rho is the Pearson correlation of
    the ranks via `corr`.  Everything is grouped by (channel, code, lag), whose
    groups hold one row per month.
    """
    months = indicator_months(values).groupBy("code", "month").agg(F.sum("value").alias("x"))
    lags = values.sparkSession.range(0, max_lag + 1).select(F.col("id").cast("int").alias("lag_months"))
    shifted = months.crossJoin(F.broadcast(lags)).withColumn(
        "month", F.add_months("month", F.col("lag_months")))
    pairs = (monthly_sales.filter(F.col("net_value").isNotNull())
             .select("channel_group", "month", F.col("net_value").alias("y")).join(shifted, "month"))
    g = ["channel_group", "code", "lag_months"]

    def avg_rank(c: str) -> F.Column:
        w = Window.partitionBy(*g).orderBy(c)
        lo = F.rank().over(w)
        cnt = F.count(F.lit(1)).over(Window.partitionBy(*g, c))
        return lo + (cnt - 1) / 2.0

    ranked = pairs.select(*g, avg_rank("x").alias("rx"), avg_rank("y").alias("ry"))
    stats = ranked.groupBy(*g).agg(
        F.count(F.lit(1)).alias("pairs"), F.corr("rx", "ry").alias("_rho"),
        F.stddev_pop("rx").alias("_sx"), F.stddev_pop("ry").alias("_sy"))
    rho = F.when((F.col("pairs") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_rho"))
    stats = stats.withColumn("rho", rho)
    # |rho| equal to 9 decimals is a tie (summation-order noise): the smaller lag wins
    best_w = Window.partitionBy("channel_group", "code").orderBy(
        F.round(F.abs("rho"), 9).desc_nulls_last(), F.col("lag_months").asc())
    return (stats.withColumn("_r", F.row_number().over(best_w))
            .select(*g, "pairs", "rho",
                    ((F.col("_r") == 1) & F.col("rho").isNotNull()).alias("best")))


def build_fill_forward_back(values: DataFrame) -> DataFrame:
    """Daily indicator values per code, carried forward then back."""
    obs = (values.select(F.col("code"), local_date_of_iso("observed_at").alias("day"),
                         F.col("value").cast("double").alias("value")))
    per_day = obs.groupBy("code", "day").agg(F.first("value", ignorenulls=True).alias("value"))
    bounds = per_day.groupBy("code").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    days = bounds.select("code", F.explode(F.sequence("_a", "_b")).alias("day"))
    joined = days.join(per_day, ["code", "day"], "left")
    return carry_forward_back(joined, ["code"], "day", "value").select("code", "day", "value")


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------
def campaign_flags(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_campaign_flags(src, start, end)


def promotion_flags(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_promotion_flags(src, start, end)


def holiday_key_dates(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_holiday_key_dates(src, start, end)


def market_lag_align(spark: SparkSession, base: str) -> DataFrame:
    return build_market_lag_align(Sources(spark, base))


def market_daily(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_market_daily(src, start, end)


def support_features(spark: SparkSession, base: str, start=None, end=None,
                     lake: Lake | None = None) -> DataFrame:
    """Write the long support feature table keyed by (channel_group, metric, day)."""
    from sellcast.operators.feature_store import write_feature_table
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return write_feature_table(lake or Lake(spark), build_support_features(src, start, end),
                               "support_features", ["channel_group", "metric", "day"])


def _group_support(src: Sources, group: str, start, end) -> DataFrame:
    return (build_support_features(src, start, end)
            .filter(F.col("channel_group") == group).drop("channel_group"))


def support_dense(spark: SparkSession, base: str, group: str = "LOJA", start=None, end=None,
                  horizon: int = HORIZON_DAYS) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_support_dense(_group_support(src, group, start, end), spark, horizon)


def covariate_margin(spark: SparkSession, base: str, group: str = "LOJA", start=None,
                     end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    dense = build_support_dense(_group_support(src, group, start, end), spark, with_horizon=False)
    return build_covariate_margin(dense, start, end)


def indicator_wide_load(spark: SparkSession, base: str, codes: list[str] | None = None,
                        lake: Lake | None = None) -> DataFrame:
    values = Sources(spark, base).indicator_values
    codes = codes or indicator_codes(values)
    return (lake or Lake(spark)).overwrite(build_indicator_wide(values, codes), "market_wide",
                                           keys=["obs_date"])


def indicator_unpivot(spark: SparkSession, base: str, codes: list[str] | None = None) -> DataFrame:
    values = Sources(spark, base).indicator_values
    codes = codes or indicator_codes(values)
    wide = build_indicator_wide(values, codes)
    return unpivot_keep_nulls(wide, ["obs_date"], codes, "code", "value")


def support_as_known(spark: SparkSession, base: str, origins: Sequence[dt.date] | None = None,
                     horizon: int = HORIZON_DAYS) -> DataFrame:
    """Support features of the `horizon` days from each origin, as they were known on it.

    Default origins: the first of every month after the first sale date, up to the last."""
    src = Sources(spark, base)
    if origins is None:
        first, last = resolve_window(src)
        origins = [r[0] for r in month_starts(spark, first, last).collect() if r[0] > first]
    return build_support_as_known(src, [View(o, o, o + dt.timedelta(days=horizon - 1)) for o in origins])


def lag_spearman(spark: SparkSession, base: str, max_lag: int = 6) -> DataFrame:
    from sellcast.plans.ingest import build_sales_daily
    src = Sources(spark, base)
    monthly = (build_sales_daily(src).groupBy("channel_group",
                                              F.trunc("sale_date", "MM").alias("month"))
               .agg(F.sum("net_value").alias("net_value")))
    return build_lag_spearman(monthly, src.indicator_values, max_lag)


def fill_forward_back(spark: SparkSession, base: str) -> DataFrame:
    return build_fill_forward_back(Sources(spark, base).indicator_values)


def indicator_series_load(spark: SparkSession, path: str, lake: Lake | None = None) -> DataFrame:
    """Replace the indicator values table with the content of the JSON files."""
    return (lake or Lake(spark)).overwrite(build_indicator_series(spark, path),
                                           "indicator_values", keys=["code", "observed_at"])


def indicator_catalog_load(spark: SparkSession, path: str, lake: Lake | None = None) -> DataFrame:
    return (lake or Lake(spark)).overwrite(build_indicator_catalog(spark, path),
                                           "indicator_catalog", keys=["sercodigo"])

