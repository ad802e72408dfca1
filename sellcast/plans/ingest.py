"""Ingestion jobs: raw source tables to clean lake tables.

Builders (`build_*`) return lazy DataFrames; the `*_load` jobs write them to
the lake, replacing the previous version, and return the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellcast.config import ACTIVE_STATUS, KEY_FEASTS, MATERIAL_ATTRIBUTES, TRAINING_START
from sellcast.functions.columns import (
    default_word, municipality_from_calendar_id, parse_yyyymmdd, store_key,
    upper_trim, whole_number,
)
from sellcast.operators.intervals import expand_days, latest_per_key
from sellcast.operators.partitions import spread
from sellcast.sources.lake import Lake
from sellcast.sources.tables import Sources


# --------------------------------------------------------------------------
# dimensions
# --------------------------------------------------------------------------
def build_store_dim(shops: DataFrame) -> DataFrame:
    """One row per trimmed store code with the attributes of its newest point."""
    pts = (shops.withColumn("store_code", F.trim("store_code"))
           .filter(F.col("store_code").isNotNull() & (F.col("store_code") != "")))
    by_store = Window.partitionBy("store_code")
    newest = by_store.orderBy(F.col("opened_on").desc_nulls_last(), F.col("point_code").desc())
    ranked = pts.select(
        "*",
        F.row_number().over(newest).alias("_rn"),
        F.max((upper_trim("status") == ACTIVE_STATUS).cast("int")).over(by_store).alias("_act"),
        F.count(F.lit(1)).over(by_store).cast("int").alias("points"),
    )
    return ranked.filter(F.col("_rn") == 1).select(
        "store_code", "point_code", "shop_name", "store_type", "store_model", "cluster",
        "regional",
        upper_trim("state").alias("state"),
        upper_trim("city").alias("city"),
        upper_trim("neighbourhood").alias("neighbourhood"),
        "municipality_code", "district_code", "subdistrict_code",
        "latitude", "longitude", "opened_on", "closed_on",
        F.coalesce(F.col("_act") == 1, F.lit(False)).alias("active"),
        "points",
    )


def active_stores(shops: DataFrame) -> DataFrame:
    return build_store_dim(shops).filter("active")


def build_material_dim(products: DataFrame) -> DataFrame:
    """Numeric product number with upper-case attributes and a default word."""
    p = (products.withColumn("_code", F.trim("material_code"))
         .withColumn("product_number", whole_number("_code"))
         .filter(F.col("product_number").isNotNull()))
    one = latest_per_key(p, ["product_number"],
                         [F.length("_code").desc(), F.col("_code").asc()])
    return one.select("product_number",
                      *[default_word(c).alias(c) for c in MATERIAL_ATTRIBUTES])


def channel_map(channels: DataFrame) -> DataFrame:
    """Channel id to its upper-case group; ids without a group are left out."""
    return (channels.select("channel_id", upper_trim("channel_group").alias("channel_group"))
            .filter(F.col("channel_group").isNotNull() & F.col("channel_id").isNotNull())
            .distinct())


def known_store_codes(shops: DataFrame) -> DataFrame:
    return (shops.select(F.trim("store_code").alias("store_code"))
            .filter(F.col("store_code").isNotNull()).distinct())


# --------------------------------------------------------------------------
# sales
# --------------------------------------------------------------------------
def clean_lines(src: Sources, start=None, end=None) -> DataFrame:
    """Receipt lines of known stores and channels, with normal store keys.

    The date bounds reach the parquet scan.  The channel table is fixed and
    tiny and is broadcast; the known-store side is a dimension that AQE
    broadcasts when its measured size allows.
    """
    lines = src.sellout_lines
    if start is not None:
        lines = lines.filter(F.col("sale_date") >= F.lit(start))
    if end is not None:
        lines = lines.filter(F.col("sale_date") <= F.lit(end))
    return (lines.withColumn("store_code", store_key("store_code"))
            .join(known_store_codes(src.shops), "store_code", "left_semi")
            .join(F.broadcast(channel_map(src.sales_channels)), "channel_id"))


def unique_lines(lines: DataFrame, expected: int = 0) -> DataFrame:
    """Collapse delivered-twice copies of a line.

    Copies are identical, so they share store and day: the lines are
    hash-partitioned once by (store_code, sale_date) and both the copy
    removal and every later grouping that includes those keys reuse that
    partitioning.  A hot store spreads over its days.  `expected` lines, where
    they are many, get as many parts as they need.
    """
    return (spread(lines.repartition("store_code", "sale_date"), expected, "store_code", "sale_date")
            .dropDuplicates(["store_code", "sale_date", "receipt_id", "line_no"]))


def build_sales_daily(src: Sources, start=TRAINING_START, end=None) -> DataFrame:
    """Daily net and gross sales per store and channel group."""
    return (unique_lines(clean_lines(src, start, end), src.sellout_lines.count())
            .groupBy("store_code", "sale_date", "channel_group")
            .agg(F.sum("net_value").alias("net_value"),
                 F.sum("gross_value").alias("gross_value"),
                 F.count(F.lit(1)).alias("lines")))


def build_sales_product(src: Sources, start=TRAINING_START, end=None) -> DataFrame:
    lines = (clean_lines(src, start, end)
             .withColumn("product_number", whole_number("product_code"))
             .filter(F.col("product_number").isNotNull()))
    return (unique_lines(lines, src.sellout_lines.count())
            .groupBy("store_code", "sale_date", "channel_group", "product_number")
            .agg(F.sum("net_value").alias("net_value"),
                 F.sum("quantity").cast("bigint").alias("quantity")))


# --------------------------------------------------------------------------
# campaigns and promotions
# --------------------------------------------------------------------------
def build_campaign_intervals(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_code", F.trim("campaign_group").alias("campaign_group"),
        parse_yyyymmdd("start_yyyymmdd").alias("start"),
        parse_yyyymmdd("end_yyyymmdd").alias("end"))


def build_interval_days(campaigns: DataFrame) -> DataFrame:
    return (expand_days(build_campaign_intervals(campaigns), "start", "end")
            .select("campaign_code", "day"))


def build_campaign_days(campaigns: DataFrame, campaign_products: DataFrame) -> DataFrame:
    """Distinct (group, product, day) of every valid campaign interval.

    Campaign headers are joined to their products before the days are
    generated, so the expansion happens inside the join's output tasks and
    only the distinct step shuffles (after map-side de-duplication).
    """
    items = (campaign_products
             .select("campaign_code", whole_number("material_code").alias("product_number"))
             .filter(F.col("product_number").isNotNull()))
    heads = build_campaign_intervals(campaigns)
    heads = heads.filter(F.col("start").isNotNull() & F.col("end").isNotNull()
                         & (F.col("end") >= F.col("start")))
    return (expand_days(heads.join(items, "campaign_code"), "start", "end")
            .select("campaign_group", "product_number", "day").distinct())


#: Which version of a promotion, and of a promotion's item, counts: columns by weight, the greatest first.
PROMOTION_ORDER = ("updated_at", "description", "start_yyyymmdd", "end_yyyymmdd")
ITEM_ORDER = ("updated_at", "apportion", "discount_pct", "quantity")


def build_latest_promotion(promotions: DataFrame) -> DataFrame:
    return latest_per_key(promotions, ["promo_id"], [F.col(c).desc_nulls_last() for c in PROMOTION_ORDER])


def build_latest_promotion_item(items: DataFrame) -> DataFrame:
    kept = items.filter(F.col("promo_id").isNotNull() & F.col("product_code").isNotNull())
    return latest_per_key(kept, ["promo_id", "product_code"], [F.col(c).desc_nulls_last() for c in ITEM_ORDER]).select("promo_id", "product_code", "quantity", "updated_at", "apportion", "discount_pct")


def build_promotion_days(promotions: DataFrame, items: DataFrame) -> DataFrame:
    head = build_latest_promotion(promotions).select(
        "promo_id", "description", "promo_type", "priority",
        parse_yyyymmdd("start_yyyymmdd").alias("start"),
        parse_yyyymmdd("end_yyyymmdd").alias("end"))
    item = build_latest_promotion_item(items).drop("updated_at")
    return (expand_days(head.join(item, "promo_id"), "start", "end")
            .select("promo_id", "product_code", "day", "description", "promo_type",
                    "priority", "quantity", "apportion", "discount_pct"))


# --------------------------------------------------------------------------
# calendars
# --------------------------------------------------------------------------
def build_city_events(events: DataFrame) -> DataFrame:
    return (events.select(
        municipality_from_calendar_id("calendar_id").alias("municipality_code"),
        upper_trim("calendar_name").alias("calendar_name"),
        "event_date",
        upper_trim("holiday_type").alias("holiday_type"),
        upper_trim("event_name").alias("event_name"),
        "start_time", "end_time")
        .filter(F.col("municipality_code").isNotNull() & F.col("event_date").isNotNull())
        .distinct())


def build_national_holidays(sheet: DataFrame) -> DataFrame:
    return (sheet.na.drop(how="any")
            .select(F.to_date("holiday_date").alias("holiday_date"),
                    upper_trim("weekday").alias("weekday"),
                    upper_trim("holiday_name").alias("holiday_name")))


# --------------------------------------------------------------------------
# code checks
# --------------------------------------------------------------------------
def build_normalized_store_codes(src: Sources) -> DataFrame:
    """Each raw store code seen in sales, its normal form and whether it is known."""
    counts = (src.sellout_lines.groupBy(F.col("store_code").alias("raw_code"))
              .agg(F.count(F.lit(1)).alias("lines"))
              .withColumn("normal", store_key("raw_code")))
    known = known_store_codes(src.shops).select(
        F.col("store_code").alias("normal"), F.lit(True).alias("_k"))
    return (counts.join(known, "normal", "left")
            .select("raw_code", "normal", F.coalesce("_k", F.lit(False)).alias("known"),
                    "lines"))


def build_product_code_classes(lines: DataFrame) -> DataFrame:
    t = F.trim("raw_code")
    return (lines.select(F.col("product_code").alias("raw_code")).distinct()
            .select("raw_code",
                    F.when(t.isNull() | (t == ""), "blank")
                    .when(t.rlike("^[0-9]{1,18}$"), "ok").otherwise("invalid").alias("status"),
                    F.when(t.rlike("^[0-9]{1,18}$"), t.cast("bigint")).alias("product_number")))


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------
def _lake(spark: SparkSession, lake: Lake | None) -> Lake:
    return lake or Lake(spark)


def sales_daily_load(spark: SparkSession, base: str, start: dt.date = TRAINING_START,
                     lake: Lake | None = None) -> DataFrame:
    """Write the daily sales history table (store x day x channel group)."""
    df = build_sales_daily(Sources(spark, base), start)
    return _lake(spark, lake).overwrite(df, "sales_daily",
                                        keys=["store_code", "sale_date", "channel_group"])


def sales_product_load(spark: SparkSession, base: str, start: dt.date = TRAINING_START,
                       lake: Lake | None = None) -> DataFrame:
    df = build_sales_product(Sources(spark, base), start)
    return _lake(spark, lake).overwrite(
        df, "sales_product", keys=["store_code", "sale_date", "channel_group", "product_number"])


def store_dim_load(spark: SparkSession, base: str, lake: Lake | None = None) -> DataFrame:
    df = build_store_dim(Sources(spark, base).shops)
    return _lake(spark, lake).overwrite(df, "store_dim", keys=["store_code"])


def material_dim_load(spark: SparkSession, base: str, lake: Lake | None = None) -> DataFrame:
    df = build_material_dim(Sources(spark, base).products)
    return _lake(spark, lake).overwrite(df, "material_dim", keys=["product_number"])


def campaign_days_load(spark: SparkSession, base: str, lake: Lake | None = None) -> DataFrame:
    src = Sources(spark, base)
    df = build_campaign_days(src.campaigns, src.campaign_products)
    return _lake(spark, lake).overwrite(df, "campaign_days",
                                        keys=["campaign_group", "product_number", "day"])


def promotion_days_load(spark: SparkSession, base: str, lake: Lake | None = None) -> DataFrame:
    src = Sources(spark, base)
    df = build_promotion_days(src.promotions, src.promotion_products)
    return _lake(spark, lake).overwrite(df, "promotion_days",
                                        keys=["promo_id", "product_code", "day"])


def city_events_load(spark: SparkSession, base: str, lake: Lake | None = None) -> DataFrame:
    df = build_city_events(Sources(spark, base).city_events)
    return _lake(spark, lake).overwrite(df, "city_events")


def national_holidays_load(spark: SparkSession, base: str,
                           lake: Lake | None = None) -> DataFrame:
    df = build_national_holidays(Sources(spark, base).national_holidays)
    return _lake(spark, lake).overwrite(df, "national_holidays")


def interval_days(spark: SparkSession, base: str) -> DataFrame:
    """Every day of every valid campaign interval."""
    return build_interval_days(Sources(spark, base).campaigns)


def latest_promotion_version(spark: SparkSession, base: str) -> DataFrame:
    return build_latest_promotion(Sources(spark, base).promotions)


def latest_promotion_item(spark: SparkSession, base: str) -> DataFrame:
    return build_latest_promotion_item(Sources(spark, base).promotion_products)


def normalize_store_codes(spark: SparkSession, base: str) -> DataFrame:
    return build_normalized_store_codes(Sources(spark, base))


def clean_product_codes(spark: SparkSession, base: str) -> DataFrame:
    return build_product_code_classes(Sources(spark, base).sellout_lines)
