"""Reports over the sales tables: profiles, top stores, fill levels, area and
family roll-ups, data freshness, and the model training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellcast.config import DEFAULT_WORD, STATIC_ATTRIBUTES, TRAINING_START
from sellcast.plans.ingest import (
    build_material_dim, build_sales_daily, build_sales_product, build_store_dim, unique_lines,
)
from sellcast.plans.series import (
    build_filled_sales, build_target_history, flag_holidays, resolve_window,
)
from sellcast.plans.support import build_support_features
from sellcast.sources.tables import Sources


def build_frame_profile(daily: DataFrame) -> DataFrame:
    return daily.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("rows"), F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"), F.countDistinct("store_code").alias("stores"),
        F.sum("net_value").alias("net_total"))


def build_top_stores(daily: DataFrame, start, end, n: int = 10) -> DataFrame:
    """The n stores with the largest net total; a global top-n on a per-store
    aggregate (one row per store), ties by smaller store code."""
    totals = (daily.filter(F.col("sale_date").between(F.lit(start), F.lit(end)))
              .groupBy("store_code").agg(F.sum("net_value").alias("net_total")))
    top = totals.orderBy(F.col("net_total").desc_nulls_last(), F.col("store_code").asc()).limit(n)
    w = Window.orderBy(F.col("net_total").desc_nulls_last(), F.col("store_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "store_code", "net_total")


def build_fill_level_summary(filled: DataFrame) -> DataFrame:
    return (filled.groupBy(F.trunc("sale_date", "MM").alias("month"), "channel_group", "fill_level")
            .agg(F.count(F.lit(1)).alias("cells"), F.sum("value").alias("value_sum")))


def build_monthly_sales_by_area(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Store, municipality, state and grand-total monthly sales in one
    aggregation (grouping sets); the level column tells a real null area from
    a subtotal."""
    rows = (daily.join(dim.select("store_code", "state", "municipality_code"), "store_code", "left")
            .withColumn("month", F.trunc("sale_date", "MM")))
    rows.createOrReplaceTempView("_area_sales_rows")
    return rows.sparkSession.sql("""
        SELECT month,
               CASE grouping_id()
                    WHEN 0 THEN 'store' WHEN 1 THEN 'municipality'
                    WHEN 3 THEN 'state' ELSE 'all' END AS level,
               state, municipality_code, store_code, SUM(net_value) AS net_value
        FROM _area_sales_rows
        GROUP BY GROUPING SETS ((month, state, municipality_code, store_code),
                                (month, state, municipality_code), (month, state), (month))
    """)


def build_family_sales_monthly(product_sales: DataFrame, materials: DataFrame) -> DataFrame:
    fam = materials.select("product_number", "family")
    return (product_sales.join(fam, "product_number", "left")
            .withColumn("family", F.coalesce("family", F.lit(DEFAULT_WORD)))
            .groupBy(F.trunc("sale_date", "MM").alias("month"), "channel_group", "family")
            .agg(F.sum("net_value").alias("net_value"), F.sum("quantity").cast("bigint").alias("quantity")))


def build_late_lines(lines: DataFrame) -> DataFrame:
    one = lines.select("receipt_id", "line_no", "sale_date", "loaded_at", "net_value", "store_code")
    one = unique_lines(one)
    delay = F.datediff(F.to_date("loaded_at"), F.col("sale_date"))
    band = (F.when(delay <= 1, "0-1").when(delay <= 7, "2-7").when(delay <= 30, "8-30")
            .otherwise("31+"))
    return (one.groupBy(F.trunc("sale_date", "MM").alias("month"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_value").alias("net_value")))


def build_active_store_sales(daily: DataFrame, dim: DataFrame) -> DataFrame:
    active = dim.filter("active").select("store_code", "store_type", "state")
    return daily.join(active, "store_code").select(
        "store_code", "sale_date", "channel_group", "net_value", "store_type", "state")


def build_training_set(src: Sources, group: str, start, end) -> DataFrame:
    """Target rows of one channel group with store attributes, the local
    holiday and one column per support metric of that day (missing: 0)."""
    spine = (build_target_history(build_filled_sales(src, start, end))
             .filter(F.col("channel_group") == group).select("store_code", "day", "target"))
    dim = build_store_dim(src.shops).select("store_code", *STATIC_ATTRIBUTES)
    support = (build_support_features(src, start, end).filter(F.col("channel_group") == group)
               .select("metric", "day", "value").checkpoint())
    metrics = sorted(r[0] for r in support.select("metric").distinct().collect())
    # one row per day of the window, one column per metric: bounded by the
    # window length and the metric catalog, so it is broadcast to the spine
    wide = support.groupBy("day").pivot("metric", metrics).agg(F.first("value"))
    out = flag_holidays(spine.join(dim, "store_code", "left"), src, start, end).join(F.broadcast(wide), "day", "left")
    return out.select(
        "store_code", "day", "target", *STATIC_ATTRIBUTES,
        "is_holiday",
        *[F.coalesce(F.col(f"`{m}`"), F.lit(0.0)).alias(m) for m in metrics])


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------
def frame_profile(spark: SparkSession, base: str) -> DataFrame:
    return build_frame_profile(build_sales_daily(Sources(spark, base), TRAINING_START))


def top_stores(spark: SparkSession, base: str, start=None, end=None, n: int = 10) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_top_stores(build_sales_daily(src, start, end), start, end, n)


def fill_level_summary(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_fill_level_summary(build_filled_sales(src, start, end))


def monthly_sales_by_area(spark: SparkSession, base: str) -> DataFrame:
    src = Sources(spark, base)
    return build_monthly_sales_by_area(build_sales_daily(src), build_store_dim(src.shops))


def family_sales_monthly(spark: SparkSession, base: str) -> DataFrame:
    src = Sources(spark, base)
    return build_family_sales_monthly(build_sales_product(src), build_material_dim(src.products))


def late_lines_report(spark: SparkSession, base: str) -> DataFrame:
    return build_late_lines(Sources(spark, base).sellout_lines)


def active_store_sales(spark: SparkSession, base: str) -> DataFrame:
    src = Sources(spark, base)
    return build_active_store_sales(build_sales_daily(src), build_store_dim(src.shops))


def training_set(spark: SparkSession, base: str, group: str = "LOJA", start=None,
                 end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_training_set(src, group, start, end)
