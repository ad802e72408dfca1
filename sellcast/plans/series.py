"""Dense daily series: filled sales, targets, store holidays and the series
transforms that feed the models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellcast.config import (
    CHANNEL_GROUPS, CONTEXT_DAYS, COVARIATE_OFFSETS_DEPLOY, FILL_LEVELS, HORIZON_DAYS,
    LAGS_VALIDATION, STATIC_ATTRIBUTES,
)
from sellcast.operators.calendar import calendar, calendar_columns, dense_grid, labels
from sellcast.operators.features import (
    add_lags, add_offsets, apply_minmax, apply_ordinal, fit_ordinal, invert_minmax,
    minmax_stats, offset_name,
)
from sellcast.operators.fill import group_medians, hierarchical_fill, interpolate_linear, reindex_zero
from sellcast.operators.partitions import deal, spread
from sellcast.plans.ingest import active_stores, build_city_events, build_sales_daily, build_store_dim
from sellcast.sources.lake import Lake
from sellcast.sources.tables import Sources

AREA_COLUMNS = [c for _, c in FILL_LEVELS]


def resolve_window(src: Sources, start=None, end=None) -> tuple[dt.date, dt.date]:
    """Explicit bounds, or the first / last sale date of the lines."""
    if start is None or end is None:
        lo, hi = src.sales_window()
        start = start or lo
        end = end or hi
    return start, end


def default_cut(end: dt.date, months_back: int = 2) -> dt.date:
    """First day of the month `months_back` months before the month of `end`."""
    y, m = end.year, end.month - months_back
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1)


def series_rows(src: Sources, start, end) -> int:
    """The most rows that a dense daily series of all stores can have."""
    return src.shops.select("store_code").distinct().count() * calendar(src.spark, start, end).count()


# --------------------------------------------------------------------------
# filled sales
# --------------------------------------------------------------------------
def own_values(src: Sources, start, end) -> DataFrame:
    """Daily sales of active stores in [start, end] with their peer attributes."""
    stores = active_stores(src.shops).select("store_code", "store_type", *AREA_COLUMNS)
    daily = spread(build_sales_daily(src, start, end), src.sellout_lines.count(), "store_code")
    return daily.join(stores, "store_code").select(
        "store_code", F.col("sale_date"), "channel_group",
        F.col("net_value").alias("own"), "store_type", *AREA_COLUMNS)


def build_dense_grid(src: Sources, start, end) -> DataFrame:
    spark = src.spark
    stores = deal(active_stores(src.shops).select("store_code"), len(CHANNEL_GROUPS) * series_rows(src, start, end), "store_code")
    return dense_grid(calendar(spark, start, end, "sale_date"), stores,
                      labels(spark, CHANNEL_GROUPS, "channel_group")
                      ).select("sale_date", "store_code", "channel_group")


def build_filled_sales(src: Sources, start, end) -> DataFrame:
    """Dense store x day x channel net sales, gaps filled by peer medians.

    Grid cells and own values are unioned and grouped once, partitioned by
    the peer keys (channel, store type, day) that every fill level shares.
    """
    spark, expected = src.spark, len(CHANNEL_GROUPS) * series_rows(src, start, end)
    stores = deal(active_stores(src.shops).select("store_code", "store_type", *AREA_COLUMNS), expected, "store_code")
    grid = dense_grid(calendar(spark, start, end, "sale_date"), stores,
                      labels(spark, CHANNEL_GROUPS, "channel_group"))
    grid = grid.select("store_code", "sale_date", "channel_group", F.lit(None).cast("double").alias("own"),
                       F.lit(False).alias("has_own"), "store_type", *AREA_COLUMNS)
    own = (own_values(src, start, end).withColumn("has_own", F.lit(True))
           .filter(F.col("channel_group").isin(*CHANNEL_GROUPS)))
    peer_keys = ["channel_group", "store_type", "sale_date"]
    cells = (spread(grid.unionByName(own).repartition(*peer_keys), expected, *peer_keys)
             .groupBy(*peer_keys, "store_code", *AREA_COLUMNS)
             .agg(F.sum("own").alias("own"), F.max("has_own").alias("has_own")))
    filled = hierarchical_fill(cells, "own", "has_own", peer_keys, FILL_LEVELS, floor=0.0, partitioned=True)
    return filled.select("sale_date", "store_code", "channel_group", "value", "fill_level")


def _area_medians(src: Sources, start, end, approx_accuracy=None) -> DataFrame:
    own = own_values(src, start, end)
    med = group_medians(own, "own", ["store_type", "channel_group", "sale_date"], FILL_LEVELS,
                        floor=0.0, approx_accuracy=approx_accuracy)
    return med.select("level", "store_type", "area", "channel_group", "sale_date",
                      "median_value", "stores")


def build_target_history(filled: DataFrame) -> DataFrame:
    return (filled.filter(F.col("value").isNotNull())
            .select("channel_group", "store_code", F.col("sale_date").alias("day"),
                    F.col("value").alias("target")))


def keyed_targets(src: Sources, start, end) -> DataFrame:
    """The target history of all channel groups, in as many parts by its keys as its rows need."""
    return spread(build_target_history(build_filled_sales(src, start, end)), len(CHANNEL_GROUPS) * series_rows(src, start, end),
                  "channel_group", "store_code", "day")


def local_holidays(src: Sources, start, end) -> DataFrame:
    """Days with an event per municipality."""
    return (build_city_events(src.city_events)
            .filter((F.col("event_date") >= F.lit(start)) & (F.col("event_date") <= F.lit(end)))
            .select("municipality_code", F.col("event_date").alias("day")).distinct())


def flag_holidays(rows: DataFrame, src: Sources, start, end) -> DataFrame:
    """Rows of stores and days with `is_holiday`: 1.0 on a local holiday of an active store, else 0.0.

    Each store brings the list of its holidays, so the rows are joined by store and no
    table of all stores and days is built beside them."""
    holidays = (active_stores(src.shops).select("store_code", "municipality_code").join(local_holidays(src, start, end), "municipality_code")
                .groupBy("store_code").agg(F.collect_list("day").alias("_holidays")))
    flag = F.coalesce(F.array_contains("_holidays", F.col("day")), F.lit(False)).cast("double")
    return rows.join(holidays, "store_code", "left").withColumn("is_holiday", flag).drop("_holidays")


def build_store_holidays(src: Sources, start, end) -> DataFrame:
    """0/1 local holiday per active store and day, from its municipality's events."""
    spark = src.spark
    stores = deal(active_stores(src.shops).select("store_code", "municipality_code"), series_rows(src, start, end), "store_code")
    events = local_holidays(src, start, end).withColumn("holiday", F.lit(1))
    grid = stores.crossJoin(F.broadcast(calendar(spark, start, end, "day")))
    flags = grid.join(events, ["municipality_code", "day"], "left").select("store_code", "day", F.coalesce("holiday", F.lit(0)).alias("holiday"))
    return spread(flags, series_rows(src, start, end), "store_code", "day")


# --------------------------------------------------------------------------
# series of one channel group
# --------------------------------------------------------------------------
def channel_target(src: Sources, group: str, start, end) -> DataFrame:
    """Target history of one channel group within [start, end]."""
    filled = build_filled_sales(src, start, end)
    return (build_target_history(filled.filter(F.col("channel_group") == group))
            .select("store_code", "day", "target"))


def densify(src: Sources, target: DataFrame, start, end) -> DataFrame:
    """Every day of every store with a target, 0 where it has none; a store's days lie in one partition."""
    stores, expected = target.select("store_code").distinct(), series_rows(src, start, end)
    dense = reindex_zero(target, stores, calendar(src.spark, start, end, "day"),
                         ["store_code"], "day", "target", expected)
    return spread(dense, expected, "store_code")


def dense_target(src: Sources, group: str, start, end) -> DataFrame:
    """Every day of every store of one channel group.

    The stores and their days both come from the target history, which is computed once."""
    return densify(src, channel_target(src, group, start, end).checkpoint(), start, end)


def build_time_split(dense: DataFrame, cut: dt.date, context_days: int = CONTEXT_DAYS) -> DataFrame:
    """Label each day train / context / future in one pass over the series.

    Context days (the `context_days` before the cut) appear twice, once as
    train and once as context; future days carry no target.
    """
    c = F.lit(cut)
    parts = (F.when(F.col("day") >= c, F.array(F.lit("future")))
             .when(F.col("day") >= F.date_sub(c, context_days), F.array(F.lit("train"), F.lit("context")))
             .otherwise(F.array(F.lit("train"))))
    out = dense.select("store_code", "day", "target", F.explode(parts).alias("part"))
    return out.select("store_code", "day", "part",
                      F.when(F.col("part") != "future", F.col("target")).cast("double").alias("target"))


def build_scaled(dense: DataFrame, cut: dt.date) -> DataFrame:
    per, overall = minmax_stats(dense, ["store_code"], "target", F.col("day") < F.lit(cut))
    scaled = apply_minmax(dense, ["store_code"], "target", per, overall)
    return scaled.select("store_code", "day", "target", "scaled", "lo", "hi", "unseen")


def build_ordinal_codes(dim: DataFrame, cut: dt.date,
                        attributes=("cluster", "state", "store_type", "store_model")) -> DataFrame:
    fit = dim.filter(F.col("active") & (F.col("opened_on") < F.lit(cut)))
    out = dim.select("store_code", *attributes)
    for a in attributes:
        out = apply_ordinal(out, a, fit_ordinal(fit, a))
    return out.select("store_code", *[f"code_{a}" for a in attributes])


def static_attributes(dim: DataFrame) -> DataFrame:
    return dim.select("store_code", *STATIC_ATTRIBUTES)


def build_future_slots(target: DataFrame, dim: DataFrame, n: int, k: int) -> DataFrame:
    last = target.groupBy("store_code").agg(F.max("day").alias("_last"))
    fut = last.select("store_code", F.explode(F.sequence(F.date_add("_last", 1),
                                                         F.date_add("_last", n + k))).alias("day"))
    rows = (target.select("store_code", "day", "target", F.lit(False).alias("future"))
            .unionByName(fut.select("store_code", "day", F.lit(None).cast("double").alias("target"),
                                    F.lit(True).alias("future"))))
    return (rows.join(static_attributes(dim), "store_code", "left")
            .select("store_code", "day", "target", *STATIC_ATTRIBUTES, "future"))


def build_last_sales_day(daily: DataFrame, start, end) -> DataFrame:
    rows = daily.filter((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") <= F.lit(end)))
    last = (rows.groupBy("store_code", "channel_group")
            .agg(F.max_by(F.struct("sale_date", "net_value", "lines"), F.col("sale_date")).alias("_l")))
    return last.select("store_code", "channel_group", F.col("_l.sale_date").alias("last_day"),
                       F.col("_l.net_value").alias("net_value"), F.col("_l.lines").alias("lines"),
                       F.datediff(F.lit(end), F.col("_l.sale_date")).alias("days_silent"))


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------
def filled_sales_load(spark: SparkSession, base: str, start=None, end=None,
                      lake: Lake | None = None) -> DataFrame:
    """Write the dense filled sales table for [start, end] (default: the sales span)."""
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    df = build_filled_sales(src, start, end)
    return (lake or Lake(spark)).overwrite(df, "filled_sales",
                                           keys=["sale_date", "store_code", "channel_group"])


def area_medians(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return _area_medians(src, start, end)


def area_medians_approx(spark: SparkSession, base: str, start=None, end=None,
                        accuracy: int = 10000) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return _area_medians(src, start, end, approx_accuracy=accuracy).withColumnRenamed(
        "median_value", "approx_value")


def dense_grid_query(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_dense_grid(src, start, end)


def target_history(spark: SparkSession, base: str, start=None, end=None,
                   lake: Lake | None = None) -> DataFrame:
    """Write the keyed training target (filled sales without unfilled cells)."""
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    df = keyed_targets(src, start, end)
    from sellcast.operators.feature_store import write_feature_table
    return write_feature_table(lake or Lake(spark), df, "target_history",
                               ["channel_group", "store_code", "day"])


def store_holiday_history(spark: SparkSession, base: str, start=None, end=None,
                          lake: Lake | None = None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    from sellcast.operators.feature_store import write_feature_table
    return write_feature_table(lake or Lake(spark), build_store_holidays(src, start, end),
                               "store_holiday_history", ["store_code", "day"])


def densify_zero(spark: SparkSession, base: str, group: str = "LOJA", start=None, end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return dense_target(src, group, start, end)


def time_split(spark: SparkSession, base: str, group: str = "LOJA", start=None, end=None,
               cut: dt.date | None = None, context_days: int = CONTEXT_DAYS) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    dense = dense_target(src, group, start, end)
    return build_time_split(dense, cut or default_cut(end), context_days)


def lag_features(spark: SparkSession, base: str, group: str = "LOJA", start=None, end=None,
                 k: int = LAGS_VALIDATION) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    dense = dense_target(src, group, start, end)
    return add_lags(dense, ["store_code"], "day", "target", k).select(
        "store_code", "day", "target", *[f"lag_{i}" for i in range(1, k + 1)])


def covariate_offsets(spark: SparkSession, base: str, group: str = "LOJA", start=None, end=None,
                      offsets=COVARIATE_OFFSETS_DEPLOY) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    dense = dense_target(src, group, start, end)
    rows = flag_holidays(dense, src, start, end)
    return add_offsets(rows, ["store_code"], "day", "is_holiday", offsets, "hol").select(
        "store_code", "day", *[offset_name("hol", o) for o in offsets])


def scale_minmax(spark: SparkSession, base: str, group: str = "LOJA", start=None, end=None,
                 cut: dt.date | None = None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    # the scaling of each store, that of all and the scaled days read the series
    dense = spread(dense_target(src, group, start, end).checkpoint(), series_rows(src, start, end), "store_code")
    return build_scaled(dense, cut or default_cut(end))


def scale_roundtrip(scaled: DataFrame) -> DataFrame:
    """Inverse of the min-max scaling: restored = scaled x (hi - lo) + lo."""
    return invert_minmax(scaled, "scaled", "restored")


def scale_roundtrip_query(spark: SparkSession, base: str, group: str = "LOJA", start=None,
                          end=None, cut: dt.date | None = None) -> DataFrame:
    """Scaled series with the restored target next to the original."""
    return scale_roundtrip(scale_minmax(spark, base, group, start, end, cut))


def ordinal_encode(spark: SparkSession, base: str, cut: dt.date | None = None) -> DataFrame:
    src = Sources(spark, base)
    if cut is None:
        _, end = resolve_window(src)
        cut = default_cut(end)
    return build_ordinal_codes(build_store_dim(src.shops), cut)


def interpolate_gaps(spark: SparkSession, base: str, group: str = "LOJA", start=None,
                     end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    known = spread(channel_target(src, group, start, end), series_rows(src, start, end), "store_code")
    return interpolate_linear(known, ["store_code"], "day", "target", "value")


def future_slots(spark: SparkSession, base: str, group: str = "LOJA", start=None, end=None,
                 n: int = HORIZON_DAYS, k: int = LAGS_VALIDATION) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_future_slots(channel_target(src, group, start, end),
                              build_store_dim(src.shops), n, k)


def last_sales_day(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    src = Sources(spark, base)
    start, end = resolve_window(src, start, end)
    return build_last_sales_day(build_sales_daily(src, start, end), start, end)


def calendar_features(spark: SparkSession, base: str, margin_months: int = 3) -> DataFrame:
    """Calendar inputs of the models for every day of the sales and a margin around them."""
    start, end = resolve_window(Sources(spark, base))
    days = calendar(spark, F.add_months(F.lit(start), -margin_months), F.add_months(F.lit(end), margin_months))
    return days.select("day", *calendar_columns())
