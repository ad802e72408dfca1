"""Gap filling: peer medians up an area hierarchy, carry forward/back, linear
interpolation and zero-filled reindexing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellcast.operators.partitions import deal, spread


def _floored(c: Column, floor: float | None) -> Column:
    if floor is None:
        return c
    return F.when(c.isNotNull(), F.greatest(c, F.lit(floor)))


def hierarchical_fill(cells: DataFrame, value: str, has_value: str,
                      peer_keys: Sequence[str], levels: Sequence[tuple[str, str]],
                      floor: float | None = 0.0, out: str = "value",
                      level_col: str = "fill_level", partitioned: bool = False) -> DataFrame:
    """Fill cells without a value from the median of their peers.

    `cells` holds one row per member and peer key (e.g. store x day x
    channel, peers sharing store type, day and channel) with the member's own
    value, a flag telling whether the cell has one, and one area column per
    level.  Levels are tried narrowest first; a null area matches nothing; a
    median below `floor` is raised to it.  The cells are hash-partitioned once
    by the peer keys: every level's median is a window over (peer keys, area),
    which that partitioning already satisfies, so all levels cost one shuffle
    in total; cells that are `partitioned` by the peer keys already stay where
    they are.  A peer group never exceeds the member count of one day.
    """
    df = cells if partitioned else cells.repartition(*peer_keys)
    peers_known = F.lit(True)
    for k in peer_keys:
        peers_known = peers_known & F.col(k).isNotNull()
    meds = []
    for name, area in levels:
        w = Window.partitionBy(*peer_keys, area)
        m = f"_m_{name}"
        df = df.withColumn(m, F.when(peers_known & F.col(area).isNotNull(),
                                     _floored(F.median(value).over(w), floor)))
        meds.append((name, m))
    own = F.col(has_value)
    filled = F.when(own, F.col(value)).otherwise(F.coalesce(*[F.col(m) for _, m in meds]))
    level = F.when(own, F.lit("own"))
    for name, m in meds:
        level = level.when(F.col(m).isNotNull(), F.lit(name))
    level = level.otherwise(F.lit("none"))
    return (df.withColumn(out, filled).withColumn(level_col, level)
            .drop(*[m for _, m in meds]))


def group_medians(values: DataFrame, value: str, group_keys: Sequence[str],
                  levels: Sequence[tuple[str, str]], floor: float | None = 0.0,
                  approx_accuracy: int | None = None) -> DataFrame:
    """Median of `value` per level, area and group keys, in one aggregation.

    Every value row is emitted once per level with a non-null area
    (level, area) and all levels are grouped in a single shuffle.  With
    `approx_accuracy`, `percentile_approx` replaces the exact median: its
    state is a bounded sketch instead of every value of the group.
    """
    tags = F.array(*[F.struct(F.lit(name).alias("level"), F.col(area).cast("string").alias("area"))
                     for name, area in levels])
    exploded = (values.filter(F.col(value).isNotNull())
                .select(*group_keys, value, F.explode(tags).alias("_t"))
                .select("_t.level", *group_keys, "_t.area", value)
                .filter(F.col("area").isNotNull()))
    agg = (F.median(value) if approx_accuracy is None
           else F.percentile_approx(value, 0.5, approx_accuracy))
    return (exploded.groupBy("level", *group_keys, "area")
            .agg(_floored(agg, floor).alias("median_value"),
                 F.count(F.lit(1)).alias("stores")))


def carry_forward_back(df: DataFrame, keys: Sequence[str], order: str, value: str,
                       out: str | None = None) -> DataFrame:
    """Forward fill, then backward fill, of `value` within each key."""
    out = out or value
    w_f = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    w_b = Window.partitionBy(*keys).orderBy(order).rowsBetween(0, Window.unboundedFollowing)
    fwd = F.last(value, ignorenulls=True).over(w_f)
    back = F.first(value, ignorenulls=True).over(w_b)
    return df.withColumn(out, F.coalesce(fwd, back))


def interpolate_linear(known: DataFrame, keys: Sequence[str], day: str, value: str,
                       out: str = "value") -> DataFrame:
    """Daily series from each key's first to last known day, gaps filled by a
    straight line in time between the nearest known days around them.

    The days are generated per known point (from it up to the day before the
    next known point) so the work is proportional to the output; neighbours
    come from one window per key.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    nxt_day = F.lead(day).over(w)
    nxt_val = F.lead(value).over(w)
    seg = known.select(*keys, F.col(day).alias("_d0"), F.col(value).alias("_v0"),
                       nxt_day.alias("_d1"), nxt_val.alias("_v1"))
    last_day = F.coalesce(F.date_sub(F.col("_d1"), 1), F.col("_d0"))
    expanded = seg.withColumn(day, F.explode(F.sequence(F.col("_d0"), last_day)))
    span = F.datediff(F.col("_d1"), F.col("_d0"))
    step = F.datediff(F.col(day), F.col("_d0"))
    interp = F.when(F.col("_d1").isNull() | (step == 0), F.col("_v0")).otherwise(
        F.col("_v0") + (F.col("_v1") - F.col("_v0")) * step / span)
    return expanded.select(*keys, day, interp.cast("double").alias(out))


def reindex_zero(series: DataFrame, members: DataFrame, days: DataFrame,
                 keys: Sequence[str], day: str, value: str, expected: int = 0) -> DataFrame:
    """Every member x every day, the series value or 0.0 where absent.

    `days` is a parameter-bounded calendar and is broadcast.  `expected` rows,
    where they are many, are made and joined in as many parts as they need.
    """
    grid = spread(deal(members.select(*keys), expected, *keys).crossJoin(F.broadcast(days.select(day))), expected, *keys, day)
    return (grid.join(spread(series.select(*keys, day, value), expected, *keys, day), [*keys, day], "left")
            .withColumn(value, F.coalesce(F.col(value).cast("double"), F.lit(0.0))))
