"""Multi-horizon model frames built with window functions.

For an anchor day a (the first forecast day; the model sees days < a) and a
step h = 1..H, the target day is a + h - 1.  All features are taken from one
window pass over each member's dense daily series: the last L values before
the anchor, the next H targets (for training) and known future covariates
around the target day.  The horizon is then exploded in place, so building
the frame needs no self-join and no shuffle beyond the one that sorts each
member's series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellcast.operators.calendar import CALENDAR_COLUMNS, calendar_columns
from sellcast.operators.features import offset_name

SEASONS = (7, 28)


def horizon_frame(dense: DataFrame, key: str, day: str, value: str, horizon: int,
                  lags: int, covariate: str | None = None,
                  offsets: Sequence[int] = (), anchors: Column | None = None) -> DataFrame:
    """Rows (key, anchor, h, day, y, features...) for every selected anchor.

    Features: lag_1..lag_k (value i days before the anchor), the last value
    of the same weekday and of the same 28-day phase, 7- and 28-day means,
    h, weekday and calendar columns of the target day, and covariate_o = covariate at target
    day + o for each offset.  y is the value on the target day (null beyond
    the series).
    """
    depth = max(lags, max(SEASONS))
    w = Window.partitionBy(key).orderBy(day)
    past = F.array(*[F.lag(value, i).over(w) for i in range(1, depth + 1)])
    fut = F.array(*[F.lead(value, j).over(w) if j else F.col(value) for j in range(horizon)])
    cols = [F.col(key), F.col(day).alias("anchor"), past.alias("_past"), fut.alias("_fut"),
            F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_seen")]
    lo = min(offsets) if offsets else 0
    hi = max(offsets) if offsets else 0
    if covariate is not None and offsets:
        cov = [F.lag(covariate, -j).over(w) if j < 0 else
               (F.lead(covariate, j).over(w) if j > 0 else F.col(covariate))
               for j in range(lo, horizon + hi)]
        cols.append(F.array(*cov).alias("_cov"))
    base = dense.select(*cols)
    if anchors is not None:
        base = base.filter(anchors)
    ex = base.select("*", F.posexplode("_fut").alias("_pos", "y"))
    h = (F.col("_pos") + 1).cast("int")
    out = ex.withColumn("h", h).withColumn("day", F.date_add("anchor", F.col("_pos")))
    feats = [F.element_at("_past", i).cast("double").alias(f"lag_{i}") for i in range(1, lags + 1)]
    for s in SEASONS:
        idx = (F.ceil(F.col("h") / F.lit(s)) * s - F.col("h") + 1).cast("int")
        feats.append(F.element_at("_past", idx).cast("double").alias(f"season_{s}"))
        window_mean = F.aggregate(F.slice("_past", 1, s), F.lit(0.0),
                                  lambda acc, x: acc + F.coalesce(x, F.lit(0.0))) / s
        feats.append(window_mean.alias(f"mean_{s}"))
    feats.append(F.col("h").cast("double").alias("h_f"))
    feats.append(F.dayofweek("day").cast("double").alias("weekday"))
    feats += [c.cast("double").alias(name) for c, name in zip(calendar_columns("day"), CALENDAR_COLUMNS)]
    if covariate is not None and offsets:
        for o in offsets:
            feats.append(F.element_at("_cov", F.col("h") + (o - lo)).cast("double")
                         .alias(offset_name(covariate, o)))
    return out.select(key, "anchor", "h", "day", F.col("y").cast("double").alias("y"),
                      F.col("_seen").alias("history_days"), *feats)


def feature_names(lags: int, covariate: str | None = None, offsets: Sequence[int] = ()) -> list[str]:
    names = [f"lag_{i}" for i in range(1, lags + 1)]
    for s in SEASONS:
        names += [f"season_{s}", f"mean_{s}"]
    names += ["h_f", "weekday", *CALENDAR_COLUMNS]
    if covariate is not None:
        names += [offset_name(covariate, o) for o in offsets]
    return names
