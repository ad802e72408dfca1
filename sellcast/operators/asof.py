"""Point-in-time (as-of) lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(spine: DataFrame, features: DataFrame, keys: Sequence[str], spine_time: str,
                feature_time: str, value: str, out_time: str = "feature_time",
                out_value: str = "value") -> DataFrame:
    """For each spine row, the feature of the same key with the greatest time
    at or before the spine time (null if none).

    Skew-safe: rows are bucketed by key and calendar day of their time, so a
    key holding a large share of the rows still spreads over its days.
    Inside a bucket, spine and feature rows are merged in time order (a
    feature at the same instant sorts first); the latest feature of earlier
    days comes from a per-(key, day) summary carried forward, which has at
    most one row per key and day.
    """
    keys = list(keys)
    s = spine.select(*keys, spine_time).distinct().withColumn("_b", F.to_date(spine_time))
    f = (features.select(*keys, F.col(feature_time).alias("_ft"), F.col(value).alias("_fv"))
         .withColumn("_b", F.to_date("_ft")))
    feat_struct = F.struct(F.col("_ft").alias("t"), F.col("_fv").alias("v"))

    # latest feature within the same day bucket
    u = (s.select(*keys, "_b", F.col(spine_time).alias("_t"), F.lit(1).alias("_side"),
                  F.lit(None).cast(f.schema["_ft"].dataType).alias("_ft"),
                  F.lit(None).cast(f.schema["_fv"].dataType).alias("_fv"))
         .unionByName(f.select(*keys, "_b", F.col("_ft").alias("_t"), F.lit(0).alias("_side"),
                               "_ft", "_fv")))
    w_in = (Window.partitionBy(*keys, "_b").orderBy("_t", "_side")
            .rowsBetween(Window.unboundedPreceding, 0))
    within = (u.withColumn("_w", F.last(F.when(F.col("_side") == 0, feat_struct), ignorenulls=True)
                           .over(w_in))
              .filter(F.col("_side") == 1).select(*keys, "_b", F.col("_t").alias(spine_time), "_w"))

    # latest feature of any earlier day
    per_day = f.groupBy(*keys, "_b").agg(F.max_by(feat_struct, F.col("_ft")).alias("_d"))
    days = (per_day.select(*keys, "_b", "_d")
            .unionByName(s.select(*keys, "_b").distinct()
                         .withColumn("_d", F.lit(None).cast(per_day.schema["_d"].dataType))))
    w_prev = (Window.partitionBy(*keys).orderBy(F.unix_date("_b"))
              .rangeBetween(Window.unboundedPreceding, -1))
    carry = (days.withColumn("_c", F.last("_d", ignorenulls=True).over(w_prev))
             .groupBy(*keys, "_b").agg(F.first("_c", ignorenulls=True).alias("_c")))

    found = (within.join(carry, [*keys, "_b"], "left")
             .select(*keys, spine_time, F.coalesce("_w", "_c").alias("_m")))
    return (spine.join(found, [*keys, spine_time], "left")
            .select(*[c for c in spine.columns],
                    F.col("_m.t").alias(out_time), F.col("_m.v").alias(out_value)))
