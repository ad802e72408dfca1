"""Wide/long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types treated as measures when a wide table is melted; byte and
# boolean columns are flags, not measures, and are left out.
MELT_TYPES = (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, MELT_TYPES) and f.name not in exclude]


def melt_numeric(df: DataFrame, ids: Sequence[str], name: str = "metric",
                 value: str = "value") -> DataFrame:
    """Every numeric column to rows of (name, double value), nulls dropped."""
    cols = numeric_columns(df, ids)
    if not cols:
        return df.select(*ids, F.lit(None).cast("string").alias(name),
                         F.lit(None).cast("double").alias(value)).limit(0)
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return (cast.unpivot(list(ids), cols, name, value)
            .filter(F.col(value).isNotNull()))


def unpivot_keep_nulls(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                       name: str, value: str) -> DataFrame:
    """Listed columns to (name, value) rows, null values kept."""
    cast = df.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    return cast.unpivot(list(ids), list(cols), name, value)


def pivot_sum(df: DataFrame, row_key: str, pivot_col: str, values: Sequence[str],
              value: str) -> DataFrame:
    """One row per key, one summed column per listed pivot value.

    The value list is always explicit, so no extra job collects it.
    """
    return df.groupBy(row_key).pivot(pivot_col, list(values)).agg(F.sum(value))
