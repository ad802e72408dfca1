"""Readers for the raw source tables.

Tables are parquet files or directories named `<name>.parquet` under one base
folder.  Reading is lazy: Catalyst prunes columns and pushes filters into the
scan of whatever a job finally selects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "shops", "sellout_lines", "products", "sales_channels", "campaigns",
    "campaign_products", "promotions", "promotion_products", "city_events",
    "national_holidays", "indicator_values", "indicator_lags",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazy scan of one raw table."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy accessors for the raw tables under one base folder.

    A table's files are listed and its schema read once, at the first access."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            table = read_table(self.spark, self.base, name)
            setattr(self, name, table)  # later accesses find it without coming here
            return table
        raise AttributeError(name)

    def as_known(self, moment: dt.datetime) -> Sources:
        """The same tables with only those receipt lines that had arrived before a moment
        and were sold before its day.  Lines without an arrival time are left out."""
        known = Sources(self.spark, self.base)
        known.sellout_lines = self.sellout_lines.filter((F.col("sale_date") < F.lit(moment.date())) & (F.col("loaded_at") < F.lit(moment)))
        return known

    def sales_window(self) -> tuple[dt.date, dt.date]:
        """First and last sale date of the receipt lines (one small aggregate)."""
        row = self.sellout_lines.agg(F.min("sale_date"), F.max("sale_date")).first()
        return row[0], row[1]
