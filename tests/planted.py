"""Source tables with invented sales that follow a known rule, beside the usual other tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sellcast.plans.ingest import active_stores
from sellcast.sources.tables import RAW_TABLES, read_table


def planted_tables(spark: SparkSession, base: str, folder: str, sales: Callable[[int, dt.date], float], first: dt.date, last: dt.date,
                   stores: int = 6, changed: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> str:
    """A folder like `base` whose sales lines are one a day for some active stores, of value
    sales(store number, day); `changed` maps other tables to what is to be done to them."""
    codes = sorted(r[0] for r in active_stores(read_table(spark, base, "shops")).select("store_code").collect())[:stores]
    schema = read_table(spark, base, "sellout_lines").schema
    channel = next(r[0] for r in read_table(spark, base, "sales_channels").collect() if (r[1] or "").strip().upper() == "LOJA")
    rows = []
    for i, code in enumerate(codes):
        for n in range((last - first).days + 1):
            day, value = first + dt.timedelta(days=n), float(sales(i, first + dt.timedelta(days=n)))
            rows.append((i * 10_000 + n, 1, code, day, channel, "1", 1, value, value, dt.datetime.combine(day, dt.time(23))))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/sellout_lines.parquet")
    for name in RAW_TABLES:
        if name != "sellout_lines":
            table = read_table(spark, base, name)
            if name == "shops":  # other stores would only be filled from these
                table = table.filter(table.store_code.isin(codes))
            (changed or {}).get(name, lambda t: t)(table).write.parquet(f"{folder}/{name}.parquet")
    return folder
