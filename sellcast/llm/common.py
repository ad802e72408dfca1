"""Helpers shared by the corpus operators: reading, shared scratch tables, text rules."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_BYTES = b" \t\n\x0b\x0c\r"
#: One word: a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder all executors see; a temporary one only where none is named."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sellcast-"))
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """df written once to the shared folder and read back: lineage ends there, so a
    lost executor costs a reread instead of the work before it."""
    path = f"{shared_folder(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_enough(df: DataFrame, row_bytes: int, most_bytes: int = 32 << 20) -> DataFrame:
    """df marked for broadcast if its counted rows fit most_bytes, else df as it is."""
    return F.broadcast(df) if df.count() * row_bytes <= most_bytes else df


def joined_by_count(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of rows with keys, whose column n counts the rows of each key.

    Keys with over a thousandth of all counted rows, so a thousand at most, are broadcast:
    their rows stay where they are, and no task gets all rows of a frequent key."""
    total = keys.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(keys.where(F.col("n") * 1000 > total).drop("n"))
    rare = keys.where(F.col("n") * 1000 <= total).drop("n")
    return rows.join(often, on).unionByName(rows.join(often.select(*on), on, "left_anti").join(rare, on))
