"""Lake tables written by the jobs.

A table is a folder on shared storage.  Overwrites go to a fresh version
folder and become visible only when a one-row commit record is appended to the
table's commit log, so a job that fails half-way leaves the previous version
readable, and a rerun writes a new version with the same content.  Append
tables (forecasts, backtest results) take new files in place and are read
with schema merging, so later batches may add columns.

The root folder comes from the session: `spark.sellcast.lake.root`, else a
`sellcast-lake` folder beside the session's checkpoint directory, which on a
cluster is shared storage.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampType()),
])


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.sellcast.lake.root", None)
    if root:
        return root.rstrip("/")
    cp = checkpoint_dir(spark)
    if not cp:
        raise RuntimeError(
            "no lake root: set spark.sellcast.lake.root or a checkpoint directory")
    return cp.rstrip("/") + "/sellcast-lake"


def _new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Lake:
    """Versioned parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or lake_root(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.path(name)}/_commits")
        except AnalysisException:
            return None

    def _commit(self, name: str, version: str, kind: str, df: DataFrame,
                keys: list[str] | None) -> None:
        row = (version, kind, df.schema.json(), list(keys) if keys else None,
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        (self.spark.createDataFrame([row], _COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.path(name)}/_commits"))

    def current_version(self, name: str) -> tuple[str, list[str] | None] | None:
        log = self._commits(name)
        if log is None:
            return None
        row = (log.filter(F.col("kind") == "overwrite")
               .agg(F.max_by(F.struct("version", "keys"),
                             F.struct("committed_at", "version")).alias("v"))
               .first())
        if row is None or row["v"] is None:
            return None
        return row["v"]["version"], row["v"]["keys"]

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None or self._has_appends(name)

    def _has_appends(self, name: str) -> bool:
        log = self._commits(name)
        return log is not None and log.filter(F.col("kind") == "append").limit(1).count() > 0

    def overwrite(self, df: DataFrame, name: str, keys: list[str] | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
        """Write df as the new content (and schema) of the table; return a reader."""
        version = _new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(name)}/data/{version}")
        self._commit(name, version, "overwrite", df, keys)
        return self.read(name)

    def keys(self, name: str) -> list[str] | None:
        cur = self.current_version(name)
        return None if cur is None else cur[1]

    def read(self, name: str) -> DataFrame:
        cur = self.current_version(name)
        if cur is not None:
            return self.spark.read.parquet(f"{self.path(name)}/data/{cur[0]}")
        return self.read_appended(name)

    # -- append tables -----------------------------------------------------
    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
               replace_partitions: bool = False) -> DataFrame:
        """Append df, widening the table's schema with any new columns.

        With replace_partitions, partitions present in df replace the stored
        ones (dynamic partition overwrite), so a rerun of one run id replaces
        only that run's rows.
        """
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if replace_partitions:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("append")
        writer.parquet(f"{self.path(name)}/rows")
        self._commit(name, _new_version(), "append", df, None)
        return self.read_appended(name)

    def read_appended(self, name: str) -> DataFrame:
        log = self._commits(name)
        if log is None:
            raise LookupError(f"table {name} does not exist")
        schemas = [r["schema_json"] for r in
                   log.filter(F.col("kind") == "append").groupBy("schema_json")
                   .agg(F.min(F.struct("committed_at", "version")).alias("first"))
                   .orderBy("first").collect()]
        order: list[str] = []
        fields: list[T.StructField] = []
        for s in schemas:
            for f in T.StructType.fromJson(json.loads(s)).fields:
                if f.name not in order:
                    order.append(f.name)
                    fields.append(f)
        try:
            # the recorded schema keeps partition values as they were written, "007" included
            df = self.spark.read.schema(T.StructType(fields)).parquet(f"{self.path(name)}/rows")
        except AnalysisException:
            # every append so far was empty: no data files exist yet
            return self.spark.createDataFrame([], T.StructType(fields))
        return df.select(*order)
