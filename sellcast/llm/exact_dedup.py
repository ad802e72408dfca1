"""Exact deduplication by Grace hashing.

Records are dealt to buckets by a hash of their text; each bucket builds an
in-memory hash table (a Python dict: open addressing, keys compared by their
complete content).  Once a table is full it takes no new texts: records of texts
it does not hold are spilled and dealt again by another hash, level after level,
until every bucket fits.  The buckets and spills are Spark shuffle files and
tables in the shared folder, so lost executors are recovered from.

Copies are folded inside each map task first, so a text with a third of all
records reaches its bucket as one record per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sellcast.llm.common import WHITE_BYTES, documents, shuffle_width, text_or_empty, written


def _better(a: tuple, b: tuple) -> tuple:
    """The (code points, id) that stays: most code points, then smallest id, null last."""
    return min(a, b, key=lambda x: (-x[0], x[1] is None, 0 if x[1] is None else x[1]))


def _rows(table: dict, schema: pa.Schema, settled: bool) -> pa.RecordBatch:
    """Table entries as a batch; settled entries no longer need their content."""
    keys = list(table)
    columns = [[hashlib.sha256(k).digest() for k in keys], [None if settled else k for k in keys],
               [v[0] for v in table.values()], [v[1][0] for v in table.values()],
               [v[1][1] for v in table.values()]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _fold_copies(schema: pa.Schema, table_bytes: int):
    """Map side: one record per text for each table_bytes of distinct texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in batches:
            for doc, points, text in zip(*(c.to_pylist() for c in batch.columns)):
                key = text.translate(None, WHITE_BYTES)
                if key in table:
                    n, best = table[key]
                    table[key] = (n + 1, _better(best, (points, doc)))
                else:
                    table[key] = (1, (points, doc))
                    held += len(key) + 200
            if held > table_bytes:
                yield _rows(table, schema, settled=False)
                table, held = {}, 0
        if table:
            yield _rows(table, schema, settled=False)
    return run


def _build_table(schema: pa.Schema, table_bytes: int):
    """Reduce side: the bucket's table; records that find it full are passed on with their text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in batches:
            spilled = []
            for i, (key, n, points, doc) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                if key in table:
                    m, best = table[key]
                    table[key] = (m + n, _better(best, (points, doc)))
                elif held <= table_bytes:
                    table[key] = (n, (points, doc))
                    held += len(key) + 200
                else:
                    spilled.append(i)
            if spilled:
                yield batch.take(pa.array(spilled))
        if table:
            yield _rows(table, schema, settled=True)
    return run


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 table_bytes: int = 64 << 20) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id, group_size."""
    spark = docs.sparkSession
    schema = T.StructType([
        T.StructField("digest", T.BinaryType()), T.StructField("content", T.BinaryType()),
        T.StructField("n", T.LongType()), T.StructField("points", T.IntegerType()),
        T.StructField("id", docs.schema[id_col].dataType)])
    arrow = to_arrow_schema(schema)
    records = (docs.select(F.col(id_col), F.char_length(text_or_empty(text_col)), text_or_empty(text_col).cast("binary"))
               .mapInArrow(_fold_copies(arrow, table_bytes // 2), schema))
    settled, level, width = [], 0, shuffle_width(spark)
    while True:
        buckets = records.repartition(width, F.xxhash64("digest", F.lit(level)))
        out = written(buckets.mapInArrow(_build_table(arrow, table_bytes), schema))
        settled.append(out.where(F.col("content").isNull()))
        records, level, width = out.where(F.col("content").isNotNull()), level + 1, width * 2
        if records.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled).select(
        F.lower(F.hex("digest")).alias("text_sha256"), F.col("id").alias("keep_id"), F.col("n").alias("group_size"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashlib.sha256(t.translate(None, WHITE_BYTES)).hexdigest() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["doc_id", "text_sha256"])


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                table_bytes: int = 64 << 20) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    The row with the longest original text stays, of equals the one with the
    smallest id; a null id loses to any other.  A null text counts as empty, and
    empty texts are copies of each other.  Rows that repeat an id count as rows of
    their own in group_size, and are kept together when their id is the one that
    stays.  An empty table gives an empty result.
    """
    groups = exact_groups(docs, id_col, text_col, table_bytes)
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("text_sha256", T.StringType())])
    members = docs.select(F.col(id_col), text_or_empty(text_col).cast("binary")).mapInArrow(_digests, schema)
    return members.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Copies among all documents: which row of each group of equal texts stays."""
    return exact_dedup(documents(spark, base))
