"""Token ids of a corpus in compressed files that can be searched without unpacking.

Documents are encoded in the order of their ids and written in shards.  A shard holds the
ids of neighbouring documents as a wavelet matrix (about as many bits per token as the
greatest id has, and a small directory) beside the documents' ids and lengths.  Shards are
rows of a Parquet table: Spark commits the files of finished tasks only, whatever storage
they lie on.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sellcast.llm.common import documents, shared_folder, text_or_empty
from sellcast.llm.encoder import file_encoder
from sellcast.llm.wavelet import WaveletMatrix

_SHARD = "part int, shard int, n_tokens long, zeros array<long>, planes binary, ranks binary, lengths array<long>"


def _shards(tokenizer_json, schema: pa.Schema, end_id: int, shard_tokens: int):
    def shard(number: int, ids: list, tokens: list[bytes]) -> pa.RecordBatch:
        matrix = WaveletMatrix.of(np.frombuffer(b"".join(tokens), "<u4"))
        row = (TaskContext.get().partitionId(), number, matrix.size, matrix.zeros, matrix.planes.tobytes(), matrix.ranks.tobytes(),
               [len(t) // 4 for t in tokens], ids)
        return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(row, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = file_encoder(tokenizer_json.value), end_id.to_bytes(4, "little")
        number, held, ids, tokens = 0, 0, [], []
        for batch in batches:
            for doc, text in zip(*batch.columns):
                ids.append(doc.as_py())
                tokens.append(encode(text.as_py()) + end)
                held += len(tokens[-1]) // 4
                if held >= shard_tokens:
                    yield shard(number, ids, tokens)
                    number, held, ids, tokens = number + 1, 0, [], []
        if ids:
            yield shard(number, ids, tokens)
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 2, shard_tokens: int = 1 << 20) -> None:
    """Encode documents, each with end_id at its end, and write them as shards to a new folder.

    Shards follow the order of document ids (null first, repeated ids by text) and are
    closed after `shard_tokens` tokens, at the end of a document.  A null text counts as
    empty.  An empty table gives a table without shards.
    """
    schema = T.StructType([*T.StructType.fromDDL(_SHARD).fields, T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType))])
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(_shards(content, to_arrow_schema(schema), end_id, shard_tokens), schema)
     .write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])


def _shards_from(spark: SparkSession, path: str) -> DataFrame:
    """Shards with the number of tokens before each, from their sizes alone."""
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inner = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = shards.select("part", "shard", inner.alias("inner")).join(before, "part").select("part", "shard", (F.col("before") + F.col("inner")).alias("start"))
    return shards.join(F.broadcast(starts), ["part", "shard"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it) and ids (little-endian unsigned
    32-bit integers) of every document in the files."""
    shards = _shards_from(spark, path)
    schema = T.StructType([T.StructField("doc_id", shards.schema["ids"].dataType.elementType), T.StructField("start", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            numbers, stops = matrix.numbers(), np.cumsum(row["lengths"])
            starts = stops - row["lengths"]
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], arrow[0].type), pa.array(starts + row["start"]),
                                              pa.array((numbers[a:b].tobytes() for a, b in zip(starts, stops)), pa.binary())], schema=arrow)
    return shards.mapInArrow(run, schema)


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """doc_id and place within the document of every occurrence of a token."""
    shards = _shards_from(spark, path)
    schema = T.StructType([T.StructField("doc_id", shards.schema["ids"].dataType.elementType), T.StructField("place", T.LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            places, stops = matrix.places(token), np.cumsum(row["lengths"])
            doc = np.searchsorted(stops, places, "right")
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], arrow[0].type).take(pa.array(doc)),
                                              pa.array(places - (stops - row["lengths"])[doc])], schema=arrow)
    return shards.mapInArrow(run, schema)


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """Occurrences of a token in all files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _matrices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([matrix.count(token)])], names=["n"])
    return spark.read.parquet(path).mapInArrow(run, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(documents(spark, base), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_documents(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
