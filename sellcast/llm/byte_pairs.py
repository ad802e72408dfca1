"""Byte-level byte-pair encoding and decoding of documents.

Texts are cut by the split pattern of the vocabulary.  Each distinct word starts as
single bytes, and a fold over its pairs joins the one of the lowest rank until none
has a rank; the rank map is sent to the tasks once.  Ids are decoded by joining the
bytes that they stand for.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sellcast.llm.common import documents, text_or_empty
from sellcast.llm.encoder import PieceEncoder

#: Contractions, letters, digits and other signs, each with a blank before; white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def parse_ranks(content: str) -> dict[bytes, int]:
    """Ranks from lines of base64 bytes and a number."""
    return {base64.b64decode(word): int(rank) for word, rank in (line.split() for line in content.splitlines() if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: neighbours of the lowest rank are joined, the leftmost first."""
    if word in ranks:
        return [ranks[word]]
    parts = [word[i:i + 1] for i in range(len(word))]
    last = len(ranks) + 1
    pairs = [ranks.get(a + b, last) for a, b in zip(parts, parts[1:])]
    while pairs and (low := min(pairs)) < last:
        at = pairs.index(low)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], last)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], last)
    return [ranks[p] for p in parts]


@lru_cache(maxsize=1)
def rank_encoder(content: str, most: int = 50_000) -> PieceEncoder:
    """Encoder for a rank file; one is kept for the tasks that a worker process runs after another."""
    import regex
    ranks = parse_ranks(content)
    words = regex.compile(SPLIT).findall
    return PieceEncoder(lambda piece: [i for word in words(piece) for i in merge_word(word.encode(), ranks)], most)


def decode(ids: bytes, pieces: np.ndarray) -> bytes:
    """Bytes of ids given as little-endian unsigned 32-bit integers; pieces: bytes by id."""
    return b"".join(pieces[np.frombuffer(ids, "<u4")].tolist())


def _encoded(content, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = rank_encoder(content.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(encode, batch.column(1).to_pylist()), pa.binary())], schema=schema)
    return run


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids, as little-endian unsigned 32-bit integers, of every row.

    Null and empty texts have no ids.  Strings of special tokens are plain text.
    Repeated rows are each encoded; an empty table gives an empty result.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType())])
    return docs.select(F.col(id_col), text_or_empty(text_col)).mapInArrow(_encoded(_content(docs.sparkSession, rank_file), to_arrow_schema(schema)), schema)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Encoded documents (doc_id, ids) with the bytes they stand for, in column decoded."""
    content = _content(encoded.sparkSession, rank_file)
    schema = T.StructType([*encoded.select("doc_id", "ids").schema.fields, T.StructField("decoded", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parse_ranks(content.value)
        pieces = np.empty(max(ranks.values(), default=0) + 1, object)
        pieces[list(ranks.values())] = list(ranks)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((decode(x, pieces) for x in batch.column(1).to_pylist()), pa.binary())], schema=arrow)

    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def _content(spark: SparkSession, path: str):
    with open(path, encoding="ascii") as file:
        return spark.sparkContext.broadcast(file.read())


def document_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of all documents' ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode_documents(encode_documents(documents(spark, base), ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
