"""Packing of tokenised documents into fixed-length sequences by minimum bin slack.

For each sequence, a subset-sum table over the lengths still available (a bitset:
bit s is set when some combination sums to s) gives the fullest combination with
the longest remaining piece, which is then removed.  Pieces of equal length are
interchangeable, so the search runs on the histogram of lengths, at most one
entry per length, and a combination is taken as many times as the supply lasts.
Spark then deals the numbered pieces of each length to the planned places.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sellcast.llm.common import documents, shuffle_width, text_or_empty, written
from sellcast.llm.encoder import file_encoder


def fullest(target: int, supply: dict[int, int]) -> dict[int, int]:
    """The combination of available lengths with the greatest sum up to target."""
    reach, mask, steps = 1, (1 << (target + 1)) - 1, []
    for length in sorted((x for x in supply if x <= target), reverse=True):
        steps.append((length, reach))
        left, copies = min(supply[length], target // length), 1
        while left:  # doubling the copies covers any number up to the supply
            taken = min(copies, left)
            reach |= (reach << (taken * length)) & mask
            left, copies = left - taken, copies * 2
        if reach >> target:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for every piece: (length, first rank, ranks, copies per sequence, first sequence, offset).

    Piece number r of a length lies in the row whose ranks hold it; it goes to
    sequence first + (r - first rank) // copies, at offset + length * the rest.
    """
    supply, used, places, sequence = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    while supply:
        longest = max(supply)
        rest = {k: v - (k == longest) for k, v in supply.items() if v > (k == longest)}
        chosen = fullest(capacity - longest, rest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(supply[k] // n for k, n in chosen.items()), 0
        for length, copies in sorted(chosen.items(), reverse=True):
            places.append((length, used[length], times * copies, copies, sequence, offset))
            offset += length * copies
            used[length] += times * copies
            supply[length] -= times * copies
            if not supply[length]:
                del supply[length]
        sequence += times
    return places


_PIECE_FIELDS = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                 T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]


def _pieces(tokenizer_json, schema: pa.Schema, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = file_encoder(tokenizer_json.value), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text) + end
                n, start, number = len(ids) // 4, 0, 0
                stop = (n - 1) % capacity + 1  # what doesn't fill a sequence comes first
                while start < n:
                    rows.append((doc, number, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop, number = stop, stop + capacity, number + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as token ids plus end_id, cut into pieces of at most `capacity`."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *_PIECE_FIELDS])
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    return (docs.select(F.col(id_col), text_or_empty(text_col))
            .mapInArrow(_pieces(content, to_arrow_schema(schema), capacity, end_id), schema))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to a table of pieces (doc_id, piece, length, ...)."""
    spark = pieces.sparkSession
    # Pieces of one length may be a third of all: number them within hashed parts, then add the parts before.
    parts = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_width(spark))).cast("int"))
    sizes = parts.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.createDataFrame(plan_sequences(histogram, capacity), "length long, first long, ranks long, copies long, sequence long, at long")
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")) - 1
    ranked = (parts.withColumn("own", own).join(before, ["length", "part"])
              .withColumn("rank", F.col("own") + F.col("before")).drop("own", "before", "part"))
    nth = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(places), "length").where((nth >= 0) & (nth < F.col("ranks")))
            .select(*pieces.columns, (F.col("sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
                    (F.col("at") + F.col("length") * (nth % F.col("copies"))).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset.  Only documents over `capacity` are cut; their first piece takes what
    does not fill a sequence.  A null or empty text is a piece with end_id alone.
    Rows that repeat an id are packed like any other; of equal rows it is
    arbitrary which takes which place.  An empty table gives an empty result.
    """
    return pack(written(token_pieces(docs, tokenizer_file, id_col, text_col, capacity, end_id)), capacity)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
