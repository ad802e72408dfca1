"""Compression of vectors into short codes, computed in whole numbers only.

Components become integers, and each vector is cut into equal parts.  A part is
replaced by the number of the nearest entry in the codebook of its position.  For the
search, parts and entries are padded with zeros to a power of two and put through a
Walsh-Hadamard transform, which keeps squared distances but for that factor and gathers
most of them in the coefficients with few sign changes.  Differences are summed in that
order, and an entry drops out once its sum passes the distance of a known candidate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sellcast.llm.common import joined_by_count, written

#: Coefficients that every entry is compared in before any drops out.
_FIRST = 4
#: Parts compared at a time, so that their table of sums stays in the processor's cache.
_BLOCK = 64


def _butterflies(rows: np.ndarray) -> np.ndarray:
    n, width = rows.shape
    span = 1
    while span < width:
        pairs = rows.reshape(n, -1, 2, span)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        span *= 2
    return rows


@lru_cache(maxsize=8)
def _sequency(width: int) -> np.ndarray:
    """Coefficients by the sign changes of their patterns."""
    patterns = _butterflies(np.eye(width, dtype=np.int64))
    return np.argsort((patterns[1:] != patterns[:-1]).sum(axis=0))


def walsh(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of integer rows, in sequency order; squared distances
    between rows grow by the number of columns, which is the next power of two."""
    width = 1 << (rows.shape[1] - 1).bit_length()
    padded = np.zeros((len(rows), width), np.int64)
    padded[:, :rows.shape[1]] = rows
    return _butterflies(padded)[:, _sequency(width)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry (the first of equals) and squared distance of each part."""
    width, found, distances = entries.shape[1], [], []
    for x in (parts[i:i + _BLOCK] for i in range(0, len(parts), _BLOCK)):
        sums = np.zeros((len(x), len(entries)), np.int64)
        for j in range(min(_FIRST, width)):
            difference = x[:, j, None] - entries[:, j]
            sums += difference * difference
        bound = ((x - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
        part, entry = np.nonzero(sums <= bound[:, None])
        left = sums[part, entry]
        for j in range(_FIRST, width, _FIRST):
            left = left + ((x[part, j:j + _FIRST] - entries[entry, j:j + _FIRST]) ** 2).sum(axis=1)
            alive = left <= bound[part]
            part, entry, left = part[alive], entry[alive], left[alive]
        least = np.minimum.reduceat(left, np.searchsorted(part, np.arange(len(x))))
        hits = np.flatnonzero(left == least[part])
        found.append(entry[hits[np.unique(part[hits], return_index=True)[1]]])
        distances.append(least // width)
    return np.concatenate(found), np.concatenate(distances)


def _parts_of(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one batch as an array of (part, vector, component)."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), parts, -1).swapaxes(0, 1)


def _summed(codebooks: np.ndarray):
    """Per part position and entry, the number and the sum of a task's parts nearest to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [walsh(book) for book in codebooks]
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for p, rows in enumerate(_parts_of(batch.column(0), len(codebooks)) if len(batch) else ()):
                chosen = nearest(walsh(rows), entries[p])[0]
                order = np.argsort(chosen)
                used, first, n = np.unique(chosen[order], return_index=True, return_counts=True)
                counts[p, used] += n
                sums[p, used] += np.add.reduceat(rows[order], first, axis=0)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])
    return run


def _coded(codebooks: np.ndarray, schema: pa.Schema):
    digits = max(len(f"{codebooks.shape[1] - 1:x}"), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [walsh(book) for book in codebooks]
        for batch in batches:
            if not len(batch):
                continue
            found = [nearest(walsh(rows), entries[p]) for p, rows in enumerate(_parts_of(batch.column(2), len(codebooks)))]
            codes = ["".join(f"{i:0{digits}x}" for i in row) for row in np.stack([f[0] for f in found], axis=1).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()),
                                              pa.array(sum(f[1] for f in found))], schema=schema)
    return run


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int, scale: int) -> DataFrame:
    """id, label and components times scale, rounded down, of every usable vector.

    Vectors that are null, empty or hold null or non-finite components are left out, as
    are those whose length isn't the most common one.  A component beyond 2 ** 16 in size
    at a scale of 1024 is an error: sums of squares might not fit 64 bits.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.where(x.isNotNull() & (F.size(x) > 0) & finite).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), x.alias("x"))
    size = kept.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is not None and size["size"] % parts:
        raise ValueError(f"vectors of {size['size']} components can't be cut into {parts} equal parts")
    limit = float(1 << 26)
    whole = F.transform("x", lambda v: F.when(F.abs(v * scale) <= limit, F.floor(v * scale))
                        .otherwise(F.raise_error(F.lit("a vector component is too large"))).cast("int"))
    return written(kept.where(F.size("x") == (size["size"] if size else 0)).select("id", "label", whole.alias("x")))


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component), started from the vectors of the smallest ids.

    In each round all parts choose their nearest entry, and each entry becomes the mean of
    its parts, rounded down.  Entries that no part chose stay as they are.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).select("x").toArrow()["x"].combine_chunks()
    codebooks = _parts_of(first, parts).copy()
    columns = [F.sum(F.col("sums")[i]) for i in range(codebooks.shape[2])]
    for _ in range(rounds):
        sums = (vectors.select("x").mapInArrow(_summed(codebooks), "part int, entry int, n long, sums array<long>")
                .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*columns).alias("sums")))
        for row in sums.collect():  # one row per entry of the codebooks
            codebooks[row["part"], row["entry"]] = np.array(row["sums"], np.int64) // row["n"]
    return codebooks


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray | None]:
    """Codes of all usable vectors, and the codebooks that they refer to.

    Returns (id, label, code, error) and an array of (part, entry, component).  A code has
    an entry's number in hexadecimal digits for each part; error is the squared distance
    to the entries.  Repeated rows each get their code; a null id or label is kept.  If no
    vector is usable, the codes are empty and the codebooks None.
    """
    rows = whole_vectors(vectors, id_col, vector_col, label_col, parts, scale)
    schema = T.StructType([*rows.select("id", "label").schema.fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema), None
    codebooks = fit_codebooks(rows, parts, entries, rounds)
    return written(rows.mapInArrow(_coded(codebooks, to_arrow_schema(schema)), schema)), codebooks


def with_label_error(codes: DataFrame) -> DataFrame:
    """Codes with the error summed over all rows of the same label; null labels belong together."""
    keyed = codes.withColumn("known", F.col("label").isNotNull()).withColumn("group", F.coalesce("label", F.lit(0).cast(codes.schema["label"].dataType)))
    sums = written(keyed.groupBy("known", "group").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")))
    return joined_by_count(keyed, sums, ["known", "group"]).select(*codes.columns, "label_error")


def codebooks_sha256(codebooks: np.ndarray | None) -> str:
    """Digest of all components by part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, [] if codebooks is None else codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all embeddings: four parts, 256 entries each."""
    codes, codebooks = compress(spark.read.parquet(f"{base}/embeddings.parquet"))
    return with_label_error(codes).select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                                          F.lit(codebooks_sha256(codebooks)).alias("codebooks_sha256"))
