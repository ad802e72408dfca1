"""Removal of long passages that stand more than once in a corpus, to the byte.

A passage counts if its `length` bytes also start anywhere else.  The windows of
that length are dealt out by their least 40-byte string: neighbouring windows share
it, so they travel as one run, and equal windows always meet.  Runs that are equal as
a whole are settled by their digests.  Where runs share the string but differ, their
texts are put in suffix order by the difference-cover method, and windows are compared
with their neighbours in that order.  A string around which very many different runs
lie, such as a common line, has them dealt out again by longer strings, which fewer runs
share, so that no task has to hold them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellcast.llm.common import documents, joined_by_count, shuffle_width, small_enough, text_or_empty, written
from sellcast.llm.fingerprints import string_hashes, string_sums, text_slices
from sellcast.llm.suffixes import suffix_ranks

_KEY_BYTES = 40
#: Bytes of text that a task holds hashes of at a time.
_SLICE_BYTES = 1 << 18


def runs_of(data: np.ndarray, offsets: np.ndarray, length: int, shared: int = _KEY_BYTES) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, string of `shared` bytes and digest of every run."""
    n, reach = len(data), length - shared + 1
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = string_sums(data)
    strings = string_hashes(sums, slice(0, n - shared + 1), slice(shared, n + 1))
    mask = np.uint64((1 << n.bit_length()) - 1)
    least, span = strings & ~mask | np.arange(len(strings), dtype=np.uint64), 1
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < reach:
        least = np.minimum(least[:len(least) - (reach - span)], least[reach - span:])
    at = (least & mask).astype(np.int64)
    change = np.zeros(n + 1, np.int64)  # windows that end in the text they start in
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    np.add.at(change, offsets[:-1], 1)
    np.add.at(change, stops, -1)
    whole = np.cumsum(change)[:len(at)] > 0
    new = whole.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new)
    text = np.searchsorted(offsets, starts, "right") - 1
    counts = np.minimum(np.append(starts[1:], n), stops[text]) - starts
    return text, starts - offsets[text], counts, strings[at[starts]].view(np.int64), string_hashes(sums, starts, starts + counts + length - 1).view(np.int64)


def _runs(length: int, shared: int):
    """Runs of texts, or of parts of them that begin at `start` (key, start, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, _SLICE_BYTES):
            text, start, windows, least, digest = runs_of(data, offsets, length, shared)
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(text)), pa.array(rows.column(1).to_numpy()[text] + start, pa.int32()), pa.array(windows, pa.int32()),
                                              pa.array(least), pa.array(digest)], names=["key", "start", "windows", "least", "digest"])
    return run


def _texts(length: int):
    """Texts of the runs listed with each document (key, runs, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = [(key, start, windows, least, text[start:start + windows + length - 1])
                        for key, runs, text in zip(*(c.to_pylist() for c in batch.slice(i, 256).columns))
                        for start, windows, least in zip(runs[::3], runs[1::3], runs[2::3])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, (
                    pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()))], names=["key", "start", "windows", "least", "text"])
    return run


def repeated_windows(texts: list[bytes], windows: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and start of every window that equals another one, from the suffix order."""
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    offsets = np.cumsum(sizes) - sizes
    starts = np.repeat(offsets - np.cumsum(windows) + windows, windows) + np.arange(sum(windows))
    starts = starts[np.argsort(suffix_ranks(data.astype(np.int64) + 1)[starts])]
    prefixes = string_hashes(string_sums(data), starts, starts + length)
    same = prefixes[1:] == prefixes[:-1]
    found = np.sort(starts[np.append(same, False) | np.append(False, same)])
    text = np.searchsorted(offsets, found, "right") - 1
    return text, found - offsets[text]


def _spans(keys: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Neighbouring windows of a text as one span; sorted input."""
    new = np.append(True, (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1))[:len(keys)]
    last = np.append(new[1:], True)[:len(keys)]
    return pa.RecordBatch.from_arrays([pa.array(keys[new], pa.int64()), pa.array(starts[new], pa.int32()), pa.array(starts[last] + length, pa.int32())],
                                      names=["key", "start", "stop"])


def _compared(length: int, most: int = _SLICE_BYTES):
    """Spans found among runs with equal `least`, which come one after the other."""
    def settle(rows: list[tuple]) -> pa.RecordBatch:
        text, start = repeated_windows([r[4] for r in rows], [r[2] for r in rows], length)
        origin = np.array([r[:2] for r in rows], np.int64).reshape(-1, 2)[text]
        return _spans(origin[:, 0], origin[:, 1] + start, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held > most and row[3] != rows[-1][3]:
                    yield settle(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        if rows:
            yield settle(rows)
    return run


def repeated_spans(texts: DataFrame, length: int, crowd: int = 1000) -> DataFrame:
    """Spans (key, start, stop) of texts (key, text as bytes) covered by repeated windows."""
    return _spans_among(texts, texts.select("key", F.lit(0).alias("start"), "text"), length, crowd, _KEY_BYTES)


def _spans_among(texts: DataFrame, parts: DataFrame, length: int, crowd: int, shared: int) -> DataFrame:
    """Spans covered by windows that stand more than once in parts (key, start, text) of the texts.

    Runs meet by strings of `shared` bytes.  Those around a string with over `crowd` different
    runs meet again by longer ones, up to whole windows."""
    runs = written(parts.mapInArrow(_runs(length, shared), "key long, start int, windows int, least long, digest long"))
    several = runs.groupBy("least").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")).where("n > 1")
    met = written(joined_by_count(runs, written(several.selectExpr("least", "low != high AS mixed", "n")), ["least"]))
    kinds = met.where("mixed").groupBy("least", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "windows")).alias("one"))
    kinds = written(kinds)
    crowded = written(kinds.groupBy("least").agg(F.count(F.lit(1)).alias("n")).withColumn("crowded", (F.col("n") > crowd) & F.lit(shared < length)))
    copies = met.where("NOT mixed").unionByName(
        joined_by_count(met.where("mixed"), kinds.where("n > 1").select("least", "digest", "n"), ["least", "digest"]))
    # Of equal runs one stands for all: what it shares with others is marked in those.
    listed = written(joined_by_count(kinds.drop("n"), crowded, ["least"]).select("one.*", "least", "crowded").groupBy("key", "crowded")
                     .agg(F.flatten(F.collect_list(F.array(F.col("start").cast("long"), F.col("windows").cast("long"), "least"))).alias("runs")))
    held = "key long, start int, windows int, least long, text binary"

    def texts_of(rows: DataFrame) -> DataFrame:
        return texts.join(small_enough(rows, 400, 64 << 20), "key").select("key", "runs", "text").mapInArrow(_texts(length), held)

    ordered = (texts_of(listed.where("NOT crowded")).repartition(shuffle_width(texts.sparkSession), "least").sortWithinPartitions("least")
               .mapInArrow(_compared(length), "key long, start int, stop int"))
    found = copies.select("key", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop")).unionByName(ordered)
    if listed.where("crowded").isEmpty():
        return found
    longer = (shared + length) // 2 if length - shared > length // 10 else length
    return found.unionByName(_spans_among(texts, texts_of(listed.where("crowded")).select("key", "start", "text"), length, crowd, longer))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching spans of each key as one."""
    for batch in batches:
        out = []
        for spans in batch.column(1).to_pylist():
            own: list[list[int]] = []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans):
                if own and start <= own[-1][1]:
                    own[-1][1] = max(stop, own[-1][1])
                else:
                    own.append([start, stop])
            out.append([x for span in own for x in span])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.int32()))], names=["key", "bounds"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (rows.slice(i, 256) for rows in batches for i in range(0, len(rows), 256)):
        kept = [b"".join(text[a:b] for a, b in zip([0, *(bounds or [])[1::2]], [*(bounds or [])[::2], len(text)]))
                for bounds, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(map(len, kept), pa.int64()), pa.array(kept, pa.binary())],
                                         names=["doc_id", "bounds", "n_kept", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Every document without the bytes that repeated passages cover.

    Returns a row per input row: doc_id, bounds (starts and stops of removed runs, in
    bytes; null if none), n_kept and kept (the bytes that remain, which may cut a
    character).  All occurrences go, the first too, and they are judged on the input.  A
    null text counts as empty; texts shorter than `length` stay whole.  Rows that repeat
    text repeat each other.  An empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), text).alias("key"), text.cast("binary").alias("text"))
    spans = repeated_spans(rows.select("key", "text"), length)
    bounds = written(spans.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")).mapInArrow(_joined, "key long, bounds array<int>"))
    schema = rows.select("doc_id").schema.add("bounds", T.ArrayType(T.IntegerType())).add("n_kept", "long").add("kept", "binary")
    return rows.join(small_enough(bounds, 100, 64 << 20), "key", "left").select("doc_id", "bounds", "text").mapInArrow(_removed, schema)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What all documents lose and keep without their repeated passages."""
    removed = F.aggregate(F.coalesce("bounds", F.array().cast("array<int>")), F.lit(0).cast("long"), lambda n, x: x - n)
    return remove_repeats(documents(spark, base)).select(
        "doc_id", (F.col("n_kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.coalesce(F.size("bounds") / 2, F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
