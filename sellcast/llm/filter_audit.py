"""What each of several filters removes, alone and beside the others, in any order.

A filter's verdict doesn't depend on the other filters.  So a document is described by a
word of bits, one for each subset of the filters: a bit is set if the document survives
all filters of that subset.  Counts of every bit position over many words, taken with
carry-save adders, give the survivors of all subsets at once, and every figure about an
order of the filters is a difference of such counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.llm.common import documents, small_enough, text_or_empty, written

FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SIGNS = b"#$%&*|"
_SUBSETS = np.arange(1 << len(FILTERS), dtype=np.uint32)
#: For each set of failed filters, the word of the subsets that a document survives.
SURVIVAL = np.array([sum(1 << int(s) for s in _SUBSETS if not s & failed) for failed in _SUBSETS], np.uint32)


def failed_by_text(text: bytes, points: int) -> int:
    """Failed filters as bits: A under 200 words, B fewer than half of the words distinct,
    C over 3 % capital letters, D any of the signs # $ % & * |."""
    words = text.split()
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > 3 * points) << 2
            | (len(text.translate(None, _SIGNS)) < len(text)) << 3)


def position_counts(words: np.ndarray) -> np.ndarray:
    """How many words have each of their 32 bits set, by carry-save adders."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], weight * 2
    return counts


def _verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(2).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
             pa.array(map(failed_by_text, texts, batch.column(3).to_pylist()), pa.int32())], names=["id", "part", "digest", "failed"])


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset per part and label, added up for each batch."""
    for batch in batches:
        if not len(batch):
            continue
        parts = batch.column(0).dictionary_encode()
        group = parts.indices.to_numpy().astype(np.int64) * 4 + batch.column(1).to_numpy()
        words = SURVIVAL[batch.column(2).to_numpy()]
        for g in np.unique(group):
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary.take(pa.array([g >> 2])), pa.array([g & 3], pa.int32()),
                 pa.array([position_counts(words[group == g]).tolist()], pa.list_(pa.int64()))], names=["part", "label", "n"])


def order_figures(total: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """Figures of each step of all orders, from the survivors of every subset.

    Yields filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley."""
    everything, rows, shares = len(total) - 1, [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            after = before | own
            removed = total[before] - total[after]
            shares[name] += removed
            rows.append((name, "".join(order), step, total[after], removed, total[0] - total[own] - removed,
                         total[everything ^ own] - total[everything], good[before] - good[after], toxic[before] - toxic[after]))
            before = after
    return ((*row, shares[name]) for name, *row in rows)


_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(_COUNTS)]
    for batch in batches:
        for part, labels in zip(*(c.to_pylist() for c in batch.columns)):
            total, good, toxic = (np.sum([x["n"] for x in labels if x["label"] & chosen == chosen] or [SURVIVAL * 0], axis=0).tolist() for chosen in range(3))
            columns = zip(*((part, *figures) for figures in order_figures(total, good, toxic)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "filter_order", "step", *_COUNTS])


def filter_audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Effect of the five filters per part, order and step.

    Filters A to D judge a text alone (see `failed_by_text`); E fails a document whose
    text is that of a smaller id.  A null text or part counts as empty.  Rows without an
    id have no smaller one and never fail E, nor do rows that repeat an id with its text.
    `labels` (doc_id, quality, toxic) may lack documents, and repeated or null labels
    count once or not at all.  An empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    rows = written(docs.select(F.col(id_col).alias("id"), text_or_empty(part_col).alias("part"), text.cast("binary"), F.char_length(text))
                   .mapInArrow(_verdicts, docs.select(F.col(id_col).alias("id")).schema.add("part", "string").add("digest", "binary").add("failed", "integer")))
    # One row for each different text: joined by id, which no group of copies shares.
    first = rows.where("id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.lit(True).alias("first"))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 2).otherwise(0)).alias("toxic"))
    copy = F.col("first").isNull() & F.col("id").isNotNull()
    words = (rows.join(first, ["id", "digest"], "left").join(small_enough(known, 16), "id", "left")
             .select("part", (F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))).alias("label"),
                     (F.col("failed") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed")))
    counts = words.mapInArrow(_survivors, "part string, label int, n array<long>")

    sums = counts.groupBy("part", "label").agg(F.array(*[F.sum(F.col("n")[i]) for i in range(len(_SUBSETS))]).alias("n"))
    per_part = sums.groupBy("part").agg(F.collect_list(F.struct("label", "n")).alias("labels"))
    return per_part.mapInArrow(_audited, AUDIT_SCHEMA)


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """Effect of the filters on all documents by language."""
    return filter_audit(documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))
