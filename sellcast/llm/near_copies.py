"""Near copies of documents: similarity join on shingles of a few words.

Texts with equal shingle sets are folded first.  Keys of several least hashes bring
together the sets that may be similar; each such neighbourhood gets every set once and
a signature tree finds its links, by counting all shingles.  A pair at the threshold
has no key in common once in a million; closer pairs, or any path through other copies,
make that rarer still.  Large neighbourhoods are split: each part is joined with
the sets most typical of every part, and what is then still apart from the largest
group is compared with all parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellcast.llm.common import documents, shuffle_width, small_enough, text_or_empty, written
from sellcast.llm.components import components
from sellcast.llm.fingerprints import mixed, shingle_sets, text_slices
from sellcast.llm.signature_tree import connect


def _key_factors(percent: int) -> np.ndarray:
    """Factors (key, least hash): so many keys that a pair at the threshold misses all of them once in a million.

    More least hashes make a key rarer among unlike sets; there are up to six, as long as
    such a pair still shares three keys in ten."""
    same = percent / 100
    each = next(n for n in range(6, 0, -1) if n == 1 or same ** n >= 0.3)
    keys = math.ceil(math.log(1e-6) / math.log1p(-same ** each)) if same < 1 else 1
    return np.random.default_rng(11).integers(1, 1 << 31, (keys, each), dtype=np.uint32) | np.uint32(1)


def _set_id(shingles: np.ndarray) -> int:
    return int(mixed(shingles.sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _summaries(percent: int, width: int):
    """Size, id and keys of each text's shingle set."""
    all_factors = _key_factors(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            sets = shingle_sets(data, offsets, width)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(full), len(all_factors)), np.uint64)
            if len(full):
                hashes = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
                starts = np.cumsum(sizes[full]) - sizes[full]
                for k, factors in enumerate(all_factors):
                    for factor in factors:
                        least = np.minimum.reduceat(hashes * factor ^ factor, starts)
                        keys[:, k] = mixed(keys[:, k] + least + np.uint64(k + 1))
            found = [None] * len(sets)
            for i, own in zip(full.tolist(), keys.view(np.int64).tolist()):
                found[i] = own
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sizes, pa.int64()), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                                              pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set", "keys"])
    return run


def _hood_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            sets = shingle_sets(data, offsets, width)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], names=["hood", "set", "shingles"])
    return run


def _linked(percent: int):
    """Links (a, b) within each task's sets (task, set, shingles), which come one task after the other."""
    def settle(ids: list[int], sets: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(s) // 8 for s in sets])
        labels = connect(np.frombuffer(b"".join(sets), np.uint64), np.cumsum(sizes) - sizes, percent)
        nodes = np.array(ids, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[labels])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, own = None, {}
        for batch in batches:
            for now, number, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if now != task and own:
                    yield settle(list(own), list(own.values()))
                    own = {}
                task = now
                own[number] = shingles
        if own:
            yield settle(list(own), list(own.values()))
    return run


def _compare(dealt: DataFrame, percent: int) -> DataFrame:
    """Links among the sets dealt to each task (task, set, shingles)."""
    return written(dealt.select("task", "set", "shingles").repartition(shuffle_width(dealt.sparkSession), "task").sortWithinPartitions("task")
                   .mapInArrow(_linked(percent), "a long, b long"))


def _links(near: DataFrame, percent: int, part: int) -> DataFrame:
    """Links among sets (hood, set, shingles) of each neighbourhood, in parts of about `part` sets."""
    sizes = near.groupBy("hood").agg(F.ceil(F.count(F.lit(1)) / part).alias("parts"))
    near = written(near.join(sizes, "hood").withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts"))))
    task = F.xxhash64("hood", "part")
    whole = _compare(near.where("parts = 1").withColumn("task", task), percent)
    large = near.where("parts > 1")
    if large.isEmpty():
        return whole
    typical = (large.groupBy("hood", "part", "parts").agg(F.min_by("shingles", F.xxhash64("set")).alias("shingles"), F.min_by("set", F.xxhash64("set")).alias("set"))
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    first = _compare(large.unionByName(typical.select(*large.columns)).withColumn("task", task), percent)
    groups = components(first)
    named = large.join(groups, large["set"] == groups["node"], "left").withColumn("group", F.coalesce("component", "set"))
    counts = named.groupBy("hood", "group").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("hood").agg(F.max_by("group", F.struct("n", "group")).alias("main"))
    rest = written(named.join(main, "hood").where("group != main").select(*large.columns))
    rest_parts = rest.groupBy("hood").agg(F.ceil(F.count(F.lit(1)) / part).alias("shares"))
    asked = rest.join(rest_parts, "hood").withColumn("share", F.pmod(F.xxhash64("set", F.lit(1)), F.col("shares")))
    queries = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    rows = large.join(rest_parts, "hood").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    second = _compare(queries.select("hood", "part", "share", "set", "shingles").unionByName(rows.select("hood", "part", "share", "set", "shingles"))
                      .withColumn("task", F.xxhash64("hood", "part", "share")), percent)
    return whole.unionByName(first).unionByName(second)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, part: int = 4000,
                width: int = 4) -> DataFrame:
    """Groups of documents linked by sets of `width`-word shingles with a Jaccard similarity of `percent` or more.

    Returns a row per input row: doc_id, n_shingles and component_id, the smallest id
    reachable by links.  A text of fewer than `width` words has them as its one shingle; texts
    without words, and null ones, have none and stay alone.  Rows that repeat an id or a
    text are linked through equal sets.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).cast("binary").alias("text"))
    schema = texts.select("doc_id").schema.add("n_shingles", "long").add("set", "long").add("keys", T.ArrayType(T.LongType()))
    found = written(texts.mapInArrow(_summaries(percent, width), schema))
    keys = found.where("set IS NOT NULL").dropDuplicates(["set"]).select("set", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    hoods = components(keys.join(shared, "key").select(F.col("set").alias("a"), "b"))
    hoods = written(hoods.select(F.col("node").alias("set"), F.col("component").alias("hood"))
                    .unionByName(hoods.select(F.col("component").alias("set"), F.col("component").alias("hood"))).distinct())
    one = found.join(hoods, "set").groupBy("set", "hood").agg(F.min("doc_id").alias("one"))
    chosen = small_enough(written(one.select("one", "hood")), 32)
    near = texts.join(chosen, F.col("doc_id") == F.col("one")).select("hood", "text")
    sets = near.mapInArrow(_hood_sets(width), "hood long, set long, shingles binary").where("set IS NOT NULL").dropDuplicates(["hood", "set"])
    groups = components(_links(sets, percent, part))
    named = found.join(groups, found["set"] == groups["node"], "left").withColumn("group", F.coalesce("component", "set"))
    least = named.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(documents(spark, base))
