"""Preparation of a document table for training: filter, deduplicate, mask and pack.

Each stage works on what the one before it kept.  Null texts count as empty; an empty
table passes every stage as one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.llm.common import WHITE_BYTES, documents, small_enough, text_or_empty, written
from sellcast.llm.exact_dedup import exact_dedup
from sellcast.llm.near_copies import near_copies
from sellcast.llm.packing import pack_documents
from sellcast.llm.private_data import mask
from sellcast.llm.quality_rules import judged, likelihood_ratios, trusted_documents


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    ratios = likelihood_ratios(docs, trusted_documents(spark, sf_dir))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return judged(rows, ratios, "row").where("kept").select("doc_id.*")


def _keyed(docs: DataFrame, content: Column) -> DataFrame:
    """Whole rows with a key that an id alone can't give: ids may be missing, or stand for several texts."""
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("doc_id"), F.unhex(F.md5(content)).alias("content"))
    return docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), "text")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the longest, of those that differ in white space at most.

    Rows delivered twice count as copies too, whether they have an id or not.  An id that
    stands for several texts keeps those that are no copies."""
    found = exact_dedup(docs).groupBy("doc_id", "text_sha256", "kept").agg(F.count(F.lit(1)).alias("n")).where("NOT kept OR n > 1")
    marked = written(found)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"),
                       F.sha2(F.translate(text_or_empty("text"), WHITE_BYTES.decode(), ""), 256).alias("digest"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    single = rows.join(small_enough(marked, 120), same, "left_anti")
    longest = F.struct(F.char_length("row.text"), "row.text")
    repeated = rows.join(small_enough(marked.where("kept"), 120), same, "left_semi").groupBy("id", "digest").agg(F.max_by("row", longest).alias("row"))
    return single.select("row.*").unionByName(repeated.select("row.*"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, of the smallest id, of each group that shares four fifths of its five-word shingles.

    A document without an id stays only where its group has none with one."""
    rows = _keyed(docs, text_or_empty("text"))
    groups = near_copies(rows, id_col="key", percent=80, width=5)
    dropped = written(groups.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct())
    return rows.join(small_enough(dropped, 100), "key", "left_anti").select("row.*")


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return mask(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near copies", dissimilar_documents),
    ("personal data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written and read again."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
