"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree: its leaves are stretches of text cut where the
encoder always starts a new word, its inner nodes hold sums of token counts.  An
edit encodes only the leaves that it touches, with a neighbour wherever the edit
undoes the cut between them, and then updates the sums above.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sellcast.llm.common import documents, text_or_empty, written
from sellcast.llm.encoder import file_encoder
from sellcast.llm.private_data import PATTERNS, matches


def is_cut(text: str, at: int) -> bool:
    """Whether a new word always starts at this place."""
    return text[at] == " " and not text[at - 1].isspace()


def leaves(text: str, width: int) -> list[int]:
    """Starts of stretches of at least `width` characters."""
    starts, at = [0], width
    while 0 < (at := text.find(" ", at)) < len(text):
        if is_cut(text, at):
            starts.append(at)
            at += width
        else:
            at += 1
    return starts


def build(counts: list[int]) -> list[int]:
    """Heap of sums: node i has the children 2 i and 2 i + 1, the second half are leaves."""
    size = 1 << max(0, len(counts) - 1).bit_length()
    tree = [0] * size + counts + [0] * (size - len(counts))
    for i in range(size - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def update(tree: list[int], leaf: int, count: int) -> None:
    i = leaf + len(tree) // 2
    change = count - tree[i]
    while i:
        tree[i] += change
        i //= 2


def apply_edits(text: str, starts: list[int], tree: list[int], edits: list[tuple[int, int, str]],
                count: Callable[[str], int]) -> tuple[str, int]:
    """Apply edits (start, end, replacement; in order, not overlapping) to text, starts and tree.

    A cut holds if the characters on both sides of it stay.  What lies between such
    cuts around an edit is encoded again and becomes one leaf; leaves it swallows stay
    in the tree, empty.  Returns the new text and the number of characters encoded.
    """
    regions: list[list] = []
    for edit in edits:
        first, stop = max(0, bisect_left(starts, edit[0]) - 1), bisect_right(starts, edit[1])
        if regions and first < regions[-1][1]:
            regions[-1][1] = max(stop, regions[-1][1])
            regions[-1][2].append(edit)
        else:
            regions.append([first, stop, [edit]])
    ends, out, done, encoded, shift = [*starts[1:], len(text)], [], 0, 0, 0
    for number, (first, stop, own) in enumerate(regions):
        at, parts = starts[first], []
        out.append(text[done:at])
        for start, end, new in own:
            parts += [text[at:start], new]
            at = end
        done = ends[stop - 1]
        region = "".join([*parts, text[at:done]])
        out.append(region)
        update(tree, first, count(region))
        for leaf in range(first + 1, stop):
            update(tree, leaf, 0)
        encoded += len(region)
        regions[number] = (first, stop, len(region) - (done - starts[first]))
    out.append(text[done:])
    for first, stop, longer in reversed(regions):
        starts[first + 1:] = [ends[stop - 1] + longer] * (stop - first - 1) + [x + longer for x in starts[stop:]]
    return "".join(out), encoded


def _mapped(tokenizer_file: str, spark: SparkSession, schema: T.StructType, row: Callable):
    """Arrow function that applies row(count, *values) to every row."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = file_encoder(content.value)
        for batch in batches:
            rows = [row(lambda text: len(encode(text)) // 4, *values) for values in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)] if rows else
                                             [pa.array([], f.type) for f in arrow], schema=arrow)
    return run


def count_trees(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", width: int = 1000) -> DataFrame:
    """doc_id, key (hash of the text), starts of leaves and the tree of token counts, for every row.

    Null and empty texts have one leaf of no tokens; repeated rows have a tree each.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("key", T.LongType()),
                           T.StructField("starts", T.ArrayType(T.IntegerType())), T.StructField("tree", T.ArrayType(T.IntegerType()))])

    def row(count: Callable, doc_id, key: int, text: str) -> tuple:
        starts = leaves(text, width)
        return doc_id, key, starts, build([count(text[a:b]) for a, b in zip(starts, [*starts[1:], len(text)])])

    text = text_or_empty(text_col)
    return docs.select(F.col(id_col), F.xxhash64(text), text).mapInArrow(_mapped(tokenizer_file, docs.sparkSession, schema, row), schema)


def recount(trees: DataFrame, edited: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token counts before and after edits.

    `edited` has the columns text and edits, an array of (start, end, replacement) in
    order and apart.  Returns a row per tree: doc_id, n_tokens, n_edits, n_tokens_after
    and n_encoded, the characters encoded for it; without edits the count stays.  Equal
    texts take the same edits; of several rows for a text one is used.
    """
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("n_edits", T.LongType()),
                           T.StructField("after", T.LongType()), T.StructField("n_encoded", T.LongType())])

    def row(count: Callable, key: int, text: str, edits: list, starts: list, tree: list) -> tuple:
        _, encoded = apply_edits(text, starts, tree, [tuple(e.values()) for e in edits], count)
        return key, len(edits), tree[1], encoded

    changes = (edited.where(F.size("edits") > 0).select(F.xxhash64("text").alias("key"), "text", "edits").dropDuplicates(["key"])
               .join(trees.select("key", "starts", "tree").dropDuplicates(["key"]), "key")
               .mapInArrow(_mapped(tokenizer_file, trees.sparkSession, schema, row), schema))
    n = F.get("tree", F.lit(1)).cast("long")
    return trees.join(changes, "key", "left").select(
        "doc_id", n.alias("n_tokens"), F.coalesce("n_edits", F.lit(0)).alias("n_edits"),
        F.coalesce("after", n).alias("n_tokens_after"), F.coalesce("n_encoded", F.lit(0)).alias("n_encoded"))


def masking_effect(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, as they are and with e-mail addresses masked."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, base)
    masks = F.transform(matches(F.col("text"), F.lit(PATTERNS["email"])), lambda s: F.struct(s["start"], s["end"], F.lit("[EMAIL]").alias("new")))
    return recount(written(count_trees(docs, tokenizer)), docs.where(F.col("text").contains("@")).select("text", masks.alias("edits")), tokenizer)
