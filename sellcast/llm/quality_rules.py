"""Rule-based and likelihood-based quality filter, all in DataFrame functions.

Every document gets text statistics and a verdict.  The n-grams are all words and
all pairs of neighbouring words, hashed into buckets, which are counted once over
the trusted documents and once over the whole corpus.
The log-likelihood ratio between the two multinomials, averaged over a
document's n-grams, tells how much likelier trusted text makes it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.llm.common import documents, small_enough, text_or_empty

WHITE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value computed once, also where use looks it up for every element."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_RUN), "")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that the text holds twice or more."""
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def among(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i + 1)["h"]).eqNullSafe(True)
                         | ((i > 0) & (x["h"] == F.get(ordered, i - 1)["h"])).eqNullSafe(True))
        return bound(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def doubled(h: Column, span: int) -> Column:
        """Hashes of twice as many words, from hashes of `span` words."""
        return F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + span)))

    def repeated(fours: Column) -> Column:
        eights = F.slice(doubled(fours, 4), 1, F.size(fours) - WINDOW + 1)
        ordered = F.sort_array(F.transform(eights, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Without four words that repeat, eight can't: most texts end here.
        return F.when(F.size(F.array_distinct(fours)) < F.size(fours), bound(ordered, among)).otherwise(F.lit(0).cast("long"))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    fours = bound(bound(hashes, lambda h: doubled(h, 1)), lambda h: doubled(h, 2))
    return F.when(F.size(words) > WINDOW, bound(fours, repeated)).otherwise(F.lit(0).cast("long"))


def text_statistics(text: Column, words: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.when(text.rlike(SYMBOLS), F.octet_length(text) - F.octet_length(F.regexp_replace(text, SYMBOLS, "")))
        .otherwise(0).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(words),
    }


def _ngrams(words: Column, buckets: int) -> Column:
    """Buckets of each word and of each word with the next one; the last stands before the end, an empty word."""
    def bucket(*parts: Column) -> Column:
        return F.pmod(F.hash(*parts), F.lit(buckets))

    return bound(words, lambda ws: F.concat(F.transform(ws, lambda w: bucket(w)),
                                            F.transform(ws, lambda w, i: bucket(w, F.coalesce(F.get(ws, i + 1), F.lit(""))))))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      buckets: int = 1 << 16, prior: float = 0.1, usual: int = 100) -> list[float]:
    """log p(bucket | trusted) - log p(bucket | corpus) for each bucket.

    The trusted multinomial is mixed with a share `prior` of the corpus, so what
    trusted text never holds costs the same whatever the size of the tables.  Each bucket
    counts as seen `usual` more times in trusted and other text alike, so rare n-grams say little.
    """
    marked = small_enough(trusted.select(F.col(trusted.columns[0]).alias("trusted_id")).distinct(), 16)
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    counts = (texts.join(marked, F.col("id") == F.col("trusted_id"), "left")
              .select(F.col("trusted_id").isNotNull().cast("long").alias("own"), F.explode(_ngrams(words_of(F.col("text")), buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("own")))
    found = {r["bucket"]: (r["own"], r["n"]) for r in counts.collect()}  # at most `buckets` rows
    own_total, total = (max(1, sum(v[k] for v in found.values())) for k in (0, 1))

    def ratio(own: int, n: int) -> float:
        return math.log((1 - prior) * (own / own_total + usual / total) / ((n + usual) / total) + prior) if n else 0.0

    return [ratio(*found.get(b, (0, 0))) for b in range(buckets)]


def quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = -0.03, buckets: int = 1 << 16) -> DataFrame:
    """Statistics and verdict for every document.

    `trusted` holds the ids of trusted documents in its first column.  Returns a row
    per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 20 words, or over 30 % of them in repeated
    windows), ratio (mean log-likelihood ratio per n-gram, 0 without words) and kept.
    A null text counts as empty, which fails the base rules.  Repeated rows are each
    judged alike; an empty table gives an empty result.
    """
    return judged(docs, likelihood_ratios(docs, trusted, id_col, text_col, buckets), id_col, text_col, threshold)


def judged(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text", threshold: float = -0.03) -> DataFrame:
    """quality_rules with likelihood ratios at hand; the id column may hold whole rows."""
    buckets = len(ratios)
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate(_ngrams(F.col("words"), buckets), F.lit(0.0), lambda s, b: s + F.get(table, b))
    stats = (docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
             .withColumn("words", words_of(F.col("text")))
             .select("doc_id", *[c.alias(n) for n, c in text_statistics(F.col("text"), F.col("words")).items()],
                     F.when(F.size("words") > 0, total / (2 * F.size("words"))).otherwise(0.0).alias("ratio")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (stats.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold)))


def trusted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    return spark.read.parquet(f"{base}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdict of all documents against those marked as good."""
    return quality_rules(documents(spark, base), trusted_documents(spark, base))
