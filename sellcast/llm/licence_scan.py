"""Licence detection by digests of canonical texts.

A text is reduced to what licence wordings share: lower case, without lines that
state a copyright, one spelling for equivalent ones, and no punctuation.  The
digest of what remains is joined with the digests of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.llm.common import documents, small_enough, text_or_empty
from sellcast.llm.licence_texts import SPELLINGS, whole_licences
from sellcast.llm.quality_rules import bound

_COPYRIGHT_LINE = r"(?m)^[\s\p{P}]*+(?:copyright\b(?=.*(?:[0-9]{4}|©))|\(c\)|©|all rights reserved).*+$"
_VARIANTS = r"\b(?:" + "|".join(sorted(SPELLINGS, key=len, reverse=True)) + r")\b"


def canonical(text: Column) -> Column:
    """What counts of a text: words in lower case and standard spelling, one blank apart."""
    def spelt(low: Column) -> Column:
        out = low
        for variant in sorted(SPELLINGS, key=len, reverse=True):
            out = F.regexp_replace(out, rf"\b{variant}\b", SPELLINGS[variant])
        return F.when(low.rlike(_VARIANTS), out).otherwise(low)

    stated = bound(F.lower(text), lambda low: F.when(low.rlike(_COPYRIGHT_LINE), F.regexp_replace(low, _COPYRIGHT_LINE, "")).otherwise(low))
    return F.trim(F.regexp_replace(bound(stated, spelt), r"[^\p{L}\p{N}]++", " "))


def digests_of(text: Column) -> Column:
    """Digests of the whole text and, if it has several, of each of its lines.

    No rule of the canonical form reaches over the end of a line, so that of the whole
    text is put together from its lines."""
    def parts(lines: Column) -> Column:
        return F.concat(F.array(F.array_join(F.array_remove(lines, ""), " ")), F.when(F.size(lines) > 1, lines).otherwise(F.array()))

    return F.transform(bound(F.transform(F.split(text, "\n"), canonical), parts), lambda body: F.sha2(body, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(name, text) for name, texts in whole_licences().items() for text in texts], "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that stand in documents as a whole text or as a line of their own.

    `licences` has the columns licence and text.  Returns a row per finding: doc_id,
    line (from 1; 0: the whole document), licence and digest.  Null and empty texts
    hold none; a licence listed twice, or under two names for equal texts, is found
    once, by the first name; repeated rows of documents each give their findings.
    """
    known = (licences.select(digests_of(text_or_empty("text"))[0].alias("digest"), "licence")
             .where(F.col("digest") != F.sha2(F.lit(""), 256)).groupBy("digest").agg(F.min("licence").alias("licence")))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(digests_of(text_or_empty(text_col))).alias("line", "digest"))
    return texts.join(small_enough(known, 200), "digest").select("doc_id", "line", "licence", "digest")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Known licences in all documents."""
    return find_licences(documents(spark, base), known_licences(spark))
