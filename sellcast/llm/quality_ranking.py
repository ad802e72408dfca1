"""Quality scores learnt from preference pairs.

In the Bradley-Terry model the chance that one document is preferred to another
depends on the difference of their scores alone.  Scores are linear in a few text
features; their weights come from logistic loss on the feature differences of all pairs
of a good and a poor document.  The bar for acceptance is a quantile of the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.llm.common import documents, text_or_empty, written
from sellcast.llm.quality_rules import bound, words_of

BAR = 0.7
FEATURES = 7
#: Groups that scores are counted in.
SCORE_GROUPS = 1024


def features(text: Column, words: Column) -> list[Column]:
    """Roots of shares, which tell a little noise from none, and the length."""
    size = F.greatest(F.octet_length(text), F.lit(1))
    n = F.greatest(F.size(words), F.lit(1))

    def share(pattern: str) -> Column:
        return F.when(text.rlike(pattern), F.sqrt(1 - F.octet_length(F.regexp_replace(text, pattern, "")) / size)).otherwise(0.0)

    repeats = bound(words, lambda w: F.size(F.filter(w, lambda x, i: (x == F.get(w, i + 1)).eqNullSafe(True))))
    return [share(r"[#*$%&|<>]+"), share("!+"), share(r"\p{Lu}{2,}+"), share("[0-9]+"), F.sqrt(repeats / n),
            F.sqrt(1 - F.size(F.array_distinct(words)) / n), F.log1p(F.size(words)) / 10]


@dataclass(frozen=True)
class Groups:
    """Documents in groups of nearly equal scores: per group their number, the sum of their
    features, and the sum of the features' products."""

    n: np.ndarray
    x: np.ndarray
    xx: np.ndarray


def group_of(score, low: float, high: float):
    """Number of the group of a score, a value or a column, out of SCORE_GROUPS between two bounds."""
    return (score - low) * (SCORE_GROUPS / ((high - low) or 1.0))


def fit_groups(grouped: Callable[[np.ndarray], tuple[Groups, Groups]], size: int, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the mean logistic loss over all pairs of a good and a poor document.

    `grouped` puts all good and all poor documents in groups by their scores under given
    weights.  All pairs of two groups share the difference of the groups' mean scores, so a
    step of Newton's method needs the sums of the groups only."""
    weights = np.zeros(size)
    for _ in range(30):
        good, poor = grouped(weights)
        pairs = good.n.sum() * poor.n.sum()
        lead = (good.x @ weights / good.n)[:, None] - (poor.x @ weights / poor.n)[None, :]
        lost = 1 / (1 + np.exp(np.clip(lead, -30, 30)))
        bend = lost * (1 - lost)
        slope = (good.x.T @ (lost @ poor.n) - poor.x.T @ (good.n @ lost)) / pairs - penalty * weights
        cross = good.x.T @ bend @ poor.x
        curve = np.tensordot(bend @ poor.n, good.xx, 1) + np.tensordot(good.n @ bend, poor.xx, 1) - cross - cross.T
        step = np.linalg.solve(curve / pairs + penalty * np.eye(size), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_pairs(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """Weights from two matrices of features, each document a group of its own."""
    alone = tuple(Groups(np.ones(len(x)), x, x[:, :, None] * x[:, None, :]) for x in (good, poor))
    return fit_groups(lambda _: alone, good.shape[1])


def weighted(weights: np.ndarray) -> Column:
    return sum((F.get("x", F.lit(i)) * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def fit_table(known: DataFrame, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Weights from all rows of a table of `good` and `x`; every feature lies between its bounds."""
    size = len(lows)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(F.get("x", F.lit(i))) for i in range(size)] + [F.sum(F.get("x", F.lit(i)) * F.get("x", F.lit(j))) for i, j in upper]

    def grouped(weights: np.ndarray) -> tuple[Groups, Groups]:
        low, high = np.minimum(weights * lows, weights * highs).sum(), np.maximum(weights * lows, weights * highs).sum()
        place = F.floor(group_of(weighted(weights), float(low), float(high)))
        rows = known.groupBy("good", place.alias("place")).agg(F.count(F.lit(1)), F.array(*sums)).collect()  # two rows a group at most

        def side(good: bool) -> Groups:
            chosen = [r for r in rows if r[0] == good]
            values = np.array([r[3] for r in chosen])
            xx = np.zeros((len(chosen), size, size))
            for k, (i, j) in enumerate(upper, size):
                xx[:, i, j] = xx[:, j, i] = values[:, k]
            return Groups(np.array([r[2] for r in chosen], float), values[:, :size], xx)

        return side(True), side(False)

    return fit_groups(grouped, size)


def score_at(scores: DataFrame, rank: int) -> float:
    """The score that `rank` rows lie below, from counts of ever narrower groups."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while high - low > 1e-12 * max(1.0, abs(low), abs(high)):
        place = F.least(F.floor(group_of(F.col("score"), low, high)), F.lit(SCORE_GROUPS - 1))
        counts = (scores.where(F.col("score").between(low, high)).groupBy(place.alias("place"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).orderBy("place").collect())
        for group in counts:
            if rank < group["n"]:
                break
            rank -= group["n"]
        low, high = group["low"], group["high"]
    return low


def rank_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: doc_id, score (0 to 1, higher is better), predicted (1 from 0.7 on).

    `labels` holds ids and marks (1 good, 0 poor) in its first two columns.  Weights and
    the bar are fitted on all of its rows; as many labelled documents reach the bar as are
    good.  Without rows of both marks every score is 0.5.  A null text counts as empty.  An
    empty table gives an empty result.
    """
    marks = labels.toDF("label_id", "mark", *[f"other{i}" for i in range(len(labels.columns) - 2)]).where("mark IN (0, 1)")
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")).withColumn("words", words_of(F.col("text")))
    described = written(texts.select("doc_id", F.array(*features(F.col("text"), F.col("words"))).alias("x")))
    known = written(described.join(marks, F.col("doc_id") == F.col("label_id")).select((F.col("mark") == 1).alias("good"), "x"))
    each = [F.get("x", F.lit(i)) for i in range(FEATURES)]
    good, poor, lows, highs = known.agg(F.count_if("good"), F.count_if(~F.col("good")), F.array(*map(F.min, each)), F.array(*map(F.max, each))).first()
    if not good or not poor:
        return described.select("doc_id", F.lit(0.5).alias("score"), F.lit(0).alias("predicted"))
    weights = fit_table(known, np.array(lows), np.array(highs))
    bar = score_at(known.select(weighted(weights).alias("score")), poor)
    score = 1 / (1 + F.exp(bar - weighted(weights) - math.log(BAR / (1 - BAR))))
    return described.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= BAR).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all ids, never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of all documents, learnt from the labelled ones that aren't held out."""
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality").where(~held_out())
    return rank_quality(documents(spark, base), labels).select("doc_id", held_out().alias("held_out"), "score", "predicted")
