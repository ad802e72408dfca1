"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected with, for links (a, b).

    Every round ties each node's larger neighbours to the smallest node around, then
    its smaller ones, until only stars are left; the number of rounds grows with the
    logarithm of the longest path.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(small, "a")
        tied = written(joined.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
                       .where("a != b").distinct())
        if tied.exceptAll(edges).isEmpty() and edges.exceptAll(tied).isEmpty():
            return tied.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = tied
