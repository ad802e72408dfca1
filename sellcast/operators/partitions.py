"""Partitions of bounded size for tables that grow with the number of stores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows that one task sorts or groups at a time.
PART_ROWS = 250_000


def spread(rows: DataFrame, expected: int, *keys: str) -> DataFrame:
    """Hash-partition by `keys` into parts of about PART_ROWS of the `expected` rows.

    Where the session's shuffle partitions are enough for that, the rows stay as they are,
    and Spark plans the shuffle that the next step needs."""
    parts = math.ceil(expected / PART_ROWS)
    if parts <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows
    return rows.repartition(parts, *keys)


def deal(members: DataFrame, expected: int, *keys: str) -> DataFrame:
    """Hash-partition members that grow into `expected` rows, each part into about PART_ROWS.

    A short table of members would else lie in one part, since Spark judges it by its own
    size, and a single task would make and hold all the rows."""
    parts = math.ceil(expected / PART_ROWS)
    return members.repartition(parts, *keys) if parts > 1 else members
