"""Append tables and scoring runs that are repeated or stand side by side."""

from __future__ import annotations

import datetime as dt

import pytest
from sellcast.sources.lake import Lake


def test_partition_values_keep_their_type(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    for version in ("007", "7"):
        rows = lake.append(spark.createDataFrame([(1, version)], "n long, version string"), "typed",
                           partition_by=["version"], replace_partitions=True)
    assert sorted((r.n, r.version) for r in rows.collect()) == [(1, "007"), (1, "7")]
