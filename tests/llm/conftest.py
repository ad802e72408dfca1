"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, rank int"


def make(spark, texts, first=1):
    """Documents with ids from `first`; the last two columns share names with operators' own."""
    return spark.createDataFrame([(first + i, t, "en", None, None, "x", 7) for i, t in enumerate(texts)], COLUMNS)


@pytest.fixture()
def odd_docs(spark):
    base = "one two three four five six seven eight nine ten eleven twelve"
    return make(spark, [None, "", " \n\t", "a", base, base, base + "\n", "word " * 30_000, "x" * 50_000,
                        "naïve café \U0001f600 Ünïcode", "tie", "tie", "eiu  eiu   \n\n end ", "<|endoftext|> plain"])


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
