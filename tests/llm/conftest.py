from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


@pytest.fixture(scope="session")
def corpus(spark: SparkSession):
    """Made-up documents: odd texts, near and exact copies, a shared passage, and a column with a clashing name."""
    words = [f"w{i * 7919 % 1009}" for i in range(400)]
    passage = " ".join(words[:60])
    texts = [
        None, "", " ", "one", "Two  words", "two words", passage, passage, passage.upper(), passage + " more",
        "x " + passage, "of, " * 200, "\n\n", "é" * 150, " ".join(words * 20), "a\tb\r\nc", passage.replace("w0 ", "ZZ ", 1),
        "All rights reserved. SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause", "cc by cc-by CC\nBY",
    ]
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", None, "taken") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark: SparkSession):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd(corpus):
    """The corpus with a repeated row and rows without an id."""
    return corpus.union(corpus.filter("doc_id = 6")).union(corpus.filter("doc_id IN (3, 7)").selectExpr("cast(null AS long)", "text", "lang", "source", "n_chars", "digest"))
