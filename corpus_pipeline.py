"""The corpus pipeline: from raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on everything its predecessor kept, and returns a DataFrame that is
written as Parquet and read again for the next stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import exact_duplicates, mixing, near_duplicates, packing, toxicity
from tickerlake.session import new_output_dir


def _keep(docs: DataFrame, mark: Callable[[DataFrame, str], DataFrame], condition: str) -> DataFrame:
    """The rows that an operator marks with the condition.

    ``mark`` gets the documents and the name of a column that numbers their rows, which stands in for their ids: rows
    without an id, or with the same, are each decided on their own.
    """
    row = "row_number"
    while row in docs.columns:
        row += "_"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    kept = mark(numbered, row).filter(condition).select(F.col("doc_id").alias(row))
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a classifier learned from the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _keep(docs, lambda rows, number: toxicity.score_toxicity(rows, model, id_col=number), "score < 0.5")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact_duplicates.DigestIndex(spark, new_output_dir(spark, "digest-index"))
    return _keep(docs, lambda rows, number: exact_duplicates.mark_duplicates(rows, index, id_col=number), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return _keep(docs, lambda rows, number: near_duplicates.near_duplicates(rows, words=5, percent=80, id_col=number), "kept")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources stand in the ratio of their sizes' square roots, in random order."""
    whole = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return mixing.mix_sources(whole, mixing.smoothed_weights(docs)).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = new_output_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
