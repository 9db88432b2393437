"""Exact deduplication against a digest index that outlives the run.

The index is a table bucketed and sorted by digest, one row per distinct text ever seen.  A batch is reduced to
one row per distinct text before it meets the index, so a text with millions of copies is one row there.

Two texts are equal when they are identical after every run of white space (space, tab, line breaks) becomes one
space.  A null text counts as empty.  A null ``doc_id`` sorts after all others: it stays only if its whole group
has none.  Rows that repeat a ``doc_id`` with the same text are one document and are marked alike.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import new_output_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str) -> F.Column:
    """SHA-256 of the text with its white space normalised, as 32 bytes."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")
    return F.unhex(F.sha2(plain, 256))


class DigestIndex:
    """Distinct texts seen so far: ``digest`` and the ``keep_id`` of the document that stands for each."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark = spark
        self.buckets = buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, texts: DataFrame) -> None:
        """Append the texts (``digest``, ``keep_id``; one row per digest) that the index does not hold yet."""
        new = texts.join(self.read().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def mark_duplicates(documents: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its text stays, and how many of this batch share the text.

    The smallest id of a new text stays; texts that an earlier batch brought keep that batch's document.  Running a
    batch again gives the same rows.  Returns ``doc_id, keep_id, group_size, kept, digest``.
    """
    spark = documents.sparkSession
    work = new_output_dir(spark, "exact-duplicates")
    documents.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("digest")).write.parquet(f"{work}/digests")
    digests = spark.read.parquet(f"{work}/digests")
    texts = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.add(texts)
    # Written and read again so that both sides of the last join are shuffled: Spark can then split the partition
    # of a text with very many copies.
    texts.drop("keep_id").join(index.read().hint("merge"), "digest").write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
