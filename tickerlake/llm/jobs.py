"""Corpus jobs: each reads its tables from a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    alignment,
    byte_pairs,
    exact_duplicates,
    fingerprints,
    language,
    lexical_search,
    licenses,
    mixing,
    near_duplicates,
    packing,
    repeats,
    token_files,
    toxicity,
)
from tickerlake.session import new_output_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(id_col: str = "doc_id") -> F.Column:
    """A fifth of all documents, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document with a model learned from four fifths of the labelled ones."""
    documents = _table(spark, tables, "documents")
    model = language.train(documents.filter(~_held_out()))
    return language.identify(documents, model).withColumn("held_out", _held_out())


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables, "documents"), words=4, percent=80)


def token_file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as binary token files, read them back, and give each document's place and checksum."""
    files = token_files.write_token_files(
        _table(spark, tables, "documents"), new_output_dir(spark, "token-files"), _tokenizer("word_bpe_49k.json"), end_id=2
    )
    stored = token_files.read_token_files(spark, files)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence statements of every document: where the counted phrases stand, the labels, and what tagged licences ask."""
    found = licenses.scan_licences(_table(spark, tables, "documents"))
    starts = F.transform("places", lambda place: place["word"])
    counted = F.array_sort(F.array_distinct(F.transform("places", lambda place: place["label"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(counted, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model learned from four fifths of the labelled ones."""
    documents, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    labelled = documents.join(labels.filter(~_held_out()).select("doc_id", "toxic"), "doc_id")
    scored = toxicity.score_toxicity(documents, toxicity.train(labelled))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that stand earlier in the corpus are gone."""
    cut = repeats.remove_repeats(_table(spark, tables, "documents"), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the document that stays for its text, and its text's digest."""
    index = exact_duplicates.DigestIndex(spark, new_output_dir(spark, "digest-index"))
    marked = exact_duplicates.mark_duplicates(_table(spark, tables, "documents"), index)
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The documents repeated so that each source's share follows the square root of its size, in random order."""
    documents = _table(spark, tables, "documents")
    return mixing.mix_sources(documents, mixing.smoothed_weights(documents))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they are."""
    return fingerprints.fingerprint_edits(_table(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens; one row for each piece."""
    pieces = packing.pack_documents(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)
    checked = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checked, "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common their links are in the corpus."""
    aligned = alignment.align_tokens(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document by a rank file, decode the ids, and give a digest of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(_table(spark, tables, "documents"), ranks), ranks)
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256")
    )


def benchmark_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents of the corpus that rank highest for each benchmark item."""
    return lexical_search.search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), most=50)
