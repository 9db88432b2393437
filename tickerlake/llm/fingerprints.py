"""Document fingerprints that add up: a homomorphic multiset hash of a document's paragraphs.

Every paragraph (line) hashes to a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors,
each counter modulo 2^31.  So the order of paragraphs does not matter, a paragraph is added or taken away by adding or
subtracting its vector (:func:`combine`), and equal texts have equal fingerprints.

A paragraph's vector is itself the sum of one random 0/1 vector for each pair of neighbouring words and one for the
paragraph as a whole.  Each 64-bit number holds two counters, and
no text has enough words to make one run into the other.  A counter minus half the number of hashed
units is a random projection of the document, so the cosine of two fingerprints estimates how much they share.

A null text counts as empty; an empty text has one empty paragraph.  Where documents follow each other by id, rows
that repeat a ``doc_id`` count once (the text that sorts first) and rows without one are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import new_output_dir

SHIFTS = 31
#: Bits 0 and 31: where the two counters of a number start.
ONES = (1 << 31) | 1
COUNTER = (1 << 31) - 1


def _units(paragraph: F.Column, words: F.Column) -> F.Column:
    """Hashes of the paragraph's pairs of neighbouring words, and of the paragraph as a whole."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda word, following: F.xxhash64(word, following))
    return F.array_append(pairs, F.xxhash64(F.lit("paragraph"), paragraph))


def fingerprint_texts(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys``, ``units`` (number of hashed units) and ``sums`` (the vector) of every text; one row per key."""
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("paragraph"))
    paragraphs = paragraphs.withColumn("words", F.split("paragraph", " "))
    units = paragraphs.select(*keys, F.explode(_units(F.col("paragraph"), F.col("words"))).alias("unit"))
    sums = [F.sum(F.shiftrightunsigned("unit", at).bitwiseAND(F.lit(ONES))).alias(f"sum{at}") for at in range(SHIFTS)]
    summed = units.groupBy(*keys).agg(F.count("*").alias("units"), *sums)
    return summed.select(*keys, "units", F.array(*(f"sum{at}" for at in range(SHIFTS))).alias("sums"))


def combine(left: F.Column, right: F.Column, sign: int = 1) -> F.Column:
    """The vector after adding (or, with ``sign=-1``, taking away) paragraphs whose vector is ``right``."""
    return F.zip_with(left, right, lambda a, b: a + b * F.lit(sign))


def as_text(sums: F.Column) -> F.Column:
    """The vector as a string of hexadecimal digits, 16 for each number."""
    return F.lower(F.array_join(F.transform(sums, lambda n: F.lpad(F.hex(n), 16, "0")), ""))


def projection(sums: F.Column, units: F.Column) -> F.Column:
    """The counters of a vector, centred: a random projection of the document's units."""


    def counters(start: int) -> F.Column:
        return F.transform(sums, lambda n: 2.0 * F.shiftrightunsigned(n, start).bitwiseAND(F.lit(COUNTER)) - units)

    return F.concat(counters(0), counters(SHIFTS))


def _dot(a: F.Column, b: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: F.Column, b: F.Column) -> F.Column:
    """Estimated share that two projections have in common, 0 to 1; equal documents give 1."""
    cosine = _dot(a, b) / F.sqrt(_dot(a, a) * _dot(b, b))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def neighbours(ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next smaller id; the smallest is followed by the largest.

    Ids are sorted by range; only the largest id of each range passes between ranges.
    """
    spark = ids.sparkSession
    work = new_output_dir(spark, "id-order")
    ranged = ids.repartitionByRange("doc_id").select("doc_id", F.spark_partition_id().alias("block"))
    ranged.write.parquet(work)
    ranged = spark.read.parquet(work)
    tops = ranged.groupBy("block").agg(F.max("doc_id").alias("top"), F.min("doc_id").alias("bottom"))
    # One row per range, so its order needs one small task only.
    below = tops.select(
        F.expr("lag(top) OVER (ORDER BY bottom)").alias("previous_top"), F.expr("max(top) OVER ()").alias("last_top"), "block"
    ).select("block", F.coalesce("previous_top", "last_top").alias("follows"))
    inside = ranged.withColumn("inside", F.expr("lag(doc_id) OVER (PARTITION BY block ORDER BY doc_id)"))
    return inside.join(below, "block").select("doc_id", F.coalesce("inside", "follows").alias("next_id"))


def with_edited_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with an edited text: its last half replaced by the start of the next document.

    Documents follow each other by descending id.  Returns ``doc_id, next_id, text, edited``.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = neighbours(texts.select("doc_id").filter("doc_id IS NOT NULL").distinct())
    texts = texts.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("text").alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    # Only as much of the next text as is needed moves on to the document that takes it.
    wanted = order.join(texts.select("doc_id", half.alias("half")), "doc_id")
    following = texts.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
    given = wanted.join(following, "next_id").select("doc_id", "next_id", F.expr("left(next_text, half)").alias("given"))
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) AS int))"), F.col("given"))
    return texts.join(given, "doc_id").select("doc_id", "next_id", "text", edited.alias("edited"))


def fingerprint_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document's are."""
    spark = documents.sparkSession
    work = new_output_dir(spark, "fingerprints")
    pairs = with_edited_texts(documents, id_col, text_col)
    bodies = pairs.select(
        "doc_id",
        "next_id",
        F.explode(
            F.array(F.struct(F.lit(0).alias("edit"), F.col("text")), F.struct(F.lit(1).alias("edit"), F.col("edited").alias("text")))
        ).alias("body"),
    ).select("doc_id", "next_id", F.length("body.text").cast("long").alias("n_chars"), F.sha2("body.text", 256).alias("sha"), "body.*")
    fingerprint_texts(bodies, ["doc_id", "next_id", "edit", "n_chars", "sha"]).write.parquet(work)
    made = spark.read.parquet(work)
    edited = made.filter("edit = 1").select("doc_id", F.col("sha").alias("edited_sha256"), F.struct("sums", "units").alias("edited"))
    plain = made.filter("edit = 0").select("doc_id", "next_id", "n_chars", F.struct("sums", "units").alias("own"))
    following = plain.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    joined = plain.join(edited, "doc_id").join(following, "next_id")
    seen = joined.select("*", *(projection(F.col(f"{c}.sums"), F.col(f"{c}.units")).alias(f"{c}_at") for c in ("own", "edited", "following")))
    return seen.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own.sums")).alias("fingerprint"),
        as_text(F.col("edited.sums")).alias("edited_fingerprint"),
        likeness(F.col("own_at"), F.col("edited_at")).alias("near_edited"),
        likeness(F.col("own_at"), F.col("following_at")).alias("near_next"),
    )
