"""Mix sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson variable says whose mean is its source's target repetition rate.
The variable is the inverse of the Poisson distribution at a uniform number hashed from the document's id, so a
rerun or a recomputed partition draws the same copies, and no source has to be counted out or collected.

A null source is a source of its own.  Rows that share a ``doc_id`` are repeated equally often.  Sources without a
target weight, and those with weight 0, leave the mix; sources that have a weight but no documents change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import new_output_dir

#: The largest mean that is inverted at once; a larger one is the sum of several independent draws.
LARGEST_MEAN = 16.0


def smoothed_weights(documents: DataFrame, exponent: float = 0.5, source_col: str = "source") -> DataFrame:
    """Target weights in proportion to each source's number of documents to the power of ``exponent``."""
    sizes = documents.groupBy(F.col(source_col).alias("source")).count()
    return sizes.select("source", F.pow("count", F.lit(exponent)).alias("weight"))


def repetition_rates(documents: DataFrame, weights: DataFrame, size: float = 1.0, source_col: str = "source") -> DataFrame:
    """Per source the mean number of copies of a document that gives it its share of the mix.

    ``size`` is the size of the mix relative to the documents given.  Returns ``source, rate``.
    """
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("rows"))
    present = sizes.join(
        weights.select(F.col("source").alias("target"), "weight"), F.col("source").eqNullSafe(F.col("target"))
    ).filter("weight > 0")
    totals = sizes.agg(F.sum("rows").alias("all_rows")).crossJoin(present.agg(F.sum("weight").alias("all_weight")))
    share = F.col("weight") / F.col("all_weight")
    return present.join(F.broadcast(totals)).select(
        "source", (share * F.col("all_rows") * F.lit(size) / F.col("rows")).alias("rate")
    )


def _uniform(*parts: F.Column) -> F.Column:
    """A number in [0, 1) hashed from the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _cumulative(mean: F.Column) -> F.Column:
    """P(X <= k) of a Poisson variable for k = 0, 1, ... as far as a double can tell it from 1."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below"))

    def step(done: F.Column, k: F.Column) -> F.Column:
        p = done["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(done["below"], F.element_at(done["below"], -1) + p).alias("below"))

    last = F.ceil(mean + 9 * F.sqrt(mean) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda done: done["below"])


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """The documents repeated to the target weights, in one global random order.

    Returns the columns of ``documents``, then ``copy_number`` (from 1) and ``mix_position`` (the hashed sort key);
    input columns of these two names are replaced.
    """
    columns = [c for c in documents.columns if c not in ("copy_number", "mix_position")]
    rates = repetition_rates(documents, weights, size, source_col)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    plan = rates.withColumn("draws", draws).select(
        F.struct("draws", _cumulative(F.col("rate") / F.col("draws")).alias("below")).alias("poisson"),
        F.col("source").alias("planned_source"),
    )
    # Written and read again so that Spark can split the largest source should the join need a shuffle.
    work = new_output_dir(documents.sparkSession, "mixing-plan")
    plan.write.parquet(work)
    plan = documents.sparkSession.read.parquet(work)
    rows = documents.select(F.struct(*columns).alias("row"))
    rows = rows.join(plan, F.col(f"row.{source_col}").eqNullSafe(F.col("planned_source")))
    key = F.col(f"row.{id_col}")

    def drawn(number: F.Column) -> F.Column:
        u = _uniform(F.lit(seed), number, key)
        return F.size(F.filter(F.col("poisson.below"), lambda below: below <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("poisson.draws")), F.lit(0), lambda n, i: n + drawn(i))
    repeated = rows.withColumn("copies", copies).filter("copies > 0")
    repeated = repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_number"))
    return (
        repeated.withColumn("mix_position", F.xxhash64(F.lit(seed), F.lit("order"), key, "copy_number"))
        .select("row.*", "copy_number", "mix_position")
        .orderBy("mix_position")
    )
