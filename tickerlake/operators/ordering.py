"""A dense 1-based position in a total order, computed without sending every row to one task.

``Window.orderBy`` with no partition moves the whole table into a single partition.  Instead the rows are
range-partitioned on the order, materialised once with a reliable checkpoint (so every partition's
boundaries are fixed), counted per partition, and each row's position is its partition's offset plus its
position inside the partition.  Only one row per partition reaches the broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import ensure_checkpoint_dir


def with_position(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add column ``name``: the row's 1-based position when ``df`` is sorted by the unique key ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    keys: list[Column] = [F.col(c) for c in order]
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*keys))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
