"""Exporting a table to a relational database over JDBC, skipping keys the database already holds.

The database table must exist with a unique key.  Keys already present are read back with a
partitioned JDBC scan, the rows to send are anti-joined against them, and Spark's JDBC writer sends the
rest in batches (``batchsize``), one transaction per partition.  Because present keys are skipped, a
retried or repeated export adds nothing.  A concurrent writer to the same table can still race between
the key read and the insert; the database's unique constraint is the final guard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read a database table; with a numeric ``partition_column`` and ``bounds`` the scan runs in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    return reader.load()


def export_if_absent(
    rows: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: dict[str, str],
    batch_size: int = 1000,
) -> int:
    """Insert the rows whose key the database table does not hold yet; returns the number sent."""
    present = read_table(rows.sparkSession, url, f"(SELECT {', '.join(keys)} FROM {table}) present_keys", properties)
    fresh = rows.join(present, list(keys), "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count = fresh.count()
        if count:
            (
                fresh.write.format("jdbc")
                .option("url", url)
                .option("dbtable", table)
                .option("batchsize", batch_size)
                .options(**properties)
                .mode("append")
                .save()
            )
        return count
    finally:
        fresh.unpersist()
