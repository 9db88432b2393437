"""Reading the landing zone: the file catalog, the landed vendor rows and the newest file per watch list.

``landed_files`` has one row per snapshot file (its watch list, name, run date and modification time);
``landed_bars`` holds the rows of those files as read from CSV, all values still vendor floats and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import files
from tickerlake.operators.ordering import with_position


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def file_catalog(landed_files: DataFrame, with_order: bool = False) -> DataFrame:
    """The file catalog with its snapshot-order key, stamp and layer.

    ``snap_key`` orders files by modification time, then name, then id; ``with_order`` adds ``file_order``,
    the file's 1-based position in that order.
    """
    catalog = landed_files.select(
        "file_id",
        "watchlist",
        "file_name",
        "run_date",
        "modified_at",
        files.snapshot_key().alias("snap_key"),
        files.snapshot_stamp(F.col("file_name")).alias("stamp"),
        files.snapshot_layer(F.col("file_name")).alias("layer"),
    )
    if with_order:
        catalog = with_position(catalog, ["modified_at", "file_name", "file_id"], "file_order")
    return catalog


def snapshot_stamps(landed_files: DataFrame) -> DataFrame:
    """Stamp, layer and clean-file name of every landed file, derived from its name alone."""
    stamp = files.snapshot_stamp(F.col("file_name"))
    return landed_files.select(
        "file_id",
        "file_name",
        stamp.alias("stamp"),
        files.snapshot_layer(F.col("file_name")).alias("layer"),
        files.clean_file_name(stamp).alias("clean_name"),
    )


def newest_files(landed_files: DataFrame) -> DataFrame:
    """Each watch list's newest file: greatest modification time, then file name, then file id.

    Names and run dates do not decide, so an older-named file touched last wins.  One pre-aggregated
    ``groupBy`` on the watch list; the catalog never reaches the driver.
    """
    newest = landed_files.groupBy("watchlist").agg(F.max(files.snapshot_key()).alias("k"))
    return newest.select(
        "watchlist",
        F.col("k.file_id").alias("file_id"),
        F.col("k.file_name").alias("file_name"),
        F.col("k.modified_at").alias("modified_at"),
        files.snapshot_stamp(F.col("k.file_name")).alias("stamp"),
    )


def latest_snapshot_rows(landed_files: DataFrame, landed_bars: DataFrame) -> DataFrame:
    """The landed rows of each watch list's newest file, unchanged, repeats, NULLs and NaN kept."""
    chosen = newest_files(landed_files).select("watchlist", "file_id", "stamp")
    return landed_bars.join(chosen, "file_id").select(
        "watchlist",
        "file_id",
        "stamp",
        "ticker",
        "bar_date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "dividends",
        "stock_splits",
    )
