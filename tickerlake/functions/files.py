"""Expressions over snapshot file names and the order in which snapshots were landed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A raw snapshot file is named prices_<stamp>.csv; its clean counterpart is clean_prices_<stamp>.csv.
RAW_PREFIX = "prices_"
CSV_SUFFIX = ".csv"
CLEAN_PREFIX = "clean_prices_"
UNSTAMPED = "processed"


def is_raw_name(file_name: Column) -> Column:
    """Raw snapshots start with ``prices_`` (case-sensitive); other files pass through unchanged."""
    return file_name.startswith(RAW_PREFIX)


def snapshot_stamp(file_name: Column) -> Column:
    """The text between a leading ``prices_`` and a trailing ``.csv``, else ``processed``."""
    inner = file_name.substr(F.lit(len(RAW_PREFIX) + 1), F.length(file_name) - len(RAW_PREFIX) - len(CSV_SUFFIX))
    return F.when(is_raw_name(file_name) & file_name.endswith(CSV_SUFFIX), inner).otherwise(F.lit(UNSTAMPED))


def snapshot_layer(file_name: Column) -> Column:
    return F.when(is_raw_name(file_name), F.lit("raw")).otherwise(F.lit("passthrough"))


def clean_file_name(stamp: Column) -> Column:
    return F.concat(F.lit(CLEAN_PREFIX), stamp, F.lit(CSV_SUFFIX))


def snapshot_key(modified_at: str = "modified_at", file_name: str = "file_name", file_id: str = "file_id") -> Column:
    """Sort key of snapshot order: modification time, then file name, then file id.

    Struct comparison is field by field, so ``min``/``max`` of this key pick the oldest or newest file
    inside an ordinary (partially pre-aggregated) ``groupBy``.
    """
    return F.struct(
        F.col(modified_at).alias("modified_at"),
        F.col(file_name).alias("file_name"),
        F.col(file_id).alias("file_id"),
    )
