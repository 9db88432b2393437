"""Sector-day roll-up of company-day rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.decimals import round_div


def sector_partials(company_daily: DataFrame, keys: Sequence[str] = ("sector", "trade_date")) -> DataFrame:
    """Additive pieces of a sector day: return sum and count, volume sum and row count."""
    return company_daily.groupBy(*keys).agg(
        F.sum("daily_return_pct").alias("return_sum"),
        F.count("daily_return_pct").alias("return_count"),
        F.sum("volume").alias("volume_sum"),
        F.count(F.lit(1)).alias("row_count"),
    )


def finish_sector_days(partials: DataFrame, keys: Sequence[str] = ("sector", "trade_date")) -> DataFrame:
    return partials.select(
        *keys,
        round_div(F.col("return_sum"), F.col("return_count"), 4, schemas.RETURN_PCT).alias("avg_daily_return_pct"),
        F.col("volume_sum").cast(T.LongType()).alias("total_volume"),
        F.col("row_count").cast(T.IntegerType()).alias("company_count"),
    )


def sector_days(company_daily: DataFrame) -> DataFrame:
    """One row per (sector, trade_date): exact mean of non-NULL returns rounded once to 4 places (NULL when
    all are NULL), total volume, and the number of company rows including those without a return."""
    return finish_sector_days(sector_partials(company_daily))
