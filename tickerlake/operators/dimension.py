"""The company dimension: one row per listed ticker with its name and sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def company_dimension(listings: DataFrame) -> DataFrame:
    """Listings as the company dimension, with ``usable`` (name and sector both present).

    A ticker listed twice would make enrichment ambiguous, so the job fails when it evaluates such a row.
    The check is part of the plan (``raise_error`` in a filter), so it costs no separate pass over the
    data.  Values are returned exactly as stored: no trimming, case change or Unicode normalisation.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    checked = listings.withColumn("_copies", copies).where(
        F.when(
            F.col("_copies") > 1,
            F.raise_error(F.concat(F.lit("listings hold ticker more than once: "), F.col("ticker"))),
        ).otherwise(F.lit(True))
    )
    return checked.select(
        "ticker",
        "company_name",
        "sector",
        (F.col("company_name").isNotNull() & F.col("sector").isNotNull()).alias("usable"),
    )


def usable_companies(listings: DataFrame) -> DataFrame:
    """Tickers that enrichment can use: listed once, with a name and a sector."""
    return company_dimension(listings).where("usable").select("ticker", "company_name", "sector")
