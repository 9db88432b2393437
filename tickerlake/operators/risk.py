"""How returns of watch lists and sectors move: current volatility, and the factor that sectors share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.decimals import round_div

#: What is left of a day's weight a day later.
DECAY = 0.94
#: Days that are weighted at once; 0.94 to this power is still far from the smallest double.
BLOCK = 512


def exponential_variance(days: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: v = r² on the first ``trade_date`` of a key, then 0.94 v + 0.06 r² from day to day.

    The recursion is a linear filter, so blocks of days are filtered on their own, by a running sum of terms weighted
    back to the block's start, and what earlier blocks leave is added.
    """
    by_date = Window.partitionBy(key).orderBy("trade_date")
    place = (F.row_number().over(by_date) - 1).alias("place")
    square = F.col(value).cast("double") * F.col(value).cast("double")
    rows = days.select("*", place, square.alias("square"))
    rows = rows.withColumns({"block": F.floor(F.col("place") / BLOCK), "step": F.col("place") % BLOCK})
    term = F.when(F.col("place") == 0, F.col("square")).otherwise((1 - DECAY) * F.col("square"))
    so_far = Window.partitionBy(key, "block").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("own", F.sum(term * F.pow(F.lit(DECAY), -F.col("step"))).over(so_far) * F.pow(F.lit(DECAY), F.col("step")))
    ends = rows.groupBy(key, "block").agg(F.max_by("own", "step").alias("end"))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    left = F.aggregate(F.collect_list("end").over(earlier), F.lit(0.0), lambda v, end: v * DECAY**BLOCK + end)
    carried = ends.select(key, "block", left.alias("carried"))
    total = F.col("own") + F.col("carried") * F.pow(F.lit(DECAY), F.col("step") + 1)
    return rows.join(carried, [key, "block"]).select(*days.columns, total.alias(name))


def watchlist_risk(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Daily return of each watch list, held in equal parts, and its volatility with recent days counting most.

    ``members`` pairs watch lists with tickers; ``returns`` holds each ticker's ``adjusted_return_pct`` by date.
    """
    held = members.select("watchlist", "ticker").distinct().join(returns.where("adjusted_return_pct IS NOT NULL"), "ticker")
    days = held.groupBy("watchlist", "trade_date").agg(F.count("*").alias("members"), F.sum("adjusted_return_pct").alias("total"))
    mean = round_div(F.col("total"), F.col("members"), 4, T.DecimalType(30, 4))
    days = days.select("watchlist", "trade_date", "members", mean.alias("return_pct"))
    risky = exponential_variance(days, "watchlist", "return_pct", "variance")
    return risky.select(*days.columns, F.sqrt("variance").alias("volatility_pct"))


def sector_factor(company_daily: DataFrame, returns: DataFrame) -> DataFrame:
    """Each sector's weight in the strongest common factor of all sectors' returns, and the share it explains.

    Products of the sectors' moves are summed over the dates by Spark; only one number for each pair of sectors reaches the
    driver, which decomposes their matrix.
    """
    spark = company_daily.sparkSession
    rows = company_daily.select("ticker", "sector", "trade_date").join(returns, ["ticker", "trade_date"], "left")
    daily = rows.groupBy("sector", "trade_date").agg(F.avg(F.col("adjusted_return_pct").cast("double")).alias("value"))
    mean = F.avg("value").over(Window.partitionBy("sector"))
    moves = daily.select("sector", "trade_date", F.coalesce(F.col("value") - mean, F.lit(0.0)).alias("move"))
    vectors = moves.groupBy("trade_date").agg(F.collect_list(F.struct("sector", "move")).alias("moves"))
    pairs = vectors.select(F.explode("moves").alias("a"), "moves").select("a", F.explode("moves").alias("b"))
    sums = pairs.groupBy("a.sector", F.col("b.sector").alias("other")).agg(F.sum(F.col("a.move") * F.col("b.move")).alias("product"))
    found = sums.toPandas()
    schema = "sector string, loading double, explained_share double, total_share double"
    if found.empty:
        return spark.createDataFrame([], schema)
    matrix = found.pivot(index="sector", columns="other", values="product").fillna(0.0).sort_index(axis=0).sort_index(axis=1)
    covariance = matrix.to_numpy() / company_daily.select("trade_date").distinct().count()
    values, vectors = np.linalg.eigh(covariance)
    strength, loadings = values[-1], vectors[:, -1] * (1 if vectors[:, -1].sum() >= 0 else -1)
    total = float(np.trace(covariance))
    rows = [
        (sector, float(load), float(strength * load**2 / own) if own else None, float(strength / total) if total else None)
        for sector, load, own in zip(matrix.index, loadings, np.diag(covariance))
    ]
    return spark.createDataFrame(rows, schema)
