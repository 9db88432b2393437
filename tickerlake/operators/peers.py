"""Companies whose returns move alike, to find peers and holdings that are less spread than they look."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import new_output_dir

#: Companies in a part; every two parts meet in a task of their own.
PART = 500


def return_moves(returns: DataFrame) -> DataFrame:
    """``ticker, days, moves``: how far each return lies from the ticker's mean, times the number of its returns.

    That factor leaves similarities as they are and keeps the subtraction exact, so a ticker whose returns are all equal is
    known to have no moves and is left out.
    """
    value = F.col("adjusted_return_pct")
    whole = returns.where(value.isNotNull()).groupBy("ticker").agg(
        F.count("*").cast("decimal(8,0)").alias("n"),
        F.sum(value).alias("total"),
        F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), value.alias("value"))).alias("dated"),
        (F.min(value) < F.max(value)).alias("moves"),
    )
    move = F.transform("dated", lambda x: (x["value"] * F.col("n") - F.col("total")).cast("double"))
    return whole.where("moves").select("ticker", F.col("dated.day").alias("days"), move.alias("moves"))


def _unit_rows(part: pa.Table) -> np.ndarray:
    """One row of length 1 for each company, with a column for every date that occurs; 0 on dates without a return."""
    days, moves = part.column("days").combine_chunks(), part.column("moves").combine_chunks()
    owner = np.repeat(np.arange(len(days)), np.diff(days.offsets.to_numpy()))
    calendar, place = np.unique(days.flatten().to_numpy(), return_inverse=True)
    rows = np.zeros((len(days), len(calendar)))
    rows[owner, place] = moves.flatten().to_numpy()
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(rows: np.ndarray, ours: np.ndarray, others: np.ndarray, k: int) -> np.ndarray:
    """Pairs of each of our rows with the ``k`` most similar of the others, itself left out."""
    alike = rows[ours] @ rows[others].T
    alike[ours[:, None] == others] = -np.inf
    best = others[np.argsort(-alike, axis=1, kind="stable")[:, :k]]
    pairs = np.stack([np.repeat(ours, best.shape[1]), best.reshape(-1)], axis=1)
    return pairs[pairs[:, 0] != pairs[:, 1]]


def similar_companies(returns: DataFrame, k: int = 10) -> DataFrame:
    """For each ticker the ``k`` others whose ``adjusted_return_pct`` moves most alike; equal ones in order of their names.

    Most companies are only slightly alike, so hashing would miss many of the nearest.  Instead every company is compared
    with all others, as products of two parts' matrices; each product leaves only the best ``k`` of every company.
    """
    spark = returns.sparkSession
    path = f"{new_output_dir(spark, 'similar-companies')}/moves"
    return_moves(returns).write.parquet(path)
    moves = spark.read.parquet(path)
    parts = max(ceil(moves.count() / PART), 1)
    part = F.pmod(F.xxhash64("ticker"), F.lit(parts)).cast("int")
    placed = moves.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("facing"))
    placed = placed.withColumns({"low": F.least("part", "facing"), "high": F.greatest("part", "facing")})

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        names, part, rows = np.array(tile.column("ticker").to_pylist()), tile.column("part").to_numpy(), _unit_rows(tile)
        low, high = (np.flatnonzero(part == tile.column(side)[0].as_py()) for side in ("low", "high"))
        pairs = _nearest(rows, low, high, k)
        if part.min() < part.max():
            pairs = np.concatenate([pairs, _nearest(rows, high, low, k)])
        similarity = np.einsum("ij,ij->i", rows[pairs[:, 0]], rows[pairs[:, 1]])
        return pa.table({"ticker": names[pairs[:, 0]], "similar_ticker": names[pairs[:, 1]], "similarity": similarity})

    columns = ["ticker", "days", "moves", "part", "low", "high"]
    schema = "ticker string, similar_ticker string, similarity double"
    pairs = placed.select(*columns).groupBy("low", "high").applyInArrow(compare, schema)
    best = Window.partitionBy("ticker").orderBy(F.desc("similarity"), "similar_ticker")
    return pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")
