"""Data-quality audits of the landing zone against the company dimension.

Each audit is one or two pre-aggregated ``groupBy`` passes over the landed rows; only small per-file or
per-ticker summaries are shuffled, so a ticker that holds a large share of all rows does not create a
large task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import conform as cf


def unmapped_tickers(landed_bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Landed tickers no listing with a company name maps (exact match), with their row and file counts."""
    named = listings.where(F.col("company_name").isNotNull()).select("ticker")
    rows = landed_bars.where(F.col("ticker").isNotNull()).join(named, "ticker", "left_anti")
    per_file = rows.groupBy("ticker", "file_id").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("ticker").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("files")
    )


def missing_tickers(landed_bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Listed tickers the feed never sends ('absent') or only sends without a usable close ('no_close')."""
    sent = landed_bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_if(cf.present(F.col("close"))).alias("closes")
    )
    joined = listings.select("ticker").join(sent, "ticker", "left")
    reason = F.when(F.col("landed_rows").isNull(), F.lit("absent")).when(F.col("closes") == 0, F.lit("no_close"))
    return joined.select(
        "ticker", reason.alias("reason"), F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows")
    ).where(F.col("reason").isNotNull())


def _incomplete(prefix: str = "") -> Column:
    return (
        cf.missing(F.col(f"{prefix}open"))
        | cf.missing(F.col(f"{prefix}high"))
        | cf.missing(F.col(f"{prefix}low"))
        | cf.missing(F.col(f"{prefix}close"))
        | cf.missing(F.col(f"{prefix}volume"))
    )


def incomplete_bars(landed_bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Per file, mapped rows and the mapped rows cleaning drops for a missing price or volume."""
    mapped = landed_bars.join(companies.select("ticker"), "ticker", "left_semi")
    per_file = mapped.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("mapped_rows"), F.count_if(_incomplete()).alias("incomplete_rows")
    )
    return per_file.where(F.col("incomplete_rows") > 0)


def cleaning_audit(landed_bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Per file: rows kept by cleaning and the rows dropped as unmapped, bad date, incomplete or repeat.

    Each row takes the first class that applies.  Among rows that pass the first three checks, one row
    per (ticker, trade_date) is kept and the rest are repeats, so kept rows equal what cleaning the file
    alone yields.  Counting distinct keys per file needs no window and no ordering.
    """
    usable = companies.select("ticker", F.lit(True).alias("_usable"))
    rows = landed_bars.join(usable, "ticker", "left")
    klass = (
        F.when(F.col("_usable").isNull(), F.lit("unmapped"))
        .when(cf.iso_date(F.col("bar_date")).isNull(), F.lit("bad_date"))
        .when(_incomplete(), F.lit("incomplete"))
        .otherwise(F.lit("candidate"))
    )
    tagged = rows.select("file_id", "ticker", cf.iso_date(F.col("bar_date")).alias("trade_date"), klass.alias("k"))
    dropped = tagged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("k") == "unmapped").alias("unmapped_rows"),
        F.count_if(F.col("k") == "bad_date").alias("bad_date_rows"),
        F.count_if(F.col("k") == "incomplete").alias("incomplete_rows"),
        F.count_if(F.col("k") == "candidate").alias("candidate_rows"),
    )
    kept = (
        tagged.where(F.col("k") == "candidate")
        .groupBy("file_id", "ticker", "trade_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )
    joined = dropped.join(kept, "file_id", "left").withColumn("kept_rows", F.coalesce("kept_rows", F.lit(0)))
    return joined.select(
        "file_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("total_rows", "unmapped_rows", "bad_date_rows", "incomplete_rows")],
        (F.col("candidate_rows") - F.col("kept_rows")).cast("bigint").alias("repeat_rows"),
        F.col("kept_rows").cast("bigint").alias("kept_rows"),
    )


def snapshot_coverage(landed_files: DataFrame, landed_bars: DataFrame) -> DataFrame:
    """Profile of every landed file: rows, tickers, date range, missing closes, repeated lines, lag.

    Repeated lines are found as a set of each file's lines, in which NULL equals NULL and NaN equals NaN.  Few lines repeat,
    so rows move once, to their file's task, and only one file's lines are held as a set at a time.
    """
    values = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
    # Sets compare bits: all NaN take the same ones here, and minus zero those of zero.
    plain = [F.when(F.isnan(c), F.lit(float("nan"))).otherwise(F.col(c) + F.lit(0.0)).alias(c) for c in values]
    per_file = landed_bars.repartition("file_id").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set(F.struct("ticker", "bar_date", *plain))).alias("distinct_rows"),
        F.size(F.collect_set("ticker")).alias("tickers"),
        F.min(cf.iso_date(F.col("bar_date"))).alias("first_date"),
        F.max(cf.iso_date(F.col("bar_date"))).alias("last_date"),
        F.count_if(cf.missing(F.col("close"))).alias("null_closes"),
    )
    out = landed_files.select("file_id", "watchlist", "run_date").join(per_file, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_id",
        "watchlist",
        "run_date",
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("tickers").cast("bigint"), zero).alias("tickers"),
        "first_date",
        "last_date",
        F.coalesce(F.col("null_closes").cast("bigint"), zero).alias("null_closes"),
        F.coalesce((F.col("rows") - F.col("distinct_rows")).cast("bigint"), zero).alias("repeated_lines"),
        F.datediff(F.col("run_date"), F.col("last_date")).cast("int").alias("lag_days"),
    )


def watchlist_freshness(landed_files: DataFrame, landed_bars: DataFrame) -> DataFrame:
    """Per watch list: how many files it landed, its newest file, and how far that file lags the market.

    The newest file is the one with the greatest modification time, then name, then id.  ``newest_rows``
    counts that file's landed rows; ``newest_last_date`` is its greatest trade date that parses as
    ``yyyy-MM-dd`` (NULL if none).  ``days_behind`` is the latest such trade date over the whole landing
    zone minus ``newest_last_date``: a watch list whose newest snapshot stops early is falling behind.
    Everything is a per-file or per-watch-list aggregate, so nothing larger than the file catalog moves.
    """
    dated = landed_bars.select("file_id", cf.iso_date(F.col("bar_date")).alias("d"))
    per_file = dated.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"), F.max("d").alias("last_date"))
    market = per_file.agg(F.max("last_date")).scalar()
    files = landed_files.groupBy("watchlist").agg(
        F.count(F.lit(1)).alias("files"),
        F.max(F.struct("modified_at", "file_name", "file_id", "run_date")).alias("k"),
    )
    newest = files.select(
        "watchlist",
        F.col("files").cast("bigint").alias("files"),
        F.col("k.file_id").alias("newest_file_id"),
        F.col("k.run_date").alias("newest_run_date"),
        F.col("k.modified_at").alias("newest_modified_at"),
    )
    joined = newest.join(per_file.withColumnRenamed("file_id", "newest_file_id"), "newest_file_id", "left")
    return joined.select(
        "watchlist",
        "files",
        "newest_file_id",
        "newest_run_date",
        "newest_modified_at",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("newest_rows"),
        F.col("last_date").alias("newest_last_date"),
        F.datediff(market, F.col("last_date")).cast("int").alias("days_behind"),
    )
