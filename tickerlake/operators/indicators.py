"""Company-day rows: enrichment, conversion to rands, daily return and moving averages.

Returns and moving averages count rows, not calendar days: a ticker's previous row is its previous kept
bar however many days earlier, and splits and dividends are ignored.  All three indicators share one
window specification, so Spark evaluates them in a single ``Window`` node after one exchange on the ticker.
Arithmetic is exact decimal with one rounding step per stored column.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.decimals import checked_return, round_div, round_div_units

_PRICES = ("open", "high", "low", "close")


def series_window(partition: Sequence[str] = ("ticker",)) -> Window:
    return Window.partitionBy(*partition).orderBy("trade_date")


def _units(cents: Column) -> Column:
    """Cents as whole units of 0.01 cent, at most 10**12 for ``decimal(12,2)``."""
    return (cents * F.lit(100)).cast(T.LongType())


def _rands(cents: Column) -> Column:
    """Cents in rands, rounded once to 2 places; the product is exact, and cheaper than a decimal quotient."""
    return (cents * F.lit(Decimal("0.01"))).cast(schemas.PRICE)


def _any_return_pct(close: Column, previous: Column) -> Column:
    """``(close - previous) * 100 / previous`` rounded once to 4 places; NULL without a previous or when it is 0."""
    now, before = _units(close), _units(previous)
    return round_div_units((now - before) * F.lit(1_000_000), before, 4, T.DecimalType(24, 4))


def return_pct(close: Column, previous: Column) -> Column:
    """The return as company_daily stores it; one of 10,000 % or more fails the job."""
    return checked_return(_any_return_pct(close, previous), "daily_return_pct")


def _with_frames(rows: DataFrame, window: Window) -> DataFrame:
    """Add what the indicators need: the previous close, and sums and counts of closes over the last 7 and 30 rows.

    Sums run over whole units of 0.01 cent as ``bigint`` (exact for ``decimal(12,2)`` cents).  Each is the difference of two
    running totals, so that a row costs the same whatever the length of the frame.
    """
    units, so_far = _units(F.col("close_cents")), window.rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.select(
        "*",
        F.lag("close_cents").over(window).alias("_prev_close"),
        F.coalesce(F.sum(units).over(so_far), F.lit(0)).alias("_sum"),
        F.count(units).over(so_far).alias("_n"),
    )
    frames = [(F.col(c) - F.lag(c, n, 0).over(window)).alias(f"{c}{n}") for n in (7, 30) for c in ("_sum", "_n")]
    return totals.select("*", *frames).drop("_sum", "_n")


def _moving_average(rows: int) -> Column:
    """Mean close in rands from the frame columns, rounded once to 2 places."""
    return round_div_units(F.col(f"_sum{rows}"), F.col(f"_n{rows}") * F.lit(100), 2, schemas.PRICE)


def daily_returns(raw: DataFrame) -> DataFrame:
    """Close-to-close return of every raw row against the ticker's previous row, listed or not."""
    w = series_window()
    framed = raw.select("ticker", "trade_date", "close_cents", F.lag("close_cents").over(w).alias("_prev_close"))
    return framed.select(
        "ticker",
        "trade_date",
        "close_cents",
        return_pct(F.col("close_cents"), F.col("_prev_close")).alias("daily_return_pct"),
    )


def moving_averages(raw: DataFrame) -> DataFrame:
    """Seven- and thirty-row trailing mean close in rands for every raw row, listed or not."""
    framed = _with_frames(raw.select("ticker", "trade_date", "close_cents"), series_window())
    return framed.select("ticker", "trade_date", _moving_average(7).alias("ma_7_day"), _moving_average(30).alias("ma_30_day"))


def complete_bars(raw: DataFrame) -> DataFrame:
    """Rows with a date, all four prices and a volume."""
    return raw.dropna(subset=["trade_date", *[f"{p}_cents" for p in _PRICES], "volume"])


def split_adjusted_returns(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Returns of every company-day as stored, and with the previous close divided by the day's split ratio.

    ``raw`` holds one row per (ticker, trade_date).  A missing, zero or negative ratio counts as 1.
    """
    previous = F.lag("close_cents").over(series_window())
    framed = complete_bars(raw).select("ticker", "trade_date", "close_cents", "stock_splits", previous.alias("previous"))
    close = F.col("close_cents")
    ratio = F.when(F.col("stock_splits") > 0, F.col("stock_splits")).otherwise(F.lit(1))
    adjusted = round_div((close * ratio - F.col("previous")) * F.lit(100), F.col("previous"), 4, T.DecimalType(30, 4))
    figures = framed.join(companies.select("ticker"), "ticker").select(
        "ticker",
        "trade_date",
        "stock_splits",
        _any_return_pct(close, F.col("previous")).alias("daily_return_pct"),
        adjusted.alias("adjusted_return_pct"),
    )
    return figures.withColumn("daily_return_pct", checked_return(F.col("daily_return_pct"), "daily_return_pct"))


def newest_company_days(series: DataFrame, companies: DataFrame) -> DataFrame:
    """Each company's newest day with its indicators, from at least its 30 newest bars in cents, one per date.

    A return may be of any size: a correction that is itself wrong must not stop the one that mends it.
    """
    later = F.lead("trade_date").over(series_window()).alias("_later")
    close = F.col("close_cents")
    framed = _with_frames(series.select("ticker", "trade_date", "close_cents", "volume", later), series_window())
    change = round_div((close - F.col("_prev_close")) * F.lit(100), F.col("_prev_close"), 4, T.DecimalType(20, 4))
    return framed.where("_later IS NULL").join(companies.select("ticker"), "ticker").select(
        "ticker",
        "trade_date",
        (close / F.lit(100)).cast(schemas.PRICE).alias("close_rands"),
        "volume",
        change.alias("daily_return_pct"),
        _moving_average(7).alias("ma_7_day"),
        _moving_average(30).alias("ma_30_day"),
    )


def one_bar_per_key(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one complete bar per key: the smallest close, then volume (then open, high, low).

    A ``groupBy`` with ``min`` of a struct: Spark combines map-side before the shuffle, so repeated copies of
    a hot ticker's bar collapse before they move.
    """
    best = F.min(
        F.struct(
            F.col("close_cents").alias("close"),
            F.col("volume").alias("volume"),
            F.col("open_cents").alias("open"),
            F.col("high_cents").alias("high"),
            F.col("low_cents").alias("low"),
        )
    ).alias("b")
    return complete_bars(raw).groupBy(*keys).agg(best).select(
        *keys,
        *[F.col(f"b.{p}").alias(f"{p}_cents") for p in _PRICES],
        F.col("b.volume").alias("volume"),
    )


def company_days(
    raw: DataFrame, companies: DataFrame, per: Sequence[str] = (), keys_unique: bool = False
) -> DataFrame:
    """Build company-day rows from raw bars in cents.

    ``companies`` is the usable company dimension (ticker, company_name, sector).  Rows of unlisted tickers
    and incomplete bars are dropped, one bar is kept per (ticker, trade_date), and indicators run per
    ticker in trade-date order.  ``per`` adds grouping columns (e.g. ``file_id``) so that each group is
    cleaned on its own, as when every snapshot file is cleaned alone.  ``keys_unique`` states that ``raw``
    already holds at most one row per key (a raw table loaded first-write-wins), which saves the shuffle
    that would otherwise pick one bar per key.
    """
    keys = [*per, "ticker", "trade_date"]
    if keys_unique:
        picked = complete_bars(raw).select(*keys, *[f"{p}_cents" for p in _PRICES], "volume")
    else:
        # Groups that lie whole in one task need no further shuffle, neither to pick bars nor for the window.
        picked = one_bar_per_key(raw.repartition(*per) if per else raw, keys)
    # Companies join after the window: the other way round, the window would inherit a shuffle on the ticker alone.
    framed = _with_frames(picked, series_window([*per, "ticker"])).join(companies, "ticker")
    # The return is checked in a step of its own.  In a single projection its formula would be repeated for every use, and
    # the JVM leaves methods of more than 8,000 bytes of code uncompiled.
    figures = framed.select(
        *per,
        "ticker",
        "company_name",
        "sector",
        "trade_date",
        *[_rands(F.col(f"{p}_cents")).alias(f"{p}_rands") for p in _PRICES],
        "volume",
        _any_return_pct(F.col("close_cents"), F.col("_prev_close")).alias("daily_return_pct"),
        _moving_average(7).alias("ma_7_day"),
        _moving_average(30).alias("ma_30_day"),
    )
    return figures.withColumn("daily_return_pct", checked_return(F.col("daily_return_pct"), "daily_return_pct"))
