"""The market reports over the company_daily and sector_daily tables.

Ranges are inclusive: "7 days" back from an anchor spans 8 calendar dates.  The anchor is the table's
latest trade date (a scalar subquery, so date bounds reach the scan as filters) unless ``as_of`` is given,
which also hides later rows.  Rankings put a NULL metric above every value, share ranks between ties and
leave gaps (``rank``).  Means are exact decimals rounded once; rankings use the unrounded value.

Each report has a per-day form that answers the same question as of every trade date.  Those never cross
join dates with sectors: each (sector, day) partial is expanded to the few as-of dates whose trailing
range covers it, then re-aggregated, so the work grows with the number of rows times the range length.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.decimals import round_div, round_div_long


def anchor(table: DataFrame, as_of: dt.date | str | None = None) -> Column:
    """The report's anchor date: ``as_of`` when given, else the table's latest trade date."""
    if as_of is not None:
        return F.lit(as_of).cast(T.DateType())
    return table.agg(F.max("trade_date")).scalar()


def trailing(table: DataFrame, days: int, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows from ``days`` calendar days before the anchor through the anchor, both inclusive."""
    a = anchor(table, as_of)
    return table.where((F.col("trade_date") >= F.date_sub(a, days)) & (F.col("trade_date") <= a))


def _day_number(c: str = "trade_date") -> Column:
    return F.unix_date(F.col(c))


# ---------------------------------------------------------------- sector performance


def _rank_desc_nulls_first(metric: Column, partition: list[str]) -> Column:
    w = Window.partitionBy(*partition).orderBy(metric.desc_nulls_first()) if partition else Window.orderBy(
        metric.desc_nulls_first()
    )
    return F.rank().over(w).cast("bigint")


def _mean(total: Column, count: Column) -> Column:
    """Mean to 15 decimals, used for ranking; NULL when nothing was counted."""
    return F.when(count > 0, total.cast(T.DecimalType(22, 4)) / count.cast(T.DecimalType(10, 0)))


def sector_performance(sector_daily: DataFrame, days: int = 7, as_of=None) -> DataFrame:
    """Sectors ranked by the plain mean of their daily mean returns over the trailing range, best first."""
    per_sector = (
        trailing(sector_daily, days, as_of)
        .groupBy("sector")
        .agg(F.sum("avg_daily_return_pct").alias("s"), F.count("avg_daily_return_pct").alias("n"))
    )
    return (
        per_sector.select(
            "sector",
            round_div(F.col("s"), F.col("n"), 4, schemas.RETURN_PCT).cast("double").alias("avg_weekly_return_pct"),
            _rank_desc_nulls_first(_mean(F.col("s"), F.col("n")), []).alias("performance_rank"),
        )
        .orderBy("performance_rank", "sector")
    )


def _as_of_dates(table: DataFrame) -> DataFrame:
    return table.select(F.col("trade_date").alias("as_of_date")).distinct()


def _spread_to_as_of(rows: DataFrame, dates: DataFrame, days: int) -> DataFrame:
    """Copy each row to every as-of date whose trailing ``days`` range covers its trade date."""
    spread = rows.withColumn(
        "as_of_date", F.explode(F.sequence(F.col("trade_date"), F.date_add(F.col("trade_date"), days)))
    )
    return spread.join(dates, "as_of_date")


def sector_performance_history(sector_daily: DataFrame, days: int = 7) -> DataFrame:
    """``sector_performance`` as of every trade date of sector_daily, each over its own trailing range."""
    dates = _as_of_dates(sector_daily)
    per = (
        _spread_to_as_of(sector_daily.select("sector", "trade_date", "avg_daily_return_pct"), dates, days)
        .groupBy("as_of_date", "sector")
        .agg(F.sum("avg_daily_return_pct").alias("s"), F.count("avg_daily_return_pct").alias("n"))
    )
    return per.select(
        "as_of_date",
        "sector",
        round_div(F.col("s"), F.col("n"), 4, schemas.RETURN_PCT).cast("double").alias("avg_weekly_return_pct"),
        _rank_desc_nulls_first(_mean(F.col("s"), F.col("n")), ["as_of_date"]).alias("performance_rank"),
    )


# ---------------------------------------------------------------- movers


def _movers(day_rows: DataFrame, k: int, partition: list[str]) -> DataFrame:
    ret = F.col("daily_return_pct")

    def side(order: int, label: str, ordering: Column) -> DataFrame:
        w = Window.partitionBy(*partition).orderBy(ordering) if partition else Window.orderBy(ordering)
        return (
            day_rows.withColumn("movement_rank", F.rank().over(w))
            .where(F.col("movement_rank") <= k)
            .select(
                *partition,
                F.lit(order).cast("bigint").alias("movement_order"),
                F.lit(label).alias("movement_type"),
                F.col("movement_rank").cast("bigint").alias("movement_rank"),
                "ticker",
                "company_name",
                "sector",
                ret.cast("double").alias("daily_return_pct"),
            )
        )

    # Two branches, so each keeps its own per-partition limit (WindowGroupLimit) before the final rank.
    return side(1, "TOP", ret.desc_nulls_first()).unionByName(side(2, "BOTTOM", ret.asc_nulls_last()))


def top_bottom_movers(company_daily: DataFrame, k: int = 5, as_of: dt.date | str | None = None) -> DataFrame:
    """Highest and lowest returns on the anchor date, with ties; a first-day ticker (NULL) tops TOP."""
    day = company_daily.where(F.col("trade_date") == anchor(company_daily, as_of))
    return _movers(day, k, []).orderBy("movement_order", "movement_rank", "ticker")


def movers_by_day(company_daily: DataFrame, k: int = 5) -> DataFrame:
    """Top and bottom movers of every trade date, ranked within the day."""
    return _movers(company_daily, k, ["trade_date"])


# ---------------------------------------------------------------- volume


def _spike_columns(volume: Column, total: Column, rows: Column) -> list[Column]:
    return [
        round_div_long(total, rows).cast("double").alias("avg_volume_30d"),
        round_div(volume * rows, total, 2, T.DecimalType(30, 2)).cast("double").alias("volume_spike_multiplier"),
    ]


def _above_mean(volume: Column, total: Column, rows: Column) -> Column:
    """``volume > total / rows`` without dividing."""
    return volume.cast(T.DecimalType(38, 0)) * rows > total.cast(T.DecimalType(38, 0))


def volume_leaders(
    company_daily: DataFrame, days: int = 30, k: int = 10, as_of: dt.date | str | None = None
) -> DataFrame:
    """Tickers whose anchor-day volume beats their own trailing mean (anchor day included), top ``k``."""
    a = anchor(company_daily, as_of)
    in_range = company_daily.where((F.col("trade_date") >= F.date_sub(a, days)) & (F.col("trade_date") <= a))
    today = F.when(F.col("trade_date") == a, F.struct("trade_date", "company_name", "volume"))
    stats = in_range.groupBy("ticker").agg(
        F.sum("volume").alias("total"), F.count(F.lit(1)).alias("rows"), F.max(today).alias("today")
    )
    cand = stats.where("today IS NOT NULL").select("ticker", "total", "rows", "today.*").where(_above_mean(F.col("volume"), F.col("total"), F.col("rows")))
    out = cand.select(
        "trade_date",
        "ticker",
        "company_name",
        F.col("volume").alias("current_volume"),
        *_spike_columns(F.col("volume"), F.col("total"), F.col("rows")),
    )
    return out.orderBy(F.col("volume_spike_multiplier").desc(), F.col("ticker").asc()).limit(k)


def volume_spikes_by_day(company_daily: DataFrame, days: int = 30) -> DataFrame:
    """Every (ticker, day) whose volume beats the ticker's mean over the trailing ``days`` calendar days."""
    frame = Window.partitionBy("ticker").orderBy(_day_number()).rangeBetween(-days, 0)
    stats = company_daily.select(
        "trade_date",
        "ticker",
        "company_name",
        "volume",
        F.sum("volume").over(frame).alias("total"),
        F.count(F.lit(1)).over(frame).alias("rows"),
    )
    spikes = stats.where(_above_mean(F.col("volume"), F.col("total"), F.col("rows"))).select(
        "trade_date",
        "ticker",
        "company_name",
        F.col("volume").alias("current_volume"),
        *_spike_columns(F.col("volume"), F.col("total"), F.col("rows")),
    )
    day_rank = F.rank().over(Window.partitionBy("trade_date").orderBy(F.col("volume_spike_multiplier").desc()))
    return spikes.withColumn("volume_rank", day_rank.cast("bigint"))


# ---------------------------------------------------------------- volatility


def _return_moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count, sum and sum of squares of returns in 0.0001-percent units, exact integers."""
    units = (F.col("daily_return_pct") * F.lit(10000)).cast(T.DecimalType(38, 0))
    return rows.groupBy(*keys).agg(
        F.count(units).alias("n"),
        F.sum(units).alias("s"),
        F.sum(units * units).alias("q"),
    )


def _stddev(n: Column, s: Column, q: Column) -> Column:
    """Sample standard deviation from exact moments: sqrt((n*q - s^2) / (n*(n-1))), in percent."""
    num = n.cast(T.DecimalType(38, 0)) * q - s * s
    den = n.cast("double") * (n.cast("double") - F.lit(1.0))
    return F.when(n >= 2, F.sqrt(num.cast("double") / den) / F.lit(10000.0))


def sector_volatility(company_daily: DataFrame, days: int = 30, as_of: dt.date | str | None = None) -> DataFrame:
    """Sectors ranked by the pooled sample standard deviation of company returns over the trailing range."""
    per_ticker = _return_moments(trailing(company_daily, days, as_of), ["sector", "ticker"])
    moments = per_ticker.groupBy("sector").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"), F.count("ticker").alias("asset_count")
    )
    vol = _stddev(F.col("n"), F.col("s"), F.col("q"))
    return (
        moments.select(
            "sector",
            F.round(vol, 4).alias("return_volatility_stddev"),
            "asset_count",
            _rank_desc_nulls_first(vol, []).alias("volatility_rank"),
        )
        .orderBy("volatility_rank", "sector")
    )


def _active_tickers(company_daily: DataFrame, probes: DataFrame, days: int) -> DataFrame:
    """Distinct tickers per (sector, as_of_date) with a row in the trailing range, for the probe pairs.

    A ticker counts at date d when one of its rows lies in [d - days, d].  Its rows are merged into
    islands of covered dates (gaps-and-islands over the ticker's own history), each island adds +1 at its
    start and -1 after its end, and a running sum per sector over event and probe dates gives the count.
    """
    w = Window.partitionBy("sector", "ticker").orderBy("trade_date")
    day = _day_number()
    gap = day - F.lag(day).over(w)
    marked = company_daily.select(
        "sector",
        "ticker",
        "trade_date",
        F.when(gap.isNull() | (gap > days + 1), F.lit(1)).otherwise(F.lit(0)).alias("starts"),
    )
    islands = marked.withColumn("island", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = islands.groupBy("sector", "ticker", "island").agg(
        F.min(_day_number()).alias("first_day"), F.max(_day_number()).alias("last_day")
    )
    events = spans.select(
        "sector",
        F.explode(
            F.array(
                F.struct(F.col("first_day").alias("day"), F.lit(1).alias("delta")),
                F.struct((F.col("last_day") + days + 1).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).groupBy("sector", F.col("e.day").alias("day")).agg(F.sum("e.delta").alias("delta"))
    probe_rows = probes.select("sector", F.unix_date("as_of_date").alias("day"), F.lit(0).alias("delta"), "as_of_date")
    timeline = events.withColumn("as_of_date", F.lit(None).cast("date")).unionByName(probe_rows)
    running = F.sum("delta").over(
        Window.partitionBy("sector").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("active", running)
        .where(F.col("as_of_date").isNotNull())
        .select("sector", "as_of_date", F.col("active").cast("bigint").alias("asset_count"))
    )


def sector_volatility_history(company_daily: DataFrame, days: int = 30) -> DataFrame:
    """``sector_volatility`` as of every trade date of company_daily, each over its own trailing range."""
    dates = _as_of_dates(company_daily)
    daily = _return_moments(company_daily, ["sector", "trade_date"])
    per = (
        _spread_to_as_of(daily, dates, days)
        .groupBy("as_of_date", "sector")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"))
    )
    assets = _active_tickers(company_daily, per.select("sector", "as_of_date"), days)
    vol = _stddev(F.col("n"), F.col("s"), F.col("q"))
    return per.join(assets, ["sector", "as_of_date"]).select(
        "as_of_date",
        "sector",
        F.round(vol, 4).alias("return_volatility_stddev"),
        "asset_count",
        _rank_desc_nulls_first(vol, ["as_of_date"]).alias("volatility_rank"),
    )


# ---------------------------------------------------------------- one company


def company_trend(
    company_daily: DataFrame, ticker: str, days: int = 90, as_of: dt.date | str | None = None
) -> DataFrame:
    """One ticker's stored series over the trailing range of the whole table (not of the ticker), oldest first."""
    rows = trailing(company_daily, days, as_of).where(F.col("ticker") == F.lit(ticker))
    return rows.select(
        "trade_date",
        "ticker",
        "company_name",
        F.col("close_rands").cast("double").alias("close_rands"),
        F.col("ma_7_day").cast("double").alias("ma_7_day"),
        F.col("ma_30_day").cast("double").alias("ma_30_day"),
        F.col("daily_return_pct").cast("double").alias("daily_return_pct"),
        "volume",
    ).orderBy("trade_date")


# ---------------------------------------------------------------- drawdown and weekly moves


def sector_drawdown(sector_daily: DataFrame, days: int = 90, as_of: dt.date | str | None = None) -> DataFrame:
    """Per sector the largest fall of its cumulative return index from an earlier peak in the trailing range.

    The index starts at 1; a missing return leaves it unchanged.  ``peak_date`` is NULL when the fall is measured
    from the start, and both dates are when the index never falls.
    """
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.lit(1.0) + F.coalesce(F.col("avg_daily_return_pct").cast("double"), F.lit(0.0)) / 100
    index = trailing(sector_daily, days, as_of).select("sector", "trade_date", F.product(growth).over(so_far).alias("index"))
    highest = F.max(F.struct("index", (-_day_number()).alias("earliest"))).over(so_far)
    peaks = index.withColumn("peak", highest).withColumn("from_start", F.col("peak.index") <= 1)
    fall = 1 - F.col("index") / F.greatest(F.lit(1.0), "peak.index")
    peak_date = F.when(~F.col("from_start"), F.date_from_unix_date(-F.col("peak.earliest")))
    deepest = F.max(F.struct(fall.alias("fall"), (-_day_number()).alias("day"), peak_date.alias("peak_date"))).alias("d")
    fell = F.col("d.fall") > 0
    return peaks.groupBy("sector").agg(deepest).select(
        "sector",
        (F.col("d.fall") * 100).alias("max_drawdown_pct"),
        F.when(fell, F.col("d.peak_date")).alias("peak_date"),
        F.when(fell, F.date_from_unix_date(-F.col("d.day"))).alias("trough_date"),
    )


def weekly_sector_drivers(company_daily: DataFrame) -> DataFrame:
    """Each week's sectors ranked by the mean move of their companies, with the best and the worst of these.

    A company moves from its last close before the week to its last close in it; weeks start on Monday.
    """
    week = F.trunc("trade_date", "week").alias("week_start")
    closes = company_daily.groupBy("ticker", "sector", week).agg(F.max_by("close_rands", "trade_date").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("week_start"))
    moves = closes.withColumn("before", before).select(
        "week_start",
        "sector",
        "ticker",
        round_div((F.col("close") - F.col("before")) * 100, F.col("before"), 4, T.DecimalType(20, 4)).alias("move"),
    )
    per = moves.where("move IS NOT NULL").groupBy("week_start", "sector").agg(
        F.count("move").alias("companies"),
        F.sum("move").alias("total"),
        F.min(F.struct((-F.col("move")).alias("fall"), "ticker")).alias("lead"),
        F.min(F.struct("move", "ticker")).alias("lag"),
    )
    total, companies = F.col("total"), F.col("companies")
    return per.select(
        "week_start",
        "sector",
        "companies",
        round_div(total, companies, 4, T.DecimalType(20, 4)).alias("avg_return_pct"),
        _rank_desc_nulls_first(_mean(total, companies), ["week_start"]).alias("performance_rank"),
        F.col("lead.ticker").alias("lead_ticker"),
        (-F.col("lead.fall")).cast(T.DecimalType(20, 4)).alias("lead_return_pct"),
        F.col("lag.ticker").alias("lag_ticker"),
        F.col("lag.move").alias("lag_return_pct"),
    )


# ---------------------------------------------------------------- all reports of one day


def reports_as_of(company_daily: DataFrame, sector_daily: DataFrame, ticker: str, as_of: dt.date | str) -> DataFrame:
    """The five reports as they read on ``as_of``, one row for each of their rows."""

    def rows(report: str, found: DataFrame, name: str, position: Column, value: str, **columns: Column) -> DataFrame:
        return found.select(
            F.lit(report).alias("report"),
            columns.get("side", F.lit("")).alias("side"),
            columns.get("trade_date", F.lit(as_of).cast("date")).alias("trade_date"),
            F.col(name).alias("name"),
            position.cast("bigint").alias("position"),
            F.col(value).cast("double").alias("value"),
        )

    # These two windows order at most ten rows and one ticker's trailing days.
    spike_place = F.row_number().over(Window.orderBy(F.col("volume_spike_multiplier").desc(), "ticker"))
    day_place = F.row_number().over(Window.orderBy("trade_date"))
    answers = [
        rows("sector_performance", sector_performance(sector_daily, as_of=as_of), "sector", F.col("performance_rank"), "avg_weekly_return_pct"),
        rows("top_bottom_movers", top_bottom_movers(company_daily, as_of=as_of), "ticker", F.col("movement_rank"), "daily_return_pct", side=F.col("movement_type")),
        rows("volume_leaders", volume_leaders(company_daily, as_of=as_of), "ticker", spike_place, "volume_spike_multiplier"),
        rows("sector_volatility", sector_volatility(company_daily, as_of=as_of), "sector", F.col("volatility_rank"), "return_volatility_stddev"),
        rows("company_trend", company_trend(company_daily, ticker, as_of=as_of), "ticker", day_place, "close_rands", trade_date=F.col("trade_date")),
    ]
    return functools.reduce(DataFrame.unionByName, answers)
