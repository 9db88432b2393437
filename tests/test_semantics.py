"""Edge cases of conformance, indicators, rankings and file selection, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import d
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import audits, conform, dimension, indicators, sectors
from tickerlake.plans import reports
from tickerlake.sources import landing

LANDED = "file_id bigint, ticker string, bar_date string, open double, high double, low double, close double, volume double, dividends double, stock_splits double"
FILES = "file_id bigint, watchlist string, file_name string, run_date date, modified_at timestamp_ntz"


def raw(spark, bars):
    rows = [(t, day, d(c), d(c), d(c), d(c), v, None, None, None) for t, day, c, v in bars]
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


def companies(spark, *tickers, sector="Banks"):
    return spark.createDataFrame([(t, f"{t} Ltd", sector) for t in tickers], "ticker string, company_name string, sector string")


def test_conformance_rules(spark):
    t0 = dt.datetime(2024, 1, 5, 9, 0)
    files = spark.createDataFrame([(1, "w/a", "prices_2024-01-05.csv", dt.date(2024, 1, 5), t0)], FILES)
    nan = float("nan")
    bars = spark.createDataFrame(
        [
            (1, "AAA.XJ", "2024-01-05", 1.0, 2.0, 0.5, 1.5, 10.0, None, 0.0),
            (1, "AAA.XJ", "05/01/2024", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0),
            (1, "AAA.XJ", "2023-02-30", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0),
            (1, "AAA.XJ", " 2024-01-05", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0),
            (1, None, "2024-01-05", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0),
            (1, "X" * 21, "2024-01-05", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0),
            (1, "AAA.XJ", "2024-01-05", 1.0, 2.0, 0.5, nan, 10.0, 0.0, 0.0),
            (1, "AAA.XJ", "2024-01-05", 1.0, 2.0, 0.5, 1.5, nan, 0.0, 0.0),
            (1, "AAA.XJ", "2024-01-05", 1e12, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0),
            (1, "AAA.XJ", "2024-01-05", 1.0, 2.0, 0.5, 1.5, 1e30, 0.0, 0.0),
            (1, "AAA.XJ", "2024-01-05", 1.0, 2.0, 0.5, 1.5, 10.0, 1e7, 0.0),
            (2, "AAA.XJ", "2024-01-05", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0),
            (1, "AAA.XJ", "2024-01-05", 1.005, 2.0, 0.5, 1.5, 10.5, 0.00005, 0.0),
        ],
        LANDED,
    )
    catalog = landing.file_catalog(files)
    got = [r.reason for r in conform.check_bars(bars, catalog).collect()]
    assert got == [
        None,
        "bad_date",
        "bad_date",
        "bad_date",
        "null_ticker",
        "ticker_too_long",
        "null_price",
        "null_volume",
        "price_overflow",
        "volume_overflow",
        "action_overflow",
        "unknown_file",
        None,
    ]
    last = conform.conform_bars(bars, catalog).collect()[-1]
    assert (last.open_cents, last.volume, last.dividends) == (d("1.01"), 11, d("0.0001"))
    counts = {(r.rule, r.violations) for r in conform.violation_counts(bars).where("file_id = 1").collect()}
    assert ("bad_date", 3) in counts and ("price_overflow", 1) in counts and ("null_price", 1) in counts


def test_snapshot_stamps_and_newest_file(spark):
    t = dt.datetime(2024, 1, 5, 9, 0)
    files = spark.createDataFrame(
        [
            (1, "w/a", "prices_2024-01-05.csv", dt.date(2024, 1, 5), t),
            (2, "w/a", "prices_2024-01-04.csv", dt.date(2024, 1, 4), t + dt.timedelta(days=3)),
            (3, "w/b", "Prices_2024-01-05.CSV", dt.date(2024, 1, 5), t),
            (4, "w/b", "prices_2024-01-05_rerun.csv", dt.date(2024, 1, 5), t),
            (5, "w/c", "export_2024-01-05.csv", dt.date(2024, 1, 5), t),
        ],
        FILES,
    )
    stamps = {r.file_id: (r.stamp, r.layer, r.clean_name) for r in landing.snapshot_stamps(files).collect()}
    assert stamps[3] == ("processed", "passthrough", "clean_prices_processed.csv")
    assert stamps[4] == ("2024-01-05_rerun", "raw", "clean_prices_2024-01-05_rerun.csv")
    assert stamps[5][1] == "passthrough"
    newest = {r.watchlist: r.file_id for r in landing.newest_files(files).collect()}
    assert newest == {"w/a": 2, "w/b": 4, "w/c": 5}


def test_window_counts_rows_and_rounds_once(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=3 * i) for i in range(31)]
    rows = indicators.company_days(raw(spark, [("AAA", day, 100 * (i + 1), 1) for i, day in enumerate(days)]), companies(spark, "AAA"))
    last = rows.orderBy(F.desc("trade_date")).first()
    assert (last.ma_7_day, last.ma_30_day) == (d("28.00"), d("16.50"))
    two = indicators.company_days(
        raw(spark, [("AAA", days[0], 100, 1), ("AAA", days[1], 101, 1)]), companies(spark, "AAA")
    ).orderBy("trade_date").collect()
    assert two[1].ma_7_day == d("1.01")


def test_zero_previous_close_and_return_limit(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    ok = indicators.company_days(raw(spark, [("AAA", days[0], 0, 1), ("AAA", days[1], 100, 1)]), companies(spark, "AAA"))
    assert [r.daily_return_pct for r in ok.orderBy("trade_date").collect()] == [None, None]
    too_big = indicators.company_days(raw(spark, [("AAA", days[0], 1, 1), ("AAA", days[1], 101, 1)]), companies(spark, "AAA"))
    with pytest.raises(PySparkException):
        too_big.collect()


def test_duplicates_and_dimension(spark):
    day = dt.date(2024, 1, 2)
    rows = indicators.company_days(raw(spark, [("AAA", day, 200, 5), ("AAA", day, 100, 9), ("AAA", day, 100, 7)]), companies(spark, "AAA"))
    assert [(r.close_rands, r.volume) for r in rows.collect()] == [(d("1.00"), 7)]
    twice = spark.createDataFrame([("AAA", "A", "Banks"), ("AAA", "A2", "Banks")], "ticker string, company_name string, sector string")
    with pytest.raises(PySparkException):
        dimension.company_dimension(twice).collect()
    spaced = spark.createDataFrame([("BBB", "Name  ", None)], "ticker string, company_name string, sector string")
    assert [tuple(r) for r in dimension.company_dimension(spaced).collect()] == [("BBB", "Name  ", None, False)]


def test_sector_mean_rounds_once(spark):
    rows = [(f"T{i}", "S", dt.date(2024, 1, 1), d("0.0001") if i < 10000 else d("0")) for i in range(20001)]
    cd = spark.createDataFrame(rows, "ticker string, sector string, trade_date date, daily_return_pct decimal(8,4)")
    cd = cd.withColumn("volume", F.lit(1).cast("bigint"))
    assert sectors.sector_days(cd).first().avg_daily_return_pct == d("0.0000")


def test_inclusive_range_and_tie_ranks(spark):
    anchor = dt.date(2024, 3, 8)
    sd = spark.createDataFrame(
        [
            ("A", anchor - dt.timedelta(days=7), d("1.0000")),
            ("B", anchor - dt.timedelta(days=8), d("9.0000")),
            ("B", anchor, d("1.0000")),
            ("C", anchor, d("1.0000")),
            ("D", anchor, d("0.5000")),
        ],
        "sector string, trade_date date, avg_daily_return_pct decimal(8,4)",
    )
    got = [tuple(r) for r in reports.sector_performance(sd).collect()]
    assert got == [("A", 1.0, 1), ("B", 1.0, 1), ("C", 1.0, 1), ("D", 0.5, 4)]


def test_movers_ties_exceed_k_and_leaders_cap(spark):
    day0, day1 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    tickers = [f"T{i:02d}" for i in range(12)]
    bars = []
    for i, t in enumerate(tickers):
        bars.append((t, day0, 100, 100))
        close = 110 if i < 6 else 90 - i
        bars.append((t, day1, close, 300))
    cd = indicators.company_days(raw(spark, bars), companies(spark, *tickers))
    top = [r for r in reports.top_bottom_movers(cd, k=5).collect() if r.movement_type == "TOP"]
    assert len(top) == 6 and {r.movement_rank for r in top} == {1}
    leaders = [r.ticker for r in reports.volume_leaders(cd, k=10).collect()]
    assert leaders == tickers[:10]


def test_watchlist_freshness_edges(spark):
    t = dt.datetime(2024, 1, 5, 9, 0)
    files = spark.createDataFrame(
        [
            (1, "w/a", "prices_2024-01-04.csv", dt.date(2024, 1, 4), t),
            (2, "w/a", "prices_2024-01-05.csv", dt.date(2024, 1, 5), t),
            (3, "w/b", "prices_2024-01-05.csv", dt.date(2024, 1, 5), t),
            (4, "w/c", "prices_2024-01-03.csv", dt.date(2024, 1, 3), t),
        ],
        FILES,
    )
    bars = spark.createDataFrame(
        [
            (1, "AAA.XJ", "2024-01-08", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
            (2, "AAA.XJ", "2024-01-05", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
            (2, "AAA.XJ", "05/01/2024", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
            (4, "AAA.XJ", "not a date", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
        ],
        LANDED,
    )
    got = {r.watchlist: r for r in audits.watchlist_freshness(files, bars).collect()}
    # w/a: equal modification times, so the greater name wins; its last date lags the market by 3 days.
    assert (got["w/a"].files, got["w/a"].newest_file_id, got["w/a"].newest_rows) == (2, 2, 2)
    assert (got["w/a"].newest_last_date, got["w/a"].days_behind) == (dt.date(2024, 1, 5), 3)
    # w/b: the newest file has no rows at all.
    assert (got["w/b"].newest_rows, got["w/b"].newest_last_date, got["w/b"].days_behind) == (0, None, None)
    # w/c: rows exist but no trade date parses.
    assert (got["w/c"].newest_rows, got["w/c"].newest_last_date) == (1, None)
