"""Snapshot files, bar versions, splits, drawdowns and weekly moves, on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import d

from tickerlake import schemas
from tickerlake.operators import indicators, revisions
from tickerlake.plans import reports

DAY = dt.date(2024, 1, 5)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def company_days(spark, bars):
    values = [(t, f"{t} Ltd", sector, on, d(c), d(c), d(c), d(c), 1, None, None, None) for t, sector, on, c in bars]
    return spark.createDataFrame(values, schemas.COMPANY_SCHEMA)


def test_returning_values_make_a_new_version(spark):
    key = "struct<modified_at: timestamp_ntz, file_name: string, file_id: long>"
    schema = (
        f"ticker string, trade_date date, snap_key {key}, open_cents decimal(12,2), high_cents decimal(12,2), low_cents decimal(12,2), "
        "close_cents decimal(12,2), volume long, dividends decimal(10,4), stock_splits decimal(10,4), file_id long"
    )
    times = [dt.datetime(2024, 1, n) for n in range(6, 11)]
    closes = [(0, 5), (1, 5), (2, 7), (2, 6), (3, 5)]  # file 2 holds the bar twice; the smaller close speaks for it
    bars = [("AAA", DAY, (times[f], "p", f), d(1), d(1), d(1), d(c), 1, None, None, f) for f, c in closes]
    valid = spark.createDataFrame(bars, schema)
    found = revisions.version_history(valid).select("version", "first_file_id", "valid_from", "valid_to", "files", "close_cents")
    assert rows(found) == [
        (1, 0, times[0], times[2], 2, d("5.00")),
        (2, 2, times[2], times[3], 1, d("6.00")),
        (3, 3, times[3], None, 1, d("5.00")),
    ]
    raw = spark.createDataFrame([("AAA", DAY, *[d(9)] * 4, 3, None, None, None), ("BBB", DAY, *[d(9)] * 4, 3, None, None, None)], schemas.RAW_SCHEMA)
    assert rows(revisions.with_latest_values(raw, valid).select("ticker", "close_cents", "volume")) == [("AAA", d("5.00"), 1), ("BBB", d("9.00"), 3)]


def test_changed_days_list_both_sides(spark):
    stored = company_days(spark, [("AAA", "Banks", day(0), 1), ("AAA", "Banks", day(1), 2)])
    restated = company_days(spark, [("AAA", "Banks", day(0), 1), ("AAA", "Banks", day(1), 3)])
    (only,) = revisions.changed_company_days(stored, restated).collect()
    assert (only.trade_date, only.stored_close, only.restated_close, only.stored_return) == (day(1), d(2), d(3), None)


def test_split_ratio_divides_the_previous_close(spark):
    closes = [(0, 1000, None), (1, 510, 2), (2, 510, 0), (3, 0, -1), (4, 5, 2)]
    raw = spark.createDataFrame([("AAA", day(n), *[d(c)] * 4, 1, None, d(s), None) for n, c, s in closes], schemas.RAW_SCHEMA)
    listed = spark.createDataFrame([("AAA", "A", "Banks")], "ticker string, company_name string, sector string")
    found = indicators.split_adjusted_returns(raw, listed).select("trade_date", "daily_return_pct", "adjusted_return_pct")
    assert rows(found) == [
        (day(0), None, None),
        (day(1), d("-49"), d("2")),
        (day(2), d(0), d(0)),
        (day(3), d(-100), d(-100)),
        (day(4), None, None),
    ]


def test_drawdown_is_measured_from_the_first_highest_index(spark):
    returns = {"Banks": [10, -50, 20], "Mines": [-10, None, 5], "Foods": [1, 0, 2]}
    table = [(s, day(n), d(r), 1, 1) for s, values in returns.items() for n, r in enumerate(values)]
    found = {r.sector: r for r in reports.sector_drawdown(spark.createDataFrame(table, schemas.SECTOR_SCHEMA)).collect()}
    assert {s: round(r.max_drawdown_pct, 9) for s, r in found.items()} == {"Banks": 50, "Mines": 10, "Foods": 0}
    assert {s: (r.peak_date, r.trough_date) for s, r in found.items()} == {"Banks": (day(0), day(1)), "Mines": (None, day(0)), "Foods": (None, None)}


def test_weekly_moves_start_from_the_last_earlier_close(spark):
    # DAY is a Friday: day 3 is the next Monday.
    bars = [("AAA", "Banks", 0, 100), ("AAA", "Banks", 3, 50), ("AAA", "Banks", 9, 110), ("BBB", "Banks", 0, 100), ("BBB", "Banks", 4, 110)]
    bars += [("CCC", "Mines", 0, 100), ("CCC", "Mines", 17, 90), ("DDD", "Mines", 3, 7)]
    found = reports.weekly_sector_drivers(company_days(spark, [(t, s, day(n), c) for t, s, n, c in bars]))
    assert [tuple(r) for r in found.orderBy("week_start").collect()] == [
        (day(3), "Banks", 2, d(10), 1, "AAA", d(10), "AAA", d(10)),
        (day(17), "Mines", 1, d(-10), 1, "CCC", d(-10), "CCC", d(-10)),
    ]
