"""A hand-worked pipeline: nine raw bars, three listed companies, one unlisted ticker."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import d

from tickerlake import schemas
from tickerlake.operators import indicators, sectors
from tickerlake.plans import jobs, reports

DAY1, DAY2, DAY3 = dt.date(2024, 3, 1), dt.date(2024, 3, 4), dt.date(2024, 3, 8)


def raw_frame(spark, bars):
    rows = [
        (t, day, d(c), d(c), d(c), d(c), v, None, None, dt.datetime(2024, 3, 9))
        for t, day, c, v in bars
    ]
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


@pytest.fixture
def companies(spark):
    return spark.createDataFrame(
        [("AAA", "Alpha Bank", "Banks"), ("BBB", "Beta Bank", "Banks"), ("CCC", "Gamma Mines", "Mining")],
        "ticker string, company_name string, sector string",
    )


@pytest.fixture
def company_daily(spark, companies):
    raw = raw_frame(
        spark,
        [
            ("AAA", DAY1, 10000, 100),
            ("AAA", DAY2, 11000, 100),
            ("AAA", dt.date(2024, 3, 5), None, 100),
            ("AAA", DAY3, 9900, 400),
            ("BBB", DAY1, 2000, 50),
            ("BBB", DAY2, 2100, 50),
            ("BBB", DAY3, 2205, 50),
            ("CCC", DAY3, 500, 0),
            ("ZZZ", DAY3, 100, 1),
        ],
    )
    return indicators.company_days(raw, companies)


def test_company_days(company_daily):
    got = sorted(
        (r.ticker, r.trade_date, r.close_rands, r.daily_return_pct, r.ma_7_day, r.ma_30_day)
        for r in company_daily.collect()
    )
    assert got == [
        ("AAA", DAY1, d("100.00"), None, d("100.00"), d("100.00")),
        ("AAA", DAY2, d("110.00"), d("10.0000"), d("105.00"), d("105.00")),
        ("AAA", DAY3, d("99.00"), d("-10.0000"), d("103.00"), d("103.00")),
        ("BBB", DAY1, d("20.00"), None, d("20.00"), d("20.00")),
        ("BBB", DAY2, d("21.00"), d("5.0000"), d("20.50"), d("20.50")),
        ("BBB", DAY3, d("22.05"), d("5.0000"), d("21.02"), d("21.02")),
        ("CCC", DAY3, d("5.00"), None, d("5.00"), d("5.00")),
    ]
    assert company_daily.columns == list(schemas.COMPANY_COLUMNS)


def test_sector_days(company_daily):
    got = sorted(tuple(r) for r in sectors.sector_days(company_daily).collect())
    assert got == [
        ("Banks", DAY1, None, 150, 2),
        ("Banks", DAY2, d("7.5000"), 150, 2),
        ("Banks", DAY3, d("-2.5000"), 450, 2),
        ("Mining", DAY3, None, 0, 1),
    ]


def test_reports(company_daily):
    sector_daily = sectors.sector_days(company_daily)
    assert [tuple(r) for r in reports.sector_performance(sector_daily).collect()] == [
        ("Mining", None, 1),
        ("Banks", 2.5, 2),
    ]
    movers = [(r.movement_type, r.ticker, r.movement_rank) for r in reports.top_bottom_movers(company_daily).collect()]
    assert movers == [
        ("TOP", "CCC", 1),
        ("TOP", "BBB", 2),
        ("TOP", "AAA", 3),
        ("BOTTOM", "AAA", 1),
        ("BOTTOM", "BBB", 2),
        ("BOTTOM", "CCC", 3),
    ]
    leaders = [tuple(r) for r in reports.volume_leaders(company_daily).collect()]
    assert leaders == [(DAY3, "AAA", "Alpha Bank", 400, 200.0, 2.0)]
    vol = [tuple(r) for r in reports.sector_volatility(company_daily).collect()]
    assert vol == [("Mining", None, 1, 1), ("Banks", 8.6603, 2, 2)]
    trend = [r.trade_date for r in reports.company_trend(company_daily, "AAA").collect()]
    assert trend == [DAY1, DAY2, DAY3]


def test_history_forms_agree_with_single_anchor(company_daily):
    sector_daily = sectors.sector_days(company_daily)
    perf = reports.sector_performance_history(sector_daily).where(f"as_of_date = '{DAY3}'")
    assert sorted(tuple(r)[1:] for r in perf.collect()) == sorted(
        tuple(r) for r in reports.sector_performance(sector_daily).collect()
    )
    vol = reports.sector_volatility_history(company_daily).where(f"as_of_date = '{DAY3}'")
    assert sorted(tuple(r)[1:] for r in vol.collect()) == sorted(
        tuple(r) for r in reports.sector_volatility(company_daily).collect()
    )
    spikes = reports.volume_spikes_by_day(company_daily).where(f"trade_date = '{DAY3}'")
    assert sorted(tuple(r)[:6] for r in spikes.collect()) == sorted(
        tuple(r) for r in reports.volume_leaders(company_daily).collect()
    )


def test_report_parameters_agree_with_history(spark, data_root):
    tables = f"{data_root}/sf0.001"
    history = jobs.sector_performance_history(spark, tables)
    dates = sorted({r.as_of_date for r in history.select("as_of_date").collect()})
    day = dates[len(dates) // 2]
    at_day = sorted(tuple(r)[1:] for r in history.where(history.as_of_date == day).collect())
    assert sorted(tuple(r) for r in jobs.sector_performance(spark, tables, as_of=day).collect()) == at_day
    full = [tuple(r) for r in jobs.volume_leaders(spark, tables).collect()]
    assert [tuple(r) for r in jobs.volume_leaders(spark, tables, k=1).collect()] == full[:1]
