"""Profiles from stored summaries against exact values, the two feeds against each other, and movers by day."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import d, diff
from pyspark.sql import functions as F
from tickerlake.operators import revisions
from tickerlake.plans import jobs

BAR = "struct<open: double, high: double, low: double, close: double, adj_close: double, volume: double, dividends: double, stock_splits: double>"


def test_feeds_are_compared_bar_by_bar(spark):
    days = [dt.date(2024, 1, n) for n in (2, 3, 4, 5)]

    def download(number: int, hour: int, day: dt.date, close: float | None, high: float = 9.0) -> tuple:
        bar = (1.0, high, 1.0, close, close, 5.0, 0.0, 0.0)
        return number, dt.datetime(2024, 1, 6, hour), dt.datetime.combine(day, dt.time()), bar

    wide = spark.createDataFrame(
        [download(1, 8, days[0], 2.0), download(2, 9, days[0], 3.0), download(1, 8, days[1], 2.0), download(1, 8, days[2], None), download(1, 8, days[3], 4.0, 8.0)],
        f"download_id long, fetched_at timestamp_ntz, bar_time timestamp_ntz, aaa_xj {BAR}",
    )
    bar = "open_cents decimal(12,2), high_cents decimal(12,2), low_cents decimal(12,2), close_cents decimal(12,2), volume long"
    rows = [("AAA.XJ", days[0], 7, d(1), d(9), d(1), d(3), 5), ("AAA.XJ", days[2], 7, d(1), d(9), d(1), d(6), 5), ("AAA.XJ", days[3], 8, d(1), d(9), d(1), d(4), 5)]
    rows += [("AAA.XJ", dt.date(2020, 1, 1), 7, *[d(1)] * 4, 5), ("BBB.XJ", days[0], 7, *[d(1)] * 4, 5)]  # outside the downloads
    landed = spark.createDataFrame(rows, f"ticker string, trade_date date, file_id long, {bar}")
    found = revisions.reconcile_feeds(wide, landed).orderBy("trade_date").drop("ticker")
    assert [tuple(r) for r in found.collect()] == [
        (days[1], "download_only", 1, None, d("2.00"), None, 5, None),
        (days[2], "landed_only", None, 7, None, d("6.00"), None, 5),
        (days[3], "differs", 1, 8, d("4.00"), d("4.00"), 5, 5),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_movers_of_a_day_are_those_of_its_report(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    by_day = jobs.movers_by_day(spark, tables).persist()
    last = by_day.agg(F.max("trade_date")).first()[0]
    for day in (last, last - dt.timedelta(days=7)):
        rows = by_day.where(F.col("trade_date") == F.lit(day)).drop("trade_date").collect()
        assert not diff([tuple(r) for r in rows], [tuple(r) for r in jobs.top_bottom_movers(spark, tables, as_of=str(day)).collect()])
    by_day.unpersist()
