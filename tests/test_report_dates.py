"""Reports at a past date, and the exactness of dates and means that they rest on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.conform import iso_date
from tickerlake.plans import reports
from tickerlake.plans.datasets import Inputs


def test_reports_at_a_past_date_equal_that_day_of_their_history(spark, data_root):
    company = Inputs(spark, f"{data_root}/sf0.001").company_daily.cache()
    day = company.select("trade_date").distinct().orderBy(F.col("trade_date").desc()).offset(20).first()[0]
    movers = reports.top_bottom_movers(company, as_of=day).collect()
    assert movers and sorted(movers) == sorted(
        reports.movers_by_day(company).where(F.col("trade_date") == day).drop("trade_date").collect()
    )
    spikes = reports.volume_spikes_by_day(company).where(F.col("trade_date") == day).drop("volume_rank").collect()
    assert sorted(reports.volume_leaders(company, k=10_000, as_of=day).collect()) == sorted(spikes)
    volatility = reports.sector_volatility(company, as_of=day).collect()
    history = reports.sector_volatility_history(company).where(F.col("as_of_date") == day).drop("as_of_date")
    assert sorted(volatility) == sorted(history.select(reports.sector_volatility(company).columns).collect())
    ticker = company.where(F.col("trade_date") == day).first()["ticker"]
    assert reports.company_trend(company, ticker, as_of=day).collect()[-1]["trade_date"] == day
    company.unpersist()


def test_means_that_differ_late_rank_apart(spark):
    first = dt.date(2024, 1, 1)
    rows = [(s, first + dt.timedelta(days=i), "0.0001" if i == 0 else "0") for s, n in (("A", 30), ("B", 31)) for i in range(n)]
    table = spark.createDataFrame(rows, "sector string, trade_date date, value string")
    table = table.select("sector", "trade_date", F.col("value").cast(schemas.RETURN_PCT).alias("avg_daily_return_pct"))
    ranks = {r.sector: r.performance_rank for r in reports.sector_performance(table, days=30).collect()}
    assert ranks == {"A": 1, "B": 2}


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    dates = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",)], "text string")
    assert [r[0] for r in dates.select(iso_date(F.col("text"))).collect()] == [dt.date(2024, 1, 5), None]
