"""Jobs over all landed rows collapse repeats before they sort, and move the rest no more than once."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from compare import d
from test_plans import plan_of

from tickerlake.operators import audits, conform, revisions
from tickerlake.sources import landing

FILES = "file_id long, watchlist string, file_name string, run_date date, modified_at timestamp_ntz"
BARS = "file_id long, ticker string, bar_date string, open double, high double, low double, close double, volume double, dividends double, stock_splits double"


def landed_files(spark, count: int):
    """Files whose ids run against their order."""
    start = dt.datetime(2024, 1, 5)
    rows = [(count - n, "main", f"prices_{n}.csv", start.date(), start + dt.timedelta(n)) for n in range(count)]
    return spark.createDataFrame(rows, FILES)


def bar(file_id: int, close: float, ticker: str = "AAA", date: str = "2024-01-02") -> tuple:
    return (file_id, ticker, date, 1.0, 2.0, 0.5, close, 9.0, None, None)


def test_repeated_rows_keep_the_first_and_latest_versions(spark):
    catalog = landing.file_catalog(landed_files(spark, 4), with_order=True)
    # In order of landing the closes are 5, then 7 and 6 in one file, then 7, then 5 again.  Nobody knows file 99.
    landed = spark.createDataFrame([bar(4, 5.0), bar(3, 7.0), bar(3, 6.0), bar(2, 7.0), bar(1, 5.0), bar(99, 1.0), bar(1, float("nan"))], BARS)

    def valid(newest: bool):
        return conform.conform_bars(revisions.without_repeats(landed, catalog, newest), catalog).where("valid")

    assert sorted((r.file_id, r.close_cents) for r in valid(False).collect()) == [(3, d(6)), (3, d(7)), (4, d(5))]
    assert sorted((r.file_id, r.close_cents) for r in valid(True).collect()) == [(1, d(5)), (2, d(7)), (3, d(6))]
    assert [(r.file_id, r.close_cents) for r in revisions.first_versions(valid(False)).collect()] == [(4, d(5))]
    assert [(r.file_id, r.close_cents) for r in revisions.latest_versions(valid(True)).collect()] == [(1, d(5))]


@pytest.mark.parametrize("name", ["bar_revisions", "version_history", "snapshot_coverage"])
def test_landed_rows_move_once(spark, name):
    files, landed = landed_files(spark, 3), spark.createDataFrame([bar(1, 5.0), bar(2, 6.0), bar(2, 6.0)], BARS)
    if name == "snapshot_coverage":
        plan = plan_of(audits.snapshot_coverage(files, landed))
        moves = re.findall(r"hashpartitioning\(file_id#\d+L, \w+\), REPARTITION|hashpartitioning\(.*ticker", plan)
    else:
        plan = plan_of(getattr(revisions, name)(conform.conform_bars(landed, landing.file_catalog(files)).where("valid")))
        moves = re.findall(r"hashpartitioning\(.*trade_date", plan)
    assert len(moves) == 1
