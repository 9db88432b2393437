"""Wide downloads and landed files as one landing zone, and prices as known at each run."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import d, diff

from tickerlake.operators import conform
from tickerlake.plans import jobs, refresh
from tickerlake.plans.datasets import CombinedInputs

DAYS = [dt.date(2024, 1, n) for n in (2, 3, 4)]
BAR = "struct<open: double, high: double, low: double, close: double, adj_close: double, volume: double{more}>"
LANDED = "file_id long, ticker string, bar_date string, open double, high double, low double, close double, volume double, dividends double, stock_splits double"


def at(day: int, hour: int = 18) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def write_tables(spark, folder: str, files: list, bars: list, downloads: list, fields: str = "") -> str:
    """``files``: id, name, modification time; ``bars``: file id, ticker, day, close; ``downloads``: id, fetch time, day, bar."""
    rows = [(i, "desk/a", name, at.date(), at) for i, name, at in files]
    tables = {
        "listings": spark.createDataFrame([("AAA.XJ", "A", "Banks")], "ticker string, company_name string, sector string"),
        "landed_files": spark.createDataFrame(rows, "file_id long, watchlist string, file_name string, run_date date, modified_at timestamp_ntz"),
        "landed_bars": spark.createDataFrame([(i, t, str(day), *[float(c)] * 4, 5.0, None, None) for i, t, day, c in bars], LANDED),
        "wide_downloads": spark.createDataFrame(
            [(i, at, dt.datetime.combine(day, dt.time()), bar) for i, at, day, bar in downloads],
            f"download_id long, fetched_at timestamp_ntz, bar_time timestamp_ntz, aaa_xj {BAR.format(more=fields)}",
        ),
    }
    for name, frame in tables.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_key_keeps_the_row_of_the_earliest_file_of_either_feed(spark, scratch):
    name = "prices_2024-01-03.csv"

    def bar(close: float | None) -> tuple:
        return (*[close] * 5, 7.0)

    tables = write_tables(
        spark,
        f"{scratch}/tables",
        files=[(1, name, at(3)), (2, "prices_2024-01-04.csv", at(4))],
        bars=[(1, "AAA.XJ", DAYS[1], 300), (2, "AAA.XJ", DAYS[1], 444), (2, "AAA.XJ", DAYS[2], 400), (2, None, DAYS[2], 1)],
        downloads=[
            (1, at(3), DAYS[0], bar(200.0)), (1, at(3), DAYS[1], bar(333.0)),  # ties with landed file 1, which goes first
            (3, at(3, 20), DAYS[0], bar(222.0)), (3, at(3, 20), DAYS[2], None),  # same day, later; one cell is missing
            (4, at(5), DAYS[2], bar(None)),  # nothing usable
        ],
    )
    inputs = CombinedInputs(spark, tables, conform.load_time("2024-02-01 00:00:00"))
    warehouse = refresh.Warehouse(spark, f"{scratch}/warehouse")
    first = refresh.refresh_every_file(inputs, warehouse)
    company = {r.trade_date: (r.close_rands, r.volume) for r in warehouse.company.read().collect()}
    assert company == {DAYS[0]: (d("2.00"), 7), DAYS[1]: (d("3.00"), 5), DAYS[2]: (d("4.00"), 5)}
    raw = {r.trade_date: (r.close_cents, r.dividends, str(r.ingested_at)[:10]) for r in warehouse.raw.read().collect()}
    # This vendor's frame has no dividends column, which counts as 0; an empty cell of a landed file stays missing.
    assert raw == {DAYS[0]: (d("200.00"), d(0), "2024-02-01"), DAYS[1]: (d("300.00"), None, "2024-02-01"), DAYS[2]: (d("400.00"), None, "2024-02-01")}
    assert {r.reason for r in warehouse.quarantine.read().collect()} == {"null_ticker", "null_price"}
    assert warehouse.sector.read().count() == 3
    assert [r.rows_inserted for r in first] == [3, 3, 3]
    assert [r.rows_inserted for r in refresh.refresh_every_file(inputs, warehouse)] == [0, 0, 0]


def test_each_download_is_written_with_its_report(spark, scratch):
    downloads = [(1, at(3), DAYS[0], (1.0,) * 6), (2, at(3, 20), DAYS[0], (2.0,) * 6), (3, at(4), DAYS[0], None)]
    tables = write_tables(spark, f"{scratch}/tables", [(1, "p", at(1))], [(1, "AAA.XJ", DAYS[0], 1)], downloads)
    inputs = CombinedInputs(spark, tables)
    jobs.write_downloads(inputs.wide_downloads, inputs.listings, f"{scratch}/out")
    written = spark.read.option("header", True).csv(f"{scratch}/out/snapshots")
    assert sorted((r.download_id, r.snapshot, float(r.Close)) for r in written.collect()) == [
        (1, "prices_2024-01-03.csv", 1.0),
        (2, "prices_2024-01-03.csv", 2.0),
    ]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/reports/dropped_tickers").collect()] == [(3, "AAA.XJ", 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_without_downloads_it_is_the_replay_of_landed_files(spark, data_root, scratch, scale):
    for name in ("listings", "landed_files", "landed_bars", "wide_downloads"):
        rows = spark.read.parquet(f"{data_root}/{scale}/{name}.parquet")
        (rows.limit(0) if name == "wide_downloads" else rows).write.parquet(f"{scratch}/{name}.parquet")
    got, want = (job(spark, scratch).collect() for job in (jobs.refresh_from_downloads, jobs.replay_snapshots))
    assert not diff([tuple(r) for r in got], [tuple(r) for r in want])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_know_what_a_walk_through_the_files_has_seen(spark, data_root, scale):
    rows = jobs.conform_raw_bars(spark, f"{data_root}/{scale}").where("valid").collect()
    files: dict = {}
    for r in sorted(rows, key=lambda r: (r.close_cents, r.volume)):
        files.setdefault((r.file_order, r.file_id), {}).setdefault((r.ticker, r.trade_date), r.close_cents)
    newest, final, want = {}, {}, {}
    for (_, file_id), bars in sorted(files.items()):
        final.update(bars)
        for (ticker, day), close in sorted(bars.items()):
            if ticker not in newest or day >= newest[ticker][0]:
                newest[ticker] = (day, file_id, close)
        want.update({(file_id, ticker): newest[ticker] for ticker, _ in bars})
    found = jobs.prices_known_at_runs(spark, f"{data_root}/{scale}").collect()
    got = {(r.file_id, r.ticker): (r.trade_date, r.source_file_id, r.known_close, r.final_close) for r in found}
    assert got == {key: (*bar, final[key[1], bar[0]]) for key, bar in want.items()} and len(found) == len(want)
