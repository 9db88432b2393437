"""Every job with a reference statement returns the same rows and columns as DuckDB over the same tables."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_rows

from tickerlake.plans import jobs, reference_sql as sql

CASES = {
    "conform_raw_bars": (jobs.conform_raw_bars, sql.CONFORMED_LANDED_ROWS_SQL),
    "quarantine_invalid_bars": (jobs.quarantine_invalid_bars, sql.QUARANTINED_ROWS_SQL),
    "contract_violations": (jobs.contract_violations, sql.CONTRACT_VIOLATIONS_SQL),
    "snapshot_stamp": (jobs.snapshot_stamp, sql.SNAPSHOT_STAMPS_SQL),
    "latest_snapshot": (jobs.latest_snapshot, sql.LATEST_SNAPSHOT_ROWS_SQL),
    "validate_listings": (jobs.validate_listings, sql.COMPANY_DIMENSION_SQL),
    "unmapped_tickers": (jobs.unmapped_tickers, sql.UNMAPPED_TICKERS_SQL),
    "missing_tickers": (jobs.missing_tickers, sql.MISSING_TICKERS_SQL),
    "incomplete_bars": (jobs.incomplete_bars, sql.INCOMPLETE_BARS_SQL),
    "cleaning_audit": (jobs.cleaning_audit, sql.CLEANING_AUDIT_SQL),
    "snapshot_coverage": (jobs.snapshot_coverage, sql.SNAPSHOT_COVERAGE_SQL),
    "bar_revisions": (jobs.bar_revisions, sql.BAR_REVISIONS_SQL),
    "stale_stored_bars": (jobs.stale_stored_bars, sql.STALE_STORED_BARS_SQL),
    "latest_values_per_bar": (jobs.latest_values_per_bar, sql.LATEST_VALUES_PER_BAR_SQL),
    "arrival_lag": (jobs.arrival_lag, sql.ARRIVAL_LAG_SQL),
    "ticker_gaps": (jobs.ticker_gaps, sql.TICKER_GAPS_SQL),
    "corporate_actions": (jobs.corporate_actions, sql.CORPORATE_ACTIONS_SQL),
    "build_company_daily": (jobs.build_company_daily, sql.STORED_COMPANY_DAYS_SQL),
    "build_sector_daily": (jobs.build_sector_daily, sql.STORED_SECTOR_DAYS_SQL),
    "daily_returns": (jobs.daily_returns, sql.STORED_DAILY_RETURNS_SQL),
    "moving_averages": (jobs.moving_averages, sql.STORED_MOVING_AVERAGES_SQL),
    "merge_landed_into_raw": (jobs.merge_landed_into_raw, sql.RAW_AFTER_FIRST_WRITES_SQL),
    "append_rows": (jobs.append_rows, sql.APPENDED_RAW_ROWS_SQL),
    "load_company_daily": (jobs.load_company_daily, sql.LOADED_COMPANY_DAYS_SQL),
    "rebuild_from_raw": (jobs.rebuild_from_raw, sql.REBUILT_COMPANY_DAYS_SQL),
    "aggregate_sector_daily": (jobs.aggregate_sector_daily, sql.REBUILT_SECTOR_DAYS_SQL),
    "clean_latest_snapshot": (jobs.clean_latest_snapshot, sql.NEWEST_CLEAN_ROWS_SQL),
    "replay_snapshots": (jobs.replay_snapshots, sql.REPLAYED_COMPANY_DAYS_SQL),
    "replay_sector_daily": (jobs.replay_sector_daily, sql.REPLAYED_SECTOR_DAYS_SQL),
    "sector_performance": (jobs.sector_performance, sql.SECTOR_PERFORMANCE_SQL),
    "sector_performance_history": (jobs.sector_performance_history, sql.SECTOR_PERFORMANCE_HISTORY_SQL),
    "volume_leaders": (jobs.volume_leaders, sql.VOLUME_LEADERS_SQL),
    "volume_spikes_by_day": (jobs.volume_spikes_by_day, sql.VOLUME_SPIKES_BY_DAY_SQL),
    "sector_volatility": (jobs.sector_volatility, sql.SECTOR_VOLATILITY_SQL),
    "sector_volatility_history": (jobs.sector_volatility_history, sql.SECTOR_VOLATILITY_HISTORY_SQL),
    "company_trend": (jobs.company_trend, sql.COMPANY_TREND_SQL),
    "universe_lookback": (jobs.universe_lookback, sql.UNIVERSE_LOOKBACK_SQL),
    "refresh_drift": (jobs.refresh_drift, sql.REFRESH_DRIFT_SQL),
    "stale_sector_days": (jobs.stale_sector_days, sql.STALE_SECTOR_DAYS_SQL),
    "watchlist_freshness": (jobs.watchlist_freshness, sql.WATCHLIST_FRESHNESS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    job, statement = CASES[name]
    tables = f"{data_root}/{scale}"
    df = job(spark, tables)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(tables, statement)
    assert list(df.columns) == cols
    problems = diff(rows, expected)
    assert not problems, problems


@pytest.mark.parametrize(
    "name", ["sector_performance", "sector_volatility", "company_trend", "volume_leaders"]
)
def test_report_row_order_matches_reference_sql(spark, data_root, name):
    job, statement = CASES[name]
    tables = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in job(spark, tables).collect()]
    _, expected = duckdb_rows(tables, statement)
    assert [r[:3] for r in rows] == [r[:3] for r in expected]
