"""Jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per dataset (``listings``, ``landed_files``, ``landed_bars``,
``wide_downloads``, ``stored_bars``).  Jobs that write (tables, snapshots, quarantine) write into a new
folder under the session's shared checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import audits, breaks, conform, dimension, indicators, peers, profiles, restatements, revisions, risk, sectors
from tickerlake.plans import daily, refresh, replay, reports
from tickerlake.plans.datasets import CombinedInputs, Inputs
from tickerlake.session import new_output_dir
from tickerlake.sources import landing, snapshots, wide

log = logging.getLogger(__name__)

# Ticker whose trend the single-company report shows when none is given: the first heavyweight listing.
DEFAULT_TREND_TICKER = "CWZJ.XJ"


def _inputs(spark: SparkSession, tables_dir: str, loaded_at: str | None = None) -> Inputs:
    """The input tables; rows inserted into the raw table are stamped with ``loaded_at``."""
    return Inputs(spark, tables_dir, conform.load_time(loaded_at) if loaded_at else None)


# ---------------------------------------------------------------- conformance and quality


def conform_raw_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row typed for the raw price table, with its file's snapshot order and a valid flag."""
    return conform.conformed_output(_inputs(spark, tables_dir).conformed(with_order=True))


def quarantine_invalid_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows the raw table cannot take, written to a quarantine table and read back."""
    inputs = _inputs(spark, tables_dir)
    rows = conform.quarantined(inputs.landed_bars, inputs.catalog)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "quarantine"))
    warehouse.quarantine.write_load(rows, "quarantine")
    return warehouse.quarantine.read()


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.violation_counts(_inputs(spark, tables_dir).landed_bars)


def snapshot_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.snapshot_stamps(_inputs(spark, tables_dir).landed_files)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return landing.latest_snapshot_rows(inputs.landed_files, inputs.landed_bars)


def validate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.company_dimension(_inputs(spark, tables_dir).listings)


def unmapped_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return audits.unmapped_tickers(inputs.landed_bars, inputs.listings)


def missing_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return audits.missing_tickers(inputs.landed_bars, inputs.listings)


def incomplete_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return audits.incomplete_bars(inputs.landed_bars, inputs.companies)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return audits.cleaning_audit(inputs.landed_bars, inputs.companies)


def snapshot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return audits.snapshot_coverage(inputs.landed_files, inputs.landed_bars)


def watchlist_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watch list: files landed, the newest file, and how many days it lags the latest trade date."""
    inputs = _inputs(spark, tables_dir)
    return audits.watchlist_freshness(inputs.landed_files, inputs.landed_bars)


def dead_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide.dead_tickers(_inputs(spark, tables_dir).wide_downloads)


def universe_lookback(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Conformed landed rows of listed tickers from three calendar months before ``as_of`` through it."""
    inputs = _inputs(spark, tables_dir)
    rows = inputs.conformed(with_order=True)
    end = F.lit(as_of).cast("date") if as_of is not None else rows.where("valid").agg(F.max("trade_date")).scalar()
    listed = rows.join(inputs.listings.select("ticker"), "ticker", "left_semi")
    in_range = listed.where((F.col("trade_date") >= F.add_months(end, -3)) & (F.col("trade_date") <= end))
    return conform.conformed_output(in_range)


# ---------------------------------------------------------------- bar history


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.bar_revisions(_inputs(spark, tables_dir).valid)


def stale_stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return revisions.stale_stored_bars(inputs.stored_bars, inputs.newest_valid)


def latest_values_per_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.latest_versions(_inputs(spark, tables_dir).newest_valid)


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.arrival_lag(_inputs(spark, tables_dir).oldest_valid)


def ticker_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.ticker_gaps(_inputs(spark, tables_dir).raw_table)


def corporate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.corporate_actions(_inputs(spark, tables_dir).raw_table)


def bar_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every bar with the time it was current, for backtests on prices as known then."""
    return revisions.version_history(_inputs(spark, tables_dir).valid)


def prices_known_at_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every watch-list run, each ticker's newest price as known at that moment, beside its final value."""
    inputs = _inputs(spark, tables_dir)
    return revisions.known_at_files(inputs.valid, inputs.landed_files)


def approx_distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.count_distinct_per_day(_inputs(spark, tables_dir).valid)


# ---------------------------------------------------------------- indicators over stored bars


def build_company_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return indicators.company_days(inputs.stored_bars, inputs.companies)


def build_sector_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sectors.sector_days(build_company_daily(spark, tables_dir))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.daily_returns(_inputs(spark, tables_dir).stored_bars)


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.moving_averages(_inputs(spark, tables_dir).stored_bars)


def split_adjusted_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns with splits applied to the previous close, beside the unadjusted ones of the reports."""
    inputs = _inputs(spark, tables_dir)
    return indicators.split_adjusted_returns(inputs.raw_table, inputs.companies)


# ---------------------------------------------------------------- risk and liquidity


def _stored_companies(inputs: Inputs, name: str) -> tuple[DataFrame, DataFrame]:
    """The rebuilt company_daily and the split-adjusted returns, from a raw table that is built and stored once."""
    warehouse = refresh.Warehouse(inputs.spark, new_output_dir(inputs.spark, name))
    warehouse.raw.write_load(inputs.raw_table, "merge")
    raw = warehouse.raw.read()
    returns = indicators.split_adjusted_returns(raw, inputs.companies).select("ticker", "trade_date", "adjusted_return_pct")
    return indicators.company_days(raw, inputs.companies, keys_unique=True), returns


def watchlist_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return and current volatility of each watch list, whose members are the companies of its newest file."""
    inputs = _inputs(spark, tables_dir)
    _, returns = _stored_companies(inputs, "watchlist-risk")
    members = landing.latest_snapshot_rows(inputs.landed_files, inputs.landed_bars).select("watchlist", "ticker")
    return risk.watchlist_risk(members, returns)


def sector_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sectors move together: their weights in the strongest common factor, and what it explains."""
    return risk.sector_factor(*_stored_companies(_inputs(spark, tables_dir), "sector-factor"))


def similar_companies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every company the ``k`` others whose daily returns move most alike."""
    _, returns = _stored_companies(_inputs(spark, tables_dir), "similar-companies")
    return peers.similar_companies(returns, k)


def volume_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's history split into periods of steady trading volume."""
    return breaks.volume_breaks(_inputs(spark, tables_dir).company_daily)


def period_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns and company counts of every sector by month, quarter and year, read from stored summaries of its days."""
    stored = profiles.summary_table(spark, new_output_dir(spark, "period-profiles"))
    profiles.add_days(stored, _inputs(spark, tables_dir).company_daily, "rebuild")
    return profiles.calendar_profiles(stored.read())


def reconcile_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars on which the wide downloads and the landed files disagree, or that only one of them holds."""
    inputs = _inputs(spark, tables_dir)
    return revisions.reconcile_feeds(inputs.wide_downloads, revisions.latest_versions(inputs.newest_valid))


# ---------------------------------------------------------------- warehouse loads


def merge_landed_into_raw(spark: SparkSession, tables_dir: str, loaded_at: str | None = None) -> DataFrame:
    """Stored raw table plus every valid landed bar whose key is not stored yet; first write wins.

    Invalid landed rows go to the quarantine table with their file id.
    """
    inputs = _inputs(spark, tables_dir, loaded_at)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "merge"))
    refresh.seed_raw(warehouse, inputs.stored_bars)
    checked = conform.check_bars(inputs.landed_bars, inputs.catalog, inputs.ingested_at)
    refresh.load_raw(warehouse, checked, "merge", strict=False)
    return warehouse.raw.read()


def append_rows(spark: SparkSession, tables_dir: str, loaded_at: str | None = None) -> DataFrame:
    """Stored raw rows plus every valid landed row appended by column name, repeats kept, no key check."""
    inputs = _inputs(spark, tables_dir, loaded_at)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "append"))
    refresh.seed_raw(warehouse, inputs.stored_bars)
    valid = inputs.valid.select(*schemas.RAW_COLUMNS)
    if not valid.isEmpty():
        warehouse.raw.write_load(valid, "append")
    return warehouse.raw.read()


def load_raw_daily_prices(spark: SparkSession, tables_dir: str, loaded_at: str | None = None) -> DataFrame:
    """Each watch list's newest snapshot loaded into the raw table in quarantine mode."""
    inputs = _inputs(spark, tables_dir, loaded_at)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "load-raw"))
    refresh.seed_raw(warehouse, inputs.stored_bars)
    refresh.load_raw(warehouse, refresh.newest_checked(inputs), "load", strict=False)
    return warehouse.raw.read()


def load_company_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean snapshots of the newest files loaded into an empty company_daily, first file per key."""
    inputs = _inputs(spark, tables_dir)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "load-company"))
    refresh.load_company(warehouse, inputs.clean_files(newest_only=True), "load")
    return warehouse.company.read()


def rebuild_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """company_daily recomputed from the whole first-write raw table; both analytics tables replaced."""
    inputs = _inputs(spark, tables_dir)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "rebuild"))
    warehouse.raw.write_load(inputs.raw_table, "merge")
    refresh.rebuild(inputs, warehouse)
    return warehouse.company.read()


def aggregate_sector_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebuilt company_daily rolled up by sector and day and inserted into an empty sector_daily."""
    inputs = _inputs(spark, tables_dir)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "sector"))
    warehouse.company.replace(inputs.company_daily)
    refresh.load_sectors(warehouse, "aggregate")
    return warehouse.sector.read()


def restate_corrected_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the analytics tables as the vendor's latest corrections give them; return the company-days that change.

    The raw table keeps what was stored first.
    """
    inputs = _inputs(spark, tables_dir)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "restate"))
    warehouse.raw.write_load(inputs.raw_table, "merge")
    raw = warehouse.raw.read()
    restated = revisions.with_latest_values(raw, inputs.newest_valid)
    warehouse.company.append(indicators.company_days(restated, inputs.companies, keys_unique=True), "restated")
    warehouse.sector.append(sectors.sector_days(warehouse.company.read()), "restated")
    stored = indicators.company_days(raw, inputs.companies, keys_unique=True)
    return revisions.changed_company_days(stored, warehouse.company.read())


def restatement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published company-day figure that a landed file changes; writes company_daily as the last file leaves it.

    Files correct the stored bars one after another, in snapshot order.
    """
    inputs = _inputs(spark, tables_dir)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "restatements"))
    corrected = revisions.with_latest_values(inputs.raw_table, inputs.newest_valid)
    warehouse.company.append(indicators.company_days(corrected, inputs.companies), "restated")
    return restatements.restatement_log(inputs.stored_bars, inputs.valid, inputs.companies)


def incremental_refresh(spark: SparkSession, tables_dir: str, loaded_at: str | None = None) -> DataFrame:
    """Rows offered, inserted and skipped per table by one refresh over each watch list's newest file."""
    inputs = _inputs(spark, tables_dir, loaded_at)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "refresh"))
    refresh.seed_raw(warehouse, inputs.stored_bars)
    return refresh.results_frame(spark, refresh.incremental_refresh(inputs, warehouse))


def refresh_from_downloads(spark: SparkSession, tables_dir: str, loaded_at: str | None = None) -> DataFrame:
    """Wide downloads and landed files loaded through one refresh into an empty warehouse, each file as it landed.

    Writes every download as a raw snapshot, with the tickers that each dropped and those that the vendor never sent.
    """
    inputs = CombinedInputs(spark, tables_dir, conform.load_time(loaded_at) if loaded_at else None)
    root = new_output_dir(spark, "refresh-downloads")
    write_downloads(inputs.wide_downloads, inputs.listings, root)
    warehouse = refresh.Warehouse(spark, f"{root}/warehouse")
    refresh.refresh_every_file(inputs, warehouse)
    return warehouse.company.read()


def write_downloads(downloads: DataFrame, listings: DataFrame, root: str) -> None:
    """Each download as the raw snapshot ``snapshots/download_id=<id>/snapshot=<name>``, and reports of missing tickers."""
    names = wide.as_landed_files(downloads).select(F.col("file_id").alias("download_id"), F.col("file_name").alias("snapshot"))
    laid_out = snapshots.raw_snapshot_frame(wide.reshape(downloads).join(names, "download_id"), "download_id")
    snapshots.write_snapshots(laid_out, f"{root}/snapshots", ["download_id", "snapshot"])
    wide.dead_tickers(downloads).write.parquet(f"{root}/reports/dropped_tickers")
    wide.absent_tickers(downloads, listings).write.parquet(f"{root}/reports/absent_tickers")


# ---------------------------------------------------------------- snapshots


def clean_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watch list's newest file cleaned alone and written as clean_prices_<stamp>.csv.

    Next to the snapshots it writes what cleaning dropped from those files: the unmapped tickers and the
    incomplete bars per file.
    """
    inputs = _inputs(spark, tables_dir)
    root = new_output_dir(spark, "clean")
    inputs.clean_files(newest_only=True).drop("snap_key").write.parquet(f"{root}/rows")
    clean = spark.read.parquet(f"{root}/rows")
    snapshots.write_snapshots(snapshots.clean_snapshot_frame(clean), f"{root}/snapshots", ["watchlist", "snapshot"])
    newest_rows = inputs.landed_bars.join(landing.newest_files(inputs.landed_files).select("file_id"), "file_id", "left_semi")
    audits.unmapped_tickers(newest_rows, inputs.listings).write.parquet(f"{root}/reports/unmapped_tickers")
    audits.incomplete_bars(newest_rows, inputs.companies).write.parquet(f"{root}/reports/incomplete_bars")
    log.info("clean snapshots, unmapped tickers and incomplete-bar counts written under %s", root)
    return clean


def clean_snapshot_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean snapshots written as CSV and read back by header name with their company_daily types."""
    inputs = _inputs(spark, tables_dir)
    root = new_output_dir(spark, "clean-roundtrip")
    clean = inputs.clean_files(newest_only=True)
    snapshots.write_snapshots(snapshots.clean_snapshot_frame(clean), root, ["watchlist", "snapshot"])
    return snapshots.read_clean_snapshots(spark, root)


def reshape_wide_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide vendor downloads reshaped to long rows; each fetch day's last download with rows is written as its
    raw snapshot prices_<yyyy-MM-dd>.csv, next to the tickers that downloads dropped or never had."""
    inputs = _inputs(spark, tables_dir)
    downloads = inputs.wide_downloads
    root = new_output_dir(spark, "raw-snapshots")
    days = snapshots.raw_snapshot_frame(wide.snapshot_per_day(downloads))
    snapshots.write_snapshots(days, f"{root}/snapshots", ["snapshot"])
    wide.dead_tickers(downloads).write.parquet(f"{root}/reports/dropped_tickers")
    wide.absent_tickers(downloads, inputs.listings).write.parquet(f"{root}/reports/absent_tickers")
    log.info("raw snapshots, dropped and absent tickers written under %s", root)
    return wide.reshape(downloads)


def raw_snapshot_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide downloads written as raw CSV snapshots and read back by header name under the raw table's names."""
    root = new_output_dir(spark, "raw-roundtrip")
    days = wide.snapshot_per_day(_inputs(spark, tables_dir).wide_downloads)
    snapshots.write_snapshots(snapshots.raw_snapshot_frame(days), root, ["snapshot"])
    return snapshots.read_raw_snapshots(spark, root)


# ---------------------------------------------------------------- replay


def replay_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return replay.replay_company_daily(inputs.clean_files(newest_only=False)).drop("snap_key")


def replay_sector_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _inputs(spark, tables_dir)
    return replay.replay_sector_daily(replay.replay_company_daily(inputs.clean_files(newest_only=False)))


def refresh_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.refresh_drift(_inputs(spark, tables_dir))


def stale_sector_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.stale_sector_days(_inputs(spark, tables_dir))


# ---------------------------------------------------------------- reports over the rebuilt tables


def sector_performance(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None) -> DataFrame:
    return reports.sector_performance(_inputs(spark, tables_dir).sector_daily, days, as_of)


def sector_performance_history(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return reports.sector_performance_history(_inputs(spark, tables_dir).sector_daily, days)


def top_bottom_movers(spark: SparkSession, tables_dir: str, k: int = 5, as_of=None) -> DataFrame:
    return reports.top_bottom_movers(_inputs(spark, tables_dir).company_daily, k, as_of)


def movers_by_day(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return reports.movers_by_day(_inputs(spark, tables_dir).company_daily, k)


def volume_leaders(spark: SparkSession, tables_dir: str, days: int = 30, k: int = 10, as_of=None) -> DataFrame:
    return reports.volume_leaders(_inputs(spark, tables_dir).company_daily, days, k, as_of)


def volume_spikes_by_day(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return reports.volume_spikes_by_day(_inputs(spark, tables_dir).company_daily, days)


def sector_volatility(spark: SparkSession, tables_dir: str, days: int = 30, as_of=None) -> DataFrame:
    return reports.sector_volatility(_inputs(spark, tables_dir).company_daily, days, as_of)


def sector_volatility_history(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return reports.sector_volatility_history(_inputs(spark, tables_dir).company_daily, days)


def company_trend(
    spark: SparkSession, tables_dir: str, ticker: str = DEFAULT_TREND_TICKER, days: int = 90
) -> DataFrame:
    return reports.company_trend(_inputs(spark, tables_dir).company_daily, ticker, days)


def sector_drawdown(spark: SparkSession, tables_dir: str, days: int = 90, as_of=None) -> DataFrame:
    return reports.sector_drawdown(_inputs(spark, tables_dir).sector_daily, days, as_of)


def weekly_sector_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_sector_drivers(_inputs(spark, tables_dir).company_daily)


def reports_as_of(
    spark: SparkSession, tables_dir: str, as_of: str = "2024-06-28", ticker: str = DEFAULT_TREND_TICKER
) -> DataFrame:
    """The five reports of a past date in one table, over analytics tables that are built and stored once."""
    inputs = _inputs(spark, tables_dir)
    warehouse = refresh.Warehouse(spark, new_output_dir(spark, "reports-as-of"))
    warehouse.company.append(inputs.company_daily, "rebuild")
    warehouse.sector.append(sectors.sector_days(warehouse.company.read()), "rebuild")
    return reports.reports_as_of(warehouse.company.read(), warehouse.sector.read(), ticker, as_of)


def approx_return_quantiles(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Approximate 1st, 5th, 50th, 95th and 99th percentiles of daily returns per sector over the trailing
    range, with the exact count; each percentile is a value of the sector's returns."""
    rows = reports.trailing(_inputs(spark, tables_dir).company_daily, days).where(F.col("daily_return_pct").isNotNull())
    q = F.percentile_approx(F.col("daily_return_pct").cast("double"), [0.01, 0.05, 0.5, 0.95, 0.99], 10000)
    per = rows.groupBy("sector").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return per.select("sector", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p01", "p05", "p50", "p95", "p99"])])


# ---------------------------------------------------------------- the daily run


def daily_run(spark: SparkSession, tables_dir: str, ticker: str = DEFAULT_TREND_TICKER, loaded_at: str | None = None) -> DataFrame:
    """Reshape downloads, refresh the warehouse from the newest snapshots, answer the five reports; returns
    what each step read and wrote."""
    return daily.run(_inputs(spark, tables_dir, loaded_at), new_output_dir(spark, "daily"), ticker)
