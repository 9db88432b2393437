"""Refresh jobs that write the warehouse: raw prices, company_daily and sector_daily.

A warehouse is a folder holding three tables (``raw_daily_prices``, ``company_daily``, ``sector_daily``)
and a quarantine table for landed rows the raw table cannot take.  Loads validate their batch before
writing, keep the first row per key, and never change a stored row.  A run stopped part-way is completed by
running it again, and an identical second run inserts nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.operators import conform, indicators, loading, sectors
from tickerlake.operators.loading import LoadResult
from tickerlake.plans import replay
from tickerlake.plans.datasets import Inputs
from tickerlake.sources import landing
from tickerlake.sources.warehouse import Table

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in schemas.LANDED_VALUE_COLUMNS],
        T.StructField("reason", T.StringType()),
    ]
)

RAW_ORDER = ("snap_key", "close_cents", "volume", "open_cents", "high_cents", "low_cents", "dividends", "stock_splits")


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def __post_init__(self):
        self.raw = Table(self.spark, f"{self.root}/raw_daily_prices", schemas.RAW_SCHEMA).create()
        self.company = Table(self.spark, f"{self.root}/company_daily", schemas.COMPANY_SCHEMA).create()
        self.sector = Table(self.spark, f"{self.root}/sector_daily", schemas.SECTOR_SCHEMA).create()
        self.quarantine = Table(self.spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA).create()


def seed_raw(warehouse: Warehouse, stored: DataFrame) -> None:
    """Start the raw table from rows loaded by earlier runs."""
    warehouse.raw.write_load(stored.select(*schemas.RAW_COLUMNS), "stored")


def raw_checks() -> dict:
    return loading.contract_checks(
        schemas.RAW_SCHEMA, schemas.RAW_REQUIRED, {"ticker": schemas.MAX_TICKER_LENGTH}
    )


def load_raw(warehouse: Warehouse, checked: DataFrame, run_id: str, strict: bool) -> LoadResult:
    """Load checked landed rows (``operators.conform.check_bars``) into the raw table, first write wins.

    In strict mode one invalid row rejects the whole batch and nothing is written.  Otherwise invalid rows
    go to the quarantine table (with their original values and first broken rule) and the rest load.  The
    batch is conformed once for each of the two, which costs less than keeping all of its rows.
    """
    if strict:
        invalid = checked.agg(F.count_if(F.col("reason").isNotNull()).alias("n")).first()["n"]
        if invalid:
            raise loading.BatchRejected(f"raw_daily_prices: {invalid} invalid rows, nothing written")
    else:
        warehouse.quarantine.write_load(conform.quarantined_from_checked(checked), run_id)
    valid = conform.conformed_from_checked(checked).where("valid").select(*schemas.RAW_COLUMNS, "snap_key")
    return loading.insert_if_absent(warehouse.raw, valid, list(schemas.RAW_KEY), RAW_ORDER, run_id, "raw_daily_prices")


def company_checks() -> dict:
    checks = loading.contract_checks(
        schemas.COMPANY_SCHEMA,
        schemas.COMPANY_REQUIRED,
        {
            "ticker": schemas.MAX_TICKER_LENGTH,
            "company_name": schemas.MAX_NAME_LENGTH,
            "sector": schemas.MAX_SECTOR_LENGTH,
        },
    )
    return checks


def load_company(warehouse: Warehouse, clean_rows: DataFrame, run_id: str) -> LoadResult:
    """Load clean snapshot rows into company_daily: validate the whole batch, then keep the row from the
    earliest file per key and insert keys not yet stored."""
    batch = clean_rows.select(*schemas.COMPANY_COLUMNS, "snap_key")
    return loading.insert_if_absent(
        warehouse.company, batch, list(schemas.COMPANY_KEY), ["snap_key"], run_id, "company_daily", company_checks()
    )


def load_sectors(warehouse: Warehouse, run_id: str) -> LoadResult:
    """Roll the stored company_daily rows up by sector and day and insert the sector-days not yet stored."""
    batch = sectors.sector_days(warehouse.company.read())
    checks = loading.contract_checks(schemas.SECTOR_SCHEMA, schemas.SECTOR_REQUIRED, {})
    return loading.insert_if_absent(
        warehouse.sector, batch, list(schemas.SECTOR_KEY), [], run_id, "sector_daily", checks
    )


def newest_checked(inputs: Inputs) -> DataFrame:
    """Checked landed rows of each watch list's newest file."""
    newest = landing.newest_files(inputs.landed_files).select("file_id")
    return conform.check_bars(inputs.landed_bars.join(newest, "file_id", "left_semi"), inputs.catalog, inputs.ingested_at)


def incremental_refresh(inputs: Inputs, warehouse: Warehouse, run_id: str | None = None) -> list[LoadResult]:
    """One refresh over each watch list's newest file: load raw (quarantine mode), load clean rows, then
    roll the stored company rows up by sector.  Without a ``run_id`` the run gets one of its own."""
    run_id = run_id or f"refresh-{uuid.uuid4().hex}"
    raw = load_raw(warehouse, newest_checked(inputs), run_id, strict=False)
    company = load_company(warehouse, inputs.clean_files(newest_only=True), run_id)
    sector = load_sectors(warehouse, run_id)
    return [raw, company, sector]


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = [(r.table_name, r.rows_offered, r.rows_inserted, r.rows_skipped) for r in results]
    schema = "table_name string, rows_offered bigint, rows_inserted bigint, rows_skipped bigint"
    return spark.createDataFrame(rows, schema)


def rebuild(inputs: Inputs, warehouse: Warehouse) -> None:
    """Recompute company_daily from the whole raw table and replace both analytics tables."""
    company = indicators.company_days(warehouse.raw.read(), inputs.companies, keys_unique=True)
    warehouse.company.replace(company)
    warehouse.sector.replace(sectors.sector_days(warehouse.company.read()))


def refresh_every_file(inputs: Inputs, warehouse: Warehouse, run_id: str | None = None) -> list[LoadResult]:
    """Refresh the warehouse with every file of the landing zone, as if each had been loaded alone as it landed.

    Raw rows are checked and stamped with the load time, company-days come from the earliest file whose clean rows hold
    them, and a sector-day is rolled up from the file that first brought any of its companies.  Stored keys keep their rows.
    """
    run_id = run_id or f"refresh-{uuid.uuid4().hex}"
    raw = load_raw(warehouse, conform.check_bars(inputs.landed_bars, inputs.catalog, inputs.ingested_at), run_id, strict=False)
    replayed_path = f"{warehouse.root}/replayed/{run_id}"
    replay.replay_company_daily(inputs.clean_files(newest_only=False)).write.parquet(replayed_path)
    replayed = warehouse.spark.read.parquet(replayed_path)
    company = load_company(warehouse, replayed, run_id)
    sector = loading.insert_if_absent(
        warehouse.sector, replay.replay_sector_daily(replayed), list(schemas.SECTOR_KEY), [], run_id, "sector_daily"
    )
    return [raw, company, sector]
