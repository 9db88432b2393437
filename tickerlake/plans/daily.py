"""The daily entry point: one run from vendor downloads to the five market reports.

Steps, in order:

1. reshape the wide vendor downloads into long raw snapshots and write one ``prices_<day>.csv`` per fetch
   day (the last download of the day that has rows);
2. load each watch list's newest landed snapshot into the raw table (invalid rows quarantined);
3. clean the same snapshots and load them into company_daily (first file per key wins);
4. roll the stored company rows up into sector_daily (sector-days already stored are kept);
5. answer the five reports over the stored tables and write each one.

Every step writes under the run's folder; the returned summary lists what each step produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.plans import refresh, reports
from tickerlake.plans.datasets import Inputs
from tickerlake.sources import snapshots, wide

SUMMARY_SCHEMA = "step string, name string, rows_offered bigint, rows_written bigint"


def run(inputs: Inputs, root: str, trend_ticker: str, run_id: str | None = None) -> DataFrame:
    spark: SparkSession = inputs.spark
    summary: list[tuple[str, str, int, int]] = []

    raw_snapshots = snapshots.raw_snapshot_frame(wide.snapshot_per_day(inputs.wide_downloads))
    snapshots.write_snapshots(raw_snapshots, f"{root}/snapshots/raw", ["snapshot"])
    written = snapshots.read_raw_snapshots(spark, f"{root}/snapshots/raw").count()
    summary.append(("reshape", "raw_snapshots", written, written))

    warehouse = refresh.Warehouse(spark, f"{root}/warehouse")
    refresh.seed_raw(warehouse, inputs.stored_bars)
    for result in refresh.incremental_refresh(inputs, warehouse, run_id):
        summary.append(("load", result.table_name, result.rows_offered, result.rows_inserted))

    company = warehouse.company.read()
    sector = warehouse.sector.read()
    answers = {
        "sector_performance": reports.sector_performance(sector),
        "top_bottom_movers": reports.top_bottom_movers(company),
        "volume_leaders": reports.volume_leaders(company),
        "sector_volatility": reports.sector_volatility(company),
        "company_trend": reports.company_trend(company, trend_ticker),
    }
    for name, answer in answers.items():
        path = f"{root}/reports/{name}"
        answer.write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        summary.append(("report", name, rows, rows))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
