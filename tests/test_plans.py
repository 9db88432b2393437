"""Physical plan shapes: built-in operators only, shared windows, per-partition limits, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tickerlake import schemas
from tickerlake.operators import indicators
from tickerlake.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        jobs.conform_raw_bars,
        jobs.rebuild_from_raw,
        jobs.replay_sector_daily,
        jobs.sector_volatility_history,
        jobs.volume_spikes_by_day,
        jobs.bar_revisions,
        jobs.snapshot_coverage,
        jobs.refresh_drift,
    ],
)
def test_jobs_run_without_python_evaluation(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_movers_limit_each_side_before_the_final_rank(spark, data_root):
    plan = plan_of(jobs.top_bottom_movers(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def scan_schemas(plan: str) -> dict[str, list[str]]:
    """ReadSchema of every Parquet scan in a formatted plan, by table file name."""
    found: dict[str, list[str]] = {}
    for section in re.split(r"\n(?=\(\d+\) )", plan):
        if not re.match(r"\(\d+\) Scan parquet", section):
            continue
        location = re.search(r"Location: .*?([\w]+)\.parquet", section)
        schema = re.search(r"ReadSchema: (struct<.*>)", section)
        if location and schema:
            found.setdefault(location.group(1), []).append(schema.group(1))
    return found


def test_scans_read_only_needed_columns(spark, data_root):
    scans = scan_schemas(plan_of(jobs.unmapped_tickers(spark, f"{data_root}/sf0.001")))
    assert scans["landed_bars"] == ["struct<file_id:bigint,ticker:string>"]
    scans = scan_schemas(plan_of(jobs.stale_stored_bars(spark, f"{data_root}/sf0.001")))
    assert all("dividends" not in s and "ingested_at" not in s for s in scans["stored_bars"])
    scans = scan_schemas(plan_of(jobs.build_sector_daily(spark, f"{data_root}/sf0.001")))
    assert all("stock_splits" not in s and "ingested_at" not in s for s in scans["stored_bars"])


def test_company_days_compile_to_methods_that_the_jvm_compiles(spark, capsys):
    raw = spark.createDataFrame([], schemas.RAW_SCHEMA)
    companies = spark.createDataFrame([], "ticker string, company_name string, sector string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for rows in (indicators.company_days(raw, companies), indicators.split_adjusted_returns(raw, companies)):
            rows.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
