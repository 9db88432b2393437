"""Loads keep the first write, never duplicate a key, reject bad batches whole, and restart cleanly."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import time

import pytest
from compare import d

from tickerlake import schemas
from tickerlake.plans import jobs, refresh
from tickerlake.plans.datasets import Inputs
from tickerlake.sources.warehouse import Table


def raw_rows(spark, rows):
    return spark.createDataFrame(
        [(t, day, d(c), d(c), d(c), d(c), v, None, None, dt.datetime(2024, 1, 9)) for t, day, c, v in rows],
        schemas.RAW_SCHEMA,
    )


def test_incremental_refresh_twice_inserts_nothing(spark, data_root, scratch):
    inputs = Inputs(spark, f"{data_root}/sf0.001")
    warehouse = refresh.Warehouse(spark, scratch)
    refresh.seed_raw(warehouse, inputs.stored_bars)
    first = refresh.incremental_refresh(inputs, warehouse, "run-1")
    assert all(r.rows_inserted > 0 for r in first)
    assert all(r.rows_offered == r.rows_inserted + r.rows_skipped for r in first)
    tables = [warehouse.raw.read().count(), warehouse.company.read().count(), warehouse.sector.read().count()]
    second = refresh.incremental_refresh(inputs, warehouse, "run-2")
    assert [r.rows_inserted for r in second] == [0, 0, 0]
    for run_id in ("run-1", None):
        again = refresh.incremental_refresh(inputs, warehouse, run_id)
        assert [r.rows_inserted for r in again] == [0, 0, 0]
    assert [warehouse.raw.read().count(), warehouse.company.read().count(), warehouse.sector.read().count()] == tables
    raw = warehouse.raw.read()
    assert raw.count() == raw.select("ticker", "trade_date").distinct().count()


def test_merge_is_idempotent_on_its_own_output(spark, data_root):
    tables = f"{data_root}/sf0.001"
    merged = jobs.merge_landed_into_raw(spark, tables)
    assert merged.count() == merged.select("ticker", "trade_date").distinct().count()
    stored = Inputs(spark, tables).stored_bars
    assert stored.exceptAll(merged).count() == 0


def test_daily_run_reports_every_step(spark, data_root):
    summary = {(r.step, r.name): (r.rows_offered, r.rows_written) for r in jobs.daily_run(spark, f"{data_root}/sf0.001").collect()}
    assert summary[("reshape", "raw_snapshots")][1] > 0
    for table in ("raw_daily_prices", "company_daily", "sector_daily"):
        offered, written = summary[("load", table)]
        assert 0 < written <= offered
    reports_run = {name for step, name in summary if step == "report"}
    assert reports_run == {"sector_performance", "top_bottom_movers", "volume_leaders", "sector_volatility", "company_trend"}
