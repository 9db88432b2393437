"""The log of corrections against a rebuild after every file, and similar companies against all pairs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from compare import d
from tickerlake.operators import peers
from tickerlake.plans import jobs

KEY = "struct<modified_at: timestamp_ntz, file_name: string, file_id: long>"
VALID = f"ticker string, trade_date date, snap_key {KEY}, close_cents decimal(12,2), volume long"
COMPANIES = "ticker string, company_name string, sector string"


def rounded(value: Decimal, places: str) -> Decimal:
    return value.quantize(Decimal(places), ROUND_HALF_UP)


def rebuilt(series: dict) -> dict:
    """A ticker's published figures by date, from its bars (close in cents, volume)."""
    found, closes = {}, []
    for day in sorted(series):
        close, volume = series[day]
        change = rounded((close - closes[-1]) * 100 / closes[-1], "0.0001") if closes and closes[-1] else None
        closes.append(close)
        means = [rounded(sum(closes[-n:]) / len(closes[-n:]) / 100, "0.01") for n in (7, 30)]
        found[day] = (rounded(close / 100, "0.01"), volume, change, *means)
    return found


def test_last_logged_figures_are_the_restated_ones(spark, data_root):
    tables = f"{data_root}/sf0.001"
    order = {r.file_id: r.file_order for r in jobs.conform_raw_bars(spark, tables).select("file_id", "file_order").distinct().collect()}
    last = {}
    for r in sorted(jobs.restatement_log(spark, tables).collect(), key=lambda r: order[r.file_id]):
        key = (r.ticker, r.trade_date)
        assert key not in last or last[key] == r[3::2]
        last[key] = r[4::2]
    restated = {(r.ticker, r.trade_date): r[3::2] for r in jobs.restate_corrected_bars(spark, tables).collect()}
    both = last.keys() & restated.keys()
    assert both and all(last[key] == restated[key] for key in both)


@pytest.mark.parametrize("part", [4, 500])
def test_similar_companies_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(peers, "PART", part)
    pick = np.random.default_rng(5)
    table = (pick.normal(size=(60, 3)) @ pick.normal(size=(3, 14)) + pick.normal(size=(60, 14))).round(4)
    table[pick.random(table.shape) < 0.2] = np.nan
    table[:, 12], table[:, 13] = 0.1, table[:, 0]  # one that never moves, and a copy
    rows = [
        (f"T{t:02}", dt.date(2024, 1, 1) + dt.timedelta(day), None if np.isnan(x) else d(x))
        for day, values in enumerate(table.tolist()) for t, x in enumerate(values)
    ]
    returns = spark.createDataFrame(rows, "ticker string, trade_date date, adjusted_return_pct decimal(30,4)")
    moves = np.nan_to_num(table - np.nanmean(table, axis=0))
    for k in (3, 50):
        found = {}
        for r in peers.similar_companies(returns, k).collect():
            found.setdefault(r.ticker, {})[r.similar_ticker] = r.similarity
        names = [t for t in range(14) if t != 12]
        assert found.keys() == {f"T{t:02}" for t in names}
        for t in names:
            true = {f"T{o:02}": moves[:, t] @ moves[:, o] / np.sqrt((moves[:, t] ** 2).sum() * (moves[:, o] ** 2).sum()) for o in names if o != t}
            nearest = sorted(true, key=true.get, reverse=True)[:k]
            assert found[f"T{t:02}"] == pytest.approx({o: true[o] for o in nearest})
    assert peers.similar_companies(returns.limit(0)).count() == 0
