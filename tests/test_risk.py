"""Volatility, common factor and volume periods against plain loops, a direct decomposition and exhaustive search."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from compare import d

from tickerlake.operators import breaks, risk
from tickerlake.plans import jobs

DAY = dt.date(2000, 1, 1)
RETURNS = "ticker string, trade_date date, adjusted_return_pct decimal(30,4)"


def test_volatility_equals_a_loop_over_days(spark, monkeypatch):
    monkeypatch.setattr(risk, "BLOCK", 7)
    pick = np.random.default_rng(1)
    values = {t: [1, -1, 2, *pick.normal(0, 2, 60).round(4).tolist()] for t in ("AAA", "BBB")}
    rows = [(t, DAY + dt.timedelta(3 * n), d(round(v, 4))) for t, series in values.items() for n, v in enumerate(series)]
    rows += [("AAA", DAY - dt.timedelta(1), None), ("CCC", DAY, d(9))]
    members = [("one", "AAA"), ("one", "AAA"), ("one", None), ("both", "AAA"), ("both", "BBB"), ("none", "ZZZ")]
    found = risk.watchlist_risk(spark.createDataFrame(members, "watchlist string, ticker string"), spark.createDataFrame(rows, RETURNS))
    got = {}
    for r in found.orderBy("trade_date").collect():
        got.setdefault(r.watchlist, []).append(r)
    assert set(got) == {"one", "both"} and [round(r.volatility_pct, 4) for r in got["one"][:3]] == [1, 1, 1.0863]
    for name, series in got.items():
        assert len(series) == 63 and {r.members for r in series} == {1 if name == "one" else 2}
        variance = None
        for r in series:
            square = float(r.return_pct) ** 2
            variance = square if variance is None else 0.94 * variance + 0.06 * square
            assert r.volatility_pct == pytest.approx(variance**0.5, rel=1e-12)
    assert got["both"][2].return_pct == d("2.0000")


def test_common_factor_equals_a_direct_decomposition(spark):
    pick = np.random.default_rng(2)
    table = np.outer(pick.normal(size=40), [1, 2, 0.5]) + pick.normal(size=(40, 3))
    table[5, 1] = np.nan
    days = [DAY + dt.timedelta(n) for n in range(40)]
    returns = [(f"T{s}", day, None if np.isnan(v) else d(round(v, 4))) for day, row in zip(days, table) for s, v in enumerate(row)]
    companies = [(f"T{s}", f"S{s}", day) for day in days for s in range(3)] + [("T3", "S3", days[0])]
    company_daily = spark.createDataFrame(companies, "ticker string, sector string, trade_date date")
    found = {r.sector: r for r in risk.sector_factor(company_daily, spark.createDataFrame(returns, RETURNS)).collect()}
    moves = np.nan_to_num(table.round(4) - np.nanmean(table.round(4), axis=0))
    left, strengths, right = np.linalg.svd(moves, full_matrices=False)
    loads = right[0] * np.sign(right[0].sum())
    assert [found[f"S{s}"].loading for s in range(3)] == pytest.approx(loads)
    assert found["S1"].explained_share == pytest.approx(strengths[0] ** 2 * loads[1] ** 2 / (moves[:, 1] ** 2).sum())
    assert found["S3"].explained_share is None and found["S3"].loading == pytest.approx(0)
    assert found["S0"].total_share == pytest.approx(strengths[0] ** 2 / (moves**2).sum())
    assert risk.sector_factor(company_daily.limit(0), spark.createDataFrame([], RETURNS)).count() == 0


def cost(x: np.ndarray, cuts: tuple, penalty: float) -> float:
    edges = [0, *cuts, len(x)]
    return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * len(cuts)


def test_cuts_are_the_cheapest_of_all():
    pick = np.random.default_rng(3)
    series = [np.array(s, float) for s in ([5], [2, 2, 2, 2], [0, 1, 0, 1], [1, 1, 9, 9, 1, 1], [0, 3, 3, 0])]
    series += [np.repeat(pick.integers(0, 4, 4), pick.integers(1, 4, 4)) + pick.integers(0, 2) * pick.normal(0, 0.3) for _ in range(60)]
    for x in series:
        for penalty in (0.0, 0.5, 1.0, 2.5):
            divisions = [cuts for n in range(len(x)) for cuts in combinations(range(1, len(x)), n)]
            want = min(divisions, key=lambda cuts: (round(cost(x, cuts, penalty), 9), len(cuts), cuts))
            assert tuple(breaks.best_cuts(x, penalty)) == want


def test_periods_cover_each_history(spark, data_root):
    tables = f"{data_root}/odd"
    periods = jobs.volume_breaks(spark, tables).orderBy("ticker", "period").collect()
    stored = {r.ticker: r for r in jobs.build_company_daily(spark, tables).groupBy("ticker").count().collect()}
    for before, after in zip(periods, periods[1:]):
        assert (after.ticker != before.ticker and after.period == 1) or (after.period == before.period + 1 and after.first_date > before.last_date)
    assert stored.keys() <= {r.ticker for r in periods}
    assert jobs.watchlist_risk(spark, tables).count() > 0 and jobs.sector_factor(spark, tables).count() > 0
