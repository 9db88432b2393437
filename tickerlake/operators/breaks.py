"""Periods of steady trading volume: where a company's liquidity changed for good rather than for a day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Costs closer than this share of a series' whole spread count as equal.
TOLERANCE = 1e-12


def best_cuts(x: np.ndarray, penalty: float) -> list[int]:
    """Where to cut ``x`` so that squared distances from the parts' means, plus ``penalty`` a cut, are least.

    Of equally cheap divisions the one with the fewest cuts wins, then the one whose first differing cut comes first.
    Works from the end: the best division from each place on follows from those of all later places.
    """
    size, x = len(x), x - x[0]
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    equal = TOLERANCE * squares[-1]
    cost, cuts, following = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    cost[size], cuts[size] = -penalty, -1  # the last part ends without a cut
    for start in range(size - 1, -1, -1):
        stops = np.arange(start + 1, size + 1)
        own = squares[stops] - squares[start] - (sums[stops] - sums[start]) ** 2 / (stops - start)
        total = own + penalty + cost[stops]
        least = stops[total <= total.min() + equal]
        stop = least[np.argmin(cuts[least])]
        cost[start], cuts[start], following[start] = total[stop - start - 1], cuts[stop] + 1, stop
    found, place = [], following[0]
    while place < size:
        found.append(int(place))
        place = following[place]
    return found


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("trade_date", ignore_index=True)
    x = np.log1p(days["volume"].clip(lower=0).to_numpy(float))
    noise = float(np.mean(np.diff(x) ** 2)) / 2 if len(x) > 1 else 0.0
    edges = [0, *best_cuts(x, 3 * noise * np.log(len(x))), len(x)]
    rows = [
        (days["ticker"][0], n, days["trade_date"][a], days["trade_date"][b - 1], b - a, float(days["volume"][a:b].mean()))
        for n, (a, b) in enumerate(zip(edges, edges[1:]), 1)
    ]
    return pd.DataFrame(rows, columns=["ticker", "period", "first_date", "last_date", "days", "avg_volume"])


def volume_breaks(company_daily: DataFrame) -> DataFrame:
    """Each company's history split into periods of steady volume, judged by ln(1 + volume).

    A cut has to pay for three times the day-to-day noise, times the log of the history's length.  A group is one company's
    trading days, so it has at most one row for each date.
    """
    schema = "ticker string, period long, first_date date, last_date date, days long, avg_volume double"
    return company_daily.select("ticker", "trade_date", "volume").groupBy("ticker").applyInPandas(_periods, schema)
