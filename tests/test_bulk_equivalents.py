"""Bulk Spark plans checked against brute-force versions computed in plain Python on small inputs."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

from pyspark.sql import functions as F

from tickerlake.operators.ordering import with_position
from tickerlake.plans import jobs
from tickerlake.plans.datasets import Inputs


def test_with_position_matches_sorted_enumeration(spark, data_root):
    files = spark.read.parquet(f"{data_root}/odd/landed_files.parquet")
    got = {r.file_id: r.pos for r in with_position(files, ["modified_at", "file_name", "file_id"], "pos").collect()}
    ordered = sorted(files.collect(), key=lambda r: (r.modified_at, r.file_name, r.file_id))
    assert got == {r.file_id: i + 1 for i, r in enumerate(ordered)}


def test_approximate_distinct_tickers_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    approx = {r.trade_date: (r.rows, r.tickers_approx) for r in jobs.approx_distinct_tickers(spark, tables).collect()}
    valid = Inputs(spark, tables).valid
    exact = {
        r.trade_date: (r.rows, r.n)
        for r in valid.groupBy("trade_date").agg(F.count("*").alias("rows"), F.count_distinct("ticker").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for day, (rows, n) in exact.items():
        assert approx[day][0] == rows
        assert abs(approx[day][1] - n) <= 0.05 * n


def test_approximate_quantiles_within_rank_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.sector: r for r in jobs.approx_return_quantiles(spark, tables).collect()}
    cd = Inputs(spark, tables).company_daily
    anchor = cd.agg(F.max("trade_date")).first()[0]
    rows = cd.where(F.col("trade_date") >= F.date_sub(F.lit(anchor), 30)).where("daily_return_pct is not null")
    values = defaultdict(list)
    for r in rows.select("sector", "daily_return_pct").collect():
        values[r.sector].append(float(r.daily_return_pct))
    assert set(got) == set(values)
    for sector, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sector].n == n
        for q, name in [(0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = got[sector][name]
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            target = math.ceil(q * n)
            assert lo <= hi, "percentile must be one of the values"
            assert min(abs(p - target) for p in range(lo, hi + 1)) <= 0.01 * n
