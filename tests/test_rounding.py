"""Rounding on whole numbers against exact fractions, and the number of shuffles that cleaning files takes."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.decimals import round_div_units
from tickerlake.operators import indicators


def test_units_round_halves_away_from_zero(spark):
    top = 2 * 10**18
    pairs = [(1, 2), (-1, 2), (1, -2), (3, 2), (5, 3), (-5, 3), (0, 7), (7, 0), (top, 10**12), (-top, 3 * 10**11), (None, 3)]
    rows = spark.createDataFrame(pairs, "num long, den long")
    got = rows.select("num", "den", round_div_units(F.col("num"), F.col("den"), 4, T.DecimalType(24, 4)).alias("value")).collect()
    for num, den, value in got:
        want = (Decimal(num) / den).quantize(Decimal(1), ROUND_HALF_UP).scaleb(-4) if num is not None and den else None
        assert value == want


def test_files_are_cleaned_after_one_shuffle(spark):
    bars = spark.createDataFrame([], f"file_id long, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.RAW_SCHEMA)}")
    companies = spark.createDataFrame([], "ticker string, company_name string, sector string")
    days = indicators.company_days(bars, F.broadcast(companies), per=("file_id",))
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
