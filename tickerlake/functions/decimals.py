"""Exact decimal arithmetic with a single rounding step.

Spark's decimal division rounds its quotient to a scale chosen from the operand types, so dividing and then
rounding again can round twice.  These helpers use Spark's integral division (``div``), which is exact, to
round a quotient once, halves away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_decimal(c: Column) -> Column:
    return c.cast(T.DecimalType(38, 6))


def round_div(num: Column, den: Column, scale: int, to: T.DecimalType) -> Column:
    """``num / den`` rounded once to ``scale`` places, halves away from zero; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` may be decimals or integers with at most 6 fractional digits.
    """
    n = _as_decimal(num)
    d = _as_decimal(den)
    magnitude = F.call_function(
        "div", F.abs(n) * F.lit(2 * 10**scale) + F.abs(d), F.abs(d) * F.lit(2)
    )
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1)
    value = signed.cast(T.DecimalType(20, 0)) * unit
    return F.when(d != 0, value.cast(to))


def round_div_long(num: Column, den: Column) -> Column:
    """``num / den`` rounded to a whole number, halves away from zero, as a bigint; NULL when ``den`` is 0."""
    n = _as_decimal(num)
    d = _as_decimal(den)
    magnitude = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    return F.when(d != 0, F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude))


def round_div_units(num: Column, den: Column, scale: int, to: T.DecimalType) -> Column:
    """``num / den`` of two bigints, rounded to a whole number of units of ``10**-scale``, halves away from zero.

    The same as :func:`round_div` of the quotient, without arbitrary-precision arithmetic on every row.  Twice ``num``
    plus ``den`` must fit a bigint.
    """
    magnitude = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    return F.when(den != 0, (signed * F.lit(Decimal(1).scaleb(-scale))).cast(to))


def checked_return(value: Column, what: str) -> Column:
    """Cast a percentage return to ``decimal(8,4)``, failing the job when its magnitude reaches 10,000."""
    return F.when(
        F.abs(value) >= F.lit(10000),
        F.raise_error(F.concat(F.lit(f"{what}: return of 10,000% or more: "), value.cast("string"))),
    ).otherwise(value.cast(T.DecimalType(8, 4)))
