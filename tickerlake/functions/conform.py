"""Conversion of vendor values (text dates, float prices) to the raw price table's types.

Every conversion is a built-in expression, so it runs inside whole-stage code generation.  A value that is
missing, NaN or does not fit its target type becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas

# A trade date in a snapshot file is written as yyyy-MM-dd, nothing else.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` exactly (no trimming, no other layout); anything else is NULL.

    The pattern fixes the layout, so the plain string-to-date cast (which still rejects impossible dates
    such as 2023-02-30) gives the same result as a formatted parse at a fraction of its cost.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast(T.DateType()))


def missing(value: Column) -> Column:
    """True when a float cell is NULL or NaN."""
    return value.isNull() | F.isnan(value)


def present(value: Column) -> Column:
    return ~missing(value)


def nan_to_null(value: Column) -> Column:
    return F.when(present(value), value)


def to_price(value: Column) -> Column:
    """Cents as ``decimal(12,2)``, rounded half away from zero; NaN and overflow give NULL."""
    return nan_to_null(value).try_cast(schemas.PRICE)


def to_action(value: Column) -> Column:
    """Dividend or split ratio as ``decimal(10,4)``; NaN and overflow give NULL."""
    return nan_to_null(value).try_cast(schemas.ACTION)


def to_volume(value: Column) -> Column:
    """Share count rounded to a whole number, halves away from zero, as a bigint; overflow gives NULL."""
    return F.round(nan_to_null(value), 0).try_cast(T.LongType())


def listing_ticker(column_name: str) -> str:
    """Ticker of a wide-frame column: upper case, underscore as the venue dot (``cwzj_xj`` is ``CWZJ.XJ``)."""
    return column_name.upper().replace("_", ".")
