"""Column names, keys and Spark types of the datasets the package reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)
ACTION = T.DecimalType(10, 4)
RETURN_PCT = T.DecimalType(8, 4)

# Raw price table: vendor values in cents, one row per (ticker, trade_date).
RAW_KEY = ("ticker", "trade_date")
RAW_PRICE_COLUMNS = ("open_cents", "high_cents", "low_cents", "close_cents")
RAW_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open_cents", PRICE),
        T.StructField("high_cents", PRICE),
        T.StructField("low_cents", PRICE),
        T.StructField("close_cents", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", ACTION),
        T.StructField("stock_splits", ACTION),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)
RAW_REQUIRED = ("ticker", "trade_date", *RAW_PRICE_COLUMNS, "volume")

# Company-day analytics table: prices in rands plus indicators.
COMPANY_KEY = ("ticker", "trade_date")
COMPANY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open_rands", PRICE),
        T.StructField("high_rands", PRICE),
        T.StructField("low_rands", PRICE),
        T.StructField("close_rands", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("daily_return_pct", RETURN_PCT),
        T.StructField("ma_7_day", PRICE),
        T.StructField("ma_30_day", PRICE),
    ]
)
COMPANY_COLUMNS = tuple(f.name for f in COMPANY_SCHEMA.fields)
COMPANY_REQUIRED = COMPANY_COLUMNS[:9]

# Sector-day analytics table.
SECTOR_KEY = ("sector", "trade_date")
SECTOR_SCHEMA = T.StructType(
    [
        T.StructField("sector", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("avg_daily_return_pct", RETURN_PCT),
        T.StructField("total_volume", T.LongType()),
        T.StructField("company_count", T.IntegerType()),
    ]
)
SECTOR_COLUMNS = tuple(f.name for f in SECTOR_SCHEMA.fields)
SECTOR_REQUIRED = ("sector", "trade_date")

# Longest text each table column may hold (VARCHAR widths of the warehouse tables).
MAX_TICKER_LENGTH = 20
MAX_NAME_LENGTH = 100
MAX_SECTOR_LENGTH = 50

# Landed vendor rows as read from a snapshot file.
LANDED_BAR_COLUMNS = (
    "file_id",
    "ticker",
    "bar_date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
)
LANDED_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "dividends", "stock_splits")
