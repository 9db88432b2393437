"""Conformance of landed vendor rows to the raw price table, and the table's contract.

The raw price table requires a ticker of at most 20 characters, a trade date, four prices and a volume that
fit their decimal and integer types; dividends and splits may be missing but must fit ``decimal(10,4)``.
``conform_bars`` types every landed row, records the first rule it breaks, and carries the snapshot-order
key of its file so that later steps can pick the first or last version of a bar inside a ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions import conform as cf

# Contract rules in the order a rejected row reports them (the first one it breaks).
RULE_ORDER = (
    "unknown_file",
    "null_ticker",
    "ticker_too_long",
    "bad_date",
    "null_price",
    "null_volume",
    "price_overflow",
    "volume_overflow",
    "action_overflow",
)

DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"


def load_time(text: str = DEFAULT_LOAD_TIME) -> Column:
    """The load-time stamp written to ``ingested_at``, a timestamp without zone."""
    return F.to_timestamp_ntz(F.lit(text))


def typed_columns(ingested_at: Column) -> list[Column]:
    """The raw table's typed columns computed from a landed row's vendor columns."""
    return [
        cf.iso_date(F.col("bar_date")).alias("trade_date"),
        cf.to_price(F.col("open")).alias("open_cents"),
        cf.to_price(F.col("high")).alias("high_cents"),
        cf.to_price(F.col("low")).alias("low_cents"),
        cf.to_price(F.col("close")).alias("close_cents"),
        cf.to_volume(F.col("volume")).alias("volume_n"),
        cf.to_action(F.col("dividends")).alias("dividends_n"),
        cf.to_action(F.col("stock_splits")).alias("stock_splits_n"),
        ingested_at.alias("ingested_at"),
    ]


def with_typed(rows: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Landed rows with their typed values alongside the original ones.

    The conversions are computed once in this projection; the contract rules below only test the
    resulting columns, so no conversion is evaluated twice.
    """
    return rows.select("*", *typed_columns(ingested_at if ingested_at is not None else load_time()))


def rule_checks(known_file: Column | None = None) -> dict[str, Column]:
    """One boolean per contract rule over a row of ``with_typed``."""
    prices = [("open", "open_cents"), ("high", "high_cents"), ("low", "low_cents"), ("close", "close_cents")]

    def overflowed(raw: str, typed: str) -> Column:
        return cf.present(F.col(raw)) & F.col(typed).isNull()

    checks = {
        "null_ticker": F.col("ticker").isNull(),
        "ticker_too_long": F.length("ticker") > schemas.MAX_TICKER_LENGTH,
        "bad_date": F.col("trade_date").isNull(),
        "null_price": _any(cf.missing(F.col(raw)) for raw, _ in prices),
        "null_volume": cf.missing(F.col("volume")),
        "price_overflow": _any(overflowed(raw, typed) for raw, typed in prices),
        "volume_overflow": overflowed("volume", "volume_n"),
        "action_overflow": overflowed("dividends", "dividends_n") | overflowed("stock_splits", "stock_splits_n"),
    }
    checks = {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}
    if known_file is not None:
        checks = {"unknown_file": ~known_file, **checks}
    return checks


def _any(conditions) -> Column:
    out = None
    for c in conditions:
        out = c if out is None else (out | c)
    return out


def first_broken_rule(checks: dict[str, Column]) -> Column:
    reason = F.lit(None).cast("string")
    for rule in reversed([r for r in RULE_ORDER if r in checks]):
        reason = F.when(checks[rule], F.lit(rule)).otherwise(reason)
    return reason


def check_bars(landed_bars: DataFrame, catalog: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Landed rows with their original columns, typed columns, snapshot key and first broken rule.

    ``catalog`` is ``sources.landing.file_catalog``; its ``snap_key`` (and ``file_order`` when present) is
    attached to each row.  ``conform_bars`` and ``quarantined`` are projections of this one pass.
    """
    cat_cols = ["file_id", "snap_key"] + (["file_order"] if "file_order" in catalog.columns else [])
    rows = landed_bars.join(catalog.select(*cat_cols).withColumn("_known", F.lit(True)), "file_id", "left")
    typed = with_typed(rows, ingested_at)
    return typed.withColumn("reason", first_broken_rule(rule_checks(F.col("_known").isNotNull())))


def conform_bars(landed_bars: DataFrame, catalog: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Type every landed row for the raw price table, repeats kept.

    Adds ``reason`` (first broken rule, NULL when none) and ``valid``.
    """
    return conformed_from_checked(check_bars(landed_bars, catalog, ingested_at))


def conformed_from_checked(rows: DataFrame) -> DataFrame:
    extra = [F.col("file_order")] if "file_order" in rows.columns else []
    return rows.select(
        "file_id",
        *extra,
        "snap_key",
        "ticker",
        "trade_date",
        "open_cents",
        "high_cents",
        "low_cents",
        "close_cents",
        F.col("volume_n").alias("volume"),
        F.col("dividends_n").alias("dividends"),
        F.col("stock_splits_n").alias("stock_splits"),
        "ingested_at",
        "reason",
        F.col("reason").isNull().alias("valid"),
    )


def conformed_output(conformed: DataFrame) -> DataFrame:
    """The public columns of conformed rows: file, order, typed raw columns and the valid flag."""
    return conformed.select("file_id", "file_order", *schemas.RAW_COLUMNS, "valid")


def quarantined(landed_bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every landed row the raw table cannot take, original values untouched, with the first rule it breaks."""
    return quarantined_from_checked(check_bars(landed_bars, catalog.select("file_id", "snap_key")))


def quarantined_from_checked(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNotNull()).select(*schemas.LANDED_BAR_COLUMNS, "reason")


def violation_counts(landed_bars: DataFrame) -> DataFrame:
    """Rows breaking each contract rule, per file and rule; a row may break several rules.

    One pre-aggregated pass counts all rules per file, then the counts are unpivoted, so the shuffle
    carries one row per file instead of one per violation.
    """
    checks = rule_checks()
    per_file = with_typed(landed_bars).groupBy("file_id").agg(
        *[F.count_if(cond).alias(rule) for rule, cond in checks.items()]
    )
    rules = list(checks)
    stacked = per_file.select(
        "file_id",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules])
        ).alias("v"),
    )
    return stacked.select("file_id", "v.rule", F.col("v.violations").cast("bigint").alias("violations")).where(
        F.col("violations") > 0
    )
