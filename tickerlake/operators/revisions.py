"""How a bar's values change across snapshot files, and what the raw table holds.

A (ticker, trade_date) arrives in many overlapping snapshot files.  These steps pick the first or the last
version of each bar in snapshot order, count versions, and compare the stored raw table with the newest
landed values.  Picking a version is a ``min``/``max`` of a struct that starts with the file's snapshot
key, so it is an ordinary partially aggregated ``groupBy`` on the bar's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import conform
from tickerlake.operators.ordering import with_position
from tickerlake.sources import wide

_VALUES = ("open_cents", "high_cents", "low_cents", "close_cents", "volume", "dividends", "stock_splits")


def without_repeats(landed_bars: DataFrame, catalog: DataFrame, newest: bool = False) -> DataFrame:
    """Landed rows, those that repeat in several files only from the oldest one, or with ``newest`` from the newest.

    These rows decide every bar's first (or latest) version, and overlapping files repeat most others.  Spark collapses
    repeats in a hash table while it scans, because ``file_order`` of the catalog is a plain number.  A ``min`` of a struct
    would first sort all rows of a scan task.  Rows of unknown files are left out.
    """
    files = catalog.select("file_id", "file_order")
    values = [c for c in schemas.LANDED_BAR_COLUMNS if c != "file_id"]
    chosen = (F.max if newest else F.min)("file_order").alias("file_order")
    held = landed_bars.join(files, "file_id").groupBy(*values).agg(chosen)
    return held.join(files, "file_order").select(*schemas.LANDED_BAR_COLUMNS)


def first_versions(valid: DataFrame) -> DataFrame:
    """First-write-wins: per key, the row of the earliest file; within it the smallest close, volume,
    open, high, low.  Columns of the raw table plus ``file_id`` and ``snap_key``."""
    best = F.min(
        F.struct(
            F.col("snap_key"),
            F.col("close_cents"),
            F.col("volume"),
            F.col("open_cents"),
            F.col("high_cents"),
            F.col("low_cents"),
            F.col("dividends"),
            F.col("stock_splits"),
            F.col("ingested_at"),
            F.col("file_id"),
        )
    ).alias("b")
    return valid.groupBy("ticker", "trade_date").agg(best).select(
        "ticker",
        "trade_date",
        *[F.col(f"b.{c}").alias(c) for c in (*schemas.RAW_PRICE_COLUMNS, "volume", "dividends", "stock_splits", "ingested_at")],
        F.col("b.file_id").alias("file_id"),
        F.col("b.snap_key").alias("snap_key"),
    ).select(*schemas.RAW_COLUMNS, "file_id", "snap_key")


def latest_versions(valid: DataFrame) -> DataFrame:
    """Per key, the row of the latest file in snapshot order; within it the smallest close, then volume.

    Remaining ties go to the smallest open, high, low, dividends and splits (a missing dividend or split
    first), so the choice never depends on how rows are partitioned.
    """
    order = F.struct(
        F.col("snap_key"),
        (-F.col("close_cents")).alias("c"),
        (-F.col("volume")).alias("v"),
        (-F.col("open_cents")).alias("o"),
        (-F.col("high_cents")).alias("h"),
        (-F.col("low_cents")).alias("l"),
        F.col("dividends").isNull().alias("d_missing"),
        (-F.col("dividends")).alias("d"),
        F.col("stock_splits").isNull().alias("s_missing"),
        (-F.col("stock_splits")).alias("s"),
    )
    payload = F.struct(*[F.col(c) for c in _VALUES], F.col("file_id"))
    return valid.groupBy("ticker", "trade_date").agg(F.max_by(payload, order).alias("b")).select(
        "ticker", "trade_date", F.col("b.file_id").alias("file_id"), *[F.col(f"b.{c}").alias(c) for c in _VALUES]
    )


def merge_first_writes(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """The raw table after first-write-wins loading: stored rows unchanged, plus the first version of every
    key not yet stored.  Later files never change a stored or inserted row."""
    fresh = first_versions(valid).join(stored.select(*schemas.RAW_KEY), list(schemas.RAW_KEY), "left_anti")
    return stored.select(*schemas.RAW_COLUMNS).unionByName(fresh.select(*schemas.RAW_COLUMNS))


def bar_revisions(valid: DataFrame) -> DataFrame:
    """Bars with two or more distinct versions across files, with first and last close and volume.

    All rows of a bar move to one task, once.  Two distinct counts in one aggregate would move every row several times;
    sets do the same within the task, and hold no more than the files of a bar.
    """
    version = F.struct(*[F.col(c) for c in _VALUES])
    per_key = valid.repartition(*schemas.RAW_KEY).groupBy("ticker", "trade_date").agg(
        F.size(F.collect_set("file_id")).alias("files"),
        F.size(F.collect_set(version)).alias("versions"),
        F.min(F.struct("snap_key", "close_cents", "volume")).alias("first"),
        F.max(
            F.struct("snap_key", (-F.col("close_cents")).alias("neg_close"), (-F.col("volume")).alias("neg_volume"))
        ).alias("last"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        "ticker",
        "trade_date",
        F.col("files").cast("bigint").alias("files"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("first.close_cents").alias("first_close"),
        (-F.col("last.neg_close")).cast(schemas.PRICE).alias("last_close"),
        F.col("first.volume").alias("first_volume"),
        (-F.col("last.neg_volume")).alias("last_volume"),
    )


def version_history(valid: DataFrame) -> DataFrame:
    """Every version of every bar and the time it was current, so that past days can be seen as known then.

    Within a file the smallest close, then volume, open, high, low, dividends and splits speaks for a bar.  A
    version lasts from its first file until a file brings other values; a file without the bar ends none.  All steps group
    by bar, so that rows move once, when they are dealt by bar.
    """
    order = ("close_cents", "volume", "open_cents", "high_cents", "low_cents", "dividends", "stock_splits")
    by_bar = valid.repartition(*schemas.RAW_KEY)
    per_file = by_bar.groupBy("ticker", "trade_date", "snap_key").agg(F.min(F.struct(*order)).alias("bar"))
    files = Window.partitionBy("ticker", "trade_date").orderBy("snap_key")
    changed = per_file.withColumn("changed", (~F.col("bar").eqNullSafe(F.lag("bar").over(files))).cast("long"))
    numbered = changed.withColumn("version", F.sum("changed").over(files.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("ticker", "trade_date", "version").agg(
        F.min("snap_key").alias("first"), F.count(F.lit(1)).alias("files"), F.min("bar").alias("bar")
    )
    later = Window.partitionBy("ticker", "trade_date").orderBy("version")
    return versions.select(
        "ticker",
        "trade_date",
        "version",
        F.col("first.file_id").alias("first_file_id"),
        F.col("first.modified_at").alias("valid_from"),
        F.lead("first.modified_at").over(later).alias("valid_to"),
        "files",
        *[F.col(f"bar.{c}").alias(c) for c in _VALUES],
    )


def known_at_files(valid: DataFrame, landed_files: DataFrame) -> DataFrame:
    """For each file and ticker in it, the ticker's newest bar in any file up to this one, and that bar's final close.

    A file that holds the newest known date has it as its own newest, so one row per file and ticker is enough.  The
    newest bar so far is a running maximum.  It runs within each day of landing, and one row per ticker and day carries
    the days before, so that a ticker in every file never lies in one task.
    """
    # Of a file's newest date, the bar with the smallest close, then volume, speaks for it.
    bar = F.struct("trade_date", (-F.col("close_cents")).alias("negative_close"), (-F.col("volume")).alias("negative_volume"))
    newest = valid.groupBy("ticker", "snap_key").agg(F.max(bar).alias("bar"))
    version = F.struct("bar.trade_date", "snap_key", "bar.negative_close").alias("version")
    runs = newest.select("ticker", F.to_date("snap_key.modified_at").alias("landed"), "snap_key", version)
    days = runs.groupBy("ticker", "landed").agg(F.max("version").alias("version"))
    before = Window.partitionBy("ticker").orderBy("landed").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("ticker", "landed", F.max("version").over(before).alias("carried"))
    within = Window.partitionBy("ticker", "landed").orderBy("snap_key").rowsBetween(Window.unboundedPreceding, 0)
    known = runs.withColumn("version", F.max("version").over(within)).join(carried, ["ticker", "landed"])
    known = known.select("ticker", "snap_key.file_id", F.greatest("version", "carried").alias("known"))
    known = known.withColumn("trade_date", F.col("known.trade_date"))
    final = latest_versions(valid).select("ticker", "trade_date", F.col("close_cents").alias("final_close"))
    files = landed_files.select("file_id", "watchlist", F.col("modified_at").alias("known_at"))
    return known.join(final, ["ticker", "trade_date"]).join(files, "file_id").select(
        "file_id",
        "watchlist",
        "known_at",
        "ticker",
        "trade_date",
        F.col("known.snap_key.file_id").alias("source_file_id"),
        (-F.col("known.negative_close")).cast(schemas.PRICE).alias("known_close"),
        "final_close",
    )


def with_latest_values(raw: DataFrame, valid: DataFrame) -> DataFrame:
    """The raw table as if every bar had taken the prices and volume of its latest landed version."""
    corrected = (*schemas.RAW_PRICE_COLUMNS, "volume")
    latest = latest_versions(valid).select(*schemas.RAW_KEY, *[F.col(c).alias(f"latest_{c}") for c in corrected])
    restated = {c: F.coalesce(f"latest_{c}", c) for c in corrected}
    return raw.join(latest, list(schemas.RAW_KEY), "left").withColumns(restated).select(*schemas.RAW_COLUMNS)


def changed_company_days(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """Company-days whose close, volume, return or averages differ, with both sides' values."""
    compared = {
        "close": "close_rands", "volume": "volume", "return": "daily_return_pct", "ma_7_day": "ma_7_day", "ma_30_day": "ma_30_day"
    }

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*schemas.COMPANY_KEY, *[F.col(c).alias(f"{name}_{short}") for short, c in compared.items()])

    both = side(stored, "stored").join(side(restated, "restated"), list(schemas.COMPANY_KEY))
    same = F.lit(True)
    for short in compared:
        same = same & F.col(f"stored_{short}").eqNullSafe(F.col(f"restated_{short}"))
    values = [f"{name}_{short}" for short in compared for name in ("stored", "restated")]
    return both.where(~same).select(*schemas.COMPANY_KEY, *values)


def stale_stored_bars(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored bars whose prices or volume differ from the newest landed version of the same bar."""
    latest = latest_versions(valid)
    s = stored.alias("s")
    l = latest.alias("l")
    joined = s.join(l, (F.col("s.ticker") == F.col("l.ticker")) & (F.col("s.trade_date") == F.col("l.trade_date")))
    differs = None
    for c in ("open_cents", "high_cents", "low_cents", "close_cents", "volume"):
        d = ~F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}"))
        differs = d if differs is None else differs | d
    return joined.where(differs).select(
        F.col("s.ticker").alias("ticker"),
        F.col("s.trade_date").alias("trade_date"),
        F.col("s.close_cents").alias("stored_close"),
        F.col("l.close_cents").alias("latest_close"),
        F.col("s.volume").alias("stored_volume"),
        F.col("l.volume").alias("latest_volume"),
    )


def arrival_lag(valid: DataFrame) -> DataFrame:
    """Per bar, the first file that held it, when that file landed, and the days from trade date to then."""
    first = valid.groupBy("ticker", "trade_date").agg(F.min("snap_key").alias("k"))
    return first.select(
        "ticker",
        "trade_date",
        F.col("k.file_id").alias("first_file_id"),
        F.col("k.modified_at").alias("first_seen"),
        F.datediff(F.to_date(F.col("k.modified_at")), F.col("trade_date")).cast("int").alias("lag_days"),
    )


def ticker_gaps(raw: DataFrame) -> DataFrame:
    """Per ticker, trading days missing between its first and last bar.

    The trading calendar is every date on which any ticker has a row.  Each calendar date gets its
    position (a dense rank over the distinct dates: one row per calendar day), and a ticker's missing days
    are the calendar positions its span covers minus its own rows.
    """
    calendar = with_position(raw.select("trade_date").distinct(), ["trade_date"], "pos")
    spans = raw.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
    )
    first = calendar.select(F.col("trade_date").alias("first_date"), F.col("pos").alias("first_pos"))
    last = calendar.select(F.col("trade_date").alias("last_date"), F.col("pos").alias("last_pos"))
    joined = spans.join(first, "first_date").join(last, "last_date")
    return joined.select(
        "ticker",
        "first_date",
        "last_date",
        F.col("bars").cast("bigint").alias("bars"),
        (F.col("last_pos") - F.col("first_pos") + 1 - F.col("bars")).cast("bigint").alias("missing_days"),
    )


def corporate_actions(raw: DataFrame) -> DataFrame:
    """Raw rows carrying a dividend or a split (non-NULL, non-zero)."""
    def has(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != 0)

    return raw.where(has("dividends") | has("stock_splits")).select(
        "ticker", "trade_date", "close_cents", "dividends", "stock_splits"
    )


def count_distinct_per_day(valid: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Valid rows per trade date and a HyperLogLog++ estimate of the distinct tickers that day."""
    return valid.groupBy("trade_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("ticker", rsd=relative_error).cast("bigint").alias("tickers_approx"),
    )


def latest_downloaded(downloads: DataFrame) -> DataFrame:
    """The valid bar of each ticker and date from the download fetched last; of its repeats, the smallest close, then volume."""
    fetched = wide.long_bars(downloads).withColumn("bar_date", F.date_format("bar_date", "yyyy-MM-dd"))
    typed = conform.with_typed(fetched)
    valid = typed.where(conform.first_broken_rule(conform.rule_checks()).isNull())
    order = F.struct("fetched_at", "download_id", *[-F.col(c) for c in ("close_cents", "volume_n", "open_cents", "high_cents", "low_cents")])
    bar = F.struct("download_id", *schemas.RAW_PRICE_COLUMNS, F.col("volume_n").alias("volume"))
    return valid.groupBy("ticker", "trade_date").agg(F.max_by(bar, order).alias("bar")).select("ticker", "trade_date", "bar.*")


def reconcile_feeds(downloads: DataFrame, latest_landed: DataFrame) -> DataFrame:
    """Bars of the downloads' tickers and dates whose prices or volume differ between the feeds, or that one lacks."""
    compared = (*schemas.RAW_PRICE_COLUMNS, "volume")
    tickers = list(wide.ticker_columns(downloads).values())
    dates = downloads.select(F.to_date("bar_time").alias("trade_date")).distinct()
    landed = latest_landed.where(F.col("ticker").isin(tickers)).join(dates, "trade_date", "left_semi")
    left = latest_downloaded(downloads).select(*schemas.RAW_KEY, "download_id", F.struct(*compared).alias("downloaded"))
    right = landed.select(*schemas.RAW_KEY, "file_id", F.struct(*compared).alias("landed"))
    status = F.when(F.col("file_id").isNull(), "download_only").when(F.col("download_id").isNull(), "landed_only").otherwise("differs")
    return left.join(right, list(schemas.RAW_KEY), "full_outer").where(~F.col("downloaded").eqNullSafe(F.col("landed"))).select(
        "ticker",
        "trade_date",
        status.alias("status"),
        "download_id",
        "file_id",
        F.col("downloaded.close_cents").alias("download_close"),
        F.col("landed.close_cents").alias("landed_close"),
        F.col("downloaded.volume").alias("download_volume"),
        F.col("landed.volume").alias("landed_volume"),
    )
