"""The datasets every job derives from one folder of input tables.

``Inputs`` reads the landing zone (``landed_files``, ``landed_bars``, ``wide_downloads``), the stored raw
table (``stored_bars``) and the listings, and builds the shared derived plans lazily: conformed rows, the
first-write raw table, the rebuilt company_daily and sector_daily tables, and the per-file clean rows.
Nothing is computed until a job acts on a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import conform, dimension, indicators, revisions, sectors
from tickerlake.sources import landing, wide


class Inputs:
    def __init__(self, spark: SparkSession, tables_dir: str, ingested_at: Column | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.ingested_at = ingested_at if ingested_at is not None else conform.load_time()

    def table(self, name: str) -> DataFrame:
        return landing.read_table(self.spark, self.tables_dir, name)

    @cached_property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @cached_property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @cached_property
    def landed_bars(self) -> DataFrame:
        return self.table("landed_bars")

    @cached_property
    def stored_bars(self) -> DataFrame:
        return self.table("stored_bars").select(*schemas.RAW_COLUMNS)

    @cached_property
    def wide_downloads(self) -> DataFrame:
        return self.table("wide_downloads")

    @cached_property
    def companies(self) -> DataFrame:
        """Usable company dimension; evaluating it fails when a ticker is listed twice."""
        return dimension.usable_companies(self.listings)

    @cached_property
    def catalog(self) -> DataFrame:
        return landing.file_catalog(self.landed_files)

    @cached_property
    def ordered_catalog(self) -> DataFrame:
        return landing.file_catalog(self.landed_files, with_order=True)

    def conformed(self, with_order: bool = False) -> DataFrame:
        catalog = self.ordered_catalog if with_order else self.catalog
        return conform.conform_bars(self.landed_bars, catalog, self.ingested_at)

    @cached_property
    def valid(self) -> DataFrame:
        """Conformed landed rows that meet the raw table's contract, with their file's snapshot key."""
        return self.conformed().where("valid")

    @cached_property
    def oldest_valid(self) -> DataFrame:
        """Valid landed rows, repeated ones only from the oldest file that holds them."""
        return self._valid_once(newest=False)

    @cached_property
    def newest_valid(self) -> DataFrame:
        """Valid landed rows, repeated ones only from the newest file that holds them."""
        return self._valid_once(newest=True)

    def _valid_once(self, newest: bool) -> DataFrame:
        rows = revisions.without_repeats(self.landed_bars, self.ordered_catalog, newest)
        return conform.conform_bars(rows, self.catalog, self.ingested_at).where("valid")

    @cached_property
    def raw_table(self) -> DataFrame:
        """Stored raw rows plus the first landed version of every key not yet stored."""
        return revisions.merge_first_writes(self.stored_bars, self.oldest_valid)

    @cached_property
    def landed_raw_table(self) -> DataFrame:
        """First-write raw table built from the landed files alone (no previously stored rows)."""
        return revisions.first_versions(self.oldest_valid).select(*schemas.RAW_COLUMNS)

    @cached_property
    def company_daily(self) -> DataFrame:
        """company_daily rebuilt from the whole raw table: indicators see each ticker's full history."""
        return indicators.company_days(self.raw_table, self.companies, keys_unique=True)

    @cached_property
    def sector_daily(self) -> DataFrame:
        return sectors.sector_days(self.company_daily)

    def clean_files(self, newest_only: bool) -> DataFrame:
        """Company-day rows of each landed file cleaned on its own (indicators see only that file).

        Columns: the file's watch list, id, stamp and snapshot key, then the company_daily columns.
        """
        catalog = self.catalog
        if newest_only:
            catalog = catalog.join(landing.newest_files(self.landed_files).select("file_id"), "file_id", "left_semi")
        rows = self.conformed().join(catalog.select("file_id"), "file_id", "left_semi")
        rows = rows.where(F.col("trade_date").isNotNull())
        clean = indicators.company_days(rows, self.companies, per=("file_id",))
        info = catalog.select("file_id", "watchlist", "stamp", "snap_key")
        return clean.join(info, "file_id").select("watchlist", "file_id", "stamp", "snap_key", *schemas.COMPANY_COLUMNS)


class CombinedInputs(Inputs):
    """Landed files and wide downloads as a single landing zone: each download is one more snapshot file.

    Both feeds number their files from the same range, so landed files take the even ids and downloads the odd ones.
    Files that tie in time, name and original id keep an order that way: the landed file comes first.
    """

    @cached_property
    def landed_files(self) -> DataFrame:
        return _share_ids(self.table("landed_files"), wide.as_landed_files(self.wide_downloads))

    @cached_property
    def landed_bars(self) -> DataFrame:
        return _share_ids(self.table("landed_bars"), wide.as_landed_bars(self.wide_downloads))


def _share_ids(landed: DataFrame, downloaded: DataFrame) -> DataFrame:
    even = landed.withColumn("file_id", F.col("file_id") * 2)
    return even.unionByName(downloaded.withColumn("file_id", F.col("file_id") * 2 + 1))
