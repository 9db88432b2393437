"""Warehouse tables stored as Parquet directories with one partition per load.

Keyed rows are appended under their load's id and never replaced: a load first leaves out every key that is
already stored, so running it again, or reusing its id, adds only what is missing.  Rows without a key
(quarantined ones) replace an earlier attempt of the same load, so their ids must be unique to a run.  The job
commit makes a write appear whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COLUMN = "load_id"


class Table:
    """A Parquet table at ``path`` with a fixed schema, appended to in loads."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stored_schema = T.StructType([*schema.fields, T.StructField(LOAD_COLUMN, T.StringType())])

    def create(self) -> Table:
        """Create the table directory if it does not exist yet (an existing table is left as it is)."""
        empty = self.spark.createDataFrame([], self._stored_schema)
        empty.write.mode("ignore").partitionBy(LOAD_COLUMN).parquet(self.path)
        return self

    def read(self, with_load: bool = False) -> DataFrame:
        df = self.spark.read.schema(self._stored_schema).parquet(self.path)
        return df if with_load else df.drop(LOAD_COLUMN)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rows in table order, sorted by trade date within each task so that Parquet row-group statistics
        let date-bounded reads skip most of a load."""
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        return typed.sortWithinPartitions("trade_date") if "trade_date" in self.schema.fieldNames() else typed

    def write_load(self, rows: DataFrame, load_id: str) -> None:
        """Write ``rows`` as load ``load_id``, replacing only an earlier attempt of the same load."""
        (
            self._clustered(rows)
            .withColumn(LOAD_COLUMN, F.lit(load_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_COLUMN)
            .parquet(self.path)
        )

    def replace(self, rows: DataFrame, load_id: str = "rebuild") -> None:
        """Replace the whole table with ``rows``."""
        (
            self._clustered(rows)
            .withColumn(LOAD_COLUMN, F.lit(load_id))
            .write.mode("overwrite")
            .partitionBy(LOAD_COLUMN)
            .parquet(self.path)
        )

    def append(self, rows: DataFrame, load_id: str) -> int:
        """Add ``rows``, whose keys must not be stored yet, and return how many there were."""
        written = Observation()
        counted = self._clustered(rows).observe(written, F.count(F.lit(1)).alias("rows"))
        counted.withColumn(LOAD_COLUMN, F.lit(load_id)).write.mode("append").partitionBy(LOAD_COLUMN).parquet(self.path)
        return int(written.get["rows"])
