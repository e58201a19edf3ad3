"""Read input tables from a folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharfinger import schemas
from wharfinger.feeds.spec import Feed
from wharfinger.paths import UNLIMITED_FILE_AGE, qualified_path
from wharfinger.sources.landing import LandingStream, LandingTable

# Cap the micro-batch size to limit the work lost to a failure while a stream catches up on a backlog.
BATCH_BYTES = 64 << 30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a folder that receives new files, as a stream."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    # Use a glob so that the path can be a single file; the streaming source otherwise requires a directory.
    folder, _, name = qualified_path(spark, path).rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=UNLIMITED_FILE_AGE, **rate_limit)
        .parquet(f"{folder}/{{{name}}}")
    )


@dataclass(frozen=True)
class TableFolder:
    """Reads landed files, saved API responses, and the raw tables and ledgers of earlier runs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def landing(self) -> LandingTable:
        return LandingTable(self._read("landed_files", schemas.LANDED_FILES_SCHEMA))

    def landing_stream(self) -> LandingStream:
        """Read the landed files in place as a stream."""
        return LandingStream(
            read_parquet_stream(
                self.spark, self.path("landed_files"), schemas.LANDED_FILES_SCHEMA
            ),
            LandingTable,
        )

    def ad_responses(self) -> DataFrame:
        return self._read("ad_responses", schemas.AD_RESPONSES_SCHEMA)

    def file_ledger(self, env: str) -> DataFrame:
        return self._read("file_ledger", schemas.FILE_LEDGER_SCHEMA).filter(
            F.col("env") == env
        )

    def date_ledger(self) -> DataFrame:
        return self._read("date_ledger", schemas.DATE_LEDGER_SCHEMA)

    def raw(self, feed: Feed) -> DataFrame:
        return self._read(feed.raw_table, feed.raw_schema)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
