"""Plain Parquet tables with atomic writes.

Every write goes to its own folder, ``<table>/<number>.<attempt>-<tag>``, and is committed once Spark
writes the ``_SUCCESS`` marker there. Nothing is overwritten or deleted, so a failed or interrupted write
leaves the table unchanged. If two writers run concurrently, readers see only one of them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharfinger.paths import make_folder, glob_paths, read_json, write_json_atomic
from wharfinger.run import new_id

PARTITION_COLUMN = "part"

_WRITE_DIR_GLOB = "[0-9]*-*"
_OPEN = f"{PARTITION_COLUMN}=open"
_SETTLED = f"{PARTITION_COLUMN}=settled"
_FINALIZED_MANIFEST = "_settled.json"

# On wide text tables, zstd level 1 alone is about as compact as dictionary encoding and writes 25% faster.
# Spark never reads the size statistics.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class TableWrite:
    """The output folder of one write. ``tag`` is an arbitrary label supplied by the writer."""

    number: int
    tag: str
    path: str

    @classmethod
    def at(cls, path: str) -> TableWrite:
        prefix, _, tag = path.rpartition("/")[2].partition("-")
        return cls(int(prefix.partition(".")[0]), tag, path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


@dataclass(frozen=True)
class _BaseTable:
    spark: SparkSession
    path: str

    def writes(self) -> list[TableWrite]:
        """List the committed writes, oldest first."""
        markers = self._glob(f"{_WRITE_DIR_GLOB}/_SUCCESS")
        return [
            TableWrite.at(marker.removesuffix("/_SUCCESS"))
            for marker in sorted(markers)
        ]

    def exists(self) -> bool:
        return bool(self.writes())

    def _glob(self, pattern: str) -> list[str]:
        return glob_paths(self.spark, f"{self.path}/{pattern}")

    def _next_folder(self, tag: str) -> str:
        next_number = 1 + max(
            (TableWrite.at(path).number for path in self._glob(_WRITE_DIR_GLOB)),
            default=0,
        )
        return f"{self.path}/{next_number:08d}.{new_id()[:8]}-{tag}"

    def _write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> str:
        df.write.mode("append").options(**WRITE_OPTIONS).partitionBy(
            *partition_by
        ).parquet(folder)
        return folder

    def _read(
        self, folders: Sequence[str], schema: StructType | str | None
    ) -> DataFrame:
        if schema is None:
            return self.spark.read.option("mergeSchema", len(folders) > 1).parquet(
                *folders
            )
        return self.spark.read.schema(schema).parquet(*folders)


class OverwriteTable(_BaseTable):
    """A table rewritten either in full or except for its finalized rows. Readers see the latest committed version."""

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), tag: str = "full"
    ) -> DataFrame:
        """Write ``df`` as a new version and return its rows as read back from the table."""
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        stored_df = self._read(
            [self._write(df, self._next_folder(tag), partition_by)], df.schema
        )
        return stored_df.select(df.columns) if partition_by else stored_df

    def revise(
        self, df: DataFrame, is_finalized: Column, base_version: TableWrite, tag: str
    ) -> DataFrame:
        """Write a version in which ``df`` replaces the open rows of ``base_version``, and return all its rows.

        Finalized rows are written only once. Later versions reference their folders in a manifest.
        """
        version = TableWrite.at(self._next_folder(tag))
        finalized_folders = [*self._settled(base_version), f"{version.name}/{_SETTLED}"]
        write_json_atomic(
            self.spark, f"{version.path}/{_FINALIZED_MANIFEST}", finalized_folders
        )
        for partition in (_OPEN, _SETTLED):
            make_folder(self.spark, f"{version.path}/{partition}")
        self._write(
            df.withColumn(
                PARTITION_COLUMN, F.when(is_finalized, "settled").otherwise("open")
            ),
            version.path,
            [PARTITION_COLUMN],
        )
        return self._read(self.folders(version), df.schema)

    def unsettled(self, version: TableWrite, schema: StructType) -> DataFrame:
        """Read the open rows that a revision of ``version`` must rewrite: all rows, unless it is itself a revision."""
        return self._read(self.folders(version)[:1], schema).select(schema.names)

    def folders(self, version: TableWrite | None = None) -> list[str]:
        """List the data folders of a version, defaulting to the latest."""
        version = version or self.latest()
        finalized_folders = [
            f"{version.path.removesuffix(version.name)}{folder}"
            for folder in self._settled(version)
        ]
        return (
            [f"{version.path}/{_OPEN}", *finalized_folders]
            if finalized_folders
            else [version.path]
        )

    def latest(self) -> TableWrite:
        writes = self.writes()
        if not writes:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return writes[-1]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return self._read(self.folders(), schema)

    def obsolete(self) -> list[str]:
        """List superseded folders, keeping the latest two versions' data for views and running queries."""
        retained = self.writes()[-2:]
        referenced = {
            folder.partition("/")[0]
            for version in retained
            for folder in self._settled(version)
        }
        older = [
            TableWrite.at(folder)
            for folder in self._glob(_WRITE_DIR_GLOB)
            if retained and folder < retained[0].path
        ]
        open_folders = [
            folder
            for version in older
            if version.name in referenced
            for folder in self._glob(f"{version.name}/{_OPEN}")
        ]
        return [
            version.path for version in older if version.name not in referenced
        ] + open_folders

    def _settled(self, version: TableWrite) -> list[str]:
        return (
            read_json(self.spark, f"{self.path}/{version.name}/{_FINALIZED_MANIFEST}")
            or []
        )


class AppendOnlyTable(_BaseTable):
    """An append-only table. Readers see all committed writes."""

    def writes(self) -> list[TableWrite]:
        """List the committed writes, oldest first, deduplicating concurrent attempts by tag."""
        first_write_by_tag = {}
        for write in super().writes():
            first_write_by_tag.setdefault(write.tag, write)
        return list(first_write_by_tag.values())

    def append(self, df: DataFrame, tag: str) -> DataFrame:
        """Append ``df`` and return its rows as stored. Each tag is written once, so retries are idempotent."""
        existing_paths = [write.path for write in self.writes() if write.tag == tag]
        return self._read(
            existing_paths or [self._write(df, self._next_folder(tag))], df.schema
        )

    def read(
        self,
        schema: StructType | None = None,
        writes: Sequence[TableWrite] | None = None,
    ) -> DataFrame:
        """Read all writes or only the given ones. Without a schema, their schemas are merged."""
        return self._read(
            [write.path for write in (self.writes() if writes is None else writes)],
            schema,
        )


class PartitionedTable(_BaseTable):
    """A table whose writes atomically replace a set of partitions. Readers see the latest version of each."""

    def replace_parts(
        self, df: DataFrame, parts: Collection[str], rebalance: bool = True
    ) -> None:
        """Replace the partitions in ``parts`` with the rows of ``df``, split by the string ``PARTITION_COLUMN``.

        Partitions with no rows become empty. Disable ``rebalance`` if ``df`` comes straight from an even shuffle.
        """
        folder = self._next_folder("parts")
        for partition in parts:
            make_folder(self.spark, f"{folder}/{PARTITION_COLUMN}={partition}")
        self._write(
            df.hint("rebalance", PARTITION_COLUMN) if rebalance else df,
            folder,
            [PARTITION_COLUMN],
        )

    def read(
        self, schema: StructType | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read all partitions or only the given ones, without ``PARTITION_COLUMN``."""
        return self._read(self.folders(parts), schema)

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """List the latest folder of every partition, or of the given ones."""
        return [
            versions[-1]
            for partition, versions in self._copies().items()
            if parts is None or partition in parts
        ]

    def obsolete(self) -> list[str]:
        """List each partition's versions except the latest two, which running queries may still use."""
        return [
            folder for versions in self._copies().values() for folder in versions[:-2]
        ]

    def _copies(self) -> dict[str, list[str]]:
        committed_paths = {write.path for write in self.writes()}
        versions_by_partition = {}
        for folder in sorted(self._glob(f"{_WRITE_DIR_GLOB}/{PARTITION_COLUMN}=*")):
            write_path, _, partition = folder.rpartition(f"/{PARTITION_COLUMN}=")
            if write_path in committed_paths:
                versions_by_partition.setdefault(partition, []).append(folder)
        return versions_by_partition
