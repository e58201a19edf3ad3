"""The tables and views of one environment."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wharfinger.functions.sql import literal, quoted
from wharfinger.paths import escape_glob, glob_paths, qualified_path
from wharfinger.sinks.tables import (
    AppendOnlyTable,
    PartitionedTable,
    OverwriteTable,
    TableWrite,
)

PROD = "prod"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``<root>/<env>``, which isolates environments from each other.

    ``inherited`` maps the name of an append-only table (such as a raw table or ledger) or a history
    table to Parquet data from a legacy system. That data is read in place as the table's initial
    contents and is never modified.
    """

    spark: SparkSession
    root: str
    env: str = PROD
    inherited: Mapping[str, str] = field(default_factory=dict)
    view_database: str = "replica"

    def path(self, name: str) -> str:
        return f"{self.root}/{self.env}/{name}"

    def table(self, name: str) -> OverwriteTable:
        """Return a full-refresh table for a model or report."""
        return OverwriteTable(self.spark, self.path(f"tables/{name}"))

    def log(self, name: str) -> AppendOnlyTable:
        """Return an append-only table: a raw table, ledger or log of findings."""
        return AppendOnlyTable(self.spark, self.path(f"logs/{name}"))

    def partitioned(self, name: str) -> PartitionedTable:
        """Return a partitioned table maintained by a streaming job."""
        return PartitionedTable(self.spark, self.path(f"partitioned/{name}"))

    def read_log(
        self,
        name: str,
        schema: StructType | None,
        writes: Sequence[TableWrite] | None = None,
    ) -> DataFrame:
        """Read an append-only table's inherited rows, unioned with all its writes or only the given ones."""
        table = self.log(name)
        writes = table.writes() if writes is None else writes
        if name not in self.inherited:
            return table.read(schema, writes)
        reader = self.spark.read.option("mergeSchema", True)
        inherited_df = (reader if schema is None else reader.schema(schema)).parquet(
            self.inherited[name]
        )
        if not writes:
            return inherited_df
        return inherited_df.unionByName(
            table.read(schema, writes), allowMissingColumns=schema is None
        )

    def view_name(self, name: str) -> str:
        """Return the qualified view name of a published table."""
        return f"{quoted(self.view_database)}.{quoted(name)}"

    def publish(self, name: str) -> None:
        """Point the pass-through view ``<view_database>.<name>`` at a table's latest version."""
        self.publish_folders(name, self.table(name).folders())

    def publish_folders(
        self,
        name: str,
        folders: Sequence[str],
        columns: str = "*",
        condition: str = "true",
    ) -> None:
        """Point the view ``<view_database>.<name>`` at the selected rows and columns of a table's folders.

        This is a no-op outside production, because consumers only see production data.
        """
        if self.env != PROD or not folders:
            return
        location = literal(qualified_path(self.spark, self.path("views")))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.view_database)} LOCATION {location}"
        )
        root = posixpath.commonprefix(folders).rpartition("/")[0]
        relative_paths = ",".join(folder.removeprefix(f"{root}/") for folder in folders)
        path_glob = quoted(f"{escape_glob(root)}/{{{relative_paths}}}")
        query = f"SELECT {columns} FROM parquet.{path_glob} WHERE {condition}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name(name)} AS {query}")

    def obsolete_folders(self) -> list[str]:
        """List superseded table and partition versions. Jobs never delete, so pass these to your retention process."""
        table_classes = {"tables": OverwriteTable, "partitioned": PartitionedTable}
        return sorted(
            folder
            for subfolder, table_class in table_classes.items()
            for path in glob_paths(self.spark, self.path(f"{subfolder}/*"))
            for folder in table_class(self.spark, path).obsolete()
        )
