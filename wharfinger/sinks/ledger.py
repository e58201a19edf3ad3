"""Raw tables and the ledgers that track what has been loaded into them.

A load appends its rows first and its ledger entries last, both under one load id. Rows become visible
only once their load is committed to the ledger. A run that fails in between therefore exposes nothing,
and the next run finds the same input still pending, so no row is lost or duplicated.

A load may also *withdraw* files, which logically deletes their earlier rows in the same commit. A
*compaction* rewrites the net result of several loads as one version, which is read instead of those loads.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wharfinger import schemas
from wharfinger.operators.joins import lookup_join
from wharfinger.paths import glob_paths, read_json, get_size_bytes, write_json_atomic
from wharfinger.run import Run, new_id
from wharfinger.sinks.tables import OverwriteTable, TableWrite
from wharfinger.sinks.warehouse import Warehouse

_COMPACTION_MANIFEST = "_loads.json"
_SOURCE_FILE_SCHEMA = StructType().add("source_file", StringType())

# Target and minimum size of compacted files. Files shrink toward the minimum if cores would otherwise be idle.
_FILE_BYTES, _LEAST_FILE_BYTES = 64 << 20, 1 << 20


def filter_unlogged(
    candidates_df: DataFrame, entries_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the candidates whose key has no ledger entry."""
    return lookup_join(candidates_df, entries_df, key, "left_anti", nulls_match=False)


def add_load_metadata(df: DataFrame, run: Run) -> DataFrame:
    """Add the load timestamp and batch id of ``run`` as columns."""
    return df.withColumns(
        {
            schemas.LOAD_TIMESTAMP_COLUMN: F.lit(run.load_stamp),
            "batch_id": F.lit(run.batch_id),
        }
    )


@dataclass(frozen=True)
class Ledger:
    """The record of one environment's committed loads, with access to their raw rows."""

    warehouse: Warehouse
    name: str
    schema: StructType
    run_time_column: str

    def entries(self) -> DataFrame:
        """Return this environment's entries. An inherited ledger may also contain those of other environments."""
        return self.warehouse.read_log(self.name, self.schema).filter(
            F.col("env") == self.warehouse.env
        )

    def begin(self, run: Run) -> LoadTransaction:
        """Start a load under a new id. The batch id is unsuitable because a retry may reuse it."""
        return LoadTransaction(self, run, new_id())

    def raw(self, table: str) -> RawTableSnapshot:
        """Return the current snapshot of a raw table."""
        warehouse = self.warehouse
        committed_ids = [write.tag for write in warehouse.log(self.name).writes()]
        compaction, compacted_ids = _get_latest_compaction(warehouse, table)
        if rolled_back_ids := set(compacted_ids) - set(committed_ids):
            raise RuntimeError(
                f"the loads {sorted(rolled_back_ids)} are compacted into {table}; withdraw their files instead"
            )
        appended, withdrawn = (
            {write.tag: write for write in warehouse.log(name).writes()}
            for name in (table, _get_withdrawals_table_name(table))
        )
        table_load_ids = {*compacted_ids, *appended, *withdrawn}
        load_ids = [tag for tag in committed_ids if tag in table_load_ids]
        return RawTableSnapshot(
            warehouse,
            table,
            load_ids,
            appended,
            withdrawn,
            compaction,
            frozenset(compacted_ids),
        )


@dataclass(frozen=True)
class RawTableSnapshot:
    """A point-in-time view of a raw table, unaffected by later commits.

    Attributes:
        loads: The ids of the committed loads that modified the table, in commit order.
        appended: The writes containing appended rows, by load id.
        withdrawn: The writes containing withdrawn file names, by load id.
        compaction: The version that supersedes the inherited rows and the ``compacted`` loads, if any.
    """

    warehouse: Warehouse
    name: str
    loads: Sequence[str]
    appended: Mapping[str, TableWrite]
    withdrawn: Mapping[str, TableWrite]
    compaction: TableWrite | None
    compacted: frozenset[str]

    def is_blank(self) -> bool:
        """Return whether no rows were ever stored, in which case the table has no schema of its own."""
        return not (
            self.compaction
            or self.name in self.warehouse.inherited
            or self.appended.keys() & self.loads
        )

    def read(self, schema: StructType | None) -> DataFrame:
        """Read the visible rows. Without a schema, the result has every column that was ever stored."""
        base_paths = (
            {self.name: self.compaction.path}
            if self.compaction
            else self.warehouse.inherited
        )
        load_ids = [tag for tag in self.loads if tag not in self.compacted]
        withdrawal_indexes = [
            index for index, tag in enumerate(load_ids) if tag in self.withdrawn
        ]
        # All rows loaded between two withdrawals are filtered by the same set of later withdrawals.
        segment_dfs = []
        for start, end in pairwise([0, *withdrawal_indexes, len(load_ids)]):
            writes = _get_writes_for_loads(load_ids[start:end], self.appended)
            if writes or self.name in base_paths or schema:
                df = replace(self.warehouse, inherited=base_paths).read_log(
                    self.name, schema, writes
                )
                segment_dfs.append(
                    self._without_files_of(
                        df, _get_writes_for_loads(load_ids[end:], self.withdrawn)
                    )
                )
            base_paths = {}
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), segment_dfs
        )

    def before(self, num_loads: int) -> RawTableSnapshot | None:
        """Return the snapshot after ``num_loads`` loads, if all later ones are append-only and not compacted."""
        later_ids = self.loads[num_loads:]
        if num_loads > len(self.loads) or any(
            tag in self.withdrawn or tag in self.compacted for tag in later_ids
        ):
            return None
        return replace(self, loads=self.loads[:num_loads])

    def added_by(self, load_ids: Sequence[str], schema: StructType) -> DataFrame:
        """Read the rows appended by the given loads."""
        return self.warehouse.log(self.name).read(
            schema, _get_writes_for_loads(load_ids, self.appended)
        )

    def compact(self, rows_match: Callable[[DataFrame, DataFrame], bool]) -> None:
        """Compact the table, committing the result only if ``rows_match`` confirms it equals the original.

        Each task concatenates some of the existing files, which avoids a shuffle and keeps adjacent rows together.
        """
        compaction_table = _get_compaction_table(self.warehouse, self.name)
        df = self.read(None)
        tag = new_id()
        if not rows_match(
            df, compaction_table.replace(df.coalesce(self._files_needed()), tag=tag)
        ):
            raise RuntimeError(
                f"the compacted {self.name} differs from the table, which stays as it was"
            )
        (version,) = (write for write in compaction_table.writes() if write.tag == tag)
        write_json_atomic(
            compaction_table.spark,
            f"{version.path}/{_COMPACTION_MANIFEST}",
            list(self.loads),
        )

    def _files_needed(self) -> int:
        spark = self.warehouse.spark
        base_path = (
            self.compaction.path
            if self.compaction
            else self.warehouse.inherited.get(self.name)
        )
        writes = _get_writes_for_loads(
            [tag for tag in self.loads if tag not in self.compacted], self.appended
        )
        paths = [
            *(glob_paths(spark, base_path) if base_path else ()),
            *(write.path for write in writes),
        ]
        total_bytes = sum(get_size_bytes(spark, path) for path in paths)
        return max(
            ceil(total_bytes / _FILE_BYTES),
            min(
                total_bytes // _LEAST_FILE_BYTES, spark.sparkContext.defaultParallelism
            ),
            1,
        )

    def _without_files_of(
        self, df: DataFrame, withdrawals: Sequence[TableWrite]
    ) -> DataFrame:
        if not withdrawals:
            return df
        withdrawn_df = self.warehouse.log(_get_withdrawals_table_name(self.name)).read(
            _SOURCE_FILE_SCHEMA, withdrawals
        )
        return lookup_join(
            df, withdrawn_df, _SOURCE_FILE_SCHEMA.names, "left_anti", nulls_match=False
        )


@dataclass(frozen=True)
class LoadTransaction:
    """A single load attempt: at most one append per table, followed by one commit."""

    ledger: Ledger
    run: Run
    load_id: str

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows with load metadata and return them as stored. Raw rows stay hidden until ``commit``."""
        return self.ledger.warehouse.log(table).append(
            add_load_metadata(df, self.run), self.load_id
        )

    def withdraw(self, table: str, files_df: DataFrame) -> None:
        """Mark a raw table's earlier rows from these ``file_name`` values for logical deletion on ``commit``."""
        self.append(
            _get_withdrawals_table_name(table),
            files_df.selectExpr("file_name AS source_file").hint("rebalance"),
        )

    def commit(self, loaded_df: DataFrame) -> DataFrame:
        """Write and return one ledger entry per row of ``loaded_df``, making the appended rows visible."""
        ledger, run = self.ledger, self.run
        metadata = {
            "env": ledger.warehouse.env,
            "batch_id": run.batch_id,
            ledger.run_time_column: run.at,
        }
        entries_df = loaded_df.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        ledger_table = ledger.warehouse.log(ledger.name)
        return ledger_table.append(
            entries_df.select(ledger.schema.names).hint("rebalance"), self.load_id
        )


def file_ledger(warehouse: Warehouse) -> Ledger:
    """Return the ledger of loaded files. A corrected file is not reloaded if its name is already logged."""
    return Ledger(
        warehouse, "file_ledger", schemas.FILE_LEDGER_SCHEMA, "current_time_utc"
    )


def date_ledger(warehouse: Warehouse) -> Ledger:
    """Return the ledger of loaded ad reports, tracked by account and date."""
    return Ledger(
        warehouse, "date_ledger", schemas.DATE_LEDGER_SCHEMA, "current_timestamp_utc"
    )


def find_obsolete_compactions(warehouse: Warehouse, table: str) -> list[str]:
    """List a raw table's compactions that are older than both the active one and its predecessor."""
    active, _ = _get_latest_compaction(warehouse, table)
    return [
        folder
        for folder in _get_compaction_table(warehouse, table).obsolete()
        if active and folder < active.path
    ]


def _get_withdrawals_table_name(table: str) -> str:
    return f"{table}_withdrawals"


def _get_writes_for_loads(
    load_ids: Sequence[str], writes: Mapping[str, TableWrite]
) -> list[TableWrite]:
    return [writes[tag] for tag in load_ids if tag in writes]


def _get_compaction_table(warehouse: Warehouse, table: str) -> OverwriteTable:
    return OverwriteTable(warehouse.spark, warehouse.path(f"compacted/{table}"))


def _get_latest_compaction(
    warehouse: Warehouse, table: str
) -> tuple[TableWrite | None, list[str]]:
    """Return the latest validated compaction and the ids of the loads it covers."""
    for version in reversed(_get_compaction_table(warehouse, table).writes()):
        if (
            load_ids := read_json(
                warehouse.spark, f"{version.path}/{_COMPACTION_MANIFEST}"
            )
        ) is not None:
            return version, load_ids
    return None, []
