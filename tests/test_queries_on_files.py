"""Check file-reading queries against a pure Python reference parser and a row-by-row replay."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from hashlib import md5

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows
from tests.support.delivered import COLUMNS, NULL_TOKENS, RAW_TABLES
from tests.support.made_up import RUN_TIME
from tests.support.plain_files import ENTITY_KEYS, ParsedFile, read_file
from wharfinger.queries import file_steps, files, files_sql, readership_sql, receivables

LOAD_TIMESTAMP = "2025-11-10 16:00:00.000000+00:00"
LINEAGE_COLUMNS = ("last_updated_datetime", "source_file", "row_idx")
READERSHIP_TARGETS = tuple("abcde")
MISSED_DAYS = ("20251031", *map(str, range(20251101, 20251111)))


class ExpectedData:
    """Parsed landing files and stored tables used to compute expected query results."""

    def __init__(self, duck):
        self.duck = duck
        listing = self.select(
            f"FROM ({files_sql.LISTING}) NATURAL JOIN landed_files WHERE target IS NOT NULL"
        )
        self.files = [read_file(entry, entry["content"]) for entry in listing]

    def select(self, sql: str) -> list[dict]:
        return self.duck.sql(sql).to_arrow_table().to_pylist()

    def readable(self, *targets: str) -> list[ParsedFile]:
        return [file for file in self.files if file.readable and file.target in targets]

    def unlogged(self, *targets: str) -> list[ParsedFile]:
        return [
            file for file in self.readable(*targets) if file.listed["logged_at"] is None
        ]

    def pending(self, *targets: str) -> list[ParsedFile]:
        return [file for file in self.unlogged(*targets) if file.listed["is_recent"]]

    def stored(self, target: str) -> list[dict]:
        return self.select(f"FROM {RAW_TABLES[target]}")

    def new(self, target: str, name_filters=("",)) -> list[dict]:
        matching_files = [
            file
            for file in self.pending(target)
            if any(token in file.name for token in name_filters)
        ]
        return [
            row | {"last_updated_datetime": LOAD_TIMESTAMP}
            for file in matching_files
            for row in file.loaded_rows()
        ]


def select_values(row: dict, *columns: str) -> list:
    return [row[column] for column in columns]


def feed_values(row: dict, target: str) -> list:
    values = select_values(row, *COLUMNS[target])
    return [*values[:14], values[14:]] if target == "Transaction" else values


def parse_extraction_time(row: dict) -> datetime:
    return (
        datetime.strptime(row["extraction_date"], "%d/%m/%Y %H:%M:%S")
        if row["extraction_date"]
        else datetime.min
    )


def latest_by_key(rows: list[dict], key) -> dict:
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            parse_extraction_time(row),
            *select_values(row, *LINEAGE_COLUMNS[:2]),
            -row["row_idx"],
        ),
    )
    return {key(row): row for row in sorted_rows}


def in_scope(rows, target: str) -> list[dict]:
    return [
        row
        for row in rows
        if target == "Actions"
        or (row["technical_payment_center_code"] or "").endswith("-PB")
    ]


def get_current_rows(rows: list[dict], target: str) -> list[dict]:
    return in_scope(
        latest_by_key(rows, lambda row: row[ENTITY_KEYS[target]]).values(), target
    )


def replay_history(rows: list[dict], target: str) -> dict[str, list[list]]:
    """Build each entity's SCD Type 2 history by applying the rows in order."""
    history, key = {}, ENTITY_KEYS[target]
    for row in rows:
        if row[key] is None or row["extraction_date"] is None:
            continue
        tracked_values = [
            row[name] or ""
            for name in COLUMNS[target]
            if name not in (key, "extraction_date")
        ]
        row_hash = md5("|".join(tracked_values).encode()).hexdigest()
        extracted_at = parse_extraction_time(row)
        versions = history.setdefault(row[key], [])
        if versions and versions[-1][0] == row_hash:
            continue
        if versions:
            versions[-1][-1] = extracted_at
        version_id = md5(f"{row[key]}|{extracted_at}".encode()).hexdigest()
        versions.append(
            [
                row_hash,
                extracted_at,
                *feed_values(row, target)[1:],
                row[LINEAGE_COLUMNS[0]],
                version_id,
                extracted_at,
                extracted_at,
                None,
            ]
        )
    return history


def daily_history(data: ExpectedData, target: str) -> dict[str, list[list]]:
    stored_rows = data.stored(target)
    return replay_history(
        get_current_rows(stored_rows, target)
        + get_current_rows(stored_rows + data.new(target), target),
        target,
    )


def daily_versions(data: ExpectedData, target: str) -> list:
    return [
        version
        for versions in daily_history(data, target).values()
        for version in versions
    ]


def backfilled_versions(data: ExpectedData, target: str) -> list:
    stored_rows = data.stored(target)
    key = ENTITY_KEYS[target]
    watermarks = {
        entity: parse_extraction_time(row)
        for entity, row in latest_by_key(stored_rows, lambda row: row[key]).items()
    }
    newer_rows = [
        row
        for row in data.new(target, MISSED_DAYS)
        if parse_extraction_time(row) > watermarks.get(row[key], datetime.min)
    ]
    backfill_rows = in_scope(
        latest_by_key(
            newer_rows, lambda row: (row[key], parse_extraction_time(row))
        ).values(),
        target,
    )
    return [
        version
        for versions in replay_history(
            get_current_rows(stored_rows, target) + backfill_rows, target
        ).values()
        for version in versions
    ]


def full_versions(rows: list[dict], target: str):
    key = ENTITY_KEYS[target]
    snapshot_rows = in_scope(
        latest_by_key(
            rows, lambda row: (row[key], parse_extraction_time(row))
        ).values(),
        target,
    )
    for entity, versions in replay_history(snapshot_rows, target).items():
        yield from (
            (target, entity, *version[-2:], version[0], version[-4], version[-5])
            for version in versions
        )


def has_valid_timestamps(file: ParsedFile) -> bool:
    try:
        return all(parse_extraction_time(row) for row in file.rows())
    except ValueError:
        return False


def versions_after_loading(data: ExpectedData, reload_corrections: bool):
    """Yield the full transaction and action histories after loading either the new or the corrected valid files."""

    def should_load(file: ParsedFile) -> bool:
        logged_at, modified_at = select_values(file.listed, "logged_at", "modified_at")
        return (
            logged_at and modified_at and modified_at > logged_at
            if reload_corrections
            else logged_at is None
        )

    for target in ("Transaction", "Actions"):
        files_to_load = {
            file.name: file
            for file in data.readable(target)
            if should_load(file) and has_valid_timestamps(file)
        }
        stored_rows = [
            row
            for row in data.stored(target)
            if not (reload_corrections and row["source_file"] in files_to_load)
        ]
        new_rows = [
            row | {LINEAGE_COLUMNS[0]: LOAD_TIMESTAMP}
            for file in files_to_load.values()
            for row in file.loaded_rows()
        ]
        yield from full_versions(stored_rows + new_rows, target)


def loaded_rows(data: ExpectedData, target: str) -> list:
    return [
        feed_values(row, target) + select_values(row, *LINEAGE_COLUMNS)
        for row in data.new(target)
    ]


def expected_feed_rows(
    data: ExpectedData, target: str, get_rows=ParsedFile.rows
) -> list:
    return [
        feed_values(row, target) + select_values(row, *LINEAGE_COLUMNS[1:])
        for file in data.readable(target)
        for row in get_rows(file)
    ]


def expected_kpi_table(data: ExpectedData):
    for row in data.stored("KPI") + data.new("KPI"):
        extra_columns = row.keys() - {
            *COLUMNS["KPI"],
            *LINEAGE_COLUMNS,
            "batch_id",
            "key",
        }
        extra_values = sorted(
            f"{name}={row[name]}" for name in extra_columns if row[name] is not None
        )
        yield *feed_values(row, "KPI"), extra_values, *select_values(
            row, *LINEAGE_COLUMNS
        )


def expected_kpi_records(data: ExpectedData):
    extra_columns = sorted(
        {name for file in data.readable("KPI") for name in file.names}
        - set(COLUMNS["KPI"])
    )
    for file in data.readable("KPI"):
        yield from (
            [
                row.get(name)
                for name in (*COLUMNS["KPI"], *extra_columns, *LINEAGE_COLUMNS[1:])
            ]
            for row in file.rows()
        )


def expected_receivables_table_sizes(data: ExpectedData):
    def compute_counts(rows: list[dict], target: str) -> tuple:
        entities = {row[ENTITY_KEYS[target]] for row in rows} - {None}
        return (
            len(rows),
            len(entities),
            sum(row[LINEAGE_COLUMNS[0]] == LOAD_TIMESTAMP for row in rows),
        )

    yield "kpi", *compute_counts(data.stored("KPI") + data.new("KPI"), "KPI")
    for table_name, target in {
        "transactions": "Transaction",
        "actions": "Actions",
    }.items():
        rows, history = data.stored(target) + data.new(target), daily_history(
            data, target
        )
        load_timestamps = [
            version[-5] for versions in history.values() for version in versions
        ]
        yield table_name, *compute_counts(rows, target)
        yield f"{table_name}_current", *compute_counts(
            get_current_rows(rows, target), target
        )
        yield f"{table_name}_history", len(load_timestamps), len(
            history
        ), load_timestamps.count(LOAD_TIMESTAMP)


def expected_readership_day_counts(data: ExpectedData):
    time_columns = (
        "transaction_date",
        "viewed_datetime",
        "date_time_read",
        "event_date",
        "viewed_date",
    )
    for feed, time_column in zip(READERSHIP_TARGETS, time_columns):
        schema = data.duck.sql(f"FROM raw_reads_{feed} LIMIT 0").to_arrow_table().schema
        data.duck.register(
            f"grown_{feed}",
            pa.Table.from_pylist(data.stored(feed) + data.new(feed), schema),
        )
        model_rows = data.select(
            getattr(readership_sql, f"MODEL_READERSHIP_{feed.upper()}").replace(
                "raw_reads_", "grown_"
            )
        )
        counts = Counter(
            (
                row[time_column] and row[time_column].date(),
                [*row.values()][-1] == LOAD_TIMESTAMP,
            )
            for row in model_rows
        )
        yield from {
            (feed, day, counts[day, False] + counts[day, True], counts[day, True])
            for day, _ in counts
        }


def expected_header_differences(data: ExpectedData):
    for file in data.readable(*COLUMNS.keys() - {"b"}):
        table_columns, file_columns = COLUMNS[file.target], [
            name for name in file.names if name is not None
        ]
        column_pairs = zip(
            [name for name in file_columns if name in table_columns],
            [name for name in table_columns if name in file_columns],
        )
        schema_drift = {
            name: "moved"
            for name, expected_name in column_pairs
            if name != expected_name
        }
        schema_drift |= dict.fromkeys(
            set(table_columns) - set(file_columns), "missing"
        ) | dict.fromkeys(set(file_columns) - set(table_columns), "extra")
        headers = dict(zip(file.names, file.headings))
        yield from (
            (file.listed["file_id"], file.target, name, drift, headers.get(name))
            for name, drift in schema_drift.items()
        )


def expected_duplicate_records(data: ExpectedData):
    for file in data.readable(*ENTITY_KEYS):
        for group in file.groups():
            has_conflict = (
                len({tuple(select_values(row, *file.names)) for row in group}) > 1
            )
            for row in group if len(group) > 1 else ():
                yield file.name, row["row_idx"], file.target, *row["key"], len(
                    group
                ), row is group[0], has_conflict


def expected_duplicate_counts(data: ExpectedData):
    for file in data.readable(*ENTITY_KEYS):
        sizes = [len(group) for group in file.groups()]
        yield file.name, file.target, sum(sizes), sum(sizes) - sizes.count(1), sum(
            sizes
        ) - len(sizes), len(sizes)


def expected_key_violations(data: ExpectedData):
    def is_valid_timestamp(text: str) -> bool:
        try:
            return (
                bool(datetime.strptime(text, "%d/%m/%Y %H:%M:%S"))
                and text.count(" ") == 1
            )
        except ValueError:
            return False

    for file in data.readable(*ENTITY_KEYS):
        for row in file.rows():
            timestamp, key = row["key"]
            violations = {
                "null_key": key is None,
                "null_date": timestamp is None,
                "bad_date": timestamp and not is_valid_timestamp(timestamp),
            }
            yield from (
                (file.name, row["row_idx"], rule, file.target, timestamp, key)
                for rule in violations
                if violations[rule]
            )


def expected_corrected_files(data: ExpectedData):
    stored_by_file = {}
    for row in data.stored("Transaction"):
        stored_by_file.setdefault(row["source_file"], set()).add(
            tuple(select_values(row, *COLUMNS["Transaction"]))
        )
    for file in data.readable("Transaction"):
        old_rows = stored_by_file.get(file.name, set())
        new_rows = {
            tuple(select_values(row, *COLUMNS[file.target]))
            for row in file.loaded_rows()
        }
        logged_at, modified_at = select_values(file.listed, "logged_at", "modified_at")
        if (
            logged_at
            and modified_at
            and modified_at > logged_at
            and new_rows != old_rows
        ):
            yield file.name, len(old_rows & new_rows), len(old_rows - new_rows), len(
                new_rows - old_rows
            )


def expected_ingested_reads(data: ExpectedData):
    output_columns = {
        "a": ("contributor_provided_id", "title", "transaction_date"),
        "b": ("raw_doc_id", "title", "viewed_datetime"),
        "c": ("doc_id_contributor", "report_title", "datetime_read"),
        "d": ("doc_id", "headline", "event_date"),
        "e": ("local_doc_id", "headline", "viewed_date"),
    }
    for file in data.unlogged(*READERSHIP_TARGETS):
        yield from (
            (
                file.target,
                *select_values(row, *LINEAGE_COLUMNS[1:], *output_columns[file.target]),
            )
            for row in file.loaded_rows()
        )


def expected_ingested_extracts(data: ExpectedData):
    for file in data.unlogged(*ENTITY_KEYS):
        yield from (
            (file.name, row["row_idx"], file.target, *row["key"])
            for row in file.loaded_rows()
        )


def numbered_records(data: ExpectedData, *targets: str):
    return [
        (file, row_idx, fields)
        for file in data.readable(*targets)
        for row_idx, fields in enumerate(file.records, 1)
    ]


def count_occurrences(values) -> list:
    return [(*value, count) for value, count in Counter(values).items()]


def expected_raw_table_d(data: ExpectedData):
    new_rows = [
        row | {LINEAGE_COLUMNS[0]: LOAD_TIMESTAMP}
        for file in data.unlogged("d")
        for row in file.rows()
    ]
    return [
        select_values(row, *COLUMNS["d"], *LINEAGE_COLUMNS)
        for row in data.stored("d") + new_rows
    ]


def expected_ledger_with_feed_a(data: ExpectedData):
    yield from data.select(
        "SELECT * EXCLUDE (batch_id) FROM file_ledger WHERE env = 'prod'"
    )
    for file in data.unlogged("a"):
        yield file.name, "a", file.listed["folder_name"], "prod", file.listed[
            "modified_at"
        ], RUN_TIME


@pytest.fixture(scope="session")
def given(duck) -> ExpectedData:
    return ExpectedData(duck)


@pytest.mark.parametrize("query", [files.file_validation])
def test_file_validation_reports_record_counts_or_failure_reason(result, given):
    def count_records(file: ParsedFile) -> list:
        counts = [
            len(file.records),
            sum(map(file.is_short, file.records)),
            sum(map(file.is_long, file.records)),
        ]
        return counts if file.readable else [None] * 3

    expected = [
        (
            file.listed["file_id"],
            file.name,
            file.target,
            file.readable,
            *count_records(file),
        )
        for file in given.files
    ]
    assert_same_rows(result.drop_columns("reason"), expected)
    assert all(
        row["reason"] is None if row["readable"] else row["reason"]
        for row in result.to_pylist()
    )


@pytest.mark.parametrize("query", [file_steps.unreadable_files])
def test_rejects_exactly_the_unreadable_files(result, given):
    assert_same_rows(
        result.select(["file_id"]),
        [[file.listed["file_id"]] for file in given.files if not file.readable],
    )


@pytest.mark.parametrize("query", [receivables.job_receivables_dev])
def test_dev_run_logs_files_missing_from_dev_ledger(result, given):
    logged_files = given.select(
        "SELECT file_name FROM file_ledger WHERE env = 'dev' AND feed = 'receivables'"
    )
    expected = [
        (
            file.name,
            file.listed["folder_name"],
            "dev",
            file.listed["modified_at"],
            RUN_TIME,
            file.target,
            len(file.groups()),
        )
        for file in given.readable(*ENTITY_KEYS)
        if "202510" in file.name
        and file.listed["is_recent"]
        and {"file_name": file.name} not in logged_files
    ]
    assert_same_rows(result.drop_columns("batch_id"), expected)
    assert len(set(result["batch_id"].to_pylist()) - {None}) == min(len(expected), 1)
