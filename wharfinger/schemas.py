"""Table schemas shared by all feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOAD_TIMESTAMP_COLUMN = "last_updated_datetime"

# Composite key that identifies a raw row and defines load order.
LINEAGE_COLUMNS = (LOAD_TIMESTAMP_COLUMN, "source_file", "row_idx")
LOAD_COLUMNS = (*LINEAGE_COLUMNS, "batch_id")

_STRING = StringType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def raw_schema(columns: Sequence[str]) -> StructType:
    """Build a file feed's raw table schema: source columns as strings, followed by load metadata."""
    string_fields = dict.fromkeys(
        [*columns, LOAD_TIMESTAMP_COLUMN, "source_file"], _STRING
    )
    return _build_schema(**string_fields, row_idx=LongType(), batch_id=_STRING)


LANDED_FILES_SCHEMA = _build_schema(
    file_id=LongType(),
    feed=_STRING,
    folder_name=_STRING,
    file_name=_STRING,
    listed_time=_STRING,
    content=BinaryType(),
)

FILE_LEDGER_SCHEMA = _build_schema(
    file_name=_STRING,
    feed=_STRING,
    folder_name=_STRING,
    env=_STRING,
    batch_id=_STRING,
    file_last_modified_timestamp=TimestampType(),
    current_time_utc=TimestampType(),
)

AD_RESPONSES_SCHEMA = _build_schema(
    response_id=LongType(),
    account_id=LongType(),
    snapshot_date=DateType(),
    fetched_at=TimestampType(),
    status_code=IntegerType(),
    body=_STRING,
)

DATE_LEDGER_SCHEMA = _build_schema(
    account_id=LongType(),
    snapshot_date=DateType(),
    env=_STRING,
    batch_id=_STRING,
    current_timestamp_utc=TimestampType(),
)
