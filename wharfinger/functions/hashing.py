"""Row hashes and version IDs for change history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharfinger.functions.sql import column_array


def row_hash(columns: Sequence[str]) -> Column:
    """Return the hex MD5 of string columns joined by ``|``, treating nulls as empty strings.

    The separator is not escaped, to keep hashes compatible with existing history tables.
    """
    return F.expr(f"md5(array_join({column_array(columns)}, '|', ''))")


def version_id(key: str, valid_from: str) -> Column:
    """Return the hex MD5 of an entity key, ``|`` and a TIMESTAMP_NTZ formatted as ``yyyy-MM-dd HH:mm:ss``."""
    return F.expr(f"md5({key} || '|' || left(string({valid_from}), 19))")
