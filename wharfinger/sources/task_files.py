"""File system access from Python tasks via PyArrow: local and mounted folders, HDFS, S3, GCS and Azure."""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDER_ENTRY_TYPE = pa.struct(
    {"name": pa.string(), "length": pa.int64(), "millis": pa.int64()}
)


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and path."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?:([\w+.-]+):(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme) or 'file'}://{authority}{quote(uri_path)}"
    )


def list_mounted_files(
    folder: str, size: int, _batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List a folder mounted on the executor, like ``paths.list_files_recursive``, in batches of ``size`` entries."""
    for entries in batched(_walk_mounted_files(locate(folder)[1].encode()), size):
        yield pa.RecordBatch.from_struct_array(pa.array(entries, FOLDER_ENTRY_TYPE))


def _walk_mounted_files(
    folder: bytes, prefix: str = ""
) -> Iterator[tuple[str, int, int]]:
    """Yield file entries recursively. Like Hadoop, skip its checksum files and files deleted during the listing."""
    with os.scandir(folder) as entries:
        for entry in entries:
            name = entry.name.decode(errors="replace")
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    yield from _walk_mounted_files(entry.path, f"{prefix}{name}/")
                elif not (name.startswith(".") and name.endswith(".crc")):
                    status = entry.stat()
                    yield prefix + name, status.st_size, status.st_mtime_ns // 1_000_000
