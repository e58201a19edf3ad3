"""Path utilities that use the Hadoop FileSystem API to treat local disks, HDFS and object stores alike."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from wharfinger.run import new_id

# By default a file stream ignores files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths of the files and folders that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def list_files_recursive(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, int, int]]:
    """Yield the relative path, size and modification time (ms) of each file under ``folder``.

    Empty and hidden files are included.
    """
    file_system, root = resolve_hadoop_path(spark, folder)
    stack = [("", root)]
    while stack:
        prefix, hadoop_path = stack.pop()
        for status in file_system.listStatus(hadoop_path):
            relative_path = prefix + (child_path := status.getPath()).getName()
            if status.isDirectory():
                stack.append((f"{relative_path}/", child_path))
            else:
                yield relative_path, status.getLen(), status.getModificationTime()


def write_json_atomic(spark: SparkSession, path: str, value: object) -> None:
    """Write a small JSON file atomically. All writers to the same path must write identical content."""
    folder, _, name = path.rpartition("/")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = resolve_hadoop_path(spark, f"{folder}/.{name}.{new_id()}")[1]
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not (
        file_system.rename(temp_path, hadoop_path) or file_system.exists(hadoop_path)
    ):
        raise OSError(f"cannot write {path}")


def read_json(spark: SparkSession, path: str):
    """Read a file written by ``write_json_atomic``, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
