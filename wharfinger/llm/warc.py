"""Write web pages to WARC archives and read archives of any size in parallel.

A task that starts mid-archive cannot identify record boundaries, because a payload may itself contain
complete, valid records. Tasks therefore only emit candidates, each with the offset of its successor.
The actual records are the candidates reachable by following successors from the start of the file.

Tasks open files through PyArrow, which supports local and mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from typing import NamedTuple
from uuid import UUID, uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wharfinger.llm.scratch import stored
from wharfinger.llm.warc_format import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Record,
    gzip_record,
    plain_record,
    serialize_record,
)
from wharfinger.operators.joins import lookup_join
from wharfinger.paths import escape_glob, make_folder, glob_paths, qualified_path
from wharfinger.sources.task_files import locate

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_TASK_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 100,
    compression: int | None = 1,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new or empty folder and return the files (path, size).

    Payloads of at least ``revisit_bytes`` bytes are deduplicated: the page with the lowest id is stored
    as a response record, and the others become revisit records that refer to it. Each record is a gzip
    member at level ``compression``, or uncompressed if that is ``None``. The ``Page-ID`` field holds the id.

    Null html is written as an empty payload, and a null id or url omits the field. Null ids sort last.
    Among exact duplicate rows, one becomes the response. A retried task overwrites its own files.
    """
    spark = pages.sparkSession
    folder = qualified_path(spark, folder)
    if glob_paths(spark, f"{escape_glob(folder)}/*"):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)

    df = pages.selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    df = df.selectExpr(
        "page_id",
        "url",
        "sha2(payload, 256) AS digest",
        "length(payload) AS size",
        "payload",
    )
    large_pages = df.where(F.col("size") >= revisit_bytes)
    first_page = F.min(
        F.struct(F.isnull("page_id"), "page_id", "url", "size", "payload")
    ).alias("first")
    responses = (
        large_pages.groupBy("digest")
        .agg(first_page)
        .select("digest", "first.*")
        .select(df.columns)
    )
    records = responses.union(df.where(F.col("size") < revisit_bytes))
    records = records.unionByName(
        _find_revisits(large_pages.drop("payload")), allowMissingColumns=True
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encode = partial(_encode_page_record, folder, date, revisit_bytes, compression)
    write_partition = partial(
        _write_files,
        folder,
        ".warc" if compression is None else ".warc.gz",
        file_bytes,
        encode,
    )
    return stored(records.mapInArrow(write_partition, "path string, size long"))


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files (path, size) in a folder or matching a glob pattern, as input for ``read_archives``."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("path", "length AS size")
    )


def read_archives(files: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read all records from the files (path, size) as (path, offset, fields, payload, damage).

    ``fields`` is keyed by lowercase header name. Files may be uncompressed or compressed per record.
    If the record chain breaks before the end of a file, one row reports the offset and the ``damage``;
    the rest of the file cannot be verified and is skipped. An empty file has no records. A record may
    be larger than a split, but must fit in a task's memory.
    """
    total_bytes, max_file_bytes = files.agg(F.sum("size"), F.max("size")).first()
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // _TASK_BYTES,
    )
    splits = files.where("size > 0").selectExpr(
        "path", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS offset"
    )
    schema = "path string, offset long, successor long, exit long"
    candidates = (
        splits.distinct()
        .repartition(n_tasks)
        .mapInArrow(partial(_find_candidate_records, split_bytes), schema)
    )
    entry_offsets = _find_split_entry_offsets(
        stored(candidates), hops=(max_file_bytes or 0) // split_bytes
    )
    starts = splits.where("offset = 0").union(entry_offsets).distinct()
    return starts.repartition(n_tasks).mapInArrow(
        partial(_read_chains, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to, url) per response or revisit record.

    Size and SHA-256 are computed from the payload as read. A revisit takes them from the response it
    refers to, or gets nulls if that response is not in ``records``. A corrupt archive raises an error.
    """
    captures = stored(
        records.selectExpr(
            "try_cast(fields['page-id'] AS long) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "if(damage IS NULL, fields['warc-type'], raise_error(concat_ws(' ', path, offset, damage))) AS record_type",
            "fields['warc-target-uri'] AS url",
            "fields[if(fields['warc-type'] = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response",
        )
    )
    responses = captures.where("record_type = 'response'")
    originals = responses.selectExpr(
        "response", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = captures.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = revisits.join(originals, "response", "left").unionByName(
        responses, allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return all but the first page for each payload digest, with the first page's URL as ``original_url``."""
    page_counts = stored(pages.groupBy(pages.columns).count())
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("first")
    originals = (
        page_counts.groupBy("digest")
        .agg(first_page, F.sum("count").alias("pages"))
        .where("pages > 1")
    )
    copies = "count - int(page_id <=> first.page_id AND url <=> first.url)"
    duplicates = lookup_join(page_counts, originals, ["digest"], "inner").where(
        f"{copies} > 0"
    )
    return duplicates.selectExpr(
        *pages.columns,
        "first.url AS original_url",
        f"explode(sequence(1, {copies})) AS copy",
    )


def _find_split_entry_offsets(candidates: DataFrame, hops: int) -> DataFrame:
    """Find the nonzero offsets at which each file's record chain enters a split, within ``hops`` hops of the start.

    Uses pointer jumping: each iteration marks the targets of the offsets reached so far, then doubles
    the distance that each pointer spans.
    """
    jumps = candidates.where("exit IS NOT NULL").selectExpr(
        "path", "offset", "exit AS target"
    )
    reached = jumps.where("offset = 0").selectExpr("path", "target AS offset")
    jumps = jumps.join(
        jumps.selectExpr("path", "target AS offset").distinct(),
        ["path", "offset"],
        "left_semi",
    )
    hops_covered = 1
    while hops_covered < hops:
        jumps = stored(jumps)
        reached = stored(
            reached.union(
                reached.join(jumps, ["path", "offset"]).select("path", "target")
            )
        )
        next_jumps = jumps.toDF("path", "via", "target")
        jumps = (
            jumps.toDF("path", "offset", "via")
            .join(next_jumps, ["path", "via"])
            .drop("via")
        )
        hops_covered *= 2
    return reached


def _encode_page_record(
    folder: str, date: str, revisit_bytes: int, compression: int | None, page: dict
) -> bytes:
    # Derive the response id from the payload digest so that revisits can refer to it without a lookup.
    response_id = UUID(
        bytes=sha256(f"{folder} {date} {page['digest']}".encode()).digest()[:16],
        version=4,
    )
    is_response = page["payload"] is not None
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": f"<{(response_id if is_response and page['size'] >= revisit_bytes else uuid4()).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if not is_response:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = f"<{response_id.urn}>"
        fields["WARC-Refers-To-Target-URI"] = page["original_url"]
        fields["WARC-Refers-To-Date"] = date
    return serialize_record(
        fields,
        _HTTP_HEADER_TEMPLATE % page["size"] + (page["payload"] or b""),
        compression,
    )


def _write_files(
    folder: str,
    suffix: str,
    file_bytes: int,
    encode: Callable[[dict], bytes],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each archive to a hidden temporary file and then rename it, so readers never see a partial file."""
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch[i : i + 256].to_pylist()
    )
    records = map(encode, pages)
    for file_index, first_record in enumerate(records):
        fs, root = locate(folder)
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}{suffix}"
        temp_path = f"{root}/.{name}.{uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            size = file.write(first_record)
            while size < file_bytes and (record := next(records, None)):
                size += file.write(record)
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"], "size": [size]})


class _Split(NamedTuple):
    """A reader that buffers an open file from ``start`` to the end of that split and can also read past it."""

    file: pa.NativeFile
    file_size: int
    compressed: bool
    start: int
    end: int
    held: bytes

    @classmethod
    def load(cls, file: pa.NativeFile, start: int, split_bytes: int) -> _Split:
        end = min((start // split_bytes + 1) * split_bytes, file.size())
        compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        return cls(
            file,
            file.size(),
            compressed,
            start,
            end,
            file.read_at(end - start + (1 << 16), start),
        )

    def read(self, size: int, offset: int) -> bytes:
        if offset + size <= self.start + len(self.held):
            return self.held[offset - self.start : offset - self.start + size]
        return self.file.read_at(size, offset) if offset < self.file_size else b""

    def record(self, offset: int, with_block: bool) -> Record | None:
        return (gzip_record if self.compressed else plain_record)(
            self.read, offset, with_block
        )


def _open_splits(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, _Split]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        fs, path = locate(row["path"])
        with fs.open_input_file(path) as file:
            yield row["path"], _Split.load(file, row["offset"], split_bytes)


def _find_candidate_records(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate records, each with its ``successor`` and the ``exit`` offset where its chain leaves the split.

    ``exit`` is null if the chain breaks inside the split or ends at the end of the file.
    """
    for path, split in _open_splits(split_bytes, batches):
        magic = GZIP_MAGIC if split.compressed else PLAIN_MAGIC
        magic_offsets = (
            split.start + match.start()
            for match in re.finditer(re.escape(magic), split.held)
        )
        links = [
            (pos, record.end)
            for pos in magic_offsets
            if pos < split.end and (record := split.record(pos, False))
        ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
        last_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            last_idx = last_idx[last_idx]
        chain_ends = successors[last_idx]
        exit_offsets = pa.array(
            chain_ends, mask=(chain_ends < split.end) | (chain_ends == split.file_size)
        )
        paths = pa.repeat(path, len(offsets))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets,
                "successor": successors,
                "exit": exit_offsets,
            }
        )


def _read_chains(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records from each verified offset to the end of its split."""
    for path, split in _open_splits(split_bytes, batches):
        offset, rows, buffered_bytes = split.start, [], 0
        while offset < split.end:
            if record := split.record(offset, True):
                rows.append((path, offset, record.fields, record.payload(), None))
                offset = record.end
                buffered_bytes = buffered_bytes + len(record.block)
            else:
                rows.append(
                    (path, offset, None, None, "no complete record starts here")
                )
                offset = split.end
            if buffered_bytes >= _BATCH_BYTES or offset >= split.end:
                yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
