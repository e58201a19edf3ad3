"""Read routed files of any format and size into chunks of lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wharfinger.feeds.spec import Feed, belongs_to_feeds
from wharfinger.session import checkpoint
from wharfinger.sources import archives
from wharfinger.sources.files import (
    FILE_METADATA_COLUMNS,
    decode_files,
    chunk_whole_files,
)
from wharfinger.sources.large_files import chunk_text_blocks

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(archives)

RUN_CHARS = 8 << 20

# Python workers receive Arrow batches of 10,000 rows, so rows of this size make 10 MB batches.
_BLOCK_BYTES = 1 << 10

# Passing the content through an outer lambda copies it once instead of once per block.
_BLOCKS = f"""inline_outer(transform(array(content), whole -> transform(
    sequence(1, greatest(length(whole), 1), {_BLOCK_BYTES}),
    start -> named_struct(
        'content', substring(whole, start, {_BLOCK_BYTES}),
        'goes_on', length(whole) - start >= {_BLOCK_BYTES})))[0])"""


def chunk_files(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Build chunks from routed files that have a ``content`` column."""
    chunks = []
    if plain_feeds := [feed for feed in feeds if not feed.layout.unpack]:
        chunks.append(
            chunk_whole_files(
                decode_files(files.filter(belongs_to_feeds(plain_feeds))), plain_feeds
            )
        )
    if archive_feeds := [feed for feed in feeds if feed.layout.unpack]:
        chunks.append(
            unpack_and_chunk_files(
                files.filter(belongs_to_feeds(archive_feeds)), archive_feeds
            )
        )
    return reduce(DataFrame.union, chunks)


def unpack_and_chunk_files(
    files: DataFrame, feeds: Sequence[Feed], source: str = "content"
) -> DataFrame:
    """Unpack routed files in Python tasks and chunk them. Only files with multiple text blocks need joins."""
    blocks = checkpoint(read_text_blocks(files, feeds, source))
    chunks = chunk_whole_files(blocks.filter("is_whole"), feeds)
    split_file_blocks = blocks.filter("NOT is_whole")
    targets = {
        target for (target,) in split_file_blocks.select("target").distinct().collect()
    }
    for feed in (feed for feed in feeds if feed.target in targets):
        feed_blocks = split_file_blocks.filter(belongs_to_feeds([feed]))
        chunks = chunks.union(
            chunk_text_blocks(
                feed_blocks.filter("place = 0"), feed_blocks.hint("rebalance"), feed
            )
        )
    return chunks


def read_text_blocks(
    files: DataFrame, feeds: Sequence[Feed], source: str = "content"
) -> DataFrame:
    """Read routed files as text blocks of bounded size; see ``archives.unpack_batches``.

    ``source`` names the column that holds either a file's bytes or its path.
    """
    layouts = {feed.target: feed.layout for feed in feeds}
    readers = {
        target: (layout.unpack or archives.utf8_text, layout.dialect.line_break)
        for target, layout in layouts.items()
    }
    block_fields = StructType.fromDDL(
        "place long, is_whole boolean, text string, damage string"
    )
    schema = StructType(
        [*(files.schema[name] for name in FILE_METADATA_COLUMNS), *block_fields]
    )
    # Unpacking costs far more per byte than shuffling, and the archives may be concentrated in a few splits.
    # Path rows are tiny, so repartition them explicitly instead of letting AQE size their partitions.
    inputs = files.select(*FILE_METADATA_COLUMNS, source)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if source == "content":
        repartitioned = inputs.hint("rebalance", "file_id").selectExpr(
            *FILE_METADATA_COLUMNS, _BLOCKS
        )
    else:
        repartitioned = inputs.repartition(parallelism).selectExpr(
            "*", "false AS goes_on"
        )
    return repartitioned.mapInArrow(
        partial(
            archives.unpack_batches, source=source, readers=readers, size=RUN_CHARS
        ),
        schema,
    )
