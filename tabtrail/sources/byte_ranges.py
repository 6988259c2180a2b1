"""Read large files in parallel for formats that are not normally splittable.

JSON and CSV record boundaries depend on all preceding quotes and brackets. However, the parser
state at any offset reduces to an in-quotes flag and one counter, which allows three steps:

1. Spark's text reader splits the file into byte ranges, staged as *chunks*. Each is scanned twice,
   assuming it starts outside and inside quotes, to get its final quote state and count delta.
2. Running totals over those summaries, one small row per chunk, give each chunk's start state.
3. Each chunk is split into numbered fragments, which are concatenated by number into *parts*.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtrail.operators.layout import register_pickle_by_value, repartition_by_hash
from tabtrail.sources.export_folder import file_id_columns
from tabtrail.sources.scratch import stage

CHUNK_BYTES = 4 << 20

# Files of up to this many chunks are read whole, as are compressed files, which can't be split.
_SMALL_FILE_MAX_CHUNKS = 8
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_CHUNK_SUMMARY_SCHEMA = "number bigint, ends_quoted array<boolean>, adds array<bigint>"
_PART_SCHEMA = "path string, opening binary, part bigint, offset bigint, data binary"
_FILE_PREFIX_BYTES = 64


class Chunk(NamedTuple):
    """A byte range of a file, with its ``offset`` and initial parser state."""

    data: bytes
    offset: int
    quoted: bool
    count: int


class ChunkingFormat(NamedTuple):
    """Rules for splitting a format. A chunk ends with the one-byte ``separator`` or at EOF.

    ``scan`` takes bytes and their initial quote state, and returns the final quote state and the
    count delta. ``cut`` yields a chunk's ``(part number, fragment)`` pairs in order.
    """

    separator: str
    scan: Callable[[bytes, bool], tuple[bool, int]]
    cut: Callable[[Chunk], Iterator[tuple[int, bytes]]]


def read_by_size(
    spark: SparkSession,
    folder: str,
    file_format: ChunkingFormat,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, DataFrame | None]:
    """Return a folder's small files, one row each, and the parts of its large files (or ``None``).

    Both have ``file_id``, ``account_id`` and ``content``. Parts also have a ``part`` number, the
    source file's ``path``, and the first bytes of that file as ``opening``.
    """
    path = F.col("_metadata.file_path")
    is_large = F.col("_metadata.file_size") > _SMALL_FILE_MAX_CHUNKS * chunk_bytes
    is_large &= ~path.rlike(_COMPRESSED_FILE_PATTERN)
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    small_files = files.filter(~is_large).select(
        *file_id_columns(path), F.col("value").alias("content")
    )
    lines = spark.read.text(
        folder, lineSep=file_format.separator, recursiveFileLookup=True
    )
    if lines.filter(is_large).isEmpty():
        return small_files, None

    register_pickle_by_value()
    lines = lines.filter(is_large).select(
        path.alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.concat("value", F.lit(file_format.separator)).cast("binary").alias("data"),
    )
    summarize = partial(_summarize_chunks, file_format.scan, chunk_bytes)
    chunks = lines.mapInArrow(
        summarize, f"{lines.schema.toDDL()}, {_CHUNK_SUMMARY_SCHEMA}"
    )
    metadata_cols = {
        "length": F.length("data"),
        "opening": F.substring("data", 1, _FILE_PREFIX_BYTES),
    }
    return small_files, _parts(stage(chunks.withColumns(metadata_cols)), file_format)


def _parts(chunks: DataFrame, file_format: ChunkingFormat) -> DataFrame:
    join_keys = ["path", "range_start", "number"]
    chunks_with_state = chunks.select(*join_keys, "data").join(
        _with_start_states(chunks.drop("data")), join_keys
    )
    data = F.concat("lead", F.col("data").substr(F.lit(1), F.col("length"))).alias(
        "data"
    )
    fragments = chunks_with_state.select(
        "path", "opening", data, *Chunk._fields[1:]
    ).mapInArrow(partial(_split_into_parts, file_format.cut), _PART_SCHEMA)
    text = F.col("data").cast("string").alias("text")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("offset", text)))
    return (
        repartition_by_hash(fragments, "path", "part")
        .groupBy("path", "part", F.col("opening").cast("string").alias("opening"))
        .agg(F.array_join(sorted_fragments["text"], "").alias("content"))
        .select("*", *file_id_columns(F.col("path")))
    )


def _with_start_states(chunks: DataFrame) -> DataFrame:
    """Add each chunk's start state: ``offset``, ``quoted`` and ``count``.

    A chunk preserves the quote state, toggles it, or resets it to a fixed value. The current state
    is therefore the value of the last reset with all later toggles applied.
    """
    file_window = Window.partitionBy("path").orderBy("range_start", "number")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end_if_unquoted = F.col("ends_quoted")[0]
    end_if_quoted = F.col("ends_quoted")[1]
    is_flipped = (
        F.count_if(end_if_unquoted & ~end_if_quoted).over(running_window) % 2 == 1
    )
    reset_state = F.when(
        end_if_unquoted == end_if_quoted, end_if_unquoted != F.col("flipped")
    )
    end_state = F.coalesce(
        F.last(reset_state, True).over(running_window), F.lit(False)
    ) != F.col("flipped")
    count_delta = F.col("adds")[F.col("quoted").cast("int")]

    # The reader strips any byte order mark and doesn't report whether the last line had a
    # separator. Infer both from the difference between total chunk length and file size.
    size_diff = F.sum("length").over(full_window) - F.col("size")
    bom = F.when(size_diff < 0, F.lit("\N{BYTE ORDER MARK}".encode())).otherwise(
        F.lit(b"")
    )
    is_first, is_last = (
        F.isnull(offset_fn("number").over(file_window)) for offset_fn in (F.lag, F.lead)
    )
    return (
        chunks.withColumn("flipped", is_flipped)
        .withColumn("ending", end_state)
        .withColumn("quoted", F.lag("ending", default=False).over(file_window))
        .withColumns(
            {
                "count": F.zeroifnull(F.sum(count_delta).over(preceding_window)),
                "offset": F.zeroifnull(
                    F.sum("length").over(preceding_window) + F.length(bom)
                ),
                "lead": F.when(is_first, bom).otherwise(F.lit(b"")),
                "length": F.col("length")
                - (is_last & size_diff.isin(1, -2)).cast("int"),
                "opening": F.concat(bom, F.first("opening").over(running_window)),
            }
        )
    )


def _summarize_chunks(
    scan: Callable, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (metadata, chunk_number), segments in groupby(
        _iter_byte_segments(batches, chunk_bytes), lambda s: s[:2]
    ):
        data = b"".join(segment[2] for segment in segments)
        ends_quoted, count_deltas = zip(scan(data, False), scan(data, True))
        summary = {
            "data": data,
            "number": chunk_number,
            "ends_quoted": ends_quoted,
            "adds": count_deltas,
        }
        yield pa.RecordBatch.from_pylist([metadata | summary])


def _iter_byte_segments(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[dict, int, bytes]]:
    """Yield ``(metadata, chunk number, bytes)`` per run of lines in the same file split and chunk."""
    bytes_read = 0
    for batch in batches:
        lines = batch["data"]
        metadata = batch.drop_columns("data")
        lengths = pc.binary_length(lines).to_numpy()
        chunk_numbers = (bytes_read + np.cumsum(lengths) - lengths) // chunk_bytes
        keys = np.stack(
            [
                batch["path"].dictionary_encode().indices,
                batch["range_start"],
                chunk_numbers,
            ]
        )
        starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        grouped_lines = pa.ListArray.from_arrays([*starts, len(lines)], lines)
        segments = pc.binary_join(grouped_lines, pa.scalar(b"", lines.type)).to_pylist()
        yield from zip(
            metadata.take(starts).to_pylist(), chunk_numbers[starts].tolist(), segments
        )
        bytes_read += int(lengths.sum())


def _split_into_parts(
    cut: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(batch.num_rows):
            (record,) = batch.slice(index, 1).to_pylist()
            chunk, fragments_by_part = Chunk._make(map(record.pop, Chunk._fields)), {}
            for part_number, fragment in cut(chunk):
                fragments_by_part.setdefault(part_number, []).append(fragment)
            rows = [
                record
                | {
                    "part": part_number,
                    "offset": chunk.offset,
                    "data": b"".join(fragments),
                }
                for part_number, fragments in fragments_by_part.items()
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)
