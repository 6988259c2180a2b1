"""Read browser exports of any size, with the same visits and validation as a whole-file parse.

In each :mod:`chunk <tabtrail.sources.byte_ranges>`, every run of complete elements in the top-level
object's arrays is extracted as a *segment* and replaced with a placeholder. The remainder is the
file's *skeleton*, which holds about one visit per chunk. A file is valid if and only if its skeleton
and all its segments are valid. The skeleton is parsed like any small file, and its history array
identifies the segments that contain visits.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join
from tabtrail.sources.browser_json import (
    HISTORY_KEY,
    extract_visits,
    explode_history,
    parse_exports,
)
from tabtrail.sources.byte_ranges import (
    CHUNK_BYTES,
    Chunk,
    ChunkingFormat,
    read_by_size,
)
from tabtrail.sources.scratch import stage

_SKELETON = -1
_ELEMENT_DEPTH = 2

_IS_STRUCTURAL_BYTE = np.array([byte in b'",[]{}' for byte in range(256)])
_DEPTH_DELTA = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])


def read_exported_visits(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a directory as in :func:`extract_visits`, splitting large files across tasks."""
    # A random prefix keeps placeholders from colliding with file content.
    prefix = f"{uuid.uuid4().hex}:"
    chunking_format = ChunkingFormat("}", _scan, partial(_split_chunk, prefix))
    files_df, parts_df = read_by_size(spark, input_dir, chunking_format, chunk_bytes)
    if parts_df is None:
        return extract_visits(files_df)

    parsed_df = stage(parse_exports(parts_df).drop("content", "opening"))
    corrupt_paths_df = parsed_df.filter("NOT readable").select("path").distinct()
    skeletons_df = parsed_df.filter(F.col("part") == _SKELETON).join(
        corrupt_paths_df, "path", "left_anti"
    )
    elements_df = skeletons_df.withColumn("element", F.explode("history"))
    is_placeholder = F.col("element").startswith(prefix).eqNullSafe(True)
    part_id = F.substring_index("element", ":", -1).try_cast("bigint").alias("part")
    segment_keys_df = elements_df.filter(is_placeholder).select("path", part_id)
    segments_df = lookup_join(parsed_df, segment_keys_df, ["path", "part"], "left_semi")
    inline_df = elements_df.filter(~is_placeholder).withColumn(
        "history", F.array("element")
    )
    return (
        extract_visits(files_df)
        .union(explode_history(segments_df))
        .union(explode_history(inline_df))
    )


def _find_structural_chars(
    data: bytes, quoted: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Find closing quotes, and brackets and commas outside strings.

    Return their offsets, their byte values, and whether the data ends inside a string.
    """
    masked = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[masked])
    is_quote = masked[offsets] == ord('"')
    offsets = offsets[np.logical_xor.accumulate(is_quote) == quoted]
    return offsets, masked[offsets], bool(is_quote.sum() % 2) != quoted


def _scan(data: bytes, quoted: bool) -> tuple[bool, int]:
    _, tokens, ends_quoted = _find_structural_chars(data, quoted)
    return ends_quoted, int(_DEPTH_DELTA[tokens].sum())


def _split_chunk(prefix: str, chunk: Chunk) -> Iterator[tuple[int, bytes]]:
    """Split a chunk into skeleton fragments and segments.

    Within each array, a segment lies between the first and last commas that precede an object.
    """
    offsets, tokens, _ = _find_structural_chars(chunk.data, chunk.quoted)
    depths = chunk.count + np.cumsum(_DEPTH_DELTA[tokens])
    precedes_object = (tokens[:-1] == ord(",")) & (tokens[1:] == ord("{"))
    comma_indices = np.flatnonzero(precedes_object & (depths[:-1] == _ELEMENT_DEPTH))
    array_ids = np.cumsum(depths < _ELEMENT_DEPTH)[comma_indices]
    cursor = 0
    for comma_offsets in np.split(
        offsets[comma_indices], np.flatnonzero(np.diff(array_ids)) + 1
    ):
        if len(comma_offsets) > 1:
            start = int(comma_offsets[0]) + 1
            end = int(comma_offsets[-1])
            part_id = chunk.offset + start
            yield _SKELETON, chunk.data[cursor:start] + f'"{prefix}{part_id}"'.encode()
            yield part_id, b'{"%b":[%b]}' % (
                HISTORY_KEY.encode(),
                chunk.data[start:end],
            )
            cursor = end
    yield _SKELETON, chunk.data[cursor:]
