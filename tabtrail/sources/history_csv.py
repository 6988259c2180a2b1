"""Read visits from CSV files that may contain malformed records."""

import re
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.text import all_matches, first_match
from tabtrail.schemas import VISIT_TEXT_SCHEMA, VISIT_TEXT_FIELDS
from tabtrail.sources.byte_ranges import (
    CHUNK_BYTES,
    Chunk,
    ChunkingFormat,
    read_by_size,
)

_SCHEMA = f"datetime string, {VISIT_TEXT_SCHEMA}"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_TERMINATED_RECORD_PATTERN = re.compile(
    rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\n".encode()
)
_COMPLETE_VISIT_PATTERN = (
    rf"\A({_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(VISIT_TEXT_FIELDS)}}})\z"
)
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

# Spark's CSV parser uses NUL and U+FFFF as sentinels, so either one in a title would corrupt that
# record and the next. Percent-encode them before parsing, along with the encoding's own % and +.
_ENCODED_CHARS = "%+\0\uffff"

# Files that this package converts from multiple exports prefix each record with its source IDs.
_ORIGIN_HEADER = "file_id,account_id,"
_ORIGIN_PATTERN = r"\A-?\d+,(-?\d+),"


def parse_csv_visits(files: DataFrame) -> DataFrame:
    """Parse each record after the header into a typed row, numbered per file by ``record_no``.

    ``problem`` is null for valid records. Malformed records keep their raw text in ``bad_record``.
    """
    return _parse_typed_records(
        files.withColumns({"part": F.lit(0), "opening": F.col("content")})
    )


def read_csv_visits(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a directory as in :func:`parse_csv_visits`, splitting large files across tasks."""
    files, parts_df = read_by_size(
        spark, input_dir, ChunkingFormat("\n", _scan, _split_chunk), chunk_bytes
    )
    return (
        parse_csv_visits(files)
        if parts_df is None
        else parse_csv_visits(files).union(_parse_typed_records(parts_df))
    )


def get_bad_records(records_df: DataFrame) -> DataFrame:
    """Return the location, error and raw text of each bad record from :func:`parse_csv_visits`."""
    malformed_df = records_df.filter(F.isnotnull("problem"))
    return malformed_df.select(
        "file_id", "account_id", "record_no", "problem", "bad_record"
    )


def _parse_typed_records(parts_df: DataFrame) -> DataFrame:
    """Parse file parts into typed records. ``part`` is the number of the part's first record."""
    content = F.col("content")
    record = F.col("record")
    has_origin = F.col("has_origin")
    origin_account_id = F.when(
        has_origin, first_match(record, _ORIGIN_PATTERN).try_cast("bigint")
    )
    fields = F.when(
        has_origin, F.regexp_replace(record, _ORIGIN_PATTERN, "")
    ).otherwise(record)

    raw_timestamp = F.col("visit.datetime")
    timestamp = F.when(
        raw_timestamp.rlike(_TIMESTAMP_PATTERN), raw_timestamp.try_cast("timestamp_ntz")
    )
    parse_error = F.when(F.isnull("visit"), "wrong number of fields").when(
        raw_timestamp.isNotNull() & F.isnull("datetime"), "unreadable time"
    )
    return (
        parts_df.withColumn("has_origin", F.col("opening").startswith(_ORIGIN_HEADER))
        .select(
            "*",
            F.posexplode(all_matches(content, _RECORD_PATTERN)).alias(
                "record_no", "record"
            ),
        )
        .withColumn("record_no", F.col("part") + F.col("record_no"))
        .filter("record_no > 0")
        .withColumn("visit", F.explode(F.array(_parse_record(fields))))
        .withColumn("datetime", timestamp)
        .withColumn("problem", parse_error)
        .select(
            "file_id",
            F.coalesce(origin_account_id, "account_id").alias("account_id"),
            F.col("record_no").cast("bigint"),
            "datetime",
            *[F.url_decode(f"visit.{name}").alias(name) for name in VISIT_TEXT_FIELDS],
            "problem",
            F.when(F.isnotnull("problem"), record).alias("bad_record"),
        )
    )


def _find_record_ends(data: bytes, quoted: bool) -> list[int]:
    """Return the end offset of each terminated record.

    Counting quotes is not enough, because a quote in mid-field does not start a quoted value.
    """
    text, end_offsets = b'"' * quoted + data, [0]
    while record_match := _TERMINATED_RECORD_PATTERN.match(text, end_offsets[-1]):
        end_offsets.append(record_match.end())
    return [end - quoted for end in end_offsets[1:]]


def _scan(data: bytes, quoted: bool) -> tuple[bool, int]:
    end_offsets = _find_record_ends(data, quoted)
    return end_offsets[-1:] != [len(data)], len(end_offsets)


def _split_chunk(chunk: Chunk) -> Iterator[tuple[int, bytes]]:
    """Yield the first record's tail, the complete records after it, and any partial last record."""
    end_offsets = _find_record_ends(chunk.data, chunk.quoted)
    first_end, last_end = (end_offsets[0], end_offsets[-1]) if end_offsets else (0, 0)
    yield chunk.count, chunk.data[:first_end]
    yield chunk.count + 1, chunk.data[first_end:last_end]
    yield chunk.count + len(end_offsets), chunk.data[last_end:]


def _parse_record(record: Column) -> Column:
    """Parse a record into percent-encoded fields, or null if the field count is wrong."""
    text = first_match(record, _COMPLETE_VISIT_PATTERN)
    for character in _ENCODED_CHARS:
        text = F.replace(text, F.lit(character), F.lit(quote(character)))
    return F.from_csv(text, _SCHEMA, {"escape": '"'})
