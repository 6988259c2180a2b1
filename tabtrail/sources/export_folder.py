"""Read folders of export files into the same structure as the upload tables.

IDs are parsed from file names of the form ``<account_id>_<file_id>.<extension>``. Other files get
account 0 and a hash of their path as the file ID, so single-user exports need no renaming.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tabtrail.functions.html import ends_in_invisible_element
from tabtrail.functions.text import first_match
from tabtrail.operators.joins import lookup_join
from tabtrail.sources.scratch import stage

_FILE_PATH_COLUMN = "_metadata.file_path"
_RECORD_START = '<div class="outer-cell'
_START_TAG_REMAINDER_PATTERN = r'\A[^"<>]*+"[^<>]*+>'


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each UTF-8 file as a single row, for formats that are not splittable."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return _with_file_ids(files, F.col("value"))


def stream_whole_files(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream incoming files as one row each, like :func:`read_whole_files`."""
    files = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    return _with_file_ids(files, F.col("value"))


def read_activity_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 HTML exports as one row per record, so large files are read in parallel.

    A file with a record delimiter inside a comment, script or style sheet can't be split there
    and is returned as a single row instead.
    """
    fragments = spark.read.text(folder, lineSep=_RECORD_START, recursiveFileLookup=True)
    # The reader strips the delimiter. Restore it on every fragment except the file's preamble.
    record_html = F.regexp_replace(
        "value", _START_TAG_REMAINDER_PATTERN, f"{_RECORD_START}$0"
    )
    invalid_splits = fragments.filter(ends_in_invisible_element(F.col("value")))
    if not invalid_splits.count():
        return _with_file_ids(fragments, record_html)

    path = F.col(_FILE_PATH_COLUMN).alias("path")
    unsplittable_paths = stage(invalid_splits.select(path).distinct())
    records = lookup_join(
        fragments.select(path, "value"), unsplittable_paths, ["path"], "left_anti"
    )
    # Reassemble these files from their fragments to avoid a wholetext scan of every file.
    indexed_fragment = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id(), "value"
    )
    to_merge = lookup_join(
        fragments.select(path, indexed_fragment.alias("piece")),
        unsplittable_paths,
        ["path"],
        "left_semi",
    )
    content = F.array_join(
        F.sort_array(F.collect_list("piece"))["value"], _RECORD_START
    )
    files = to_merge.groupBy("path").agg(content.alias("value"))
    return _with_file_ids(records, record_html, "path").union(
        _with_file_ids(files, F.col("value"), "path")
    )


def file_id_columns(path: Column) -> list[Column]:
    """Derive the ``file_id`` and ``account_id`` columns from ``path``."""
    file_id = first_match(path, r"/-?\d+_(-?\d+)\.\w+\z").try_cast("bigint")
    account_id = first_match(path, r"/(-?\d+)_-?\d+\.\w+\z").try_cast("bigint")
    return [
        F.coalesce(file_id, F.xxhash64(path)).alias("file_id"),
        F.zeroifnull(account_id).alias("account_id"),
    ]


def _with_file_ids(
    files: DataFrame, content: Column, path_col: str = _FILE_PATH_COLUMN
) -> DataFrame:
    return files.select(*file_id_columns(F.col(path_col)), content.alias("content"))
