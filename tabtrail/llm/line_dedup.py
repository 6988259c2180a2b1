"""Line-level deduplication of boilerplate such as menus, notices and signatures.

Text is split on ``\\n``. Lines are compared by 128-bit hash after trimming ASCII whitespace and
lowercasing A-Z. Blank lines are never removed.
All processing runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.functions.binding import let
from tabtrail.llm.corpus import (
    ROW_KEY,
    ascii_lower,
    row_key,
    to_valid_text,
    join_on_row_key,
)
from tabtrail.llm.line_runs import LINE_HASH_COLUMNS, LineRuns
from tabtrail.operators.joins import lookup_join, unique_column_name
from tabtrail.operators.layout import get_shuffle_partitions
from tabtrail.sources.scratch import new_staging_path, stage, temporary_stages

MIN_DOCS = 10
NUM_BATCHES = 4

_WHITESPACE = " \t\n\x0b\x0c\r"


def remove_frequent_lines(
    docs: DataFrame,
    least_docs: int = MIN_DOCS,
    min_chars: int = 1,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Remove from ``text`` every line that occurs in at least ``least_docs`` documents.

    Lines shorter than ``min_chars`` code points are kept. Remaining lines are joined with ``\\n``.
    ``n_lines`` is the original line count and ``n_dropped`` is the number of lines removed.

    Each row is a separate document and is returned once, even if it is a duplicate or has a null
    or non-unique id. A line counts once per document, however often it occurs there. A null or
    empty text counts as one blank line and is unchanged; a text that loses all lines becomes empty.
    Other columns pass through, and empty input gives empty output.

    The corpus is hashed in one pass and added to :class:`LineRuns` in ``batches`` parts, which
    bounds the size of each shuffle without affecting the result. To process a growing corpus
    incrementally, persist the runs and use :func:`clean_batch`.
    """
    if batches < 1:
        raise ValueError("batches must be positive")
    spark = docs.sparkSession
    dropped_path = new_staging_path(spark)
    with temporary_stages():
        hashes_path = new_staging_path(spark)
        batch_col = F.pmod(F.hash(*ROW_KEY), F.lit(batches))
        lines_df = hash_lines(docs, min_chars).withColumn("batch", batch_col)
        lines_df.write.partitionBy("batch").parquet(hashes_path)
        lines_df = spark.read.schema(lines_df.schema).parquet(hashes_path)

        runs = LineRuns(
            spark, new_staging_path(spark), least_docs, get_shuffle_partitions(docs)
        )
        for batch_id in range(batches):
            runs.add(
                batch_id,
                lines_df.filter((F.col("batch") == batch_id) & F.col("is_first")),
            )
        dropped_df = _find_lines_to_drop(lines_df, runs)
        dropped_df.write.parquet(dropped_path)
    return _remove_lines(
        docs, spark.read.schema(dropped_df.schema).parquet(dropped_path)
    )


def clean_batch(
    runs: LineRuns, batch_id: int, docs: DataFrame, min_chars: int = 1
) -> DataFrame:
    """Add a batch of documents to the runs and remove the lines that are now frequent.

    Equivalent to running :func:`remove_frequent_lines` on all batches so far and selecting this
    batch's rows. Replaying an earlier ``batch_id`` with its documents does not double-count them,
    and also removes lines that have become frequent since.
    """
    lines_df = stage(hash_lines(docs, min_chars))
    runs.add(batch_id, lines_df.filter("is_first"))
    return _remove_lines(docs, stage(_find_lines_to_drop(lines_df, runs)))


def hash_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return ``ROW_KEY``, ``LINE_HASH_COLUMNS`` and ``line_no`` for each sufficiently long line.

    ``is_first`` is true for exactly one line per input row and hash.
    """

    def hash_line(line: Column, line_no: Column) -> Column:
        hash_cols = [
            F.xxhash64(F.lit(seed), line).alias(name)
            for seed, name in enumerate(LINE_HASH_COLUMNS)
        ]
        is_long_enough = F.substring(line, max(min_chars, 1), 1) != ""
        return F.when(is_long_enough, F.struct(*hash_cols, line_no.alias("line_no")))

    def flag_first_occurrences(sorted_hashes: Column) -> Column:
        def flag_line(line: Column, index: Column) -> Column:
            previous = F.get(sorted_hashes, index - 1)
            same_high, same_low = (
                line[name].eqNullSafe(previous[name]) for name in LINE_HASH_COLUMNS
            )
            return line.withField("is_first", ~(same_high & same_low))

        return F.transform(sorted_hashes, flag_line)

    lines = F.split(ascii_lower(to_valid_text()), "\n")
    trimmed_lines = F.transform(lines, lambda line: F.btrim(line, F.lit(_WHITESPACE)))
    sorted_hashes = F.sort_array(F.array_compact(F.transform(trimmed_lines, hash_line)))
    hashed_df = docs.select(
        *row_key(), let(sorted_hashes, flag_first_occurrences).alias("lines")
    )
    # Use an outer generator so Spark does not recompute the array to check that it is non-empty.
    return hashed_df.select(*ROW_KEY, F.inline_outer("lines")).filter(
        F.isnotnull("line_no")
    )


def _find_lines_to_drop(lines_df: DataFrame, runs: LineRuns) -> DataFrame:
    """Return the line numbers of each row's frequent lines, omitting rows that have none."""
    matched_df = lookup_join(
        lines_df, stage(runs.frequent()), LINE_HASH_COLUMNS, "left_semi"
    )
    return matched_df.groupBy(*ROW_KEY).agg(F.collect_set("line_no").alias("dropped"))


def _remove_lines(docs: DataFrame, dropped_df: DataFrame) -> DataFrame:
    dropped_name = unique_column_name(docs, "dropped")
    dropped = F.col(dropped_name)
    text = to_valid_text()

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    cleaned_text = let(F.split(text, "\n"), join_remaining_lines)
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    output_cols = {
        "text": F.when(dropped.isNull(), F.col("text").cast("string")).otherwise(
            cleaned_text
        ),
        "n_lines": newline_count.cast("long") + 1,
        "n_dropped": F.zeroifnull(F.array_size(dropped)).cast("long"),
    }
    joined_df = join_on_row_key(
        docs, dropped_df.withColumnRenamed("dropped", dropped_name)
    )
    return joined_df.withColumns(output_cols).drop(dropped_name)
