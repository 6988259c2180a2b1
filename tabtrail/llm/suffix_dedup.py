"""Exact substring deduplication: remove long strings that occur more than once in a corpus."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtrail.llm.corpus import ROW_KEY, to_utf8_bytes, row_key, join_on_row_key
from tabtrail.llm.spans import (
    SPANS_SCHEMA,
    merge_spans,
    spans_or_empty,
    remove_text_spans,
)
from tabtrail.llm.suffix_sort import SortLimits, find_repeated_spans
from tabtrail.operators.joins import unique_column_name
from tabtrail.sources.scratch import stage

MIN_BYTES = 200


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    limits: SortLimits | None = None,
    output_col: str = "repeated_spans",
) -> DataFrame:
    """Add a column with the maximal UTF-8 byte spans of each text covered by repeated substrings.

    A substring of ``min_bytes`` bytes is repeated if it also starts at any other position: in
    another row (including a duplicate of this row) or in the same text, even if the occurrences
    overlap. Every occurrence is marked, including the first. Substrings never cross text
    boundaries, so a text that is null or shorter than ``min_bytes`` has no spans.

    The result is exact even though only a sample of the suffixes is sorted. Suffixes with a skewed
    key, such as those at the edges of a passage shared by a third of all texts, are sorted again
    with a longer key. The last pass uses the whole substring as the key, so any remaining skew
    consists only of duplicates.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    fragments = docs.select(
        *row_key(), F.lit(0).alias("start"), to_utf8_bytes().alias("data")
    )
    span_dfs = []
    for key_bytes in sorted(
        {max(1, min_bytes * eighths // 8) for eighths in (1, 6, 8)}
    ):
        matches = find_repeated_spans(
            fragments, min_bytes, key_bytes, limits or SortLimits()
        )
        if matches is None:
            break
        matches = stage(matches)
        span_dfs.append(matches.filter(F.col("data").isNull()))
        fragments = matches.filter(F.col("data").isNotNull())
    if not span_dfs:
        return docs.drop(output_col).withColumn(
            output_col, F.array().cast(SPANS_SCHEMA)
        )

    spans = (
        reduce(DataFrame.unionByName, span_dfs)
        .groupBy(*ROW_KEY)
        .agg(merge_spans(F.collect_set(F.struct("start", "end"))).alias(output_col))
    )
    return join_on_row_key(docs, spans).withColumn(
        output_col, spans_or_empty(F.col(output_col))
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, limits: SortLimits | None = None
) -> DataFrame:
    """Remove the :func:`repeated spans <with_repeated_spans>` from each ``text``.

    Characters partially covered by a span are also removed. All rows are kept, even if their text
    becomes empty, and null texts stay null.
    """
    spans_col = unique_column_name(docs, "repeated_spans")
    annotated = with_repeated_spans(docs, min_bytes, limits, spans_col)
    return annotated.withColumn(
        "text", remove_text_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)
