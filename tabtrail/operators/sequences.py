"""Frequent subsequence mining using only joins and aggregations.

Patterns grow by one item per iteration. For each sequence containing a pattern, one row records
where the earliest match ends, since any item that can extend a later match can extend that one too.

Spark ML's ``PrefixSpan`` requires each sequence as a single array, which isn't feasible when one
sequence holds much of the table. Here sequences stay as rows, grouped into blocks of bounded
length. A match is joined to all rows of its own block, but only to the first occurrence of each
item in later blocks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join
from tabtrail.sources.scratch import stage

BLOCK_LENGTH = 4_096


def find_frequent_subsequences(
    items_df: DataFrame,
    keys: Sequence[str],
    min_support: int,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Return every ``pattern``, of any length, whose ``support`` is at least ``min_support``.

    ``items_df`` is a stored table without nulls, holding the sequence ``keys``, a 1-based
    ``position`` and the ``item`` at that position. A sequence counts once towards a pattern's
    support if it contains the pattern's items in order, not necessarily adjacent. ``block_length``
    affects only the partitioning, not the result.
    """
    if min_support < 1 or block_length < 1:
        raise ValueError("least_support and block_length must be positive")
    block = F.floor((F.col("position") - 1) / block_length).alias("block")
    items_df = items_df.select(*keys, block, "item", "position")
    first_seen_df = stage(
        _earliest_positions(items_df.filter("block > 0"), *keys, "block", "item")
    )
    matches_df = _earliest_positions(items_df, *keys, F.array("item").alias("pattern"))

    results = []
    while True:
        matches_df = stage(matches_df)
        support_df = matches_df.groupBy("pattern").agg(F.count("*").alias("support"))
        frequent_df = stage(support_df.filter(F.col("support") >= min_support))
        results.append(frequent_df)
        if frequent_df.isEmpty():
            return reduce(DataFrame.unionByName, results)
        match_ends_df = matches_df.select(
            *keys, block, "pattern", F.col("position").alias("end")
        )
        matches_df = _extend_patterns(
            match_ends_df, frequent_df, items_df, first_seen_df, keys
        )


def _extend_patterns(
    match_ends_df: DataFrame,
    frequent_df: DataFrame,
    items_df: DataFrame,
    first_seen_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Extend each frequent pattern by one item and return the earliest match per sequence."""
    match_ends_df = lookup_join(
        match_ends_df, frequent_df.select("pattern"), ["pattern"], "left_semi"
    )
    # Apriori pruning: a frequent pattern's suffix is also frequent, so only these items can end one.
    last_items_df = frequent_df.select(
        F.element_at("pattern", -1).alias("item")
    ).distinct()
    items_df, first_seen_df = (
        lookup_join(df, last_items_df, ["item"], "left_semi")
        for df in (items_df, first_seen_df)
    )
    same_block_df = lookup_join(match_ends_df, items_df, [*keys, "block"], "inner")
    cross_block_df = lookup_join(
        match_ends_df, first_seen_df.drop("block"), keys, "inner"
    )
    extensions_df = same_block_df.unionByName(cross_block_df).filter(
        F.col("position") > F.col("end")
    )
    return _earliest_positions(
        extensions_df, *keys, F.concat("pattern", F.array("item")).alias("pattern")
    )


def _earliest_positions(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.min("position").alias("position"))
