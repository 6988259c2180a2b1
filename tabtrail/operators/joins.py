"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The maximum number of 8-byte key hashes that :func:`prefilter_by_keys` broadcasts.
MAX_BROADCAST_KEYS = 2_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` that has one or a few rows per key.

    Spark broadcasts the lookup table if its runtime size allows. Otherwise adaptive query execution
    (AQE) splits the skewed partitions, but only if the join has its own shuffles: it skips a join
    that shares its partitioning with an upstream or downstream aggregation. Adding a hash of the
    key to the join keys ensures that the partitioning is never shared.
    """
    # Cast to string before hashing so that equal numbers of different widths still match.
    key_hash = F.expr(f"hash({', '.join(f'string(`{name}`)' for name in on)})")
    hash_col = unique_column_name(df, "_key_hash")
    return (
        df.withColumn(hash_col, key_hash)
        .join(lookup_df.withColumn(hash_col, key_hash), [*on, hash_col], how)
        .drop(hash_col)
    )


def lookup_join_condition(
    key: str, lookup_key: str, hash_function: str = "hash"
) -> str:
    """Build a single-column SQL join condition that handles skew like :func:`lookup_join`.

    Consecutive joins on the same key share their partitioning unless ``hash_function`` differs.
    """
    return f"{key} = {lookup_key} AND {hash_function}({key}) = {hash_function}({lookup_key})"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name``, which must be lowercase, until no column has that name."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], num_keys: int
) -> DataFrame:
    """Drop rows of ``df`` at scan time that can't match any of the ``num_keys`` rows of ``keys_df``.

    This avoids shuffling a large table in a later join or aggregation with a small batch. If there
    are too many keys to broadcast, ``df`` is returned unfiltered. The key types must match.
    """
    if num_keys > MAX_BROADCAST_KEYS:
        return df
    key_hashes_df = keys_df.select(F.xxhash64(*on).alias("_wanted"))
    return df.join(
        F.broadcast(key_hashes_df), F.xxhash64(*on) == F.col("_wanted"), "left_semi"
    )


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with a match in ``other_df`` on the join keys, treating nulls as equal."""
    return _null_safe_join(df, other_df, on, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``other_df`` on the join keys, treating nulls as equal."""
    return _null_safe_join(df, other_df, on, "left_anti")


def _null_safe_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    other_df = other_df.select(*on).toDF(*[f"_other_{name}" for name in on])
    return df.join(other_df, [F.equal_null(name, f"_other_{name}") for name in on], how)
