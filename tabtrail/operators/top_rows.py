"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based ``place`` column after the key columns.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so a large group
    shuffles at most ``n`` rows from each partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = df.withColumn("place", row_number).filter(F.col("place") <= n)
    return ranked.select(*keys, F.col("place").cast("bigint"), *df.drop(*keys).columns)
