"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 12


def exact_medians(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median per key from a ``count`` per non-null key and integer ``value_col``.

    Spark's built-in median collects a group's distinct values in one task. This instead sums the
    counts into buckets of 4,096 values and expands only the buckets containing the two middle
    ranks. For values in seconds spanning up to a year, no window partition exceeds 8,000 rows.
    """
    bucketed_df = counts_df.withColumn("band", F.shiftright(value_col, _BUCKET_BITS))
    key_window = Window.partitionBy(*keys)
    total_count = F.sum("size").over(key_window)
    median_buckets_df = (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "before": F.sum("size").over(key_window.orderBy("band"))
                - F.col("size"),
                "low": F.shiftright(total_count + 1, 1),
                "high": F.shiftright(total_count, 1) + 1,
            }
        )
        .filter("before < high AND before + size >= low")
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    return (
        bucketed_df.join(median_buckets_df, [*keys, "band"])
        .withColumn("reached", F.col("before") + F.sum("count").over(bucket_window))
        .filter("reached - count < high AND reached >= low")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
