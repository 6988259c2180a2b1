"""Sketch-based estimates of metrics that would need a full shuffle to compute exactly."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.times import period_start_date
from tabtrail.operators.layout import get_shuffle_partitions
from tabtrail.operators.sessions import account_timeline, seconds_until_next
from tabtrail.sources.warehouse import Sandbox, read_table

SKETCHES_TABLE = "domain_reach_sketches"

# 2**14 registers give a 0.8% standard error in at most 16 kB. Small sets use far less space.
_HLL_LG_CONFIG_K = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def build_monthly_sketches(history: DataFrame) -> DataFrame:
    """Build visit counts and HyperLogLog sketches of URLs and accounts per site and month."""
    month = period_start_date(F.col("datetime"), "month")
    # Hash the URLs because sketches ignore empty strings.
    return (
        history.dropna(subset=["datetime", "url", "domain"])
        .groupBy("domain", month.alias("month"))
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg(F.xxhash64("url"), _HLL_LG_CONFIG_K).alias("urls"),
            F.hll_sketch_agg("account_id", _HLL_LG_CONFIG_K).alias("accounts"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs and accounts per site and month. All-time rows have a null month."""
    all_time_sketches = sketches.groupBy("domain").agg(
        F.sum("visits").alias("visits"),
        F.hll_union_agg("urls").alias("urls"),
        F.hll_union_agg("accounts").alias("accounts"),
    )
    combined = sketches.unionByName(all_time_sketches, allowMissingColumns=True)
    return combined.withColumns(
        {name: _distinct_estimate(name) for name in ("urls", "accounts")}
    )


def estimate_gap_percentiles(history: DataFrame) -> DataFrame:
    """Estimate percentiles of the time to the next visit, per site and overall (null domain)."""
    quantiles = F.percentile_approx(
        "gap", list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        account_timeline(history)
        .select("domain", seconds_until_next().alias("gap"))
        .dropna()
        .rollup("domain")
        .agg(F.count("*").alias("gaps"), quantiles.alias("quantiles"))
        .select(
            "domain",
            "gaps",
            *[
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ],
        )
    )


def estimate_frequent_urls(
    history: DataFrame, support_divisor: int = 1_000
) -> DataFrame:
    """Find URLs with at least ``1 / support_divisor`` of all visits using frequent-items sketches.

    There are no false negatives. Counts are never underestimated, and are overestimated by less
    than half the threshold. Only sketches are shuffled, and they are merged in two stages.
    """
    # A sketch that tracks m items has an error of at most 3.5 / m of all visits.
    max_items_tracked = 2 ** math.ceil(math.log2(16 * support_divisor))
    merge_bucket = F.spark_partition_id() % math.ceil(
        math.sqrt(get_shuffle_partitions(history))
    )
    merged_sketch = (
        history.filter(F.isnotnull("url"))
        .groupBy(merge_bucket)
        .agg(
            F.expr(f"approx_top_k_accumulate(url, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("total_visits"),
        )
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * support_divisor}))",
            "total_visits",
        )
        .filter(F.col("count") * support_divisor >= F.col("total_visits"))
        .toDF("url", "visits", "total_visits")
    )


def approx_domain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per site and month, and estimate distinct URLs and accounts from them."""
    warehouse = Sandbox(spark, data_dir)
    sketches = warehouse.replace(
        SKETCHES_TABLE, build_monthly_sketches(warehouse.read("raw_history"))
    )
    return estimate_reach(sketches)


def approx_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate p50, p90 and p99 time to the next visit, per site and overall."""
    return estimate_gap_percentiles(read_table(spark, data_dir, "raw_history"))


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most visited URLs in the full history, with approximate counts."""
    return estimate_frequent_urls(read_table(spark, data_dir, "raw_history"))


def _distinct_estimate(sketch_col: str) -> Column:
    """Estimate the distinct count. The self-union makes it independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))
