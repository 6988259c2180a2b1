"""Partitioning and query plan helpers for expensive per-row computations."""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tabtrail


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def get_task_slots(df: DataFrame) -> int:
    """Return the number of tasks that the cluster can run concurrently.

    For a small job that is repeated many times, more tasks only add scheduling overhead.
    """
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_by_hash(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Hash-partition rows across all tasks before work that is expensive relative to data size.

    The partition count is explicit because AQE would otherwise coalesce partitions by byte size.
    """
    return df.repartition(get_shuffle_partitions(df), *cols)


def round_robin_index(keys: Sequence[str], shard: Column) -> Column:
    """Assign consecutive indices to a key's shards, starting at an offset hashed from the key."""
    return (F.shiftrightunsigned(F.hash(*keys), 2) + shard if keys else shard).cast(
        "int"
    )


def repartition_round_robin(
    df: DataFrame, index_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Assign shards to partitions in order of their :func:`round_robin_index`.

    Hash-partitioning a few large shards would put several in some partitions and none in others.
    """
    return df.repartitionById(num_partitions or get_shuffle_partitions(df), index_col)


def replicate_per_share(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Replicate each row once per ``share`` index, from 0 to ``shares - 1``.

    Rows are exploded in two steps with a shuffle in between, so that no task has to write more
    than the square root of a row's replica count.
    """
    block_size = "bigint(ceil(sqrt(shares)))"
    blocks_df = df.withColumn(
        "first", F.explode(F.expr(f"sequence(0, shares - 1, {block_size})"))
    )
    block_indices = F.expr(f"sequence(first, least(first + {block_size}, shares) - 1)")
    blocks_df = blocks_df.repartition(
        num_partitions or get_shuffle_partitions(df), *keys, "first"
    )
    return blocks_df.withColumn("share", F.explode(block_indices)).drop("first")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns, evaluating them only once.

    Spark pushes ``where`` below projections and shuffles, inlining a column's expression at every
    reference. A generator that emits either the row or nothing is not pushed down.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*df.columns)))))


def register_pickle_by_value() -> None:
    """Pickle this package's executor-side functions by value, so executors needn't install it."""
    cloudpickle.register_pickle_by_value(tabtrail)
