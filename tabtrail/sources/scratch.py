"""Stage intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tabtrail.session import is_local
from tabtrail.sources import paths

_staging_dirs: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("staged")


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, a local session falls back to a temporary folder. A cluster has no
    folder that all machines are known to share, so there the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tabtrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path, registered for cleanup if inside :func:`temporary_stages`."""
    path = new_scratch_path(spark, "stage")
    _staging_dirs.get([]).append((spark, path))
    return path


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that repeated reads do not recompute them.

    Downstream reads benefit from column pruning, and joins get accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_staging_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_partitions(rows: DataFrame, partition_col: str) -> Iterator[DataFrame]:
    """Like :func:`stage`, but yield one DataFrame per ``partition_col`` value, without that column.

    Each partition has its own directory, so its read cost is independent of the partition count.
    """
    spark = rows.sparkSession
    schema = rows.drop(partition_col).schema
    path = new_staging_path(spark)
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
    for name in paths.children(spark, path):
        if name.startswith(f"{partition_col}="):
            yield spark.read.schema(schema).parquet(f"{path}/{name}")


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the directories that :func:`stage` created in this block or function.

    All results must be written to tables by then. This keeps jobs that run on every micro-batch
    from filling the scratch directory.
    """
    created_dirs: list[tuple[SparkSession, str]] = []
    token = _staging_dirs.set(created_dirs)
    try:
        yield
    finally:
        _staging_dirs.reset(token)
        for spark, path in created_dirs:
            _delete_staging_dir(spark, path)


def apply_staged_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each step to the staged output of the previous one, keeping only the final result."""
    spark, previous_path = rows.sparkSession, None
    for step in steps:
        path = new_staging_path(spark)
        with temporary_stages():
            result_df = step(rows)
            result_df.write.parquet(path)
        if previous_path:
            _delete_staging_dir(spark, previous_path)
        rows = spark.read.schema(result_df.schema).parquet(path)
        previous_path = path
    return rows


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` to staged rows until ``is_done`` returns true, keeping only the final result.

    Each result lasts only one iteration, so compression and dictionary encoding are disabled.
    """
    spark, previous_path = rows.sparkSession, None
    while True:
        path = new_staging_path(spark)
        rows.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="none"
        )
        if previous_path:
            _delete_staging_dir(spark, previous_path)
        staged_df = spark.read.schema(rows.schema).parquet(path)
        previous_path = path
        if is_done(staged_df):
            return staged_df
        rows = step(staged_df)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint the state of an iterative computation to keep its query plan from growing."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def _delete_staging_dir(spark: SparkSession, staging_dir: str) -> None:
    file_system, hadoop_path = paths.resolve_path(spark, staging_dir)
    file_system.delete(hadoop_path, True)
