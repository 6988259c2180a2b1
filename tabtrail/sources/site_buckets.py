"""Parquet tables partitioned by a hash bucket of ``domain``.

A bucket count of 0 means an unpartitioned table with all its files in one directory.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tabtrail.sources import paths

NUM_BUCKETS = 16
BUCKET_COLUMN = "site_bucket"

_BUCKET_COUNT_FILE = "_SITE_BUCKETS"


def count(spark: SparkSession, table_path: str) -> int:
    """Return the bucket count of the table at ``table_path``."""
    return int(paths.read_text(spark, f"{table_path}/{_BUCKET_COUNT_FILE}") or 0)


def create_bucketed_writer(df: DataFrame, num_buckets: int) -> DataFrameWriter:
    """Return a writer that produces one file per small bucket and splits large ones across tasks."""
    if not num_buckets:
        return df.write
    bucketed_df = df.withColumn(BUCKET_COLUMN, _bucket_id(num_buckets))
    return bucketed_df.hint("rebalance", BUCKET_COLUMN).write.partitionBy(BUCKET_COLUMN)


def overwrite_table(df: DataFrame, table_path: str, num_buckets: int) -> None:
    """Overwrite the data and bucket layout of the table at ``table_path``."""
    create_bucketed_writer(df, num_buckets).option(
        "partitionOverwriteMode", "static"
    ).parquet(table_path, "overwrite")
    if num_buckets:
        paths.write_text(
            df.sparkSession, f"{table_path}/{_BUCKET_COUNT_FILE}", str(num_buckets)
        )


def folders(table_path: str, domains_df: DataFrame, num_buckets: int) -> list[str]:
    """List the bucket directories that may contain rows for any ``domain`` in ``domains_df``."""
    bucket_ids = domains_df.agg(F.collect_set(_bucket_id(num_buckets))).first()[0]
    partition_names = {f"{BUCKET_COLUMN}={bucket_id}" for bucket_id in bucket_ids}
    existing_names = paths.children(domains_df.sparkSession, table_path)
    return [
        f"{table_path}/{name}" for name in existing_names if name in partition_names
    ]


def _bucket_id(num_buckets: int) -> Column:
    return F.pmod(F.hash("domain"), F.lit(num_buckets))
