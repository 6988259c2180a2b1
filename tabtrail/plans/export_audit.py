"""Pre-load validation of uploaded browser exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.times import from_epoch_micros
from tabtrail.operators.joins import lookup_join
from tabtrail.sources.browser_json import parse_exports, typed_visit
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Sandbox, Warehouse

REJECTED_TABLE = "browser_exports_rejected"


def audit_exports(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return each file's status, visit counts, time range and the earlier upload it duplicates.

    Files that are invalid or have no history are also written to the rejected table with their
    full content. Duplicates are detected by content hash to avoid shuffling file contents.
    """
    file_stats = stage(_compute_file_stats(files))
    rejected = file_stats.filter(F.isnotnull("content"))
    warehouse.replace(
        REJECTED_TABLE, rejected.select("file_id", "account_id", "status", "content")
    )

    duplicate_keys = ["account_id", "digest"]
    originals = file_stats.groupBy(duplicate_keys).agg(
        F.min("file_id").alias("original")
    )
    return lookup_join(file_stats, originals, duplicate_keys, "inner").select(
        "file_id",
        "account_id",
        "status",
        "visits",
        "undated_visits",
        "visits_without_url",
        "first_visit",
        "last_visit",
        F.nullif("original", "file_id").alias("copy_of"),
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded browser export and quarantine unusable files."""
    warehouse = Sandbox(spark, data_dir)
    return audit_exports(warehouse, warehouse.read("browser_exports"))


def _compute_file_stats(files: DataFrame) -> DataFrame:
    status = (
        F.when(~F.col("readable"), "invalid")
        .when(F.isnull("history"), "no_history")
        .when(F.size("history") == 0, "no_visits")
        .otherwise("ok")
    )
    arrays_to_count = {
        "visits": F.col("typed"),
        "undated_visits": F.filter("typed.time_usec", F.isnull),
        "visits_without_url": F.filter("typed.url", F.isnull),
    }
    timestamps = F.transform("typed.time_usec", from_epoch_micros)
    parsed = parse_exports(files).withColumn(
        "typed", F.transform("history", typed_visit)
    )
    return parsed.select(
        "file_id",
        "account_id",
        status.alias("status"),
        *[
            _length(array_col).alias(name)
            for name, array_col in arrays_to_count.items()
        ],
        F.array_min(timestamps).alias("first_visit"),
        F.array_max(timestamps).alias("last_visit"),
        F.sha2("content", 256).alias("digest"),
        F.when(F.isnull("history"), F.col("content")).alias("content"),
    )


def _length(array_col: Column) -> Column:
    return F.zeroifnull(F.array_size(array_col)).cast("bigint")
