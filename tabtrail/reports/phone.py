"""Phone usage reports built from analytics exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.times import NIGHT, time_of_day
from tabtrail.operators.layout import filter_without_pushdown
from tabtrail.operators.ordering import Ordering
from tabtrail.operators.sessions import build_timeline
from tabtrail.sources.activity_html import (
    split_records,
    with_analytics_fields,
    with_record_time,
)
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import read_table

# The product name that identifies phone records in the exports.
PHONE_PRODUCT = "Téléphone"


def extract_phone_usage(files: DataFrame, product: str = PHONE_PRODUCT) -> DataFrame:
    """Extract timestamped records whose products include ``product``, deduplicated across files."""
    records = with_record_time(with_analytics_fields(split_records(files))).select(
        "account_id", "activity_at", "header", "url", "product"
    )
    is_usage_event = F.isnotnull("activity_at") & F.col("product").contains(product)
    return filter_without_pushdown(records, is_usage_event).drop("product").distinct()


def summarize_phone_usage(events: DataFrame) -> DataFrame:
    """Aggregate usage, active days, sessions and night usage per account and ``header``.

    The header identifies the app or site. Sessions are computed across all of an account's events,
    so activity in one app can keep a session open during a gap in another.
    """
    timestamp = F.col("activity_at")
    event_counts = stage(events.groupBy("account_id", "activity_at", "header").count())
    # Simultaneous events share a session, so a hash of the header is a sufficient tiebreaker.
    event_counts = event_counts.withColumn("tie", F.xxhash64("header"))
    ordering = Ordering.of(event_counts, ["account_id"], ["activity_at", "tie"])
    night_count = F.when(time_of_day(timestamp) == NIGHT, F.col("count")).otherwise(0)
    return (
        build_timeline(event_counts, ordering)
        .groupBy("account_id", "header")
        .agg(
            F.sum("count").alias("uses"),
            F.count_distinct(timestamp.cast("date")).alias("active_days"),
            F.count_distinct("session_id").alias("sessions"),
            F.sum(night_count).alias("night_uses"),
            F.max(timestamp).alias("last_used_at"),
        )
    )


def phone_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's phone usage by app or site, including frequency and night usage."""
    return summarize_phone_usage(
        extract_phone_usage(read_table(spark, data_dir, "analytics_exports"))
    )
