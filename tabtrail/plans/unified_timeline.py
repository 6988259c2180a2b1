"""A unified per-account timeline of browser visits, video records and analytics records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.times import truncate_time
from tabtrail.operators.ordering import Ordering
from tabtrail.operators.sessions import filter_dated_visits, build_timeline
from tabtrail.sources.activity_html import (
    VideoMarkup,
    extract_dated_links,
    split_records,
    with_analytics_fields,
    with_video_fields,
)
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Sandbox

TIMELINE_TABLE = "activity_timeline"


def merge_timelines(
    history: DataFrame,
    video_files: DataFrame,
    analytics_files: DataFrame,
    markup: VideoMarkup = VideoMarkup(),
) -> DataFrame:
    """Merge events into one row per account, second and URL, with its sources and session id.

    HTML records only have second precision, so visit timestamps are truncated to match.
    """
    activity_at = truncate_time(F.col("datetime")).alias("activity_at")
    sources = {
        "analytics": extract_dated_links(
            with_analytics_fields(split_records(analytics_files))
        ),
        "browser": filter_dated_visits(history)
        .filter("url != ''")
        .select("account_id", activity_at, "url"),
        "video": extract_dated_links(
            with_video_fields(split_records(video_files), markup)
        ),
    }
    tagged_dfs = [df.withColumn("source", F.lit(name)) for name, df in sources.items()]
    source_exprs = [
        F.when(F.bool_or(F.col("source") == name), name) for name in sources
    ]
    events = stage(
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("account_id", "activity_at", "url")
        .agg(
            F.array_compact(F.array(source_exprs)).alias("sources"),
            F.count("*").alias("reports"),
        )
    )
    ordering = Ordering.of(events, ["account_id"], ["activity_at", "url"])
    return build_timeline(events, ordering).select(*events.columns, "session_id")


def unified_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's sessionized activity timeline from all three sources."""
    warehouse = Sandbox(spark, data_dir)
    inputs = map(warehouse.read, ("raw_history", "video_exports", "analytics_exports"))
    return warehouse.replace(TIMELINE_TABLE, merge_timelines(*inputs))
