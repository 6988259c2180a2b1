"""Video watch reports. Watches are deduplicated across overlapping exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.times import to_clock_seconds
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.ordering import Ordering
from tabtrail.operators.sessions import account_timeline, build_timeline
from tabtrail.operators.top_rows import top_n_per_key
from tabtrail.sources.activity_html import UNKNOWN, VideoMarkup, extract_video_watches
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import read_table

_WATCH_KEY = ["account_id", "watched_at", "url"]
_SESSION_KEY = ["account_id", "session_id"]


def rank_channels(watches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each account's most watched channels."""
    channel_stats = (
        watches.filter(F.col("channel") != UNKNOWN)
        .groupBy("account_id", "channel", "url")
        .agg(
            F.count_distinct("watched_at").alias("watches"),
            F.max("watched_at").alias("last"),
        )
        .groupBy("account_id", "channel")
        .agg(
            F.sum("watches").alias("watches"),
            F.count("*").alias("videos"),
            F.max("last").alias("last_watched_at"),
        )
    )
    return top_n_per_key(
        channel_stats, ["account_id"], [F.desc("watches"), "channel"], top_n
    )


def sessionize_watches(watches: DataFrame) -> DataFrame:
    """Group each account's watches into sessions using the same idle threshold as visits."""
    distinct_watches = stage(watches.select(_WATCH_KEY).distinct())
    return (
        build_timeline(
            distinct_watches,
            Ordering.of(distinct_watches, ["account_id"], ["watched_at", "url"]),
        )
        .groupBy(_SESSION_KEY)
        .agg(
            F.min("watched_at").alias("started_at"),
            F.max("watched_at").alias("ended_at"),
            F.count("*").alias("watches"),
            F.count_distinct("url").alias("videos"),
        )
    )


def join_watches_to_sessions(
    watches: DataFrame, history: DataFrame, markup: VideoMarkup = VideoMarkup()
) -> DataFrame:
    """Left join each distinct watch to the browsing session active at that time.

    The range join is implemented as an equi-join on hourly buckets. Sessions are at least twenty
    minutes apart, so each watch has at most four candidate sessions.
    """
    video_url = F.when(F.col("url").startswith(markup.watch_prefix), F.col("url"))
    session_videos = stage(
        account_timeline(history.withColumn("url", video_url))
        .groupBy(*_SESSION_KEY, "url")
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
    )
    hourly_spans = (
        session_videos.groupBy(_SESSION_KEY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn(
            "hour", F.explode(F.expr("sequence(first div 3600, last div 3600)"))
        )
        .groupBy("account_id", "hour")
        .agg(F.collect_list(F.struct("session_id", "first", "last")).alias("spans"))
    )
    watch_second = F.col("second")
    bucketed_watches = (
        watches.select(_WATCH_KEY)
        .distinct()
        .withColumn("second", to_clock_seconds(F.col("watched_at")))
        .withColumn("hour", F.expr("second div 3600"))
    )
    matching_span = F.get(
        F.filter(
            "spans", lambda span: watch_second.between(span["first"], span["last"])
        ),
        0,
    )
    joined_watches = lookup_join(
        bucketed_watches, hourly_spans, ["account_id", "hour"], "left"
    ).select(
        *_WATCH_KEY,
        matching_span["session_id"].alias("session_id"),
        (watch_second - matching_span["first"]).alias("seconds_into_session"),
    )
    return lookup_join(
        joined_watches, session_videos, [*_SESSION_KEY, "url"], "left"
    ).select(*joined_watches.columns, F.isnotnull("first").alias("seen_in_browser"))


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's ten most watched video channels."""
    return rank_channels(
        extract_video_watches(read_table(spark, data_dir, "video_exports"))
    )


def video_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's viewing sessions to help identify binge-watching."""
    return sessionize_watches(
        extract_video_watches(read_table(spark, data_dir, "video_exports"))
    )


def video_watches_in_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watches occurred during a browsing session and which outside the browser."""
    watches = extract_video_watches(read_table(spark, data_dir, "video_exports"))
    return join_watches_to_sessions(watches, read_table(spark, data_dir, "raw_history"))
