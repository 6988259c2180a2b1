"""Browsing session reports: summaries, idle threshold comparison and device usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.labels import is_feed
from tabtrail.functions.text import empty_to_null
from tabtrail.operators import sessions
from tabtrail.operators.sessions import (
    account_timeline,
    dwell_seconds,
    is_session_start,
)
from tabtrail.sources.warehouse import read_table
from tabtrail.topics.sites import with_feed_patterns

IDLE_THRESHOLDS_MINUTES = (1, 5, 10, 20, 30, 60)


def summarize_sessions(history: DataFrame) -> DataFrame:
    """Return the time range, counts, entry and exit URLs and top domain per account and session."""
    url = F.col("url")
    domain_stats = (
        account_timeline(history)
        .groupBy("account_id", "session_id", "domain")
        .agg(
            F.min("datetime").alias("started_at"),
            F.max("datetime").alias("ended_at"),
            F.sum(dwell_seconds()).alias("seconds"),
            F.count("*").alias("visits"),
            F.max(F.when(is_session_start(), url)).alias("entry_url"),
            F.max(F.when(sessions.is_session_end(), url)).alias("exit_url"),
        )
    )
    domain_sort_key = F.when(
        F.isnotnull("domain"), F.struct(-F.col("visits"), "domain")
    )
    return domain_stats.groupBy("account_id", "session_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("seconds").alias("duration_seconds"),
        F.sum("visits").alias("visits"),
        F.count("domain").alias("domains"),
        F.max("entry_url").alias("entry_url"),
        F.max("exit_url").alias("exit_url"),
        F.min(domain_sort_key)["domain"].alias("top_domain"),
    )


def sweep_thresholds(
    history: DataFrame, idle_minutes: Sequence[int] = IDLE_THRESHOLDS_MINUTES
) -> DataFrame:
    """Compute session counts and lengths for each idle threshold, sorting the visits only once."""
    visits = sessions.filter_dated_visits(history)
    counters = {
        f"session_{minutes}": is_session_start(minutes) for minutes in idle_minutes
    }
    timeline = sessions.build_timeline(
        visits, sessions.account_ordering(visits), counters=counters
    )
    segments = timeline.groupBy("account_id", *counters).agg(
        F.count("*").alias("visits"),
        F.min("second").alias("first"),
        F.max("second").alias("last"),
    )
    thresholds = F.lit(list(idle_minutes)).cast("array<bigint>")
    session_by_threshold = F.map_from_arrays(thresholds, F.array(*counters))
    return (
        segments.select(
            "*",
            F.explode(session_by_threshold).alias("threshold_minutes", "session_id"),
        )
        .groupBy("threshold_minutes", "account_id", "session_id")
        .agg(
            F.sum("visits").alias("visits"),
            (F.max("last") - F.min("first")).alias("seconds"),
        )
        .groupBy("threshold_minutes")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("visits") == 1).alias("single_visit_sessions"),
            F.max("visits").alias("max_visits"),
            F.avg("seconds").alias("mean_duration_seconds"),
        )
    )


def summarize_devices(history: DataFrame) -> DataFrame:
    """Aggregate usage per account and device, including mid-session switches to that device."""
    visits = history.withColumn("client_id", empty_to_null(F.col("client_id")))
    is_device_switch = ~is_session_start() & (
        F.col("client_id") != F.col("previous.client_id")
    )
    return (
        account_timeline(visits, carry=["client_id"])
        .groupBy("account_id", "client_id")
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("session_id").alias("sessions"),
            F.sum(dwell_seconds()).alias("dwell_seconds"),
            F.max("datetime").alias("last_seen"),
            F.count_if(is_device_switch).alias("takeovers"),
        )
    )


def find_scrolling_runs(history: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive feed visits in a session. A run may span domains."""
    visits = sessions.filter_dated_visits(history)
    flagged_visits = with_feed_patterns(visits, settings).withColumn(
        "scrolling", is_feed(F.col("url"), F.col("patterns"))
    )
    is_run_start = F.col("scrolling") & (
        is_session_start() | ~F.col("previous.scrolling")
    )
    timeline = sessions.build_timeline(
        flagged_visits,
        sessions.account_ordering(visits),
        ["scrolling"],
        {"run_no": is_run_start},
    )
    return (
        timeline.filter("scrolling")
        .groupBy("account_id", "run_no")
        .agg(
            F.max(F.when(is_run_start, F.col("id"))).alias("first_id"),
            F.min("datetime").alias("started_at"),
            F.count("*").alias("visits"),
            F.count_distinct("domain").alias("domains"),
            F.sum(dwell_seconds()).alias("dwell_seconds"),
        )
        .select(
            "first_id", "account_id", "started_at", "visits", "domains", "dwell_seconds"
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's sessions with their time range, entry and exit URLs and top domain."""
    return summarize_sessions(read_table(spark, data_dir, "raw_history"))


def session_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sessions across six idle thresholds to help choose a session timeout."""
    return sweep_thresholds(read_table(spark, data_dir, "raw_history"))


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's browsing by device, including mid-session device switches."""
    return summarize_devices(read_table(spark, data_dir, "raw_history"))


def scrolling_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's runs of consecutive feed visits and their dwell time."""
    return find_scrolling_runs(
        read_table(spark, data_dir, "raw_history"),
        read_table(spark, data_dir, "site_settings"),
    )
