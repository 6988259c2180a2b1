"""Browsing time reports. Dwell time is the time from a visit to the next in the same session."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtrail.functions.times import day_of_week, period_start_date, time_of_day
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.sessions import (
    account_timeline,
    dwell_seconds,
    is_session_start,
)
from tabtrail.operators.top_rows import top_n_per_key
from tabtrail.sources.warehouse import Sandbox, read_table
from tabtrail.topics.taxonomy import collect_label_sets

ROLLUPS_TABLE = "activity_rollups"


def roll_up_activity(history: DataFrame) -> DataFrame:
    """Roll up visits, sessions and dwell time by domain, weekday and time of day, with subtotals.

    ``depth`` is the number of those three columns that a row is grouped by.
    """
    dimensions = ["domain", "day_of_week", "time_of_day"]
    visit_time = F.col("datetime")
    session_stats = (
        account_timeline(history.withColumn("has_url", F.isnotnull("url")))
        .filter("has_url")
        .withColumns(
            {
                "day_of_week": day_of_week(visit_time),
                "time_of_day": time_of_day(visit_time),
            }
        )
        .groupBy(*dimensions, "account_id", "session_id")
        .agg(
            F.count("*").alias("visits"), F.sum(dwell_seconds()).alias("dwell_seconds")
        )
    )
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    return (
        session_stats.rollup(dimensions)
        .agg(
            depth.cast("bigint").alias("depth"),
            F.sum("visits").alias("visits"),
            F.count_distinct("account_id", "session_id").alias("sessions"),
            F.sum("dwell_seconds").alias("dwell_seconds"),
        )
        .select("depth", *dimensions, "visits", "sessions", "dwell_seconds")
    )


def compute_daily_trend(history: DataFrame) -> DataFrame:
    """Compute daily metrics from each account's first to last visit, zero-filling inactive days."""
    metrics = {
        "visits": F.count("*"),
        "sessions_started": F.count_if(is_session_start()),
        "dwell_seconds": F.sum(dwell_seconds()),
    }
    active_days = (
        account_timeline(history)
        .groupBy(
            "account_id",
            F.unix_date(F.col("datetime").cast("date")).alias("active_day"),
        )
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    # These windows process one row per account and day, regardless of visit volume.
    account_window = Window.partitionBy("account_id")
    idle_until = F.lead("active_day").over(account_window.orderBy("active_day")) - 1
    is_active = F.col("day") == F.col("active_day")
    rolling_7d_window = account_window.orderBy("day").rowsBetween(-6, 0)
    return (
        active_days.withColumn("idle_until", F.coalesce(idle_until, "active_day"))
        .withColumn("day", F.explode(F.sequence("active_day", "idle_until")))
        .select(
            "account_id",
            F.date_from_unix_date("day").alias("day"),
            *[
                F.when(is_active, F.col(name)).otherwise(0).alias(name)
                for name in metrics
            ],
        )
        .withColumn("dwell_7d_avg", F.avg("dwell_seconds").over(rolling_7d_window))
    )


def top_sites_by_month(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top domains by dwell time per account and month, with the prior month's value."""
    monthly_stats = (
        account_timeline(history)
        .filter(F.isnotnull("domain"))
        .groupBy(
            "account_id",
            period_start_date(F.col("datetime"), "month").alias("month"),
            "domain",
        )
        .agg(
            F.count("*").alias("visits"), F.sum(dwell_seconds()).alias("dwell_seconds")
        )
    )
    month_window = Window.partitionBy("account_id", "domain").orderBy("month")
    has_prior_month = F.lag("month").over(month_window) == F.add_months("month", -1)
    month_over_month = monthly_stats.withColumn(
        "previous_dwell_seconds",
        F.when(has_prior_month, F.lag("dwell_seconds").over(month_window)).otherwise(0),
    )
    order_by = [F.desc("dwell_seconds"), F.desc("visits"), "domain"]
    return top_n_per_key(month_over_month, ["account_id", "month"], order_by, top_n)


def compute_weekly_topic_time(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate visits and dwell time by account, week and topic (null for unlabelled visits).

    A visit's dwell time is split evenly across its labels, so topics sum to the weekly total.
    """
    page_stats = (
        account_timeline(history)
        .filter(F.isnotnull("url"))
        .groupBy(
            "account_id",
            period_start_date(F.col("datetime"), "week").alias("week"),
            "url",
        )
        .agg(F.count("*").alias("visits"), F.sum(dwell_seconds()).alias("seconds"))
    )
    return (
        lookup_join(page_stats, collect_label_sets(labels, ["url"]), ["url"], "left")
        .withColumn(
            "share", F.col("seconds") / F.coalesce(F.array_size("labels"), F.lit(1))
        )
        .withColumn("topic", F.explode_outer("labels"))
        .groupBy("account_id", "week", "topic")
        .agg(F.sum("visits").alias("visits"), F.sum("share").alias("dwell_seconds"))
    )


def activity_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of visits, sessions and dwell by domain, weekday and time of day."""
    warehouse = Sandbox(spark, data_dir)
    return warehouse.replace(
        ROLLUPS_TABLE, roll_up_activity(warehouse.read("raw_history"))
    )


def daily_browsing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's zero-filled daily browsing time with a seven-day rolling average."""
    return compute_daily_trend(read_table(spark, data_dir, "raw_history"))


def top_domains_by_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten domains by dwell time per account and month."""
    return top_sites_by_month(read_table(spark, data_dir, "raw_history"))


def topic_time_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's weekly dwell time by topic."""
    return compute_weekly_topic_time(
        read_table(spark, data_dir, "raw_history"),
        read_table(spark, data_dir, "url_topics"),
    )
