"""Reports on when and how regularly people browse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtrail.functions import times
from tabtrail.operators import sessions
from tabtrail.operators.kmeans import kmeans
from tabtrail.operators.medians import exact_medians
from tabtrail.operators.ordering import Ordering
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import read_table

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY

# Reopening a page within this interval counts as a reload rather than a return visit.
_RELOAD_SECONDS = 60


def build_weekly_heatmap(history: DataFrame) -> DataFrame:
    """Count each account's visits in all 168 hours of the week, zero-filling empty hours."""
    timestamp = F.col("datetime")
    hour_of_week = times.day_of_week(timestamp) * _HOURS_PER_DAY + times.hour_of_day(
        timestamp
    )
    metrics_by_hour = F.map_from_entries(
        F.collect_list(F.struct("cell", F.struct("visits", "active_days")))
    )
    return (
        history.dropna(subset=["datetime", "url"])
        .groupBy("account_id", hour_of_week.alias("cell"))
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct(timestamp.cast("date")).alias("active_days"),
        )
        .groupBy("account_id")
        .agg(metrics_by_hour.alias("grid"), F.sum("visits").alias("total"))
        .withColumn("cell", F.explode(F.expr(f"sequence(0L, {_HOURS_PER_WEEK - 1}L)")))
        .selectExpr(
            "account_id",
            f"cell div {_HOURS_PER_DAY} AS day_of_week",
            f"cell % {_HOURS_PER_DAY} AS hour_of_day",
            "zeroifnull(grid[cell].visits) AS visits",
            "zeroifnull(grid[cell].active_days) AS active_days",
            "zeroifnull(grid[cell].visits) / total AS share",
        )
    )


def summarize_visit_gaps(history: DataFrame) -> DataFrame:
    """Compute visit count, share and median gap per account, time of day and attention span.

    An account's gaps sum to its time span, so a year has fewer than 8,000 distinct gap values.
    This bounds the memory used by the exact median regardless of the number of visits.
    """
    gap = sessions.seconds_since_previous()
    time_of_day_total = F.sum("visits").over(
        Window.partitionBy("account_id", "time_of_day")
    )
    return (
        sessions.account_timeline(history.withColumn("has_url", F.isnotnull("url")))
        .filter("has_url")
        .groupBy(
            "account_id",
            times.time_of_day(F.col("datetime")).alias("time_of_day"),
            times.attention_span(gap).alias("attention_span"),
        )
        .agg(F.count("*").alias("visits"), F.median(gap).alias("median_gap_seconds"))
        .withColumn("share", F.col("visits") / time_of_day_total)
        .select(
            "account_id",
            "time_of_day",
            "attention_span",
            "visits",
            "share",
            "median_gap_seconds",
        )
    )


def find_longest_streaks(history: DataFrame) -> DataFrame:
    """Compute active days and the longest streak of consecutive days per account and site."""
    group_cols = ["account_id", "domain"]
    active_days = (
        history.dropna(subset=["datetime", "domain"])
        .select(*group_cols, F.col("datetime").cast("date").alias("day"))
        .distinct()
    )
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy(group_cols).orderBy("day"))
    )
    streaks = (
        active_days.withColumn("streak", streak_key)
        .groupBy(*group_cols, "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
    )
    return streaks.groupBy(group_cols).agg(
        F.sum("days").alias("active_days"),
        F.min("start").alias("first_day"),
        F.max("end").alias("last_day"),
        F.max("days").alias("longest_streak"),
        F.min(F.struct(-F.col("days"), "start"))["start"].alias("streak_start"),
    )


def count_revisits(history: DataFrame) -> DataFrame:
    """Count first page visits, reloads and returns per site, with the median time to return."""
    visits = history.dropna(subset=["datetime", "url", "domain"])
    page_ordering = Ordering.of(
        visits, ["account_id", "domain", "url"], ["datetime", "id"]
    )
    gap_counts = stage(
        sessions.build_timeline(visits, page_ordering, counters={})
        .groupBy("domain", sessions.seconds_since_previous().alias("wait"))
        .count()
    )
    gap = F.col("wait")
    conditions = {
        "first_visits": gap.isNull(),
        "reloads": gap <= _RELOAD_SECONDS,
        "return_visits": gap > _RELOAD_SECONDS,
    }
    count = F.col("count")
    totals = gap_counts.groupBy("domain").agg(
        *[
            F.sum(F.when(condition, count).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    return_gap_counts = gap_counts.filter(conditions["return_visits"])
    medians = exact_medians(
        return_gap_counts, ["domain"], "wait", "median_return_seconds"
    )
    return totals.join(medians, "domain", "left")


def cluster_hourly_profiles(history: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster accounts with k-means on their share of visits in each hour of the day."""
    hourly_counts_sql = ", ".join(
        f"count_if(hour = {hour})" for hour in range(_HOURS_PER_DAY)
    )
    profiles = stage(
        sessions.filter_dated_visits(history)
        .select("account_id", F.hour("datetime").alias("hour"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("visits"),
            F.expr(f"array({hourly_counts_sql})").alias("hours"),
        )
        .selectExpr(
            "account_id",
            "visits",
            "array_position(hours, array_max(hours)) - 1 AS peak_hour",
            "transform(hours, count -> count / visits) AS profile",
        )
    )
    return kmeans(profiles, "account_id", "profile", num_clusters).drop("profile")


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's browsing activity as a dense weekday-by-hour heatmap."""
    return build_weekly_heatmap(read_table(spark, data_dir, "raw_history"))


def attention_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's quick switches, engagement and breaks by time of day."""
    return summarize_visit_gaps(read_table(spark, data_dir, "raw_history"))


def domain_habit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's longest streak of consecutive active days on each site."""
    return find_longest_streaks(read_table(spark, data_dir, "raw_history"))


def url_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how soon pages are revisited on each site."""
    return count_revisits(read_table(spark, data_dir, "raw_history"))


def account_habit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into four clusters by their hourly browsing profile."""
    return cluster_hourly_profiles(read_table(spark, data_dir, "raw_history"))
