"""The three staging models: sessions, calendar features and URL parts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions import times, urls
from tabtrail.operators import sessions
from tabtrail.operators.ordering import Ordering
from tabtrail.sources.warehouse import Sandbox

SESSIONS_TABLE = "stg_sessions"
TIMES_TABLE = "stg_time_enrichment"
URLS_TABLE = "stg_url_parts"

# Inactivity timeouts in minutes. Each one produces its own session id column.
SESSION_MINUTES = (20, 5)

GAP_COLUMNS = (
    "seconds_since_last_visit",
    "minutes_since_last_visit",
    "seconds_until_next_visit",
    "seconds_since_last_visit_categories",
    "attention_span",
)

_PATH_LEVELS = 6
_DOMAIN_DEPTHS = 3


def with_sessions(
    history: DataFrame,
    partition_cols: Sequence[str] = (),
    session_minutes: Sequence[int] = SESSION_MINUTES,
    long_gap_seconds: int = times.LONG_GAP_SECONDS,
) -> DataFrame:
    """Add visit gaps, gap categories and a ``session_id_<n>_min`` column per inactivity timeout.

    Visits are sessionized within ``partition_cols``; by default they form one global timeline.
    Visits with a null timestamp sort last.
    """
    timeline = sessions.build_timeline(
        history,
        Ordering.of(history, partition_cols, ["datetime", "id"]),
        counters={
            _session_column_name(timeout): sessions.is_session_start(timeout)
            for timeout in session_minutes
        },
    )
    gap = sessions.seconds_since_previous()
    return timeline.withColumns(
        {
            "seconds_since_last_visit": gap,
            "minutes_since_last_visit": sessions.minutes_since_previous(),
            "seconds_until_next_visit": sessions.seconds_until_next(),
            "seconds_since_last_visit_categories": times.gap_category(
                gap, long_gap_seconds
            ),
            "attention_span": times.attention_span(gap, long_gap_seconds),
        }
    ).drop("second", "previous", "next")


def calendar_columns() -> list[Column]:
    """Return column expressions for a visit's day of week, hour and time of day."""
    timestamp = F.col("datetime")
    return [
        times.day_of_week(timestamp).alias("day_of_week"),
        times.hour_of_day(timestamp).alias("hour_of_day"),
        times.time_of_day(timestamp).alias("time_of_day"),
    ]


def with_url_parts(df: DataFrame) -> DataFrame:
    """Add the levels of ``url`` (the host, then five path segments) and its cumulative prefixes."""
    url = F.col("url")
    host = F.col("path_level_1")
    path = F.col("_path")
    part_columns = {
        f"path_level_{level}": urls.path_segment(path, level - 1)
        for level in range(2, _PATH_LEVELS + 1)
    }
    for depth in range(1, _DOMAIN_DEPTHS + 1):
        part_columns[f"domain_depth_{depth}"] = urls.url_prefix(host, path, depth)
    parsed_df = df.withColumns(
        {"path_level_1": urls.url_host(url), "_path": urls.url_path(url)}
    )
    return parsed_df.withColumns(part_columns).drop("_path")


def build_sessions_model(
    history: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per visit with its gaps and session ids."""
    session_columns = map(_session_column_name, SESSION_MINUTES)
    return with_sessions(history, partition_cols).select(
        "id", *GAP_COLUMNS, *session_columns
    )


def build_times_model(history: DataFrame) -> DataFrame:
    """Return one row per visit with its calendar features."""
    return history.select("id", *calendar_columns())


def build_urls_model(history: DataFrame) -> DataFrame:
    """Return one row per distinct URL, including null, with its parsed parts."""
    return with_url_parts(history.select("url").distinct())


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sessions staging table, treating all visits as one global timeline."""
    warehouse = Sandbox(spark, data_dir)
    return warehouse.replace(
        SESSIONS_TABLE, build_sessions_model(warehouse.read("raw_history"))
    )


def time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table of each visit's day of week, hour and time of day."""
    warehouse = Sandbox(spark, data_dir)
    return warehouse.replace(
        TIMES_TABLE, build_times_model(warehouse.read("raw_history"))
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table of each distinct URL's host, path levels and prefixes."""
    warehouse = Sandbox(spark, data_dir)
    return warehouse.replace(
        URLS_TABLE, build_urls_model(warehouse.read("raw_history"))
    )


def _session_column_name(timeout_minutes: int) -> str:
    return f"session_id_{timeout_minutes}_min"
