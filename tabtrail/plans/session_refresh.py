"""Incremental updates of per-account visit gaps and sessions, including late-arriving visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.times import to_clock_seconds
from tabtrail.operators import sessions
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.ordering import Ordering
from tabtrail.sources.keyed_table import KeyedTable
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import read_table

_VISIT_COLUMNS = ("id", "account_id", "datetime")
_VALUE_COLUMNS = ("seconds_since_last_visit", "seconds_until_next_visit", "session_id")


def open_session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the session table at ``path``, which has one row per timestamped visit."""
    value_ddl = ", ".join(f"{name} bigint" for name in _VALUE_COLUMNS)
    schema = f"id bigint, account_id bigint, datetime timestamp_ntz, {value_ddl}"
    return KeyedTable(spark, path, schema, ["account_id", "id"])


def compute_account_sessions(history: DataFrame) -> DataFrame:
    """Compute the session table from the full history, for the initial load."""
    return sessions.account_timeline(history).select(
        *_VISIT_COLUMNS,
        sessions.seconds_since_previous().alias("seconds_since_last_visit"),
        sessions.seconds_until_next().alias("seconds_until_next_visit"),
        "session_id",
    )


def upsert_visits(table: KeyedTable, new_visits: DataFrame) -> DataFrame:
    """Upsert visits, however late they arrive, and return the inserted and updated rows.

    Only accounts with new visits are recomputed, and only from their earliest new visit onward.
    Upserting a visit that is already in the table is a no-op.
    """
    new_visits = sessions.filter_dated_visits(new_visits).select(*_VISIT_COLUMNS)
    existing_visits = _select_rows_to_recompute(table.read(), new_visits)
    affected_visits = stage(
        existing_visits.join(new_visits, list(_VISIT_COLUMNS), "full")
    )

    # If an account's first row precedes its new visits, resume from that row's stored values.
    session_increment = F.coalesce(
        "resumed_session", sessions.is_session_start().cast("bigint")
    )
    timeline = sessions.build_timeline(
        affected_visits,
        sessions.account_ordering(affected_visits),
        ["resumed_session"],
        {"session_id": session_increment},
    )
    previous_gap = F.coalesce(
        sessions.seconds_since_previous(), "old.seconds_since_last_visit"
    )
    next_gap = sessions.seconds_until_next()
    recomputed = timeline.withColumns(
        {"seconds_since_last_visit": previous_gap, "seconds_until_next_visit": next_gap}
    )
    changes = stage(
        recomputed.filter(~F.struct(*_VALUE_COLUMNS).eqNullSafe(F.col("old"))).select(
            *_VISIT_COLUMNS,
            F.when(F.isnull("old"), "inserted").otherwise("updated").alias("change"),
            *_VALUE_COLUMNS,
            F.col("old.session_id").alias("old_session_id"),
        )
    )
    table.upsert(changes, table.version() + 1)
    return changes.drop("datetime")


def with_load_lag(history: DataFrame) -> DataFrame:
    """Return timestamped visits with their ``lag`` behind the account's latest visit at load time.

    A visit is flagged as ``late`` if its lag exceeds one day.
    """
    visits = sessions.filter_dated_visits(history)
    load_ordering = Ordering.of(visits, ["account_id"], ["id"])
    return load_ordering.with_running_max(
        visits, "latest", F.col("datetime")
    ).selectExpr(
        *visits.columns,
        "latest - datetime AS lag",
        "latest - datetime > INTERVAL 1 DAY AS late",
    )


def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's late-arriving visit count, maximum lag and earliest late visit."""
    return (
        with_load_lag(read_table(spark, data_dir, "raw_history"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("visits"),
            F.count_if("late").alias("late_visits"),
            F.max("lag").cast("bigint").alias("longest_lag_seconds"),
            F.min(F.when(F.col("late"), F.col("datetime"))).alias(
                "earliest_late_visit"
            ),
        )
    )


def _select_rows_to_recompute(
    existing_visits: DataFrame, new_visits: DataFrame
) -> DataFrame:
    """Select each affected account's rows, starting at the last one before its first new visit."""
    earliest_by_account = new_visits.groupBy("account_id").agg(
        to_clock_seconds(F.min("datetime")).alias("earliest")
    )
    visit_seconds = to_clock_seconds(F.col("datetime"))
    next_visit_seconds = visit_seconds + F.col("seconds_until_next_visit")
    return (
        lookup_join(existing_visits, earliest_by_account, ["account_id"], "inner")
        .filter(next_visit_seconds.isNull() | (next_visit_seconds >= F.col("earliest")))
        .select(
            *_VISIT_COLUMNS,
            F.struct(*_VALUE_COLUMNS).alias("old"),
            F.when(visit_seconds < F.col("earliest"), F.col("session_id")).alias(
                "resumed_session"
            ),
        )
    )
