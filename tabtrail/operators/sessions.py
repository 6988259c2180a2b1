"""Time gaps and sessionization for ordered events."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.functions.times import to_clock_seconds, minutes_between
from tabtrail.operators.ordering import Ordering

IDLE_MINUTES = 20


def build_timeline(
    events: DataFrame,
    ordering: Ordering,
    carry: Sequence[str] = (),
    counters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Order events and add lag/lead values and running totals.

    The first ordering column must be the event time. Adds ``second`` (the time in clock seconds),
    ``previous`` and ``next`` structs holding the adjacent events' ``second`` and ``carry`` columns,
    and a running total for each expression in ``counters``. The default counter is ``session_id``,
    which numbers sessions from 1. The other functions in this module depend on these columns.

    A counter that references no ``carry`` column may only increment when the minute changes.
    """
    if counters is None:
        counters = {"session_id": is_session_start()}
    return ordering.with_neighbours(
        events.withColumn("second", to_clock_seconds(F.col(ordering.order[0]))),
        ["second", *carry],
        {name: increment.cast("bigint") for name, increment in counters.items()},
        outline=None if carry else partial(_reduce_to_minute_bounds, ordering.order),
    )


def filter_dated_visits(history: DataFrame) -> DataFrame:
    """Return visits with a non-null timestamp."""
    return history.filter(F.isnotnull("datetime"))


def account_ordering(visits: DataFrame) -> Ordering:
    """Return a per-account ordering by time, with load order as the tie-breaker."""
    return Ordering.of(visits, ["account_id"], ["datetime", "id"])


def account_timeline(history: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`build_timeline` to each account's timestamped visits."""
    visits = filter_dated_visits(history)
    return build_timeline(visits, account_ordering(visits), carry)


def seconds_since_previous() -> Column:
    """Return seconds since the previous event, or null if there is none or either time is null."""
    return F.col("second") - F.col("previous.second")


def minutes_since_previous() -> Column:
    """Return minutes since the previous event, or null if there is none or either time is null."""
    return minutes_between(F.col("previous.second"), F.col("second"))


def seconds_until_next() -> Column:
    """Return seconds until the next event, or null if there is none or either time is null."""
    return F.col("next.second") - F.col("second")


def is_session_start(idle_minutes: int = IDLE_MINUTES) -> Column:
    """Return true after a gap of at least ``idle_minutes``, or if the previous time is null."""
    return F.coalesce(
        minutes_since_previous() >= idle_minutes, F.isnull("previous.second")
    )


def is_session_end(idle_minutes: int = IDLE_MINUTES) -> Column:
    """Return true for the last event in a session. Assumes non-null timestamps."""
    gap_minutes = minutes_between(F.col("second"), F.col("next.second"))
    return F.coalesce(gap_minutes >= idle_minutes, F.lit(True))


def dwell_seconds() -> Column:
    """Return seconds until the next event in the session, or 0 for the session's last event."""
    return F.when(is_session_end(), 0).otherwise(seconds_until_next())


def _reduce_to_minute_bounds(
    order_cols: Sequence[str], events: DataFrame, slice_cols: list[str]
) -> DataFrame:
    """Reduce events to each minute's min and max timestamps, plus all null-timestamp events.

    The result has the same session boundaries as the full input.
    """
    time_col, *tie_breakers = order_cols
    undated_keys = [
        F.when(F.isnull(time_col), F.col(name)).alias(name) for name in tie_breakers
    ]
    return (
        events.groupBy(*slice_cols, F.floor(F.col("second") / 60), *undated_keys)
        .agg(
            F.explode(
                F.array_distinct(F.array(F.min(time_col), F.max(time_col)))
            ).alias(time_col)
        )
        .withColumn("second", to_clock_seconds(F.col(time_col)))
    )
