"""Calendar features and time gaps for wall-clock timestamps.

Nothing here converts to a time-zone-aware timestamp, so results are independent of the session
time zone, even for times that fall in its daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts as (name, first hour, last hour), inclusive. All other hours are night.
DAY_PARTS = (
    ("Morning", 7, 11),
    ("Lunch", 12, 14),
    ("Afternoon", 15, 18),
    ("Evening", 19, 23),
)
NIGHT = "Night"

QUICK_SWITCH_SECONDS = 60

# Threshold for labelling a gap as a break. The labels say "20 min", but existing dashboards
# depend on this value; pass 1200 to match the labels.
LONG_GAP_SECONDS = 12_000

_YEAR_ONE = "timestamp_ntz'0001-01-01 00:00:00'"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

# Valid timestamp range (years 1 to 9999), in microseconds since the Unix epoch.
_CALENDAR_MICROS = (-62_135_596_800_000_000, 253_402_300_799_999_999)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC timestamp; null outside the years 1 to 9999."""
    valid_micros = F.when(micros.between(*_CALENDAR_MICROS), micros)
    return F.timestamp_add("MICROSECOND", valid_micros, F.expr(_EPOCH))


def to_clock_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the start of year 1.

    The difference of two results is the number of second boundaries between the timestamps.
    """
    return (timestamp - F.expr(_YEAR_ONE)).cast("bigint")


def minutes_between(start_seconds: Column, end_seconds: Column) -> Column:
    """Count the minute boundaries between two clock seconds: 10:00:59 to 10:20:00 gives 20."""
    return F.floor(end_seconds / 60) - F.floor(start_seconds / 60)


def truncate_time(timestamp: Column, seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    bucket_start = F.floor(to_clock_seconds(timestamp) / seconds) * seconds
    return F.timestamp_add("SECOND", bucket_start, F.expr(_YEAR_ONE))


def period_start_date(timestamp: Column, period: str) -> Column:
    """Return the first date of the timestamp's ``month`` or ``week``. Weeks start on Monday."""
    return F.trunc(timestamp.cast("date"), period)


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(timestamp.cast("date")) - 1).cast("bigint")


def hour_of_day(timestamp: Column) -> Column:
    """Return the wall-clock hour, from 0 to 23."""
    return F.hour(timestamp).cast("bigint")


def time_of_day(timestamp: Column) -> Column:
    """Return the name of the day part. A null timestamp maps to ``Night``."""
    hour = F.hour(timestamp)
    day_part_cases = [
        F.when(hour.between(first_hour, last_hour), name)
        for name, first_hour, last_hour in DAY_PARTS
    ]
    return F.coalesce(*day_part_cases, F.lit(NIGHT))


def gap_category(seconds: Column, long_gap_seconds: int = LONG_GAP_SECONDS) -> Column:
    """Bucket the gap between visits by duration. A null gap falls in the longest bucket."""
    return (
        F.when(seconds <= 15, "<15 seconds")
        .when(seconds <= 60, "15-60 seconds")
        .when(seconds <= 180, "1 min to 3 min")
        .when(seconds < long_gap_seconds, "3 min to 20 min")
        .otherwise(">20 min")
    )


def attention_span(seconds: Column, long_gap_seconds: int = LONG_GAP_SECONDS) -> Column:
    """Map the gap between visits to an attention category. A null gap is a session break."""
    return (
        F.when(seconds <= QUICK_SWITCH_SECONDS, "Quick Switching")
        .when(seconds <= long_gap_seconds, "Sustained Engagement")
        .otherwise("Session Break")
    )
