"""Parse French-locale timestamps, such as ``3 août 2025, 12:00:59 CEST``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabtrail.functions.text import all_matches

# Month abbreviations used in the exports, and each time zone's UTC offset in hours.
MONTHS = "janv. févr. mars avr. mai juin juil. août sept. oct. nov. déc.".split()
UTC_OFFSET_HOURS = {"CET": 1, "CEST": 2}

_TIMESTAMP_PATTERN = (
    rf"(?U)([0-9]{{1,2}}\s++(?:{'|'.join(map(re.escape, MONTHS))})\s++[0-9]{{4}},"
    rf"\s++[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\s++(?:{'|'.join(UTC_OFFSET_HOURS)}))"
)


def extract_last_timestamp_fields(text: Column) -> Column:
    """Extract the day, month, year, hour, minute, second and zone of the last timestamp, or null.

    The last match is used because a record's own timestamp comes after any date in its title.
    """
    return F.split(
        F.try_element_at(all_matches(text, _TIMESTAMP_PATTERN), F.lit(-1)),
        r"(?U)[\s,:]++",
    )


def get_timezone(fields: Column) -> Column:
    """Return the time zone abbreviation from :func:`extract_last_timestamp_fields` output."""
    return fields[6]


def to_utc_time(fields: Column) -> Column:
    """Convert :func:`extract_last_timestamp_fields` output to a UTC timestamp; null if invalid."""
    day, year, hour, minute, second = (
        fields[index].cast("int") for index in (0, 2, 3, 4, 5)
    )
    month = F.array_position(F.lit(MONTHS), fields[1]).cast("int")
    local_time = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    utc_offsets = F.map_from_arrays(
        F.lit(list(UTC_OFFSET_HOURS)), F.lit(list(UTC_OFFSET_HOURS.values()))
    )
    # Spark would otherwise accept year 0 and roll second 60 over to the next minute.
    return F.when(
        (year > 0) & (second < 60),
        F.timestamp_add("HOUR", -utc_offsets[get_timezone(fields)], local_time),
    )
