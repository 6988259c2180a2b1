"""Column expressions for arrays of topic labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabtrail.functions.text import strip

# Reserved labels outside any taxonomy: no meaningful content, no matching topic, and a feed page.
NONE = "None"
OTHER = "Other"
SCROLLING = "Scrolling"
RESERVED_LABELS = [NONE, OTHER, SCROLLING]


def sorted_distinct_labels(topics: Column) -> Column:
    """Return the distinct non-null labels, sorted by code point."""
    return F.sort_array(F.array_distinct(F.array_compact(topics)))


def non_reserved_topics(topics: Column) -> Column:
    """Return the distinct non-null labels, excluding reserved ones."""
    return F.array_except(F.array_compact(topics), F.lit(RESERVED_LABELS))


def parse_feed_patterns(raw_patterns: Column) -> Column:
    """Split a comma-separated setting into stripped, non-empty patterns."""
    return F.array_remove(F.transform(F.split(raw_patterns, ","), strip), "")


def is_feed(url: Column, patterns: Column) -> Column:
    """Return whether the URL contains any pattern as a substring; false if either input is null."""
    return F.coalesce(
        F.exists(patterns, lambda pattern: url.contains(pattern)), F.lit(False)
    )


def append_scrolling_label(topics: Column, url: Column, patterns: Column) -> Column:
    """Append ``Scrolling`` to ``topics`` for a feed URL, unless it is already present."""
    has_label = F.coalesce(F.array_contains(topics, SCROLLING), F.lit(False))
    return F.when(
        is_feed(url, patterns) & ~has_label, F.array_append(topics, SCROLLING)
    ).otherwise(topics)
