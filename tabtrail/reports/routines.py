"""Sequential pattern mining for routines: ordered sequences of sites common to many sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.operators.ordering import Ordering
from tabtrail.operators.sequences import find_frequent_subsequences
from tabtrail.operators.sessions import account_timeline, is_session_start
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import read_table

_SESSION_KEY = ("account_id", "session_id")
_ORDER_COLUMNS = ("datetime", "id")


def build_session_paths(visits: DataFrame) -> DataFrame:
    """Return each session's sequence of sites as ``item`` rows with a 1-based ``position``.

    Visits with a null domain are dropped, then consecutive visits to the same site are collapsed.
    """
    site_visits = visits.filter(F.isnotnull("domain"))
    domain_changed = ~F.col("domain").eqNullSafe(F.col("previous.domain"))
    numbered_visits = Ordering.of(
        site_visits, _SESSION_KEY, _ORDER_COLUMNS
    ).with_neighbours(
        site_visits, ["domain"], {"position": domain_changed.cast("bigint")}
    )
    return numbered_visits.filter(domain_changed).select(
        *_SESSION_KEY, "position", F.col("domain").alias("item")
    )


def find_routines(
    history: DataFrame, least_sessions: int = 5, one_in: int = 100
) -> DataFrame:
    """Find frequent sequences of two or more ``sites``, with their ``sessions`` and ``share``.

    A session supports a routine if its :func:`path <build_session_paths>` contains the sites in
    order, not necessarily consecutively. Minimum support is the greater of ``least_sessions`` and
    ``1 / one_in`` of all accounts' sessions. Subsequences of longer routines are also returned.
    """
    visits = stage(
        account_timeline(history).select(
            *_SESSION_KEY,
            *_ORDER_COLUMNS,
            "domain",
            is_session_start().alias("is_first")
        )
    )
    total_sessions = visits.filter("is_first").count()
    min_support = max(least_sessions, -(-total_sessions // one_in))
    patterns = find_frequent_subsequences(
        stage(build_session_paths(visits)), _SESSION_KEY, min_support
    )
    return patterns.filter(F.size("pattern") >= 2).select(
        F.col("pattern").alias("sites"),
        F.col("support").alias("sessions"),
        F.try_divide("support", F.lit(total_sessions)).alias("share"),
    )


def browsing_routines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report routines of any length that occur in at least 1% of sessions (minimum five)."""
    return find_routines(read_table(spark, data_dir, "raw_history"))
