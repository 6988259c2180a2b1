"""Incremental sessionization of visits that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtrail.functions.times import to_clock_seconds, minutes_between, truncate_time
from tabtrail.operators.sessions import IDLE_MINUTES, filter_dated_visits
from tabtrail.sources.keyed_table import KeyedTable
from tabtrail.streaming.job import BatchScope, StreamJob, cached

_SCHEMA = (
    "account_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, visits bigint, "
    "entry_url string, entry_id bigint, day date"
)
_ACCOUNT_DAY_KEYS = ["day", "account_id"]


class AccountSessions(StreamJob):
    """Maintains one row per account and session. A late visit can extend a session or merge two.

    Each batch is pre-aggregated to one span per account and time bucket of ``idle_minutes``, since
    visits in the same bucket always share a session. Spans and stored sessions are then merged as
    intervals, so even a hot account's window has at most 144 rows per day at the default threshold.

    Sessions are split at midnight for storage and merged again on read. A batch therefore needs
    only the stored rows for its own accounts and days, regardless of session length.
    """

    source_table = "raw_history"

    def __init__(
        self, spark: SparkSession, job_dir: str, idle_minutes: int = IDLE_MINUTES
    ):
        super().__init__(spark, job_dir)
        self.idle_minutes = idle_minutes
        keys = [*_ACCOUNT_DAY_KEYS, "ended_at"]
        self.table = KeyedTable(
            spark, f"{job_dir}/sessions", _SCHEMA, keys, by_month=True
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._spans(batch)) as spans:
            stored = BatchScope(spans, "day", "account_id").stored(
                self.table, _ACCOUNT_DAY_KEYS
            )
            changed_sessions = self._merged(
                spans.unionByName(
                    stored.withColumn("stored_end", F.col("ended_at")), True
                ),
                _ACCOUNT_DAY_KEYS,
                F.collect_list("stored_end").alias("stored_ends"),
                F.bool_or(F.isnull("stored_end")).alias("changed"),
            ).filter("changed")
            # ended_at is part of the key: upsert the current value and tombstone superseded ones.
            changes = changed_sessions.withColumn(
                "end", F.explode(F.array_union(F.array("ended_at"), "stored_ends"))
            ).withColumns(
                {
                    "_deleted": F.col("end") != F.col("ended_at"),
                    "ended_at": F.col("end"),
                }
            )
            self.table.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        sessions = self._merged(self.table.read(), ["account_id"])
        return sessions.select(
            "account_id", "started_at", "ended_at", "visits", "entry_url"
        )

    def _spans(self, visits: DataFrame) -> DataFrame:
        time_bucket = truncate_time(F.col("started_at"), 60 * self.idle_minutes)
        visit_spans = filter_dated_visits(visits).selectExpr(
            "account_id",
            "date(datetime) AS day",
            "datetime AS started_at",
            "datetime AS ended_at",
            "1L AS visits",
            "url AS entry_url",
            "id AS entry_id",
        )
        return (
            visit_spans.groupBy(*_ACCOUNT_DAY_KEYS, time_bucket.alias("slot"))
            .agg(*_span_merge_aggregates())
            .drop("slot")
        )

    def _merged(
        self, spans: DataFrame, partition_cols: list[str], *extra_aggs: Column
    ) -> DataFrame:
        """Merge spans that overlap or are less than ``idle_minutes`` apart."""
        window = Window.partitionBy(partition_cols).orderBy("started_at", "entry_id")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_minutes = minutes_between(
            to_clock_seconds(previous_end), to_clock_seconds(F.col("started_at"))
        )
        return (
            spans.withColumn(
                "starts", F.when(gap_minutes < self.idle_minutes, 0).otherwise(1)
            )
            .withColumn("session_no", F.sum("starts").over(window))
            .groupBy(*partition_cols, "session_no")
            .agg(*_span_merge_aggregates(), *extra_aggs)
        )


def _span_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a group of spans into one."""
    first_visit = F.min(F.struct("started_at", "entry_id", "entry_url"))
    return [
        *[
            first_visit[name].alias(name)
            for name in ("started_at", "entry_id", "entry_url")
        ],
        F.max("ended_at").alias("ended_at"),
        F.sum("visits").alias("visits"),
    ]
