"""Streaming traffic metrics per site and per topic."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.times import truncate_time
from tabtrail.sources.keyed_table import KeyedTable
from tabtrail.sources.scratch import stage
from tabtrail.streaming.job import (
    BatchScope,
    StreamJob,
    upsert_totals,
    cached,
    first_seen,
)
from tabtrail.topics.taxonomy import collect_label_sets


class HourlySiteVisits(StreamJob):
    """Maintains visit counts and exact distinct visitor counts per hour and site.

    A state table tracks the accounts already counted, to deduplicate visitors across batches.
    """

    source_table = "raw_history"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        key_schema = "hour_start timestamp_ntz, domain string"
        keys = ["hour_start", "domain"]
        self.table = KeyedTable(
            spark,
            f"{job_dir}/hourly",
            f"{key_schema}, visits bigint, accounts bigint",
            keys,
            by_month=True,
        )
        self.counted = KeyedTable(
            spark,
            f"{job_dir}/counted",
            f"{key_schema}, account_id bigint",
            [*keys, "account_id"],
            insert_only=True,
            by_month=True,
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        visitors = (
            batch.dropna(subset=["datetime", "url"])
            .groupBy(
                truncate_time(F.col("datetime"), 3600).alias("hour_start"),
                "domain",
                "account_id",
            )
            .count()
        )
        agg_funcs = {"visits": F.sum, "accounts": F.sum}
        with cached(visitors):
            scope = BatchScope(visitors, "hour_start")
            with first_seen(self.counted, visitors, scope, batch_id) as new_visitors:
                visits = visitors.selectExpr(
                    *self.table.keys, "count AS visits", "0L AS accounts"
                )
                accounts = new_visitors.selectExpr(
                    *self.table.keys, "0L AS visits", "1L AS accounts"
                )
                upsert_totals(
                    self.table, visits.unionByName(accounts), agg_funcs, scope, batch_id
                )

    def read(self) -> DataFrame:
        return self.table.read()


class TopicTrends(StreamJob):
    """Counts visits per topic in multi-day windows that slide daily. Labels are read once."""

    source_table = "raw_history"

    def __init__(
        self, spark: SparkSession, job_dir: str, labels: DataFrame, window_days: int = 7
    ):
        super().__init__(spark, job_dir)
        self.labels = labels
        self.window_days = window_days
        self.table = KeyedTable(
            spark,
            f"{job_dir}/trends",
            "window_start date, topic string, visits bigint, last_visit_at timestamp_ntz",
            ["window_start", "topic"],
            by_month=True,
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        agg_funcs = {"visits": F.sum, "last_visit_at": F.max}
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        window = F.window("last_visit_at", f"{self.window_days} days", "1 day")
        # Pre-aggregate by URL and day to avoid join skew and reduce the rows to explode.
        changes = (
            batch.dropna(subset=["datetime", "url"])
            .groupBy("url", F.col("datetime").cast("date").alias("day"))
            .agg(F.count("*").alias("visits"), F.max("datetime").alias("last_visit_at"))
            .join(self._labels_per_url, "url")
            .withColumn("topic", F.explode("labels"))
            .groupBy("day", "topic")
            .agg(*agg_exprs)
            .groupBy(window["start"].cast("date").alias("window_start"), "topic")
            .agg(*agg_exprs)
        )
        with cached(changes):
            upsert_totals(
                self.table,
                changes,
                agg_funcs,
                BatchScope(changes, "window_start"),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.table.read()

    @cached_property
    def _labels_per_url(self) -> DataFrame:
        return stage(collect_label_sets(self.labels, ["url"]))
