"""Streaming jobs that incrementally update tables from overlapping export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.schemas import VISIT_SCHEMA, VISIT_FIELDS
from tabtrail.sources.activity_html import VideoMarkup, extract_video_watches
from tabtrail.sources.browser_json import extract_visits
from tabtrail.sources.keyed_table import KeyedTable
from tabtrail.streaming.job import (
    BatchScope,
    StreamJob,
    upsert_totals,
    cached,
    first_seen,
)


class ExportedVisits(StreamJob):
    """Deduplicate exported visits, tracking the ``copies`` count and ``first_file_id`` of each."""

    source_table = "browser_exports"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = f"{VISIT_SCHEMA}, copies bigint, first_file_id bigint"
        keys = [*VISIT_FIELDS, "account_id"]
        self.table = KeyedTable(spark, f"{job_dir}/visits", schema, keys, by_month=True)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        visits_df = (
            extract_visits(batch_df)
            .groupBy(self.table.keys)
            .agg(F.count("*").alias("copies"), F.min("file_id").alias("first_file_id"))
        )
        with cached(visits_df):
            aggregations = {"copies": F.sum, "first_file_id": F.min}
            upsert_totals(
                self.table,
                visits_df,
                aggregations,
                BatchScope(visits_df, "datetime"),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.table.read()


class DailyChannelWatches(StreamJob):
    """Count video watches per account, day and channel.

    Later exports repeat earlier watches, so a deduplication table tracks those already counted.
    """

    source_table = "video_exports"

    def __init__(
        self, spark: SparkSession, job_dir: str, markup: VideoMarkup = VideoMarkup()
    ):
        super().__init__(spark, job_dir)
        self.markup = markup
        self.table = KeyedTable(
            spark,
            f"{job_dir}/daily",
            "account_id bigint, day date, channel string, "
            "watches bigint, last_watched_at timestamp_ntz",
            ["day", "account_id", "channel"],
            by_month=True,
        )
        self.counted = KeyedTable(
            spark,
            f"{job_dir}/counted",
            "account_id bigint, day date, channel string, watched_at timestamp_ntz, url string",
            [*self.table.keys, "watched_at", "url"],
            insert_only=True,
            by_month=True,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        watches_df = extract_video_watches(batch_df, self.markup).distinct()
        aggregations = {"watches": F.sum, "last_watched_at": F.max}
        with cached(
            watches_df.withColumn("day", F.col("watched_at").cast("date"))
        ) as dated_df:
            scope = BatchScope(dated_df, "day")
            with first_seen(self.counted, dated_df, scope, batch_id) as new_df:
                changes_df = new_df.selectExpr(
                    *self.table.keys, "1L AS watches", "watched_at AS last_watched_at"
                )
                upsert_totals(self.table, changes_df, aggregations, scope, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
