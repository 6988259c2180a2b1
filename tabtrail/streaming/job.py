"""Base class and shared helpers for streaming jobs.

Exports arrive up to a year late and no data may be dropped, so a watermark could never evict
state. The jobs therefore keep no state in Spark: each micro-batch is aggregated, merged with the
matching stored rows, and upserted under its batch ID, which makes replays idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabtrail.operators.joins import prefilter_by_keys, null_safe_anti_join
from tabtrail.schemas import TABLE_SCHEMAS
from tabtrail.sources.export_folder import stream_whole_files
from tabtrail.sources.keyed_table import KeyedTable, month_partition

# By default Spark ignores files a week older than the newest seen, but copied files keep their mtime.
_MAX_FILE_AGE = "36500d"

# Maximum number of distinct values to list in a pushed-down filter.
_MAX_FILTER_VALUES = 64


class StreamJob(ABC):
    """Base class for jobs that monitor a directory for new files and incrementally update a table.

    Progress is checkpointed under ``job_dir``, so a restarted job resumes where it stopped.
    """

    source_table: str

    # Spark does not prune micro-batch columns: it reads all of them each time the batch is used.
    source_columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def prepare(self) -> None:
        """Run setup on every start, even if there are no new files."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int = 1_000,
        interval: str | None = None,
        export_files: bool = False,
    ) -> StreamingQuery:
        """Poll for new files every ``interval``; if unset, process the available files and stop.

        ``input_dir`` contains Parquet files with the ``source_table`` schema. For a table of
        uploads, set ``export_files`` to read the raw export files instead.
        """
        self.prepare()
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        if export_files:
            stream_df = stream_whole_files(reader, input_dir)
        else:
            stream_df = reader.schema(TABLE_SCHEMAS[self.source_table]).parquet(
                input_dir
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.select(*self.source_columns)
            .writeStream.foreachBatch(self.update)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def attend(self, query: StreamingQuery) -> None:
        """Block until ``query`` terminates. Subclasses may run scheduled work between batches."""
        query.awaitTermination()

    def catch_up(self, input_dir: str, files_per_batch: int = 1_000) -> DataFrame:
        """Process all files that have arrived since the last run and return the table."""
        self.start(input_dir, files_per_batch).awaitTermination()
        return self.read()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class BatchScope:
    """The months, ``time_col`` range and keys of a micro-batch, used to prune table scans.

    A late export spans most months but only one account. If the batch has few distinct values of
    the key ``filter_col``, they are pushed down as a filter so that Parquet skips other pages.
    """

    def __init__(
        self, summary_df: DataFrame, time_col: str, filter_col: str | None = None
    ):
        event_time = F.col(time_col)
        time_type = summary_df.schema[time_col].dataType
        self._summary = summary_df
        self._rows, self._months, min_time, max_time, approx_cardinality = (
            summary_df.agg(
                F.count("*"),
                F.collect_set(month_partition(time_col)),
                F.min(event_time).cast("string"),
                F.max(event_time).cast("string"),
                F.approx_count_distinct(filter_col, 0.1) if filter_col else F.lit(0),
            ).first()
        )
        in_time_range = event_time.between(
            F.lit(min_time).cast(time_type), F.lit(max_time).cast(time_type)
        )
        self._in_range = in_time_range | event_time.isNull()
        if 0 < approx_cardinality <= _MAX_FILTER_VALUES:
            self._in_range &= _build_isin_filter(summary_df, filter_col)

    def stored(
        self, table: KeyedTable, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a superset of the table rows that match the batch on ``join_keys``.

        ``join_keys`` defaults to the table's keys. Only the batch's month partitions are read, and
        non-matching keys are filtered out before any shuffle.
        """
        candidates_df = table.read(self._months).filter(self._in_range)
        return prefilter_by_keys(
            candidates_df, self._summary, join_keys or table.keys, self._rows
        )


def upsert_totals(
    table: KeyedTable,
    changes_df: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
    scope: BatchScope,
    batch_id: int,
) -> None:
    """Merge ``changes_df`` with the stored rows using ``aggregations`` and upsert changed keys."""
    combined_df = changes_df.withColumn("changed", F.lit(True)).unionByName(
        scope.stored(table), True
    )
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {**aggregations, "changed": F.bool_or}.items()
    ]
    table.upsert(
        combined_df.groupBy(table.keys).agg(*agg_exprs).filter("changed"), batch_id
    )


@contextmanager
def first_seen(
    seen_table: KeyedTable, df: DataFrame, scope: BatchScope, batch_id: int
) -> Iterator[DataFrame]:
    """Yield rows whose keys appeared in no earlier batch, and add them to ``seen_table`` on exit.

    Recording them last ensures that a batch retried after a partial failure yields the same rows.
    """
    with cached(
        null_safe_anti_join(df, scope.stored(seen_table), seen_table.keys)
    ) as new_df:
        yield new_df
        seen_table.upsert(new_df, batch_id)


def _build_isin_filter(df: DataFrame, col_name: str) -> Column:
    """Build a predicate matching the column's values in ``df``; always true if there are too many."""
    values = df.select(col_name).distinct().take(_MAX_FILTER_VALUES + 1)
    if len(values) > _MAX_FILTER_VALUES:
        return F.lit(True)
    # With a long IN list, Parquet would read every page between the list's min and max values.
    return reduce(or_, (F.col(col_name).eqNullSafe(value) for (value,) in values))
