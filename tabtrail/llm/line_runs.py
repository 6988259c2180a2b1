"""Document frequencies of line hashes, stored as leveled sorted runs in the style of an LSM tree.

A run is a bucketed, sorted Parquet table. All runs share the same bucketing, so Spark joins and
merges them bucket by bucket. Adding a batch shuffles only that batch; compaction needs no shuffle.
"""

import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.sources import paths
from tabtrail.sources.warehouse import empty_table

# The two halves of a line's 128-bit hash.
LINE_HASH_COLUMNS = ["high", "low"]

_ENTRY_SCHEMA = "high long, low long, docs long"
_RUN_NAME_PATTERN = re.compile(
    r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-limit(\d+)-\w+"
)


class Run(NamedTuple):
    """Metadata for a stored run covering batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int
    limit: int
    path: str


class LineRuns:
    """Document counts per line hash, capped at ``limit`` and updated one batch at a time.

    A line whose count has reached the limit is *frequent* and is left out of later batches. With a
    limit of 1, the runs are simply the set of lines seen. Two runs on the same level are compacted
    into one on the next level, so the number of runs is logarithmic in the number of batches.

    All state lives in ``folder``, and a run becomes visible only once it is completely written, so
    another application can resume after this one finishes or is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str, limit: int, buckets: int):
        if min(limit, buckets) < 1:
            raise ValueError("limit and buckets must be positive")
        self.spark = spark
        self.folder = str(folder)
        self.limit = limit
        self.buckets = buckets
        self._tables: dict[Run, DataFrame] = {}
        self._own: set[str] = set()
        if any(run.limit != limit for run in self.runs()):
            raise ValueError(
                f"the runs in {folder} count up to another limit than {limit}"
            )

    def runs(self) -> list[Run]:
        """Return the complete runs that compaction has not superseded, oldest first."""
        matches = filter(
            None,
            map(_RUN_NAME_PATTERN.fullmatch, paths.children(self.spark, self.folder)),
        )
        stored_runs = [
            Run(*map(int, match.groups()), f"{self.folder}/{match[0]}")
            for match in matches
        ]
        active_runs: list[Run] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.level)):
            is_superseded = active_runs and run.last <= active_runs[-1].last
            if not is_superseded and paths.exists(self.spark, f"{run.path}/_COMPLETE"):
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines_df: DataFrame) -> None:
        """Count a batch that has one ``LINE_HASH_COLUMNS`` row per document and distinct line.

        Batch IDs must be strictly increasing. An ID that does not exceed all earlier ones is
        treated as a replay and leaves the counts unchanged.
        """
        runs = self._compacted()
        if runs and batch_id <= runs[-1].last:
            return
        # Aggregate before repartitioning so that each task shuffles a common line only once.
        counts_df = lines_df.groupBy(LINE_HASH_COLUMNS).agg(self._capped(F.count("*")))
        new_df = counts_df.repartition(self.buckets, *LINE_HASH_COLUMNS)
        for run in runs:
            new_df = new_df.join(
                self._frequent_in(self._read(run)).hint("merge"),
                LINE_HASH_COLUMNS,
                "left_anti",
            )
        self._write(new_df, 0, batch_id, batch_id)

    def frequent(self) -> DataFrame:
        """Return the hashes of lines seen in at least ``limit`` documents so far."""
        run_dfs = [self._read(run) for run in self.runs()] or [
            empty_table(self.spark, _ENTRY_SCHEMA)
        ]
        return self._frequent_in(reduce(self._merged, reversed(run_dfs)))

    def _compacted(self) -> list[Run]:
        """Compact same-level runs and return the active ones. Deletes only runs this instance wrote."""
        while len(runs := self.runs()) > 1 and runs[-2].level == runs[-1].level:
            older, newer = runs[-2:]
            merged_df = self._merged(self._read(older), self._read(newer))
            self._write(merged_df, older.level + 1, older.first, newer.last)
            for run in (older, newer):
                del self._tables[run]
                if run.path in self._own:
                    file_system, location = paths.resolve_path(self.spark, run.path)
                    file_system.delete(location, True)
        return runs

    def _merged(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        # Avoid a union: Spark 4.1 plans as if it were bucketed, but may then skip the bucketed scan.
        joined_df = left_df.join(
            right_df.withColumnRenamed("docs", "more").hint("merge"),
            LINE_HASH_COLUMNS,
            "full",
        )
        return joined_df.select(
            *LINE_HASH_COLUMNS,
            self._capped(F.zeroifnull("docs") + F.zeroifnull("more")),
        )

    def _capped(self, doc_count: Column) -> Column:
        return F.least(doc_count, F.lit(self.limit)).alias("docs")

    def _frequent_in(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.filter(F.col("docs") >= self.limit).select(LINE_HASH_COLUMNS)

    def _write(
        self, counts_df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        table = _temp_table_name()
        run_name = f"level{level}-batches{first_batch}to{last_batch}-buckets{self.buckets}-limit{self.limit}"
        path = f"{self.folder}/{run_name}-{uuid.uuid4().hex}"
        writer = counts_df.write.bucketBy(self.buckets, LINE_HASH_COLUMNS).sortBy(
            LINE_HASH_COLUMNS
        )
        writer.saveAsTable(table, "parquet", path=path)
        self.spark.sql(f"DROP TABLE {table}")
        paths.touch(self.spark, f"{path}/_COMPLETE")
        self._own.add(path)

    def _read(self, run: Run) -> DataFrame:
        if run not in self._tables:
            table = _temp_table_name()
            bucket_cols = ", ".join(LINE_HASH_COLUMNS)
            location = run.path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY ({bucket_cols}) "
                f"SORTED BY ({bucket_cols}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            self._tables[run] = self.spark.table(table)
            self.spark.sql(f"DROP TABLE {table}")
        return self._tables[run]


def _temp_table_name() -> str:
    """Return a unique temporary table name, as Spark supports bucketing only via the catalog."""
    return f"line_run_{uuid.uuid4().hex}"
