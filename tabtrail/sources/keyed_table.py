"""Upserts on plain Parquet, for tables that are too large to rewrite on every change."""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabtrail.sources import paths
from tabtrail.sources.warehouse import empty_table

MONTH_COLUMN = "_month"

_COMPACTION_INTERVAL = 8


def month_partition(time_col: str) -> Column:
    """Return the ``MONTH_COLUMN`` value for a date or timestamp (e.g. 202503), or 0 for null."""
    return F.zeroifnull(100 * F.year(time_col) + F.month(time_col))


class _Part(NamedTuple):
    first: int
    last: int
    path: str


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only changed rows.

    Each upsert writes a numbered version to its own directory and is committed once Spark writes
    the ``_SUCCESS`` marker. Reads return the latest row per key. To limit the directory count,
    every 8th version also compacts the previous 7, every 64th the previous 63, and so on.

    Files are sorted by the first two keys, so filters on those skip most Parquet pages. If the
    first key is a date or timestamp, ``by_month`` also partitions by month. If the writer never
    repeats a key, ``insert_only`` lets readers skip deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        insert_only: bool = False,
        by_month: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.insert_only = insert_only
        self.folders = [MONTH_COLUMN] if by_month else []

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((part.last for part in self._live_parts()), default=-1)

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``months``. Key filters are pushed down."""
        parts = self._live_parts()
        if not parts:
            return empty_table(self.spark, self.schema)
        df = self._scan(parts, months)
        latest_df = df if len(parts) == 1 else self._latest(df)
        return latest_df.filter("NOT _deleted").drop("_version", "_deleted")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Write one row per changed key as ``version``, unless that version is already committed.

        A row with ``_deleted`` set to true is a tombstone that deletes its key.
        """
        parts = self._live_parts()
        if parts and parts[0].last >= version:
            return
        is_deleted = F.col("_deleted") if "_deleted" in df.columns else F.lit(False)
        changes_df = df.select(
            *StructType.fromDDL(self.schema).names,
            F.lit(version).cast("bigint").alias("_version"),
            is_deleted.alias("_deleted"),
        )
        first_version = version + 1 - _versions_covered(version)
        parts_to_compact = [part for part in parts if part.first >= first_version]
        if parts_to_compact:
            changes_df = self._latest(
                changes_df.unionByName(self._scan(parts_to_compact))
            )
        if self.folders:
            changes_df = changes_df.withColumn(
                MONTH_COLUMN, month_partition(self.keys[0])
            ).hint("rebalance", MONTH_COLUMN)
        (
            changes_df.sortWithinPartitions(*self.folders, *self.keys[:2])
            .write.partitionBy(self.folders)
            .mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.path}/versions-{first_version}-{version}")
        )

    def unused_folders(self) -> list[str]:
        """List directories superseded by compaction, for a retention job to delete."""
        live_parts = self._live_parts()
        version = self.version()
        return [
            part.path
            for part in self._parts()
            if part.last < version and part not in live_parts
        ]

    def _parts(self) -> list[_Part]:
        """List all version directories, newest first."""
        names = paths.children(self.spark, self.path)
        matches = filter(
            None, (re.fullmatch(r"versions-(\d+)-(\d+)", name) for name in names)
        )
        parts = [
            _Part(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
        ]
        return sorted(parts, key=lambda part: -part.last)

    def _live_parts(self) -> list[_Part]:
        live_parts: list[_Part] = []
        for part in self._parts():
            is_superseded = live_parts and part.last >= live_parts[-1].first
            if not is_superseded and paths.exists(self.spark, f"{part.path}/_SUCCESS"):
                live_parts.append(part)
        return live_parts

    def _scan(
        self, parts: Sequence[_Part], months: Sequence[int] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _deleted boolean, {MONTH_COLUMN} int"
        part_dfs = [self.spark.read.schema(schema).parquet(part.path) for part in parts]
        df = reduce(DataFrame.unionByName, part_dfs)
        return (
            df if months is None else df.filter(F.col(MONTH_COLUMN).isin(months))
        ).drop(MONTH_COLUMN)

    def _latest(self, df: DataFrame) -> DataFrame:
        if self.insert_only:
            return df
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def _versions_covered(version: int) -> int:
    num_versions = 1
    while (version + 1) % (num_versions * _COMPACTION_INTERVAL) == 0:
        num_versions *= _COMPACTION_INTERVAL
    return num_versions
