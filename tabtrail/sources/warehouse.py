"""Manage a directory of named Parquet tables."""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabtrail.schemas import TABLE_SCHEMAS
from tabtrail.sources import named_tables, paths, site_buckets
from tabtrail.sources.scratch import new_scratch_path

TOPIC_TABLES = ("discovered_topics", "refined_topics", "url_topics")

# Key of the commit manifest, which lists staged tables that are committed but not yet copied.
_REWRITE = "rewrite"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)


class Warehouse:
    """Tables stored as ``<root>/<name>.parquet``. Each table supports one writer at a time.

    ``catalog_tables`` maps names to tables stored in the Spark catalog instead, such as
    ``{"raw_history": "analytics.visits"}``. These are read-only unless listed in ``writable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog_tables: Mapping[str, str] | None = None,
        writable: Collection[str] = TOPIC_TABLES,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.catalog_tables = dict(catalog_tables or {})
        self._writable = set(writable) & set(self.catalog_tables)
        self._replaced: dict[str, set[str]] = {}

    def path(self, name: str) -> str:
        """Return the table's storage path. Raise ``ValueError`` for a catalog table."""
        if name in self.catalog_tables:
            access = "writable" if name in self._writable else "read-only"
            raise ValueError(
                f"{name} is the {access} catalog table {self.catalog_tables[name]}"
            )
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._is_stored(name) or name in self._committed()

    def mark(self, name: str, step: str) -> None:
        """Write a marker file for a job step on the table. Overwriting the table clears markers."""
        paths.touch(self.spark, f"{self.path(name)}/_{step}")

    def is_marked(self, name: str, step: str) -> bool:
        """Return whether ``step`` has been marked since the table was last overwritten."""
        return paths.exists(self.spark, f"{self.path(name)}/_{step}")

    def note(self, key: str) -> str:
        """Return the recovery state a job saved under ``key``, or an empty string if unset."""
        return paths.read_text(self.spark, f"{self.root}/_notes/{key}")

    def set_note(self, key: str, text: str) -> None:
        """Overwrite the recovery state saved under ``key``."""
        paths.write_text(self.spark, f"{self.root}/_notes/{key}", text)

    def ensure(self, name: str) -> None:
        """Create an empty table with its declared schema if it does not exist."""
        if not self.exists(name):
            self.append(name, empty_table(self.spark, TABLE_SCHEMAS[name]))

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later appends are visible only for catalog tables."""
        return (self._drafts() if name in self._committed() else self)._stored(name)

    def read_or_empty(self, name: str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if a declared table does not exist."""
        return (
            self.read(name)
            if self.exists(name)
            else empty_table(self.spark, TABLE_SCHEMAS[name])
        )

    def read_sites(self, name: str, domains_df: DataFrame) -> DataFrame:
        """Read a superset of the rows for the given domains; see :meth:`bucket_by_site`."""
        num_buckets = self.bucket_count(name)
        if not num_buckets:
            return self.read_or_empty(name)
        return self._scan(
            name, *site_buckets.folders(self.path(name), domains_df, num_buckets)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table in place and return the stored rows. ``df`` must not read from it."""
        self.finish_rewrite(name)
        return self._overwrite(name, df)

    def append(self, name: str, df: DataFrame, commit_each_task: bool = False) -> None:
        """Append rows to a declared table, creating it if it does not exist.

        By default, no rows become visible unless the whole write succeeds. With
        ``commit_each_task``, the output of completed tasks is kept even if the job later fails.
        """
        self.finish_rewrite(name)
        df = df.select(StructType.fromDDL(TABLE_SCHEMAS[name]).names)
        # With the default attempt ID of 0, the commit would also publish files left by a killed job.
        options = {
            "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)
        }
        if commit_each_task:
            options["mapreduce.fileoutputcommitter.algorithm.version"] = "2"
        if name in self._writable:
            aligned_df = df.to(StructType.fromDDL(TABLE_SCHEMAS[name]))
            named_tables.insert(aligned_df, self.catalog_tables[name], options=options)
        else:
            writer = site_buckets.create_bucketed_writer(df, self.bucket_count(name))
            writer.options(**options).mode("append").parquet(self.path(name))

    def rewrite(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables atomically; see :meth:`rewriting`.

        The new data may depend on the old tables if they were read after :meth:`finish_rewrite`.
        """
        with self.rewriting(tables) as staging:
            for name, df in tables.items():
                staging.replace(name, df)

    @contextmanager
    def rewriting(
        self, names: Collection[str], num_buckets: int = 0
    ) -> Iterator["Warehouse"]:
        """Yield a staging warehouse whose tables replace the named tables on exit.

        A failure inside the block changes nothing. On exit, a single manifest write commits all
        staged tables, which are then copied into place. If the copy is interrupted, reads use the
        staged tables and the next write completes it. Only one rewrite may run at a time.
        """
        self.finish_rewrite()
        if read_only := set(names) & set(self.catalog_tables) - self._writable:
            raise ValueError(
                f"read-only catalog tables: {', '.join(sorted(read_only))}"
            )
        bucket_counts = {name: num_buckets or self.bucket_count(name) for name in names}
        yield (staging := self._drafts())
        for name in names:
            if name not in staging._replaced:
                raise ValueError(f"{name} has not been drafted")
            if dropped_cols := self._undeclared_columns(name) - staging._replaced[name]:
                raise ValueError(
                    f"rewriting {name} would lose its columns {', '.join(dropped_cols)}"
                )
        self.set_note(_REWRITE, json.dumps(bucket_counts))
        self.finish_rewrite()

    def finish_rewrite(self, table_name: str | None = None) -> None:
        """Copy the staged tables of a committed rewrite into place, then truncate them."""
        manifest = self._committed()
        staging = self._drafts()
        if not manifest or table_name not in (None, *manifest):
            return
        for name, num_buckets in manifest.items():
            self._overwrite(name, staging._stored(name), num_buckets)
        self.set_note(_REWRITE, "")
        for name in manifest:
            staging._overwrite(name, empty_table(self.spark, "copied boolean"))

    def bucket_by_site(
        self, name: str, num_buckets: int = site_buckets.NUM_BUCKETS
    ) -> None:
        """Bucket a declared table by domain so that :meth:`read_sites` can prune partitions.

        Appends and rewrites preserve the layout. Catalog tables are left unchanged.
        """
        if name not in self.catalog_tables and self.bucket_count(name) != num_buckets:
            with self.rewriting([name], num_buckets) as staging:
                staging.replace(name, self.read_or_empty(name))

    def bucket_count(self, name: str) -> int:
        """Return the table's number of site buckets, or 0 if it is not bucketed."""
        if name in self.catalog_tables or name in self._committed():
            return 0
        return site_buckets.count(self.spark, self.path(name))

    def _committed(self) -> dict[str, int]:
        return json.loads(self.note(_REWRITE) or "{}")

    def _drafts(self) -> "Warehouse":
        return Warehouse(self.spark, f"{self.root}/_drafts")

    def _is_stored(self, name: str) -> bool:
        if name in self._writable:
            return self.spark.catalog.tableExists(self.catalog_tables[name])
        return name in self.catalog_tables or paths.exists(self.spark, self.path(name))

    def _stored(self, name: str) -> DataFrame:
        if name not in self.catalog_tables:
            return self._scan(name, self.path(name))
        if name in self._writable:
            self.spark.catalog.refreshTable(self.catalog_tables[name])
        df = self.spark.table(self.catalog_tables[name])
        return (
            df.to(StructType.fromDDL(TABLE_SCHEMAS[name]))
            if name in TABLE_SCHEMAS
            else df
        )

    def _scan(self, name: str, *input_paths: str) -> DataFrame:
        reader = (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            if name in TABLE_SCHEMAS
            else self.spark.read
        )
        # Spark treats two scans of the same path as identical and may reuse the shuffle exchange
        # even if files were appended in between. A unique option per read prevents that.
        df = reader.option("read_id", uuid.uuid4().hex).parquet(*input_paths)
        return df.drop(site_buckets.BUCKET_COLUMN) if name in TABLE_SCHEMAS else df

    def _undeclared_columns(self, name: str) -> set[str]:
        """Return the stored columns outside the declared schema, which :meth:`read` omits."""
        if name not in TABLE_SCHEMAS or not Warehouse._is_stored(self, name):
            return set()
        if name in self.catalog_tables:
            stored_cols = self.spark.table(self.catalog_tables[name]).columns
        else:
            files = self._scan(name, self.path(name)).inputFiles()
            stored_cols = (
                self.spark.read.parquet(self.path(name)).columns if files else []
            )
        declared_cols = StructType.fromDDL(TABLE_SCHEMAS[name]).names
        return set(map(str.lower, stored_cols)) - {
            *declared_cols,
            site_buckets.BUCKET_COLUMN,
        }

    def _overwrite(self, name: str, df: DataFrame, num_buckets: int = 0) -> DataFrame:
        self._replaced[name] = set(map(str.lower, df.columns))
        if name in self._writable:
            named_tables.insert(df, self.catalog_tables[name], overwrite=True)
            return self._stored(name)
        site_buckets.overwrite_table(df, self.path(name), num_buckets)
        return self.spark.read.schema(df.schema).parquet(self.path(name))


class Sandbox(Warehouse):
    """A writable overlay on another warehouse that never modifies the original.

    Writes go to a new scratch directory and reads layer them over the original tables, so a job
    can be tested against production data without copying it.
    """

    def __init__(self, spark: SparkSession, original_root: str):
        super().__init__(spark, new_scratch_path(spark, "sandbox"))
        self._original = Warehouse(spark, original_root)
        self._written = Warehouse(spark, self.root)

    def written(self, name: str) -> DataFrame:
        """Return only the rows written to a declared table in this sandbox."""
        return self._written.read_or_empty(name)

    def written_since(self, name: str, snapshot_df: DataFrame) -> DataFrame:
        """Return the rows appended since a :meth:`written` snapshot, reading only the new files."""
        previous_files, current_files = (
            set(df.inputFiles()) for df in (snapshot_df, self.written(name))
        )
        if not previous_files <= current_files:
            raise ValueError(f"{name} has been replaced in the meantime")
        new_files = sorted(map(unquote, current_files - previous_files))
        return (
            self._scan(name, *new_files)
            if new_files
            else empty_table(self.spark, TABLE_SCHEMAS[name])
        )

    def _is_stored(self, name: str) -> bool:
        return super()._is_stored(name) or self._original.exists(name)

    def _stored(self, name: str) -> DataFrame:
        if not super()._is_stored(name):
            return self._original.read(name)
        if name in self._replaced or not self._original.exists(name):
            return super()._stored(name)
        return self._original.read(name).unionByName(super()._stored(name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the warehouse at ``data_dir``."""
    return Warehouse(spark, data_dir).read(name)
