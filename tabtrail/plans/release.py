"""Atomic publishing of the staging and fact tables (write-audit-publish).

Each attempt writes its own partition of the ``<model>_builds`` tables. Readers query views named
after the models, which select the partition referenced by the single-row ``live_build`` view. A
build is therefore written and validated before readers can see it, and publishing or rolling back
all four models is a single catalog change. No data is copied, and running queries keep their files.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.operators.checks import ColumnChecks, run_checks
from tabtrail.plans.build import MODELS, build_in_order
from tabtrail.plans.fact import FACT_TABLE
from tabtrail.plans.quality import MODEL_CHECKS
from tabtrail.sources import named_tables
from tabtrail.sources.catalog import quoted

LIVE_VIEW = "live_build"
LOG_TABLE = "build_log"
FAILED_CHECKS_TABLE = "build_failed_checks"

_LOG_SCHEMA = "attempt bigint, outcome string, failed_checks bigint, error string"


class ReleaseAttempt(NamedTuple):
    """An attempt's outcome: ``published``, ``rejected`` by checks, ``failed`` or ``stopped``."""

    attempt: int
    outcome: str
    failed_checks: int | None = None
    error: str | None = None


class ReleaseManager:
    """Manages the builds in one catalog ``database``. Concurrent publishers are not supported."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    def publish(
        self,
        sources: Mapping[str, DataFrame],
        blocking_checks: Sequence[ColumnChecks] = MODEL_CHECKS,
        partition_cols: Sequence[str] = (),
        enrich: Callable[[DataFrame], DataFrame] | None = None,
    ) -> ReleaseAttempt:
        """Build the models from ``sources["raw_history"]`` and publish them if the checks pass.

        Checks can reference any source, and the new fact table as ``browsing_activity``. Failed
        checks are written to ``build_failed_checks``. Errors during the build or checks are logged
        and returned, not raised. Earlier attempts never need cleanup, regardless of their outcome.
        A model's columns must stay the same within one database.
        """
        history = sources["raw_history"]
        attempt_id = self._begin()
        try:
            model_dfs = build_in_order(
                history,
                lambda model, build_fn: self._store(model, build_fn(), attempt_id),
                partition_cols,
                enrich,
            )
            tables = {**sources, "browsing_activity": model_dfs[FACT_TABLE]}
            failed_count = (
                self._check(blocking_checks, tables, attempt_id)
                if blocking_checks
                else 0
            )
        except Exception as error:
            return self._log(
                ReleaseAttempt(
                    attempt_id, "failed", error=f"{type(error).__name__}: {error}"
                )
            )
        if failed_count:
            return self._log(ReleaseAttempt(attempt_id, "rejected", failed_count))
        self._switch_to(attempt_id)
        return self._log(ReleaseAttempt(attempt_id, "published", 0))

    def roll_back(self, attempt_id: int) -> None:
        """Roll back to a previously published build."""
        published_ids = {
            entry.attempt for entry in self.attempts() if entry.outcome == "published"
        }
        if attempt_id not in published_ids or not self._is_stored(attempt_id):
            raise ValueError(
                f"attempt {attempt_id} was never published, or has been dropped"
            )
        self._switch_to(attempt_id)

    def live_attempt(self) -> int | None:
        """Return the attempt id of the live build, or None if nothing has been published."""
        view = self.name(LIVE_VIEW)
        return (
            self.spark.table(view).first()[0]
            if self.spark.catalog.tableExists(view)
            else None
        )

    def attempts(self) -> list[ReleaseAttempt]:
        """Return all attempts in order. A running or just-interrupted one shows as ``started``."""
        log_table = self.name(LOG_TABLE)
        if not self.spark.catalog.tableExists(log_table):
            return []
        self.spark.catalog.refreshTable(log_table)
        entries = map(
            ReleaseAttempt._make,
            self.spark.table(log_table).select(*ReleaseAttempt._fields).collect(),
        )
        sorted_entries = sorted(
            entries, key=lambda entry: (entry.attempt, entry.outcome != "started")
        )
        return list({entry.attempt: entry for entry in sorted_entries}.values())

    def name(self, table: str) -> str:
        """Return the quoted, qualified name of a table or view in this database."""
        return quoted(self.database, table)

    def _begin(self) -> int:
        """Log the outcome of any interrupted attempt, and reserve the next attempt id."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")
        if not self.spark.catalog.tableExists(self.name(LIVE_VIEW)):
            for model in MODELS:
                if self.spark.catalog.tableExists(self.name(model)):
                    raise ValueError(
                        f"{self.name(model)} exists, and wasn't published this way"
                    )
            self.spark.sql(
                f"CREATE VIEW {self.name(LIVE_VIEW)} AS SELECT bigint(NULL) AS build"
            )
        *_, last = ReleaseAttempt(0, "none"), *self.attempts()
        if last.outcome == "started":
            outcome_fields = (
                ("published", 0)
                if last.attempt == self.live_attempt()
                else ("stopped",)
            )
            self._log(ReleaseAttempt(last.attempt, *outcome_fields))
        return self._log(ReleaseAttempt(last.attempt + 1, "started")).attempt

    def _store(self, model: str, df: DataFrame, attempt_id: int) -> DataFrame:
        table = self.name(f"{model}_builds")
        schema_ddl = df.schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}, build bigint) "
            "USING parquet PARTITIONED BY (build)"
        )
        if self.spark.table(table).columns != [*df.columns, "build"]:
            raise ValueError(
                f"{model} has other columns than before; publish in a new database"
            )
        statement = f"INSERT INTO {table} PARTITION (build = {attempt_id}) SELECT * FROM {{rows}}"
        self.spark.sql(statement, rows=df)
        return (
            self.spark.table(table).filter(F.col("build") == attempt_id).drop("build")
        )

    def _check(
        self,
        checks: Sequence[ColumnChecks],
        tables: Mapping[str, DataFrame],
        attempt_id: int,
    ) -> int:
        failed_checks = run_checks(checks, tables).filter("NOT passed").drop("passed")
        table = self.name(FAILED_CHECKS_TABLE)
        named_tables.insert(
            failed_checks.selectExpr(f"{attempt_id}L AS attempt", "*"), table
        )
        return self.spark.table(table).filter(F.col("attempt") == attempt_id).count()

    def _switch_to(self, attempt_id: int) -> None:
        live_view = self.name(LIVE_VIEW)
        for model in MODELS:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name(model)} AS SELECT * EXCEPT (build) "
                f"FROM {self.name(f'{model}_builds')} WHERE build = (SELECT build FROM {live_view})"
            )
        # Replacing the view would briefly drop it, whereas ALTER VIEW is a single catalog change.
        self.spark.sql(f"ALTER VIEW {live_view} AS SELECT {attempt_id}L AS build")

    def _is_stored(self, attempt_id: int) -> bool:
        tables = (self.name(f"{model}_builds") for model in MODELS)
        statements = (
            f"SHOW PARTITIONS {table} PARTITION (build = {attempt_id})"
            for table in tables
        )
        return not any(self.spark.sql(statement).isEmpty() for statement in statements)

    def _log(self, attempt: ReleaseAttempt) -> ReleaseAttempt:
        entry = self.spark.createDataFrame(
            pa.Table.from_pylist([attempt._asdict()]), _LOG_SCHEMA
        )
        entry = entry.withColumn("logged_at", F.current_timestamp())
        named_tables.insert(entry, self.name(LOG_TABLE))
        return attempt
