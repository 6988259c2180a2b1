"""Uniqueness, not-null and referential integrity checks for any table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join

_MAX_FAILURES_SHOWN = 20


class DataQualityError(Exception):
    """Raised when a table that a job wrote, or was about to publish, fails its checks."""


@dataclass(frozen=True)
class ColumnChecks:
    """The data quality checks declared on one column.

    ``parent`` is the referenced table and column, in which every value must exist. If ``per`` is
    set, rows are grouped by that column and each group is checked independently.
    """

    table: str
    column: str
    unique: bool = True
    not_null: bool = True
    parent: tuple[str, str] | None = None
    per: str | None = None


def find_duplicate_values(
    df: DataFrame, column: str, per: Sequence[str] = (), details: Sequence[Column] = ()
) -> DataFrame:
    """Return duplicated non-null values, with ``n_records`` and any ``details`` aggregates."""
    return _value_counts(df, column, per, details).filter("n_records > 1")


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(F.isnull(column))


def find_orphan_values(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null values missing from the parent column, with their ``n_records``."""
    parent_keys_df = parent_df.select(F.col(parent_column).alias(column)).distinct()
    orphans_df = lookup_join(
        _value_counts(child_df, column, per), parent_keys_df, [column], "left_anti"
    )
    return orphans_df.select(*per, column, "n_records")


def run_checks(
    column_checks: Sequence[ColumnChecks], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check and ``scope``, with its number of ``failures``.

    All checks run even if some fail. Each duplicated value counts as one failure; null and
    orphaned values count once per row.
    """
    return reduce(
        DataFrame.unionByName,
        (_check_column(checks, tables) for checks in column_checks),
    )


def enforce_checks(
    column_checks: Sequence[ColumnChecks], tables: Mapping[str, DataFrame]
) -> None:
    """Raise :class:`DataQualityError` unless every check passes."""
    failed_checks = (
        run_checks(column_checks, tables).filter("NOT passed").take(_MAX_FAILURES_SHOWN)
    )
    if failed_checks:
        raise DataQualityError(
            "; ".join(
                f"{row.table_name}.{row.column_name} fails {row.check_name} {row.failures} times"
                for row in failed_checks
            )
        )


def _value_counts(
    df: DataFrame, column: str, per: Sequence[str], details: Sequence[Column] = ()
) -> DataFrame:
    grouped = df.filter(F.isnotnull(column)).groupBy(*per, column)
    return grouped.agg(F.count("*").alias("n_records"), *details)


def _count_with_parent_match(
    values_df: DataFrame, parent_keys_df: DataFrame
) -> DataFrame:
    """Count each value's rows and flag it as ``known`` if it is a parent key, in one shuffle."""
    union_df = values_df.unionByName(parent_keys_df, allowMissingColumns=True)
    row_count = F.count_if(F.isnull("known")).alias("count")
    return union_df.groupBy("value").agg(row_count, F.max("known").alias("known"))


def _check_column(checks: ColumnChecks, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate all of a column's checks from a single value-count aggregation."""
    scope = F.col(checks.per) if checks.per else F.lit(None)
    values_df = tables[checks.table].select(
        scope.cast("string").alias("scope"), F.col(checks.column).alias("value")
    )
    counts_df = values_df.groupBy("scope", "value").count()
    failure_counts = {}
    if checks.unique:
        failure_counts["unique"] = F.expr("count_if(value IS NOT NULL AND count > 1)")
    if checks.not_null:
        failure_counts["not_null"] = F.expr("sum(count) FILTER (WHERE value IS NULL)")
    if checks.parent:
        table, column = checks.parent
        parent_keys_df = tables[table].select(
            F.col(column).alias("value"), F.lit(True).alias("known")
        )
        if (
            checks.per
            or values_df.schema["value"].dataType
            != parent_keys_df.schema["value"].dataType
        ):
            counts_df = lookup_join(
                counts_df, parent_keys_df.distinct(), ["value"], "left"
            )
        else:
            counts_df = _count_with_parent_match(values_df, parent_keys_df)
        failure_counts["relationships"] = F.expr(
            "sum(count) FILTER (WHERE value IS NOT NULL AND known IS NULL)"
        )
    # Table-level checks use a global aggregation, so they return a row even for an empty table.
    totals_df = counts_df.groupBy(["scope"] if checks.per else []).agg(
        *[F.zeroifnull(count).alias(name) for name, count in failure_counts.items()]
    )
    return totals_df.unpivot(
        [
            F.lit(checks.table).alias("table_name"),
            (F.col("scope") if checks.per else scope.cast("string")).alias("scope"),
            F.lit(checks.column).alias("column_name"),
        ],
        list(failure_counts),
        "check_name",
        "failures",
    ).withColumn("passed", F.col("failures") == 0)
