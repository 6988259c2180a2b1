"""Erasure of dormant accounts and of data about pages that only those accounts visited."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.lenient_json import parse_reply_members
from tabtrail.operators.checks import DataQualityError
from tabtrail.operators.joins import lookup_join, prefilter_by_keys
from tabtrail.sources.scratch import stage, temporary_stages
from tabtrail.sources.warehouse import Sandbox, Warehouse

CUTOFF_DATE = date(2025, 4, 1)
REPORT_TABLE = "erasure_report"

# Account-scoped tables, mapped to their activity timestamp column.
ACTIVITY_TIME_COLUMNS = {
    "raw_history": "datetime",
    "browser_exports": "uploaded_at",
    "history_csv_files": "uploaded_at",
    "video_exports": "uploaded_at",
    "analytics_exports": "uploaded_at",
}

# Tables with URL-level rows, and tables that store page titles as examples.
_PAGE_TABLES = (
    "url_topics",
    "url_topics_merged",
    "label_queue",
    "refused_pages",
    "relabelled_urls",
)
_EXAMPLE_TABLES = ("discovered_topics", "refined_topics")

_REPORT_KEYS = ["table_name", "account_id", "domain"]
_COUNT_COLUMNS = ["rows_deleted", "rows_changed", "rows_left"]


@temporary_stages()
def erase_dormant_accounts(warehouse: Warehouse, cutoff_date: date) -> DataFrame:
    """Erase accounts with no visit or upload since ``cutoff_date``; write and return a report.

    Deletes the accounts' visits and uploads. A URL or title is *private* if it appears only in the
    deleted visits. Labels, queued pages, logged calls and labelling replies that contain a private
    URL are also deleted, and private titles are removed from topic examples. The report contains
    ``rows_deleted``, ``rows_changed`` and ``rows_left`` per table and account or domain.

    Affected tables are fully rewritten together, so none of their files retain erased data and
    restarting an interrupted run produces the same tables. Derived data is not updated: rebuild
    the models and streams, and retrain the classifiers. The free text of discovery and refinement
    replies is also left unchanged, and may still contain titles.
    """
    warehouse.finish_rewrite()
    dormant_accounts = stage(find_dormant_accounts(warehouse, cutoff_date))
    flagged = _flag_tables_for_erasure(warehouse, dormant_accounts)
    change_counts = stage(
        _count_per_group(
            flagged, rows_deleted=F.col("deleted"), rows_changed=F.col("changed")
        )
    )
    affected_tables = (
        change_counts.filter("rows_deleted + rows_changed > 0")
        .select("table_name")
        .distinct()
    )
    warehouse.rewrite(
        {
            name: flagged[name]
            .filter("NOT deleted")
            .select(warehouse.read(name).columns)
            for (name,) in affected_tables.collect()
        }
    )

    stored_tables = {name: warehouse.read_or_empty(name) for name in flagged}
    remaining_counts = stage(_count_per_group(stored_tables, rows_left=F.lit(True)))
    if violation := remaining_counts.join(dormant_accounts, "account_id").first():
        raise DataQualityError(
            f"{violation.table_name} still has account {violation.account_id}"
        )
    grouped = change_counts.unionByName(
        remaining_counts, allowMissingColumns=True
    ).groupBy(_REPORT_KEYS)
    report = grouped.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
    )
    return warehouse.replace(REPORT_TABLE, report)


def find_dormant_accounts(warehouse: Warehouse, cutoff_date: date) -> DataFrame:
    """Return each ``account_id`` that has rows, but none dated on or after ``cutoff_date``."""
    activity_dfs = [
        warehouse.read_or_empty(name).select(
            "account_id", F.col(time_col).alias("time")
        )
        for name, time_col in ACTIVITY_TIME_COLUMNS.items()
    ]
    recent_count = F.count_if(F.col("time").cast("date") >= cutoff_date).alias("recent")
    per_account = (
        reduce(DataFrame.union, activity_dfs).groupBy("account_id").agg(recent_count)
    )
    return per_account.filter("recent = 0").select("account_id")


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts that have been dormant since ``CUTOFF_DATE`` and return the erasure report."""
    return erase_dormant_accounts(Sandbox(spark, data_dir), CUTOFF_DATE)


def _flag_tables_for_erasure(
    warehouse: Warehouse, dormant_accounts: DataFrame
) -> dict[str, DataFrame]:
    """Return each table with updates applied and ``deleted`` and ``changed`` flags added."""
    tables = {
        name: _flag_deleted_rows(warehouse.read_or_empty(name), dormant_accounts)
        for name in ACTIVITY_TIME_COLUMNS
    }
    private_urls, private_titles = (
        _find_values_only_in_deleted(tables["raw_history"], column)
        for column in ("url", "title")
    )
    for name in filter(warehouse.exists, _PAGE_TABLES):
        tables[name] = _flag_deleted_rows(warehouse.read(name), private_urls)

    labelled_urls = F.when(
        F.col("stage") == "assign", parse_reply_members(F.col("reply"))["key"]
    )
    for name, key_col, url_array in (
        ("llm_calls", "call_id", F.col("entries.url")),
        ("model_replies", "prompt_id", labelled_urls),
    ):
        calls = warehouse.read_or_empty(name)
        call_urls = calls.select(key_col, F.explode(url_array).alias("url"))
        keys_to_delete = (
            lookup_join(call_urls, private_urls, ["url"], "left_semi")
            .select(key_col)
            .distinct()
        )
        tables[name] = _flag_deleted_rows(calls, keys_to_delete)

    for name in _EXAMPLE_TABLES:
        tables[name] = _remove_example_titles(
            warehouse.read_or_empty(name), private_titles
        )
    return tables


def _flag_deleted_rows(df: DataFrame, keys_to_delete: DataFrame) -> DataFrame:
    joined = lookup_join(
        df,
        keys_to_delete.withColumn("deleted", F.lit(True)),
        keys_to_delete.columns,
        "left",
    )
    return joined.withColumns(
        {"deleted": F.isnotnull("deleted"), "changed": F.lit(False)}
    )


def _find_values_only_in_deleted(visits: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that appear only in deleted visits.

    Retained visits are prefiltered to minimize the shuffle.
    """
    deleted_values = stage(visits.filter("deleted").select(column).dropna().distinct())
    retained_values = prefilter_by_keys(
        visits.filter("NOT deleted").select(column),
        deleted_values,
        [column],
        deleted_values.count(),
    )
    return stage(deleted_values.join(retained_values.distinct(), column, "left_anti"))


def _remove_example_titles(topics: DataFrame, private_titles: DataFrame) -> DataFrame:
    keyed = topics.withColumn("examples", F.sha2(F.to_json("example_titles"), 256))
    exploded = keyed.select("examples", F.explode("example_titles").alias("title"))
    private_examples = lookup_join(exploded, private_titles, ["title"], "left_semi")
    titles_to_remove = private_examples.groupBy("examples").agg(
        F.collect_set("title").alias("cut")
    )
    retained_titles = F.filter(
        "example_titles", lambda title: ~F.array_contains("cut", title).eqNullSafe(True)
    )
    return lookup_join(keyed, titles_to_remove, ["examples"], "left").withColumns(
        {
            "example_titles": retained_titles,
            "deleted": F.lit(False),
            "changed": F.isnotnull("cut"),
        }
    )


def _count_per_group(
    tables: Mapping[str, DataFrame], **conditions: Column
) -> DataFrame:
    """Count the rows matching each condition, grouped by table and by account or domain."""

    def select_flags(name: str, df: DataFrame) -> DataFrame:
        group_col = "account_id" if name in ACTIVITY_TIME_COLUMNS else "domain"
        flags = [
            condition.alias(count_col) for count_col, condition in conditions.items()
        ]
        return df.select(F.lit(name).alias("table_name"), group_col, *flags)

    dfs = (select_flags(name, df) for name, df in tables.items())
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy(_REPORT_KEYS).agg(
        *[F.count_if(count_col).alias(count_col) for count_col in conditions]
    )
