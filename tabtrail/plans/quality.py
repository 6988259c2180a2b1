"""Data quality checks for the history table, the fact table and each site's labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.labels import sorted_distinct_labels
from tabtrail.operators import checks
from tabtrail.operators.checks import ColumnChecks
from tabtrail.plans.fact import FACT_TABLE, filter_fact_visits
from tabtrail.sources.warehouse import Warehouse, read_table

REPORT_TABLE = "data_quality_report"

MODEL_CHECKS = (
    ColumnChecks("raw_history", "id"),
    ColumnChecks("browsing_activity", "id", parent=("raw_history", "id")),
)
DECLARED_CHECKS = (
    *MODEL_CHECKS,
    ColumnChecks("url_topics", "url", parent=("raw_history", "url"), per="domain"),
)


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run all declared checks and report their failures.

    If the fact table does not exist yet, its checks run on the visits it would contain.
    """
    history = warehouse.read("raw_history")
    fact = (
        warehouse.read(FACT_TABLE)
        if warehouse.exists(FACT_TABLE)
        else filter_fact_visits(history)
    )
    tables = {
        "raw_history": history,
        "browsing_activity": fact,
        "url_topics": warehouse.read_or_empty("url_topics"),
    }
    return checks.run_checks(DECLARED_CHECKS, tables).withColumnRenamed(
        "scope", "domain"
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures for all declared checks on the history, fact and label tables."""
    return check_warehouse(Warehouse(spark, data_dir))


def check_unique_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs labelled more than once within a domain, flagging conflicting labels."""
    labels = read_table(spark, data_dir, "url_topics")
    labels = labels.withColumn("label_set", sorted_distinct_labels(F.col("topics")))
    has_conflict = (F.min("label_set") != F.max("label_set")).alias("conflicting")
    return checks.find_duplicate_values(
        labels, "url", per=["domain"], details=[has_conflict]
    )


def check_not_null_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label rows with a null URL."""
    labels = read_table(spark, data_dir, "url_topics")
    return checks.find_null_rows(labels, "url").select("domain", "title", "topics")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled URLs with no matching visit in the history table."""
    labels = read_table(spark, data_dir, "url_topics")
    history = read_table(spark, data_dir, "raw_history")
    return checks.find_orphan_values(labels, "url", history, "url", per=["domain"])
