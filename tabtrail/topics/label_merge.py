"""Upsert labels from logged replies, leaving one row per site and URL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.labels import SCROLLING, sorted_distinct_labels
from tabtrail.operators.checks import ColumnChecks, find_null_rows, enforce_checks
from tabtrail.operators.joins import null_safe_anti_join
from tabtrail.sources.warehouse import Sandbox, Warehouse
from tabtrail.topics.replies import get_distinct_calls, extract_reply_labels

MERGED_TABLE = "url_topics_merged"
REJECTED_TABLE = "url_topics_rejected"

_PUBLISHING = "PUBLISHING"
_PUBLISHED = "PUBLISHED"


def merge_labels(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one label row per site and URL, with the merge ``action`` that produced it.

    Stored labels take precedence, unless their labelling failed and an incoming reply has an
    answer. Incoming rows are deduplicated by preferring answered rows, then the latest call.
    """
    stored_by_url = (
        stored.filter(F.isnotnull("url"))
        .withColumn("label", F.explode_outer("topics"))
        .groupBy("domain", "url")
        .agg(
            F.struct(
                F.min("title").alias("title"),
                F.sort_array(F.collect_set("label")).alias("topics"),
                F.min(F.coalesce("label_source", F.lit("llm"))).alias("label_source"),
            ).alias("stored")
        )
    )
    priority = F.struct(_is_answered("topics"), "call_id", -F.col("entry_no"))
    incoming_by_url = (
        incoming.withColumn("topics", sorted_distinct_labels(F.col("topics")))
        .groupBy("domain", "url")
        .agg(
            F.max_by(F.struct("title", "topics", "label_source"), priority).alias(
                "incoming"
            )
        )
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(
            ~_is_answered("stored.topics") & _is_answered("incoming.topics"), "updated"
        )
        .otherwise("kept")
    )
    selected_row = F.when(F.col("action") == "kept", F.col("stored")).otherwise(
        F.col("incoming")
    )
    return (
        stored_by_url.join(incoming_by_url, ["domain", "url"], "full")
        .withColumn("action", action)
        .withColumn("winner", selected_row)
        .select("domain", "url", "winner.*", "action")
    )


def merge_replies(
    warehouse: Warehouse, calls: DataFrame, settings: DataFrame
) -> DataFrame:
    """Merge logged labelling replies into the label table, and return its rows and actions.

    The result is written to a staging table and validated before it overwrites the label table.
    If a run is interrupted during the overwrite, the next run first restores the missing URLs from
    the staging table. This recovery does not modify rows already in the label table.
    """
    publish_started, publish_finished = (
        warehouse.is_marked(MERGED_TABLE, marker)
        for marker in (_PUBLISHING, _PUBLISHED)
    )
    if publish_started and not publish_finished:
        current_labels = warehouse.read_or_empty("url_topics")
        missing_labels = null_safe_anti_join(
            warehouse.read(MERGED_TABLE), current_labels, ["domain", "url"]
        )
        warehouse.append("url_topics", missing_labels)
        warehouse.mark(MERGED_TABLE, _PUBLISHED)
    stored = warehouse.read_or_empty("url_topics")
    already_rejected = warehouse.read_or_empty(REJECTED_TABLE)
    warehouse.append(
        REJECTED_TABLE, find_null_rows(stored, "url").exceptAll(already_rejected)
    )
    incoming = extract_reply_labels(get_distinct_calls(calls, "assign"), settings)
    merged = warehouse.replace(MERGED_TABLE, merge_labels(stored, incoming))
    _publish(warehouse, merged)
    return merged


def classification_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged replies into the label table, repairing URLs whose labelling had failed."""
    warehouse = Sandbox(spark, data_dir)
    merged = merge_replies(
        warehouse, warehouse.read("llm_calls"), warehouse.read("site_settings")
    )
    return merged.drop("label_source")


def _is_answered(topics_col: str) -> Column:
    """Check for a model-assigned label, ignoring ``Scrolling``, which comes from a URL pattern."""
    return F.array_size(F.array_remove(topics_col, SCROLLING)) > 0


def _publish(warehouse: Warehouse, merged: DataFrame) -> None:
    enforce_checks(
        [ColumnChecks(MERGED_TABLE, "url", per="domain")], {MERGED_TABLE: merged}
    )
    warehouse.mark(MERGED_TABLE, _PUBLISHING)
    warehouse.replace("url_topics", merged.drop("action"))
    warehouse.mark(MERGED_TABLE, _PUBLISHED)
