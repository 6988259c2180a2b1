"""Forecast language model usage and report calls that produced no usable reply."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.sources.warehouse import Warehouse, read_table
from tabtrail.topics.batches import get_pending_urls
from tabtrail.topics.replies import get_distinct_calls, with_reply_status
from tabtrail.topics.sites import TopicOptions, get_stage_status, with_row_counts

_STATUSES = ("ok", "no_reply", "no_object", "invalid")


def forecast_calls(
    warehouse: Warehouse, settings: DataFrame, options: TopicOptions = TopicOptions()
) -> DataFrame:
    """Forecast the next run's calls for each configured site, assuming every stage succeeds."""
    history = warehouse.read("raw_history")
    labels = warehouse.read_or_empty("url_topics")
    sites = with_row_counts(
        get_stage_status(warehouse, settings, options),
        pending=get_pending_urls(history, labels, settings),
    )
    discovery_batches = F.ceil(F.col("entries") / options.discovery_batch_size)
    labelling_calls = F.ceil(
        F.least("pending", "budget_left") / options.labelling_batch_size
    )
    llm_urls = F.least("pending", labelling_calls * options.labelling_batch_size)
    return sites.select(
        "domain",
        F.when(F.col("discovery_ready"), 0)
        .otherwise(discovery_batches)
        .alias("discovery_calls"),
        (~F.col("refinement_ready")).cast("bigint").alias("refinement_calls"),
        labelling_calls.alias("labelling_calls"),
        llm_urls.alias("llm_urls"),
        (F.col("pending") - llm_urls).alias("model_urls"),
    )


def summarize_calls(calls: DataFrame) -> DataFrame:
    """Count logged calls per site and stage, in total and by reply status."""
    return (
        with_reply_status(get_distinct_calls(calls))
        .groupBy("domain", "stage")
        .agg(
            F.count("*").alias("calls"),
            *[
                F.count_if(F.col("status") == status).alias(status)
                for status in _STATUSES
            ],
            F.max("called_at").alias("last_called_at"),
        )
    )


def topic_run_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of language model calls per configured site in the next topic run."""
    warehouse = Warehouse(spark, data_dir)
    return forecast_calls(warehouse, warehouse.read("site_settings"))


def model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the call log's usable replies and failures by type, per site and stage."""
    return summarize_calls(read_table(spark, data_dir, "llm_calls"))
