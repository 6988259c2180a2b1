"""Topic refinement: the language model merges a site's discovered topics into a taxonomy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Sandbox, Warehouse, read_table
from tabtrail.topics import prompts
from tabtrail.topics.discovery import filter_new_topics
from tabtrail.topics.language_model import LanguageModel, RecordedModel, query_model
from tabtrail.topics.replies import (
    TOPIC_DETAIL_FIELDS,
    extract_reply_topics,
    count_reply_topics,
)
from tabtrail.topics.sites import (
    TopicOptions,
    filter_by_sites,
    refinement_ready,
    with_row_counts,
)

# Prompt format for one discovered topic, and the placeholder for a missing description.
_TOPIC_BLOCK = "Topic %d:\n- Name: %s\n- Description: %s\n"
_NO_DESCRIPTION = "None"


def format_numbered_topics(discovered: DataFrame) -> DataFrame:
    """Return one row per site with its ``topics`` count and a numbered list in ``topic_text``."""
    blocks = F.transform(
        "topics",
        lambda topic, index: F.format_string(
            _TOPIC_BLOCK,
            index + 1,
            topic["name"],
            F.coalesce(topic["description"], F.lit(_NO_DESCRIPTION)),
        ),
    )
    return prompts.collect_site_topics(discovered).select(
        "domain",
        F.size("topics").cast("bigint").alias("topics"),
        F.array_join(blocks, "\n").alias("topic_text"),
    )


def propose_refined_topics(
    warehouse: Warehouse,
    sites: DataFrame,
    model: LanguageModel,
    options: TopicOptions,
    cache_scope: str = "",
) -> DataFrame:
    """Return each site's discovered topics as merged by the model, using one request per site."""
    discovered = filter_by_sites(warehouse.read_or_empty("discovered_topics"), sites)
    requests = (
        sites.join(format_numbered_topics(discovered), "domain", "left")
        .fillna({"topics": 0, "topic_text": ""})
        .select(
            F.lit("refine").alias("stage"),
            "domain",
            F.lit(0).cast("bigint").alias("batch_no"),
            F.col("topics").alias("topics_sent"),
            prompts.refinement_prompt().alias("prompt"),
        )
    )
    min_topics = options.least_refined_topics
    replies = query_model(
        warehouse,
        requests,
        model,
        lambda reply: count_reply_topics(reply) >= min_topics,
        cache_scope,
    )
    return extract_reply_topics(replies).select(
        "domain", "topic_name", *TOPIC_DETAIL_FIELDS, "topics_sent"
    )


def refine(
    warehouse: Warehouse,
    settings: DataFrame,
    model: LanguageModel,
    options: TopicOptions = TopicOptions(),
) -> DataFrame:
    """Request a taxonomy for each configured site without one, and return the appended topics.

    ``topics_sent`` is the number of discovered topics in the request. A failed call or unusable
    reply is recorded in the replies table and adds no topics. The site is retried on every run
    until a reply has enough topics for a taxonomy.
    """
    existing = warehouse.read_or_empty("refined_topics")
    pending_sites = with_row_counts(settings, refined_rows=existing).filter(
        ~refinement_ready(options)
    )
    new_topics = stage(
        filter_new_topics(
            propose_refined_topics(warehouse, pending_sites, model, options), existing
        )
    )
    warehouse.append("refined_topics", new_topics)
    return new_topics


def refinement_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's discovered topics as the numbered list used in the refinement prompt."""
    return format_numbered_topics(read_table(spark, data_dir, "discovered_topics"))


def refine_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run refinement against the logged replies, and return the configured sites' taxonomies."""
    warehouse = Sandbox(spark, data_dir)
    settings = warehouse.read("site_settings")
    existing = filter_by_sites(warehouse.read_or_empty("refined_topics"), settings)
    new_topics = refine(warehouse, settings, RecordedModel(warehouse.read("llm_calls")))
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        new_topics.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
