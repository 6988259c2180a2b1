"""Topic discovery: use an LLM to identify topics in shuffled batches of a site's visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join
from tabtrail.operators.ordering import Ordering
from tabtrail.schemas import TABLE_SCHEMAS
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Sandbox, Warehouse, empty_table
from tabtrail.topics import prompts
from tabtrail.topics.batches import assign_batches
from tabtrail.topics.language_model import LanguageModel, RecordedModel, query_model
from tabtrail.topics.replies import (
    TOPIC_DETAIL_FIELDS,
    extract_reply_topics,
    count_reply_topics,
)
from tabtrail.topics.sites import (
    TopicOptions,
    discovery_ready,
    filter_by_sites,
    with_row_counts,
)


def sample_visits(history: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each configured site's visits, capped in load order by a positive ``sample_limit``."""
    visits = history.select("domain", "id", "title", "url")
    is_limited = F.zeroifnull("sample_limit") > 0
    limits = settings.filter(is_limited).select("domain", "sample_limit")
    limited_visits = lookup_join(visits, limits, ["domain"], "inner")
    earliest_visits = (
        Ordering.of(visits, ["domain"], ["id"])
        .numbered(limited_visits, "load_rank")
        .filter("load_rank <= sample_limit")
    )
    unlimited_visits = filter_by_sites(visits, settings.filter(~is_limited))
    return unlimited_visits.unionByName(earliest_visits.select(visits.columns))


def build_discovery_batches(
    history: DataFrame, settings: DataFrame, options: TopicOptions = TopicOptions()
) -> DataFrame:
    """Pack each configured site's sampled visits into JSON batches, in seeded random order."""
    sort_key = F.xxhash64("id", F.lit(options.shuffle_seed))
    random_ordering = Ordering.of(
        history.withColumn("lot", sort_key), ["domain"], ["lot", "id"]
    )
    visits = sample_visits(history, settings).withColumn("lot", sort_key)
    batches = prompts.pack_batches(
        assign_batches(visits, random_ordering, options.discovery_batch_size)
    )
    return batches.select(
        "domain",
        "batch_no",
        F.size("entries").cast("bigint").alias("entries"),
        prompts.as_json(F.col("entries")).alias("payload"),
    )


def filter_new_topics(topics: DataFrame, stored_topics: DataFrame) -> DataFrame:
    """Return the topics not yet stored for their site, matching on exact name."""
    join_keys = ["domain", "topic_name"]
    return topics.join(
        stored_topics.select(join_keys).distinct(), join_keys, "left_anti"
    )


def discover(
    warehouse: Warehouse,
    settings: DataFrame,
    model: LanguageModel,
    options: TopicOptions = TopicOptions(),
) -> DataFrame:
    """Discover topics for configured sites that have too few, and return the appended topics.

    Topics are deduplicated by site and name, keeping the one from the earliest batch. A batch with
    a failed call or an unusable reply is recorded in the replies table and skipped. Later runs
    retry it as long as its site has too few topics.
    """
    history = warehouse.read("raw_history")
    stored_topics = warehouse.read_or_empty("discovered_topics")
    site_progress = with_row_counts(
        settings, visits=history, discovered_rows=stored_topics
    )
    pending_sites = stage(site_progress.filter(~discovery_ready(options)))
    if pending_sites.filter("visits > 0").isEmpty():
        warehouse.ensure("discovered_topics")
        empty_topics = empty_table(
            warehouse.spark, f"{TABLE_SCHEMAS['discovered_topics']}, batch_no bigint"
        )
        return empty_topics.select(
            "domain", "topic_name", "batch_no", *TOPIC_DETAIL_FIELDS
        )

    visits = stage(
        filter_by_sites(history, pending_sites).select("domain", "id", "title", "url")
    )
    requests = build_discovery_batches(visits, pending_sites, options).select(
        F.lit("discover").alias("stage"),
        "domain",
        "batch_no",
        prompts.discovery_prompt().alias("prompt"),
    )
    deduplicated_topics = (
        extract_reply_topics(
            query_model(
                warehouse,
                requests,
                model,
                usable=lambda reply: count_reply_topics(reply) > 0,
            )
        )
        .groupBy("domain", "topic_name")
        .agg(
            F.min_by(F.struct("batch_no", *TOPIC_DETAIL_FIELDS), "batch_no").alias(
                "first"
            )
        )
        .select("domain", "topic_name", "first.*")
    )
    new_topics = stage(filter_new_topics(deduplicated_topics, stored_topics))
    warehouse.append("discovered_topics", new_topics)
    return new_topics


def discovery_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the visits that discovery would send to the model for the configured sites."""
    warehouse = Warehouse(spark, data_dir)
    return sample_visits(warehouse.read("raw_history"), warehouse.read("site_settings"))


def discovery_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured site's visits as randomly ordered JSON batches for topic discovery."""
    warehouse = Warehouse(spark, data_dir)
    return build_discovery_batches(
        warehouse.read("raw_history"), warehouse.read("site_settings")
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery against the logged replies, and return the topics it appends."""
    warehouse = Sandbox(spark, data_dir)
    model = RecordedModel(warehouse.read("llm_calls"))
    return discover(warehouse, warehouse.read("site_settings"), model)
