"""Find unlabelled URLs, batch them, and route the batches by each site's LLM budget."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.operators.joins import lookup_join, prefilter_by_keys
from tabtrail.operators.ordering import Ordering
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Warehouse
from tabtrail.topics.sites import (
    TopicOptions,
    remaining_budget,
    filter_by_sites,
    site_llm_limit,
    with_classified_urls,
)


def get_pending_urls(
    visits: DataFrame, labels: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the sites' visited URLs that have no label row. Empty labels count as labelled.

    URLs are deduplicated, taking ``title`` and ``first_id`` from the earliest ingested visit.
    """
    visited = filter_by_sites(visits, sites).select("domain", "url", "title", "id")
    labelled = labels.selectExpr("domain", "url", "true AS labelled")
    return (
        visited.unionByName(labelled, allowMissingColumns=True)
        .filter(F.isnotnull("url"))
        # min_by on the title forces a sort aggregate; a leading numeric key speeds up the sort.
        .groupBy(F.xxhash64("url"), "domain", "url")
        .agg(
            F.min_by("title", "id").alias("title"),
            F.min("id").alias("first_id"),
            F.count("labelled").alias("label_rows"),
        )
        .filter("label_rows = 0")
        .select("domain", "url", "title", "first_id")
    )


def assign_batches(
    pages: DataFrame, site_ordering: Ordering, batch_size: int
) -> DataFrame:
    """Add each page's ``position`` within its site and its zero-based ``batch_no``."""
    numbered_pages = site_ordering.numbered(pages, "position")
    return numbered_pages.withColumn(
        "batch_no", F.floor((F.col("position") - 1) / batch_size)
    )


def get_pending_batches(
    visits: DataFrame, labels: DataFrame, sites: DataFrame, options: TopicOptions
) -> DataFrame:
    """Assign the URLs from :func:`get_pending_urls` to labelling batches, oldest first."""
    return _batch_oldest_first(stage_pending_urls(visits, labels, sites), options)


def get_routed_batches(
    visits: DataFrame,
    labels: DataFrame,
    settings: DataFrame,
    options: TopicOptions = TopicOptions(),
) -> DataFrame:
    """Batch and route pending URLs via :func:`with_routes`, taking budget usage from ``labels``."""
    pending = stage_pending_urls(visits, labels, settings)
    pending_sites = filter_by_sites(settings, pending.select("domain").distinct())
    return with_routes(pending, with_classified_urls(pending_sites, labels), options)


def with_routes(
    pending: DataFrame, sites: DataFrame, options: TopicOptions
) -> DataFrame:
    """Batch pages oldest first and add their ``route``: ``llm``, or ``model`` for the classifier.

    A whole batch is routed to the LLM if any budget remains after the site's ``classified_urls``
    and its earlier batches. ``granted_limit`` records the limit used for that decision.
    """
    budgets = sites.select(
        "domain",
        remaining_budget(options).alias("left"),
        site_llm_limit(options).alias("granted_limit"),
    )
    has_budget = F.col("batch_no") * options.labelling_batch_size < F.col("left")
    # Stage the budgets, or Spark estimates their size from the labels and reshuffles all pages.
    return (
        lookup_join(
            _batch_oldest_first(pending, options), stage(budgets), ["domain"], "inner"
        )
        .withColumn("route", F.when(has_budget, "llm").otherwise("model"))
        .drop("left")
    )


def stage_pending_urls(
    visits: DataFrame, labels: DataFrame, sites: DataFrame
) -> DataFrame:
    """Stage the :func:`get_pending_urls` result. With few visits, shuffle only matching labels."""
    relevant_labels = prefilter_by_keys(
        labels, visits, ["domain", "url"], visits.count()
    )
    return stage(
        get_pending_urls(visits, filter_by_sites(relevant_labels, sites), sites)
    )


def llm_budget_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured site's unlabelled URLs with their batch and budget-based route."""
    warehouse = Warehouse(spark, data_dir)
    routed = get_routed_batches(
        warehouse.read("raw_history"),
        warehouse.read_or_empty("url_topics"),
        warehouse.read("site_settings"),
    )
    return routed.select("domain", "url", "title", "first_id", "batch_no", "route")


def _batch_oldest_first(pending: DataFrame, options: TopicOptions) -> DataFrame:
    site_ordering = Ordering.of(pending, ["domain"], ["first_id"])
    return assign_batches(pending, site_ordering, options.labelling_batch_size)
