"""Settings and stage progress for the sites configured for topic modelling."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.labels import parse_feed_patterns
from tabtrail.operators.joins import lookup_join
from tabtrail.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TopicOptions:
    """Batch sizes and limits that apply to all sites."""

    discovery_batch_size: int = 1_000
    shuffle_seed: int = 0
    least_refined_topics: int = 3
    labelling_batch_size: int = 20
    default_llm_limit: int = 10_000


def filter_by_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Keep rows whose domain exactly matches one of ``sites``; subdomains are separate sites."""
    return lookup_join(df, sites.select("domain"), ["domain"], "left_semi")


def with_feed_patterns(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the feed URL ``patterns`` for each row's site, or null if the site is not configured."""
    patterns = settings.select(
        "domain", parse_feed_patterns(F.col("scrolling_urls")).alias("patterns")
    )
    return lookup_join(df, patterns, ["domain"], "left")


def with_row_counts(sites: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a per-site row count column for each table, named after its keyword argument."""
    tagged = [
        df.select("domain", F.lit(name).alias("table")) for name, df in tables.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("domain")
        .agg(*[F.count_if(F.col("table") == name).alias(name) for name in tables])
    )
    return sites.join(counts, "domain", "left").fillna(0, list(tables))


def distinct_urls(df: DataFrame) -> DataFrame:
    """Return each site's distinct non-null URLs."""
    return df.filter(F.isnotnull("url")).select("domain", "url").distinct()


def sampled_entry_count() -> Column:
    """Return the number of a site's ``visits`` sampled for discovery."""
    limit = F.col("sample_limit")
    return F.least("visits", F.when(limit > 0, limit))


def discovery_ready(options: TopicOptions) -> Column:
    """Check whether a site has a discovered topic per full batch of entries, and at least one."""
    full_batches = F.floor(sampled_entry_count() / options.discovery_batch_size)
    return F.col("discovered_rows") >= F.greatest(full_batches, F.lit(1))


def refinement_ready(options: TopicOptions) -> Column:
    """Check whether a site's ``refined_rows`` count meets the minimum for a taxonomy."""
    return F.col("refined_rows") >= options.least_refined_topics


def site_llm_limit(options: TopicOptions) -> Column:
    """Return the total number of URLs that the language model may label for a site."""
    return F.coalesce("llm_limit", F.lit(options.default_llm_limit)).cast("bigint")


def remaining_budget(options: TopicOptions) -> Column:
    """Return how many more URLs the language model may label, given ``classified_urls``."""
    return F.greatest(site_llm_limit(options), "classified_urls") - F.col(
        "classified_urls"
    )


def with_classified_urls(sites: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``classified_urls``, the count of distinct labelled URLs charged to a site's budget."""
    return with_row_counts(
        sites, classified_urls=distinct_urls(filter_by_sites(labels, sites))
    )


def get_stage_status(
    warehouse: Warehouse, settings: DataFrame, options: TopicOptions = TopicOptions()
) -> DataFrame:
    """Return one row per configured site with its completed stages and remaining budget."""
    progress = with_row_counts(
        settings,
        visits=warehouse.read("raw_history"),
        discovered_rows=warehouse.read_or_empty("discovered_topics"),
        refined_rows=warehouse.read_or_empty("refined_topics"),
        classified_urls=distinct_urls(warehouse.read_or_empty("url_topics")),
    )
    return progress.select(
        "domain",
        sampled_entry_count().alias("entries"),
        "discovered_rows",
        "refined_rows",
        discovery_ready(options).alias("discovery_ready"),
        refinement_ready(options).alias("refinement_ready"),
        "classified_urls",
        remaining_budget(options).alias("budget_left"),
    )


def topic_stage_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completed topic stages and remaining budget for each configured site."""
    warehouse = Warehouse(spark, data_dir)
    return get_stage_status(warehouse, warehouse.read("site_settings"))
