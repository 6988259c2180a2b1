"""Taxonomy quality checks per site: near-duplicate topics, unknown labels and co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.labels import (
    RESERVED_LABELS,
    SCROLLING,
    sorted_distinct_labels,
    non_reserved_topics,
)
from tabtrail.functions.text import normalize_name
from tabtrail.operators.components import connected_components
from tabtrail.operators.joins import lookup_join
from tabtrail.sources.warehouse import read_table

# Maximum number of labels that a labelling request allows per page.
_MAX_LABELS = 3


def collect_label_sets(labels_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the sorted distinct ``labels`` for each key. Keys with no labels are dropped."""
    return (
        labels_df.filter(F.isnotnull("url"))
        .select(*keys, F.explode(F.array_compact("topics")).alias("label"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("label")).alias("labels"))
    )


def group_similar_topics(discovered_df: DataFrame) -> DataFrame:
    """Group each site's topics into connected components by example title or normalized name.

    Topics that share a match key are linked to the minimum topic name rather than pairwise, so an
    example title shared by every topic adds only one edge per topic.
    """
    examples = F.filter(
        F.coalesce("example_titles", F.array()), lambda title: F.trim(title) != ""
    )
    match_values = F.posexplode(
        F.array_prepend(examples, normalize_name(F.col("topic_name")))
    )
    match_keys_df = discovered_df.select(
        "domain", "topic_name", match_values.alias("index", "text")
    ).select("domain", "topic_name", (F.col("index") == 0).alias("is_name"), "text")
    join_keys = ["domain", "is_name", "text"]
    min_topic_df = match_keys_df.groupBy(join_keys).agg(
        F.min("topic_name").alias("least")
    )
    edges_df = lookup_join(match_keys_df, min_topic_df, join_keys, "inner").select(
        F.struct("domain", "topic_name").alias("topic"),
        F.struct("domain", F.col("least").alias("topic_name")).alias("similar"),
    )
    components_df = connected_components(edges_df).selectExpr(
        "node.*", "root.topic_name AS group_name"
    )
    member_counts_df = components_df.groupBy("domain", "group_name").count()
    topics_df = (
        discovered_df.select("domain", "topic_name")
        .distinct()
        .join(components_df, ["domain", "topic_name"], "left")
        .withColumn("group_name", F.coalesce("group_name", "topic_name"))
    )
    return lookup_join(
        topics_df, member_counts_df, ["domain", "group_name"], "left"
    ).select(
        "domain",
        "topic_name",
        "group_name",
        (F.zeroifnull("count") + 1).alias("group_size"),
    )


def compare_with_taxonomy(labels_df: DataFrame, taxonomy_df: DataFrame) -> DataFrame:
    """Classify each label or refined topic against its site's taxonomy and count its URLs."""
    exceeds_max_labels = F.size(F.array_remove("label_set", SCROLLING)) > _MAX_LABELS
    usage_df = (
        labels_df.withColumn("label_set", sorted_distinct_labels(F.col("topics")))
        .select(
            "domain",
            "url",
            exceeds_max_labels.alias("overfull"),
            F.explode("label_set").alias("label"),
        )
        .groupBy("domain", "label", "url")
        .agg(F.bool_or("overfull").alias("overfull"))
        .groupBy("domain", "label")
        .agg(
            F.count("url").alias("urls"),
            F.count(F.when(F.col("overfull"), F.col("url"))).alias("overfull_urls"),
        )
    )
    topic_names_df = taxonomy_df.selectExpr(
        "domain", "topic_name AS label", "true AS is_topic"
    ).distinct()
    normalized_label = normalize_name(F.col("label")).alias("loose")
    canonical_names_df = topic_names_df.groupBy("domain", normalized_label).agg(
        F.min("label").alias("nearest")
    )
    joined_df = usage_df.join(topic_names_df, ["domain", "label"], "full").select(
        "*", normalized_label
    )

    kind = (
        F.when(F.col("is_topic"), "topic")
        .when(F.col("label").isin(RESERVED_LABELS), "reserved")
        .when(F.isnotnull("nearest"), "variant")
        .otherwise("unknown")
    )
    matched_topic = F.when(kind == "topic", F.col("label")).when(
        kind == "variant", F.col("nearest")
    )
    return lookup_join(
        joined_df, canonical_names_df, ["domain", "loose"], "left"
    ).select(
        "domain",
        "label",
        kind.alias("kind"),
        matched_topic.alias("matched_topic"),
        F.zeroifnull("urls").alias("urls"),
        F.zeroifnull("overfull_urls").alias("overfull_urls"),
    )


def compute_label_cooccurrence(labels_df: DataFrame) -> DataFrame:
    """Compute URL counts and lift for each pair of topics that co-occur on a URL, per site.

    URLs with identical label sets are pre-aggregated, so pairs are generated once per distinct
    label set of a site, and only among the few labels in that set.
    """
    non_reserved_df = labels_df.withColumn(
        "topics", non_reserved_topics(F.col("topics"))
    )
    label_sets_df = (
        collect_label_sets(non_reserved_df, ["domain", "url"])
        .groupBy("domain", "labels")
        .count()
    )
    exploded_df = label_sets_df.select(
        "*", F.posexplode("labels").alias("index", "topic_a")
    )
    remaining_labels = F.slice("labels", F.col("index") + 2, F.size("labels"))
    pairs_df = (
        exploded_df.select(
            "domain", "count", "topic_a", F.explode(remaining_labels).alias("topic_b")
        )
        .groupBy("domain", "topic_a", "topic_b")
        .agg(F.sum("count").alias("urls_both"))
    )
    topic_counts_df = exploded_df.groupBy("domain", "topic_a").agg(F.sum("count"))
    for side in "ab":
        totals_df = topic_counts_df.toDF("domain", f"topic_{side}", f"urls_{side}")
        pairs_df = lookup_join(
            pairs_df, totals_df, ["domain", f"topic_{side}"], "inner"
        )
    site_counts_df = label_sets_df.groupBy("domain").agg(F.sum("count").alias("urls"))
    return lookup_join(pairs_df, site_counts_df, ["domain"], "inner").selectExpr(
        "domain",
        "topic_a",
        "topic_b",
        "urls_both",
        "urls_a",
        "urls_b",
        "double(urls_both) * urls / (double(urls_a) * urls_b) AS lift",
    )


def topic_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's overlapping discovered topics so they can be refined together."""
    return group_similar_topics(read_table(spark, data_dir, "discovered_topics"))


def taxonomy_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labels with each site's taxonomy to find unused, misspelt and unknown ones."""
    return compare_with_taxonomy(
        read_table(spark, data_dir, "url_topics"),
        read_table(spark, data_dir, "refined_topics"),
    )


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topics that co-occur on each site, which may indicate overlapping topics."""
    return compute_label_cooccurrence(read_table(spark, data_dir, "url_topics"))
