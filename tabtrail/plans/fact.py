"""Fact table of visits enriched with time gaps, session IDs, time of day, URL parts and topics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.times import LONG_GAP_SECONDS
from tabtrail.operators.joins import lookup_join_condition, lookup_join
from tabtrail.plans.staging import calendar_columns, with_sessions, with_url_parts
from tabtrail.sources.warehouse import Sandbox

FACT_TABLE = "fct_browsing_activity_enriched"

# Default label columns of the fact table, mapped to their source domain.
TOPIC_COLUMNS = {
    "forum_classification": "forum.example",
    "games_classification": "games.example",
    "social_classification": "m.social.example",
    "search_classification": "search.finder.example",
}

_FACT_COLUMNS = (
    "id",
    "title",
    "datetime AS visit_date",
    "seconds_since_last_visit",
    "seconds_until_next_visit",
    "minutes_since_last_visit",
    "seconds_since_last_visit_categories",
    "attention_span",
    "session_id_20_min AS session_id",
    "day_of_week",
    "hour_of_day",
    "time_of_day",
    "url",
    "domain",
    *(f"path_level_{level}" for level in range(1, 6)),
    "domain_depth_1",
    "domain_depth_2",
)


def filter_fact_visits(visits: DataFrame) -> DataFrame:
    """Return the visits that belong in the fact table: those with a non-null URL."""
    return visits.filter(F.isnotnull("url"))


def fact_model(
    history: DataFrame,
    timelines: Sequence[str] = (),
    long_gap_seconds: int = LONG_GAP_SECONDS,
) -> DataFrame:
    """Build the fact table directly from the history, which is shuffled once and never joined.

    Visits without a URL are dropped after gaps are computed, so they still count as activity.
    """
    visits = filter_fact_visits(
        with_sessions(history, timelines, long_gap_seconds=long_gap_seconds)
    )
    enriched = with_url_parts(visits.select("*", *calendar_columns()))
    return enriched.selectExpr(*timelines, *_FACT_COLUMNS)


def fact_from_staging(
    history: DataFrame,
    sessions: DataFrame,
    times: DataFrame,
    urls: DataFrame,
    timelines: Sequence[str] = (),
) -> DataFrame:
    """Build the same rows as :func:`fact_model` by joining already materialized staging models."""
    visits = filter_fact_visits(history).join(sessions, "id").join(times, "id")
    return lookup_join(visits, urls, ["url"], "inner").selectExpr(
        *timelines, *_FACT_COLUMNS
    )


def build_fact_sql(
    history_table: str,
    sessions_table: str,
    times_table: str,
    urls_table: str,
    timelines: Sequence[str] = (),
) -> str:
    """Build the SQL equivalent of :func:`fact_from_staging`, for use in a catalog view."""
    visit_cols = ", ".join(
        dict.fromkeys([*timelines, "id", "title", "datetime", "url", "domain"])
    )
    return (
        f"SELECT {', '.join([*timelines, *_FACT_COLUMNS])} FROM (SELECT {visit_cols} FROM {history_table}) "
        f"JOIN {sessions_table} USING (id) JOIN {times_table} USING (id) "
        f"JOIN (SELECT url AS page, * EXCEPT (url) FROM {urls_table}) "
        f"ON {lookup_join_condition('url', 'page')}"
    )


def with_topic_columns(
    fact: DataFrame, labels: DataFrame, topic_columns: Mapping[str, str] = TOPIC_COLUMNS
) -> DataFrame:
    """Add a label column for each ``column name: domain`` pair, joining on URL.

    Labels are first aggregated to one row per URL, so duplicates cannot cause join fan-out. If the
    rows agree, their label array is unchanged; if they conflict, the sorted union is used.
    """
    labels_by_url = (
        labels.filter(F.col("domain").isin(list(topic_columns.values())))
        .withColumn("label", F.explode_outer("topics"))
        .groupBy("url")
        .agg(
            *[
                _aggregate_site_labels(domain).alias(name)
                for name, domain in topic_columns.items()
            ]
        )
    )
    return lookup_join(fact, labels_by_url, ["url"], "left").select(
        *fact.columns, *topic_columns
    )


def with_all_labels(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label_sources`` and ``topics``, aggregated per URL across all domains.

    Both arrays are deduplicated and sorted, and are null for URLs with no label rows. The source is
    ``llm``, ``model`` for the classifier, or ``stored`` if ``label_source`` is null.

    URL parts are derived after the join to avoid shuffling those string columns.
    """
    raw_source = F.col("label_source")
    source = F.when(raw_source == "model", "model").when(raw_source.isNotNull(), "llm")
    labels_by_url = (
        labels.withColumn("label", F.explode_outer("topics"))
        .groupBy("url")
        .agg(
            F.sort_array(F.collect_set(source.otherwise("stored"))).alias(
                "label_sources"
            ),
            F.sort_array(F.collect_set("label")).alias("topics"),
        )
    )
    labelled = with_url_parts(lookup_join(fact, labels_by_url, ["url"], "left"))
    return labelled.select(*fact.columns, "label_sources", "topics")


def browsing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, sessionizing all visits on a single global timeline."""
    warehouse = Sandbox(spark, data_dir)
    return warehouse.replace(FACT_TABLE, fact_model(warehouse.read("raw_history")))


def account_browsing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, sessionizing visits per account."""
    warehouse = Sandbox(spark, data_dir)
    return warehouse.replace(
        FACT_TABLE, fact_model(warehouse.read("raw_history"), ["account_id"])
    )


def browsing_activity_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with a topic label column for each of the four modelled sites."""
    warehouse = Sandbox(spark, data_dir)
    fact = fact_model(warehouse.read("raw_history"))
    labels = warehouse.read_or_empty("url_topics")
    return warehouse.replace(FACT_TABLE, with_topic_columns(fact, labels))


def _aggregate_site_labels(domain: str) -> Column:
    matches_domain = F.col("domain") == domain
    topics = F.when(matches_domain, F.col("topics"))
    label = F.when(matches_domain, F.col("label"))
    merged = F.sort_array(F.collect_set(label))
    return F.when(F.min(topics) != F.max(topics), merged).otherwise(F.min(topics))
