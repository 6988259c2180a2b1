"""Topic modelling that writes directly to the catalog tables backing a published dashboard."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtrail.functions.labels import sorted_distinct_labels
from tabtrail.session import create_isolated_session
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Warehouse
from tabtrail.topics.language_model import LanguageModel
from tabtrail.topics.run import model_topics
from tabtrail.topics.sites import TopicOptions, filter_by_sites

_MEASURES = ("named", "llm_urls", "visits")


def refresh_dashboard_topics(
    warehouse: Warehouse,
    summary_view: str,
    settings: DataFrame,
    model: LanguageModel,
    labelling_model: LanguageModel | None = None,
    options: TopicOptions = TopicOptions(),
) -> DataFrame:
    """Run the topic pipeline on the warehouse's ``catalog_tables`` and report the changes.

    Nothing is republished, because the views pick up appended labels automatically. The report
    reads tables by name in a new Spark session, as a dashboard would. It has one row per site in
    ``settings`` and topic in the summary, taxonomy or labels, including the summary's null topic:

    - ``taxonomy`` is ``stored`` if the site already had the topic, else ``added`` or ``absent``.
    - ``llm_urls`` counts the new LLM-generated label rows that contain the topic.
    - ``visits_before`` and ``visits_after`` are the summary's visits across all times of day.
    """

    def snapshot_stats(phase: str) -> DataFrame:
        reader_session = create_isolated_session(warehouse.spark)
        reader = Warehouse(reader_session, warehouse.root, warehouse.catalog_tables)
        return stage(
            _compute_topic_stats(reader, summary_view).withColumn(
                "moment", F.lit(phase)
            )
        )

    before = snapshot_stats("before")
    model_topics(warehouse, settings, model, labelling_model, options)
    snapshots = filter_by_sites(before.union(snapshot_stats("after")), settings)
    measures = [F.sum(name).alias(name) for name in _MEASURES]
    pivoted = (
        snapshots.groupBy("domain", "topic")
        .pivot("moment", ["before", "after"])
        .agg(*measures)
    )
    return pivoted.fillna(0).selectExpr(
        "domain",
        "topic",
        "if(before_named > 0, 'stored', if(after_named > 0, 'added', 'absent')) AS taxonomy",
        "after_llm_urls - before_llm_urls AS llm_urls",
        "before_visits AS visits_before",
        "after_visits AS visits_after",
    )


def _compute_topic_stats(warehouse: Warehouse, summary_view: str) -> DataFrame:
    """Count taxonomy rows, LLM-generated label rows and visits per domain and topic."""
    is_llm_label = (F.col("label_source") != "model").cast("bigint").alias("llm_urls")
    topic = F.explode(sorted_distinct_labels(F.col("topics"))).alias("topic")
    taxonomy = warehouse.read_or_empty("refined_topics")
    dfs = [
        warehouse.spark.table(summary_view).select("domain", "topic", "visits"),
        taxonomy.selectExpr("domain", "topic_name AS topic", "1L AS named"),
        warehouse.read_or_empty("url_topics").select("domain", topic, is_llm_label),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    sums = [F.sum(name).alias(name) for name in _MEASURES]
    return combined.groupBy("domain", "topic").agg(*sums)
