"""Run topic discovery, refinement and labelling for every configured site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.labels import OTHER
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Sandbox, Warehouse
from tabtrail.topics.batches import get_pending_urls
from tabtrail.topics.discovery import discover
from tabtrail.topics.keyword_model import KEYWORD_MODEL
from tabtrail.topics.labelling import classify
from tabtrail.topics.language_model import LanguageModel, RecordedModel
from tabtrail.topics.refinement import refine
from tabtrail.topics.sites import TopicOptions, with_row_counts


def model_topics(
    warehouse: Warehouse,
    settings: DataFrame,
    model: LanguageModel,
    labelling_model: LanguageModel | None = None,
    options: TopicOptions = TopicOptions(),
) -> DataFrame:
    """Discover, refine and assign topics, and return a per-site summary of what was added.

    ``settings`` lists the sites and their limits. Labelling makes by far the most calls, so it
    can use a separate, cheaper ``labelling_model``. Each stage skips sites that have already
    completed it, and failed calls for one site do not block the others.
    """
    history = warehouse.read("raw_history")
    negated_baseline = stage(_count_labels(warehouse.read_or_empty("url_topics"), -1))

    discovered = discover(warehouse, settings, model, options)
    refined = refine(warehouse, settings, model, options)
    classify(warehouse, history, settings, labelling_model or model, options)

    labels = warehouse.read("url_topics")
    counts = _count_labels(labels, 1).union(negated_baseline)
    label_deltas = counts.groupBy("domain").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )
    site_counts = with_row_counts(
        settings.select("domain"),
        visits=history,
        discovered_added=discovered,
        discovered_total=warehouse.read("discovered_topics"),
        refined_added=refined,
        refined_total=warehouse.read("refined_topics"),
    )
    report = site_counts.join(label_deltas, "domain", "left").fillna(0)
    return with_row_counts(
        report, unlabelled_urls=get_pending_urls(history, labels, settings)
    )


def topic_modeling_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every topic stage offline, using logged replies for topics and keywords for labels."""
    warehouse = Sandbox(spark, data_dir)
    recorded_model = RecordedModel(warehouse.read("llm_calls"))
    return model_topics(
        warehouse, warehouse.read("site_settings"), recorded_model, KEYWORD_MODEL
    )


def _count_labels(labels: DataFrame, sign: int) -> DataFrame:
    is_llm_label = F.col("label_source") != "model"
    conditions = {
        "llm_urls": is_llm_label,
        "model_urls": ~is_llm_label,
        "other_urls": is_llm_label & F.array_contains("topics", OTHER),
    }
    counts = [
        (sign * F.count_if(condition)).alias(name)
        for name, condition in conditions.items()
    ]
    return labels.filter(F.isnotnull("label_source")).groupBy("domain").agg(*counts)
