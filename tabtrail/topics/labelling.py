"""Label URLs with an LLM up to each site's budget, then fall back to a classifier."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.classifier.prediction import with_predicted_topics
from tabtrail.classifier.training import load_or_train
from tabtrail.functions.labels import sorted_distinct_labels
from tabtrail.operators.checks import find_duplicate_values
from tabtrail.operators.joins import lookup_join
from tabtrail.schemas import TABLE_SCHEMAS
from tabtrail.sources.scratch import stage, temporary_stages
from tabtrail.sources.warehouse import Sandbox, Warehouse, empty_table
from tabtrail.topics import prompts, retry_queue
from tabtrail.topics.batches import get_pending_batches
from tabtrail.topics.keyword_model import KEYWORD_MODEL
from tabtrail.topics.language_model import LanguageModel, query_model
from tabtrail.topics.replies import (
    extract_reply_labels,
    extract_reply_reasons,
    with_reply_status,
)
from tabtrail.topics.sites import TopicOptions, filter_by_sites

APPENDED_COLUMNS = ("domain", "url", "title", "label_source", "topics")

_SPLIT_ENTRIES_SQL = """array(
    slice(entries, 1, int(size(entries) div 2)),
    slice(entries, int(size(entries) div 2) + 1, size(entries))
)"""


def get_sites_with_taxonomy(warehouse: Warehouse, settings: DataFrame) -> DataFrame:
    """Filter ``settings`` to the sites that have refined topics to label with."""
    return filter_by_sites(
        settings, warehouse.read_or_empty("refined_topics").select("domain").distinct()
    )


def with_taxonomy_json(requests: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``topics_json``, the names and descriptions of the site's refined topics."""
    topics_json = prompts.as_json(F.col("topics")).alias("topics_json")
    site_topics = prompts.collect_site_topics(taxonomy).select("domain", topics_json)
    return lookup_join(requests, site_topics, ["domain"], "inner")


def label_by_language_model(
    warehouse: Warehouse,
    pages: DataFrame,
    settings: DataFrame,
    model: LanguageModel,
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add ``topics`` and ``label_source`` to batched pages, with one request per batch.

    A refusal may not identify the page that caused it, so refused batches are bisected and retried
    until each such page is isolated. One refused page in twenty costs at most ten extra requests.
    Each bisection round processes the refused batches of all sites together.

    Both columns are null for a page without a reply. ``error`` gives the reason, and ``refused``
    indicates whether the page itself caused it. ``taxonomy`` defaults to the stored taxonomy.
    """
    return _extract_page_labels(
        _request_labels_with_bisection(warehouse, pages, model, taxonomy)[0], settings
    )


def explain(warehouse: Warehouse, pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Request matching topics and reasoning for each page individually, to audit suspect labels.

    A page with no topics gets one row with a null topic. Its ``status`` gives the reason:
    ``no_taxonomy``, ``no_reply``, ``no_object`` or ``invalid``, or ``ok`` if the model chose none.
    """
    taxonomy = warehouse.read_or_empty("refined_topics")
    single_page_batches = pages.select(
        "domain", F.array(F.struct("title", "url")).alias("entries")
    )
    requests = with_taxonomy_json(single_page_batches, taxonomy).select(
        F.lit("explain").alias("stage"),
        "domain",
        F.lit(0).cast("bigint").alias("batch_no"),
        "entries",
        prompts.explanation_prompt().alias("prompt"),
    )
    calls = with_reply_status(query_model(warehouse, requests, model))
    without_taxonomy = lookup_join(
        single_page_batches,
        taxonomy.select("domain").distinct(),
        ["domain"],
        "left_anti",
    )
    calls = calls.unionByName(
        without_taxonomy.withColumn("status", F.lit("no_taxonomy")), True
    )
    reasons = extract_reply_reasons(calls, taxonomy, every_call=True)
    return reasons.select(
        "domain", "url", "title", "topic", "reasoning", "in_taxonomy", "status"
    )


@temporary_stages()
def classify(
    warehouse: Warehouse,
    visits: DataFrame,
    settings: DataFrame,
    model: LanguageModel,
    options: TopicOptions = TopicOptions(),
) -> None:
    """Append a label row for each unlabelled URL in ``visits`` whose site has a taxonomy.

    Progress and budget usage are read from the tables, so an interrupted run is safe to restart.
    LLM labels are written first so that the classifiers can train on them.

    No page is dropped. Refused pages are recorded with their error. Pages left unanswered by an
    outage or waiting for a classifier go to the :mod:`~tabtrail.topics.retry_queue`, which every
    later run processes along with its own visits.
    """
    warehouse.finish_rewrite()
    warehouse.ensure("url_topics")
    sites = stage(get_sites_with_taxonomy(warehouse, settings))
    pages = stage(retry_queue.route_pending_pages(warehouse, visits, sites, options))
    unanswered = _store_llm_labels(
        warehouse, pages.filter("route = 'llm'"), sites, model
    )
    awaiting_classifier = _store_predicted_labels(
        warehouse, pages.filter("route = 'model'"), unanswered
    )
    retry_queue.keep_only(warehouse, sites, unanswered.unionByName(awaiting_classifier))


def drain_queue(
    warehouse: Warehouse,
    settings: DataFrame,
    model: LanguageModel,
    options: TopicOptions = TopicOptions(),
) -> None:
    """Process the pages queued by earlier runs, without reading any visits."""
    if not warehouse.read_or_empty(retry_queue.QUEUE_TABLE).isEmpty():
        empty_visits = empty_table(warehouse.spark, TABLE_SCHEMAS["raw_history"])
        classify(warehouse, empty_visits, settings, model, options)


def labelling_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack unlabelled URLs and their site's taxonomy into JSON requests for an external service."""
    warehouse = Warehouse(spark, data_dir)
    batches = prompts.pack_batches(_get_all_pending_batches(warehouse))
    return with_taxonomy_json(
        batches, warehouse.read_or_empty("refined_topics")
    ).select(
        "domain",
        "batch_no",
        F.col("entries.url").alias("urls"),
        prompts.as_json(F.col("entries")).alias("entries_json"),
        "topics_json",
    )


def assign_topics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword model on all unlabelled URLs of sites with a taxonomy, ignoring budgets."""
    warehouse = Sandbox(spark, data_dir)
    settings = warehouse.read("site_settings")
    labelled = label_by_language_model(
        warehouse, _get_all_pending_batches(warehouse), settings, KEYWORD_MODEL
    )
    return labelled.select("domain", "url", "title", "batch_no", "topics")


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label new URLs with the keyword model, then the classifier, and return the appended rows."""
    warehouse = Sandbox(spark, data_dir)
    history = warehouse.read("raw_history")
    settings = warehouse.read("site_settings")
    classify(warehouse, history, settings, KEYWORD_MODEL)
    return warehouse.written("url_topics").select(*APPENDED_COLUMNS)


def explain_conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword model's topics and reasoning for URLs with conflicting label rows."""
    warehouse = Sandbox(spark, data_dir)
    labels = sorted_distinct_labels(F.col("topics"))
    extra_aggs = [
        F.min("title").alias("title"),
        (F.min(labels) != F.max(labels)).alias("disputed"),
    ]
    duplicate_urls = find_duplicate_values(
        warehouse.read("url_topics"), "url", ["domain"], extra_aggs
    )
    return explain(warehouse, duplicate_urls.filter("disputed"), KEYWORD_MODEL)


def _request_labels_with_bisection(
    warehouse: Warehouse,
    pages: DataFrame,
    model: LanguageModel,
    taxonomy: DataFrame | None = None,
) -> tuple[DataFrame, bool]:
    """Return the final call for each page, and whether all batches succeeded in the first round."""
    if taxonomy is None:
        taxonomy = warehouse.read_or_empty("refined_topics")

    def request_labels(batches: DataFrame) -> DataFrame:
        requests = with_taxonomy_json(batches, taxonomy).select(
            F.lit("assign").alias("stage"),
            "domain",
            "batch_no",
            "entries",
            prompts.labelling_prompt().alias("prompt"),
        )
        return stage(query_model(warehouse, requests, model))

    calls = request_labels(prompts.pack_batches(pages))
    finished_calls = []
    if calls.filter(F.isnotnull("error")).isEmpty():
        return calls, True
    should_split = F.col("refused") & (F.size("entries") > 1)
    while not calls.filter(should_split).isEmpty():
        finished_calls.append(calls.filter(~should_split))
        split_entries = F.explode(F.expr(_SPLIT_ENTRIES_SQL)).alias("entries")
        calls = request_labels(
            calls.filter(should_split).select("domain", "batch_no", split_entries)
        )
    return reduce(DataFrame.union, finished_calls, calls), False


def _extract_page_labels(calls: DataFrame, settings: DataFrame) -> DataFrame:
    label_cols = {
        name: F.when(F.isnull("error"), F.col(name))
        for name in ("topics", "label_source")
    }
    return extract_reply_labels(calls, settings).withColumns(label_cols)


def _store_llm_labels(
    warehouse: Warehouse, pages: DataFrame, sites: DataFrame, model: LanguageModel
) -> DataFrame:
    """Store the LLM's labels, record refused pages, and return the remaining unanswered pages."""
    if pages.isEmpty():
        return pages.limit(0)
    calls, all_answered = _request_labels_with_bisection(warehouse, pages, model)
    warehouse.append(
        "url_topics", extract_reply_labels(calls.filter(F.isnull("error")), sites)
    )
    if all_answered:
        return pages.limit(0)
    url_errors = calls.filter(F.isnotnull("error")).select(
        "domain", F.explode("entries.url").alias("url"), "error", "refused"
    )
    failed_pages = stage(pages.drop("error").join(url_errors, ["domain", "url"]))
    retry_queue.record_refused_pages(warehouse, failed_pages.filter("refused"))
    return failed_pages.filter("NOT refused").drop("refused")


def _store_predicted_labels(
    warehouse: Warehouse, pages: DataFrame, unanswered: DataFrame
) -> DataFrame:
    """Store classifier predictions, and return the pages whose site has no classifier yet.

    Each classifier is trained only once, so training is deferred while its site has unanswered
    LLM requests.
    """
    if pages.isEmpty():
        return pages.limit(0)
    trainable_sites = (
        pages.select("domain")
        .distinct()
        .subtract(unanswered.select("domain").distinct())
    )
    classifiers = load_or_train(warehouse, trainable_sites)
    predictions = with_predicted_topics(
        pages.select("domain", "url", "title"), classifiers
    )
    warehouse.append(
        "url_topics", predictions.withColumn("label_source", F.lit("model"))
    )
    trained_sites = classifiers.filter(F.isnull("label")).select("domain")
    return lookup_join(pages, trained_sites, ["domain"], "left_anti")


def _get_all_pending_batches(warehouse: Warehouse) -> DataFrame:
    return get_pending_batches(
        warehouse.read("raw_history"),
        warehouse.read_or_empty("url_topics"),
        get_sites_with_taxonomy(warehouse, warehouse.read("site_settings")),
        TopicOptions(),
    )
