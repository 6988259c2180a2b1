"""Migrate sites to a newly refined taxonomy, relabelling only the outdated URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.classifier.training import CLASSIFIERS_TABLE
from tabtrail.functions.labels import OTHER, RESERVED_LABELS
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.ordering import Ordering
from tabtrail.sources.scratch import stage, temporary_stages
from tabtrail.sources.warehouse import Sandbox, Warehouse
from tabtrail.topics.batches import assign_batches
from tabtrail.topics.keyword_model import KEYWORD_MODEL
from tabtrail.topics.labelling import label_by_language_model, get_sites_with_taxonomy
from tabtrail.topics.language_model import LanguageModel, RecordedModel
from tabtrail.topics.refinement import propose_refined_topics
from tabtrail.topics.sites import TopicOptions, filter_by_sites

SITES_TABLE = "migrated_sites"
CHANGES_TABLE = "relabelled_urls"

_PAGE_KEYS = ["domain", "url"]


@temporary_stages()
def migrate_taxonomies(
    warehouse: Warehouse,
    name: str,
    settings: DataFrame,
    model: LanguageModel,
    labelling_model: LanguageModel | None = None,
    options: TopicOptions = TopicOptions(),
) -> DataFrame:
    """Rerun refinement for each site with a taxonomy and return its outdated URLs with new labels.

    A site whose reply has too few topics is left unchanged. For the other sites, the new topics
    replace the old ones, the label rows of each outdated URL (see :func:`find_outdated_urls`) are
    replaced by a single row, and any classifier trained on the old rows is dropped. No budget
    applies. These changes are committed together, so labels and taxonomy stay consistent. If the
    model refuses a page or returns an unusable reply, the page keeps its existing rows and is
    reported with null ``topics`` and an ``error``.

    If any of a site's requests fails due to an outage, the site is deferred to the next run with
    the same ``name``. That run skips migrated sites and reuses cached replies. A new name resends
    every request.
    """
    warehouse.finish_rewrite()
    is_current_migration = F.col("migration") == name
    migrated_sites = warehouse.read_or_empty(SITES_TABLE).filter(is_current_migration)
    sites = get_sites_with_taxonomy(warehouse, settings).join(
        migrated_sites, "domain", "left_anti"
    )
    proposed = stage(
        propose_refined_topics(warehouse, sites, model, options, f"migration {name}")
    )
    topic_counts = proposed.groupBy("domain").count()
    taxonomy = filter_by_sites(
        proposed, topic_counts.filter(F.col("count") >= options.least_refined_topics)
    )

    labels, old_taxonomy = map(
        warehouse.read_or_empty, ("url_topics", "refined_topics")
    )
    outdated = find_outdated_urls(labels, old_taxonomy, taxonomy)
    outdated = stage(outdated.withColumn("digest", F.sha2("url", 256)))
    site_ordering = Ordering.of(outdated, ["domain"], ["digest"])
    pages = assign_batches(outdated, site_ordering, options.labelling_batch_size)
    new_labels = label_by_language_model(
        warehouse, pages, settings, labelling_model or model, taxonomy
    )
    results = stage(outdated.join(new_labels.drop("title"), _PAGE_KEYS))

    deferred_sites = (
        results.filter("error IS NOT NULL AND NOT refused").select("domain").distinct()
    )
    ready = stage(taxonomy.select("domain").distinct().subtract(deferred_sites))
    if not ready.isEmpty():
        _commit_migration(
            warehouse,
            name,
            ready,
            filter_by_sites(taxonomy, ready),
            filter_by_sites(results, ready),
        )
    return (
        warehouse.read_or_empty(CHANGES_TABLE)
        .filter(is_current_migration)
        .drop("migration")
    )


def find_outdated_urls(
    labels: DataFrame, old_taxonomy: DataFrame, new_taxonomy: DataFrame
) -> DataFrame:
    """Return the URLs that need relabelling under their site's new taxonomy, with a ``reason``.

    The reason is ``unknown_label`` if any of the URL's ``old_topics`` is neither reserved nor in
    the new taxonomy. Otherwise it is ``new_topics`` if the URL was labelled ``Other`` and the new
    taxonomy adds a topic name.
    """
    topic_keys = ["domain", "topic_name"]
    existing_topics = old_taxonomy.select(
        *topic_keys, F.lit(True).alias("stored")
    ).distinct()
    site_topics = (
        new_taxonomy.join(existing_topics, topic_keys, "left")
        .groupBy("domain")
        .agg(
            F.collect_set("topic_name").alias("names"),
            F.max(F.isnull("stored")).alias("gained"),
        )
    )
    url_labels = (
        filter_by_sites(labels.filter(F.isnotnull("url")), site_topics)
        .withColumn("label", F.explode_outer("topics"))
        .groupBy(_PAGE_KEYS)
        .agg(F.min("title").alias("title"), F.collect_set("label").alias("old_topics"))
        .withColumn("old_topics", F.sort_array("old_topics"))
    )
    unknown_labels = F.array_except(
        "old_topics", F.concat("names", F.lit(RESERVED_LABELS))
    )
    may_match_new_topic = F.col("gained") & F.array_contains("old_topics", OTHER)
    reason = F.when(F.size(unknown_labels) > 0, "unknown_label").when(
        may_match_new_topic, "new_topics"
    )
    return (
        lookup_join(url_labels, site_topics, ["domain"], "inner")
        .select(*_PAGE_KEYS, "title", reason.alias("reason"), "old_topics")
        .filter(F.isnotnull("reason"))
    )


def taxonomy_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a migration offline, using logged replies for taxonomies and keywords for labels."""
    warehouse = Sandbox(spark, data_dir)
    settings = warehouse.read("site_settings")
    recorded_model = RecordedModel(warehouse.read("llm_calls"))
    return migrate_taxonomies(
        warehouse, "trial", settings, recorded_model, KEYWORD_MODEL
    ).drop("error")


def _commit_migration(
    warehouse: Warehouse,
    name: str,
    sites: DataFrame,
    taxonomy: DataFrame,
    results: DataFrame,
) -> None:
    """Commit the sites' new taxonomies, labels and migration records in a single rewrite."""
    is_labelled = F.col("label_source") == "llm"
    unusable_reply_error = F.when(~is_labelled, "the reply was unusable")
    changes = results.withColumns(
        {
            "topics": F.when(is_labelled, F.col("topics")),
            "error": F.coalesce("error", unusable_reply_error),
        }
    )
    relabelled = results.filter(is_labelled)

    def read_excluding(table: str, keys: DataFrame) -> DataFrame:
        return lookup_join(
            warehouse.read_or_empty(table), keys, keys.columns, "left_anti"
        )

    def append_rows(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
        return existing.union(
            new_rows.withColumn("migration", F.lit(name)).select(existing.columns)
        )

    tables = {
        "refined_topics": append_rows(
            read_excluding("refined_topics", sites), taxonomy
        ),
        "url_topics": append_rows(
            read_excluding("url_topics", relabelled.select(_PAGE_KEYS)), relabelled
        ),
        CHANGES_TABLE: append_rows(warehouse.read_or_empty(CHANGES_TABLE), changes),
        SITES_TABLE: append_rows(warehouse.read_or_empty(SITES_TABLE), sites),
    }
    if warehouse.exists(CLASSIFIERS_TABLE):
        changed_sites = relabelled.select("domain").distinct()
        tables[CLASSIFIERS_TABLE] = read_excluding(CLASSIFIERS_TABLE, changed_sites)
    warehouse.rewrite(tables)
