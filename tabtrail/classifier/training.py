"""Train and save one multi-label title classifier per site.

Each site's classifier is stored as rows of a shared table: one row per label with its ``weights``
and ``intercept``, plus a null-label row that holds the ``vocabulary`` and its ``idf``. A label
present in every training row can't be fitted, so it has no weights and is always predicted.
"""

import json
import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tabtrail.classifier import features
from tabtrail.classifier.large_sites import fit_large_sites
from tabtrail.classifier.tasks import fit_share
from tabtrail.operators.joins import lookup_join
from tabtrail.operators.layout import (
    repartition_round_robin,
    register_pickle_by_value,
    repartition_by_hash,
    get_task_slots,
    round_robin_index,
)
from tabtrail.operators.top_rows import top_n_per_key
from tabtrail.schemas import TABLE_SCHEMAS
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Sandbox, Warehouse, empty_table

CLASSIFIERS_TABLE = "classifiers"

# Maximum bytes of training data per task: about 200,000 titles, twenty times the usual labelling
# budget. Larger sites use distributed training.
TASK_BYTES = 16_000_000

# To avoid stragglers, the labels of the 64 largest sites are sharded across up to eight tasks,
# with at most one shard per this many bytes. All other sites' rows are shuffled only once.
_SHARE_BYTES = 100_000
_MAX_SHARDS = 8
_DIVIDED_SITES = 64

# Each shard replicates its site's rows. This many shards per core is enough to balance the load.
_SHARDS_PER_SLOT = 3


def train(
    training_df: DataFrame,
    max_terms: int = features.MAX_TERMS,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Fit one logistic regression per site and label, using only that site's training rows.

    Titles are tokenized once. All sites use the same vocabulary aggregation, vectorizer and
    solver, which fits one block of labels at a time. A site's size only determines whether the
    solver's sums are computed in a single task or distributed across many.
    """
    register_pickle_by_value()
    examples = features.get_distinct_examples(training_df.filter(F.isnotnull("domain")))
    examples = stage(
        features.with_terms(repartition_by_hash(examples, *features.TITLE_KEY_COLUMNS))
    )
    row_bytes = F.octet_length(F.concat_ws(" ", "domain", "title", "topics"))
    site_sizes = examples.groupBy("domain").agg(
        F.sum(row_bytes).alias("bytes"), F.sum("rows").alias("training_rows")
    )
    largest_sizes = _get_largest_site_sizes(site_sizes)
    if not largest_sizes:
        return empty_table(training_df.sparkSession, TABLE_SCHEMAS[CLASSIFIERS_TABLE])
    if max(largest_sizes.values()) <= task_bytes:
        vocabulary = features.build_vocabulary(examples, max_terms, heats=1)
        return _fit_small_sites(
            examples, _with_vocabulary(site_sizes, vocabulary), largest_sizes
        )

    vocabulary = stage(features.build_vocabulary(examples, max_terms))
    site_sizes = stage(site_sizes)
    small_sites = site_sizes.filter(F.col("bytes") <= task_bytes)
    large_sites = stage(
        _with_vocabulary(site_sizes.filter(F.col("bytes") > task_bytes), vocabulary)
    )
    small_examples = lookup_join(
        examples, small_sites.select("domain"), ["domain"], "left_semi"
    )
    small_models = _fit_small_sites(
        small_examples,
        _with_vocabulary(small_sites, vocabulary),
        _get_largest_site_sizes(small_sites),
    )
    models = small_models.unionByName(fit_large_sites(examples, large_sites))
    return models.unionByName(large_sites, allowMissingColumns=True)


def load_or_train(warehouse: Warehouse, sites: DataFrame | None = None) -> DataFrame:
    """Train and save missing classifiers for ``sites`` (default: all), then return all saved."""
    saved_models = warehouse.read_or_empty(CLASSIFIERS_TABLE)
    trained_sites = saved_models.filter(F.isnull("label")).select("domain")
    if sites is None:
        labels = warehouse.read_or_empty("url_topics")
        labels = lookup_join(labels, trained_sites, ["domain"], "left_anti")
    else:
        untrained_sites = stage(sites.join(trained_sites, "domain", "left_anti"))
        if untrained_sites.isEmpty():
            return saved_models
        labels = warehouse.read_sites("url_topics", untrained_sites)
        labels = lookup_join(labels, untrained_sites, ["domain"], "left_semi")
    warehouse.append(CLASSIFIERS_TABLE, train(features.training_rows(labels)))
    return warehouse.read(CLASSIFIERS_TABLE)


def get_top_terms(classifiers: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` terms with the largest positive weights for each site and label."""
    vocabularies = classifiers.filter(F.isnull("label")).select("domain", "vocabulary")
    term_weights = (
        classifiers.select("domain", "label", "weights")
        .join(vocabularies, "domain")
        .select("domain", "label", F.inline(F.arrays_zip("vocabulary", "weights")))
        .toDF("domain", "label", "term", "weight")
        .filter("weight > 0")
    )
    return top_n_per_key(
        term_weights, ["domain", "label"], [F.desc("weight"), "term"], n
    )


def train_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a title classifier for each labelled site, and return per-label fit stats."""
    models = load_or_train(Sandbox(spark, data_dir)).filter(F.isnotnull("label"))
    always_on = (F.col("positive_rows") == F.col("training_rows")).alias("always_on")
    return models.select(
        "domain",
        "label",
        "training_rows",
        "positive_rows",
        "terms",
        always_on,
        "objective",
    )


def classifier_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted title terms per label from the saved classifiers."""
    return get_top_terms(load_or_train(Sandbox(spark, data_dir)))


def _get_largest_site_sizes(site_sizes: DataFrame) -> dict[str, int]:
    """Collect a mapping of domain to size in bytes for the largest sites."""
    return dict(
        site_sizes.select("domain", "bytes")
        .orderBy(F.desc("bytes"))
        .take(_DIVIDED_SITES)
    )


def _with_vocabulary(site_sizes: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each site's ``training_rows``, ``terms``, and ``vocabulary`` and ``idf`` arrays."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("term", "doc_count"))).alias(
        "entries"
    )
    # Both sides are already partitioned by site. A broadcast would send all arrays via the driver.
    joined = site_sizes.join(
        vocabulary.groupBy("domain").agg(sorted_entries).hint("merge"), "domain", "left"
    )
    entries = F.coalesce("entries", F.array())
    row_count = F.col("training_rows")
    return joined.select(
        "domain",
        row_count,
        F.size(entries).cast("bigint").alias("terms"),
        entries["term"].alias("vocabulary"),
        F.transform(
            entries["doc_count"], lambda doc_count: features.idf(row_count, doc_count)
        ).alias("idf"),
    )


def _compute_shard_counts(largest_sizes: dict[str, int], slots: int) -> dict[str, int]:
    """Return the shard count for each site that is large enough to cause a straggler task."""
    shard_bytes = max(
        _SHARE_BYTES, sum(largest_sizes.values()) / (_SHARDS_PER_SLOT * slots)
    )
    return {
        domain: min(math.ceil(size / shard_bytes), _MAX_SHARDS)
        for domain, size in largest_sizes.items()
        if size > shard_bytes
    }


def _fit_small_sites(
    examples: DataFrame, sites: DataFrame, largest_sizes: dict[str, int]
) -> DataFrame:
    """Fit sites within the task size limit in parallel, each label shard in a single task."""
    shard_counts = _compute_shard_counts(largest_sizes, get_task_slots(examples))
    shard_count_map = F.from_json(F.lit(json.dumps(shard_counts)), "map<string, int>")
    num_shards = F.coalesce(F.try_element_at(shard_count_map, "domain"), F.lit(1))
    shard_id = F.explode(F.sequence(F.lit(0), num_shards - 1))

    def group_by_shard(df: DataFrame) -> GroupedData:
        # Aliasing assigns new attribute IDs, since the two sides of a cogroup must not share any.
        aliased_cols = [F.col(name).alias(name) for name in df.columns]
        replicated = df.select(
            *aliased_cols, num_shards.alias("shares"), shard_id.alias("share")
        )
        partition_index = round_robin_index(["domain"], F.col("share"))
        return repartition_round_robin(
            replicated.withColumn("turn", partition_index), "turn"
        ).groupBy("turn", "domain")

    return (
        group_by_shard(examples.drop("title"))
        .cogroup(group_by_shard(sites))
        .applyInArrow(fit_share, TABLE_SCHEMAS[CLASSIFIERS_TABLE])
    )
