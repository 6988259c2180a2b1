"""Topic prediction and holdout evaluation for the per-site title classifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tabtrail.classifier import features
from tabtrail.classifier.tasks import predict_share
from tabtrail.classifier.training import load_or_train, train
from tabtrail.functions.labels import NONE
from tabtrail.operators.layout import register_pickle_by_value
from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Sandbox, read_table
from tabtrail.topics.batches import get_pending_urls

PAGES_PER_SHARD = 20_000

_TOPICS_FIELD = StructField("topics", ArrayType(StringType()))

# A quarter of the URLs are held out: those whose MD5 starts with one of these digits.
_HOLDOUT_HASH_PATTERN = r"\A[0-3]"


def with_predicted_topics(
    pages: DataFrame, classifiers: DataFrame, pages_per_share: int = PAGES_PER_SHARD
) -> DataFrame:
    """Add predicted ``topics`` to distinct pages, dropping pages whose site has no classifier.

    A page gets every label that scores above zero, so the list may be empty. Pages without a title
    get the ``NONE`` label. Each site's pages are split into shards of bounded size and cogrouped
    with a copy of its classifier, so pages are shuffled once and their terms are never shuffled.
    """
    register_pickle_by_value()
    shards = features.cogroup_title_shards(pages, classifiers, pages_per_share)
    scored = shards.applyInArrow(
        predict_share, StructType([*pages.schema, _TOPICS_FIELD])
    )
    return scored.withColumn(
        "topics", F.when(F.col("title") != "", F.col("topics")).otherwise(F.lit([NONE]))
    )


def evaluate_on_holdout(labels: DataFrame) -> DataFrame:
    """Compute precision and recall per site and label on a 25% holdout of the URLs.

    The split is by URL, so duplicate rows can't leak between the training and test sets.
    """
    is_held_out = F.coalesce(F.md5("url").rlike(_HOLDOUT_HASH_PATTERN), F.lit(False))
    labelled_df = features.training_rows(labels)
    classifiers = stage(train(labelled_df.filter(~is_held_out)))
    holdout_df = labelled_df.filter(is_held_out).withColumnRenamed("topics", "given")
    test_examples = holdout_df.groupBy("domain", "title", "given").count()
    predictions = stage(with_predicted_topics(test_examples, classifiers).drop("title"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    is_actual, is_predicted = (
        F.array_contains(col_name, F.col("label")) for col_name in ("given", "topics")
    )
    label_counts = (
        predictions.withColumn("label", F.explode(F.array_union("given", "topics")))
        .groupBy("domain", "label")
        .agg(
            count_rows_where(is_actual).alias("actual"),
            count_rows_where(is_predicted).alias("predicted"),
            count_rows_where(is_actual & is_predicted).alias("hits"),
        )
    )
    site_counts = predictions.groupBy("domain").agg(F.sum("count").alias("test_rows"))
    return (
        features.index_site_labels(labelled_df)
        .select("domain", "label")
        .join(site_counts, "domain")
        .join(label_counts, ["domain", "label"], "left")
        .fillna(0)
        .withColumn("precision", F.try_divide("hits", "predicted"))
        .withColumn("recall", F.try_divide("hits", "actual"))
    )


def predict_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict topics for every unlabelled URL from its title, using its site's classifier."""
    warehouse = Sandbox(spark, data_dir)
    classifiers = load_or_train(warehouse)
    pending = get_pending_urls(
        warehouse.read("raw_history"),
        warehouse.read_or_empty("url_topics"),
        classifiers.filter(F.isnull("label")),
    )
    return with_predicted_topics(stage(pending.drop("first_id")), classifiers)


def classifier_holdout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each site's classifier on held-out rows of ``url_topics``."""
    return evaluate_on_holdout(read_table(spark, data_dir, "url_topics"))
