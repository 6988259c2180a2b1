"""Reports on the browser history's label coverage and its overlap with analytics exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtrail.functions.labels import non_reserved_topics
from tabtrail.functions.urls import site_domain
from tabtrail.sources.activity_html import (
    extract_dated_links,
    split_records,
    with_analytics_fields,
)
from tabtrail.sources.warehouse import Warehouse, read_table


def measure_label_coverage(
    history: DataFrame, labels: DataFrame, settings: DataFrame
) -> DataFrame:
    """Count each visited site's labelled URLs and those with a non-reserved topic."""
    page_key = ["domain", "url"]
    visit_counts = history.dropna(subset=page_key).groupBy(page_key).count()
    has_topic = F.array_size(non_reserved_topics(F.col("topics"))) > 0
    labelled_pages = labels.groupBy(page_key).agg(F.bool_or(has_topic).alias("useful"))
    site_coverage = (
        visit_counts.join(labelled_pages, page_key, "left")
        .groupBy("domain")
        .agg(
            F.sum("count").alias("visits"),
            F.count("*").alias("urls"),
            F.count("useful").alias("stored_urls"),
            F.count_if("useful").alias("useful_urls"),
            F.expr("sum(if(useful, count, 0)) / sum(count)").alias(
                "useful_visit_share"
            ),
        )
    )
    configured_sites = settings.selectExpr("domain", "true AS listed")
    return configured_sites.join(site_coverage, "domain", "right").fillna(
        {"listed": False}
    )


def compare_site_coverage(history: DataFrame, analytics_files: DataFrame) -> DataFrame:
    """Count active days per account and site in the browser history, in analytics and in both."""
    analytics_records = extract_dated_links(
        with_analytics_fields(split_records(analytics_files))
    ).select(
        "account_id",
        site_domain(F.col("url")).alias("domain"),
        F.col("activity_at").alias("datetime"),
        F.lit(False).alias("in_browser"),
    )
    visits = history.selectExpr(
        "account_id", "domain", "datetime", "true AS in_browser"
    )
    seen_in = (
        F.when(F.col("analytics_days") == 0, "browser_only")
        .when(F.col("browser_days") == 0, "analytics_only")
        .otherwise("both")
    )
    return (
        visits.unionByName(analytics_records)
        .dropna(subset=["domain", "datetime"])
        .groupBy("account_id", "domain", F.col("datetime").cast("date"))
        .agg(
            F.bool_or("in_browser").alias("browser"),
            F.bool_or(~F.col("in_browser")).alias("analytics"),
        )
        .groupBy("account_id", "domain")
        .agg(
            F.count_if("browser").alias("browser_days"),
            F.count_if("analytics").alias("analytics_days"),
            F.count_if(F.col("browser") & F.col("analytics")).alias("shared_days"),
        )
        .withColumn("seen_in", seen_in)
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label coverage of each site's traffic, to help choose which sites to model next."""
    tables = map(
        Warehouse(spark, data_dir).read, ("raw_history", "url_topics", "site_settings")
    )
    return measure_label_coverage(*tables)


def analytics_site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's sites in the analytics exports with those in the browser history."""
    return compare_site_coverage(
        read_table(spark, data_dir, "raw_history"),
        read_table(spark, data_dir, "analytics_exports"),
    )
