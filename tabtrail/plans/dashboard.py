"""Persistent dashboard views over history and label tables registered in the catalog."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabtrail.operators.joins import lookup_join_condition
from tabtrail.plans.build import MODELS, rebuild_models
from tabtrail.plans.fact import FACT_TABLE
from tabtrail.sources.catalog import quoted
from tabtrail.sources.warehouse import Warehouse

SUMMARY_VIEW = "topics_by_time_of_day"


def publish_dashboard(
    spark: SparkSession,
    history_table: str,
    label_table: str,
    database: str,
    timelines: Sequence[str] = (),
) -> str:
    """Publish the staging tables, the fact view and the topic summary; return the summary's name.

    Source tables are read by catalog name, can be in any format, and are never modified. Staging
    tables are written to the location of ``database``, which is created if it does not exist.

    The views are not materialized, so appended labels are visible immediately. New visits require
    republishing, which replaces all five tables and views, or none if the build fails. As with any
    file-based table, a Spark session that has already read one needs ``REFRESH TABLE`` to see
    writes from another session.
    """
    for source in map(spark.catalog.getTable, (history_table, label_table)):
        in_database = (source.database or "").lower() == database.lower()
        if in_database and source.name.lower() in (*MODELS, SUMMARY_VIEW):
            raise ValueError(
                f"publishing in {database} would replace the source {source.name}"
            )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    location = spark.catalog.getDatabase(quoted(database)).locationUri
    warehouse = Warehouse(spark, location, {"raw_history": history_table})
    rebuild_models(
        warehouse, "raw_history", location, [FACT_TABLE], timelines, database=database
    )

    summary_view = quoted(database, SUMMARY_VIEW)
    query = build_summary_sql(quoted(database, FACT_TABLE), label_table, timelines)
    spark.sql(f"CREATE OR REPLACE VIEW {summary_view} AS {query}")
    return summary_view


def build_summary_sql(
    fact_table: str, label_table: str, timelines: Sequence[str] = ()
) -> str:
    """Build SQL that counts visits, distinct URLs and sessions by domain, topic and time of day.

    A visit is counted under every distinct label assigned to its URL on any domain, or under a null
    topic if there is none. The join spreads visits to popular URLs across tasks to mitigate skew.
    """
    session_key = ", ".join([*timelines, "session_id"])
    return f"""
        WITH page_topics AS (
            SELECT DISTINCT url AS page, topic
            FROM (SELECT url, explode(topics) AS topic FROM {label_table})
            WHERE topic IS NOT NULL
        )
        SELECT domain, topic, time_of_day, count(*) AS visits, count(DISTINCT url) AS urls,
               count(DISTINCT {session_key}) AS sessions
        FROM {fact_table} LEFT JOIN page_topics ON {lookup_join_condition("url", "page", "xxhash64")}
        GROUP BY ALL
    """
