"""Test the persistent dashboard views using a small catalog table of synthetic visits."""

import re
import uuid
from datetime import datetime

import pytest

from tabtrail.cli import main
from tabtrail.plans.build import MODELS
from tabtrail.plans.dashboard import SUMMARY_VIEW, publish_dashboard
from tabtrail.plans.dashboard_feed import refresh_dashboard_topics
from tabtrail.plans.fact import FACT_TABLE
from tabtrail.plans.staging import SESSIONS_TABLE
from tabtrail.schemas import TABLE_SCHEMAS
from tabtrail.sources.warehouse import TOPIC_TABLES, Warehouse
from tests.support.compare import assert_same_rows
from tests.support.jobs import get_shuffled_columns

# The name time_of_day collides with a column added by the staging tables.
VISITS_SCHEMA = (
    "id long, account_id long, datetime timestamp_ntz, title string, url string, domain string, "
    "time_of_day string"
)


def insert_visits(spark, table, *visits):
    rows = [
        (visit_id, account_id, datetime(2025, 1, 1, hour), "", url, domain, "other")
        for visit_id, account_id, hour, url, domain in visits
    ]
    spark.createDataFrame(rows, VISITS_SCHEMA).write.insertInto(table)


@pytest.fixture
def names(spark):
    """Return names of an ORC history table, an empty JSON label table and a nonexistent database."""
    source_db = f"source_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {source_db}")
    spark.sql(f"CREATE TABLE {source_db}.visits ({VISITS_SCHEMA}) USING orc")
    spark.sql(
        f"CREATE TABLE {source_db}.labels (url string, topics array<string>) USING json"
    )
    visits = [
        (1, 1, 8, "u", "a"),
        (2, 2, 8, "u", "a"),
        (3, 1, 9, "v", None),
        (4, 1, 9, None, "a"),
    ]
    insert_visits(spark, f"{source_db}.visits", *visits)
    return f"{source_db}.visits", f"{source_db}.labels", f"{source_db}_views"


def test_new_labels_are_visible_in_other_sessions_without_rebuild(spark, names):
    _, labels_table, database = names
    summary_view = publish_dashboard(spark, *names)
    unlabelled = (None, None, "Morning", 1, 1, 1)
    assert_same_rows(
        spark.table(summary_view), [("a", None, "Morning", 2, 1, 1), unlabelled]
    )

    values_sql = "('u', array('Chess', null)), ('u', array('Other', 'Chess')), ('v', array(null))"
    spark.sql(f"INSERT INTO {labels_table} VALUES {values_sql}")
    new_session = spark.newSession()
    assert_same_rows(
        new_session.table(summary_view),
        [
            ("a", "Chess", "Morning", 2, 1, 1),
            ("a", "Other", "Morning", 2, 1, 1),
            unlabelled,
        ],
    )
    table_types = {
        table.name: table.tableType
        for table in new_session.catalog.listTables(database)
    }
    assert set(table_types) == {*MODELS, SUMMARY_VIEW}
    assert {name for name in table_types if table_types[name] == "VIEW"} == {
        FACT_TABLE,
        SUMMARY_VIEW,
    }


def test_republish_replaces_outputs_and_preserves_sources(spark, names):
    history_table = names[0]
    summary_view = publish_dashboard(spark, *names)
    insert_visits(spark, history_table, (5, 1, 11, "w", "a"))
    source_files = sorted(spark.table(history_table).inputFiles())
    main(["publish", *names, "--per-account"], spark)
    assert_same_rows(
        spark.table(summary_view),
        [("a", None, "Morning", 3, 2, 3), (None, None, "Morning", 1, 1, 1)],
    )
    assert sorted(spark.table(history_table).inputFiles()) == source_files


def test_publish_rejects_overwriting_a_source(spark, names):
    history_table, labels_table, database = names
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(
        f"CREATE VIEW {database}.{SESSIONS_TABLE} AS SELECT * FROM {history_table}"
    )
    with pytest.raises(ValueError, match="replace the source"):
        publish_dashboard(spark, f"{database}.{SESSIONS_TABLE}", labels_table, database)


def test_topic_refresh_updates_views_through_catalog_tables(
    spark, names, tmp_path, requests
):
    history_table, labels_table, database = names
    summary_view = publish_dashboard(spark, *names)
    tables = {name: f"{database}.{name}" for name in TOPIC_TABLES}
    warehouse = Warehouse(
        spark,
        tmp_path,
        tables | {"raw_history": history_table, "url_topics": labels_table},
    )
    settings_df = spark.createDataFrame(
        [("a", None, None, "u")], TABLE_SCHEMAS["site_settings"]
    ).cache()

    added_topics = [
        ("a", name, "added", 0, 0, 0) for name in ("Chess", "Garden", "Travel")
    ]
    assigned_labels = [("a", name, "absent", 1, 0, 2) for name in ("None", "Scrolling")]
    changes_df = refresh_dashboard_topics(
        warehouse, summary_view, settings_df, requests.model()
    )
    assert_same_rows(
        changes_df, [("a", None, "absent", 0, 2, 0), *added_topics, *assigned_labels]
    )
    assert requests.since_last_look() == [[], [], ["u"]]

    rerun_df = refresh_dashboard_topics(
        warehouse, summary_view, settings_df, requests.model()
    )
    assert rerun_df.filter("taxonomy = 'added' OR llm_urls > 0").isEmpty()
    assert requests.since_last_look() == []
    assert spark.newSession().table(tables["refined_topics"]).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["model_replies.parquet"]


def test_skew_join_optimization_applies_to_both_url_joins(spark, names, configure):
    history_table, labels_table, _ = names
    url_expr = "if(id % 10 = 0, string(id), 'hot')"
    columns = [
        "id",
        "1",
        "timestamp_ntz'2025-01-01'",
        "''",
        url_expr,
        "md5(string(id))",
        "''",
    ]
    spark.range(10, 40_000).selectExpr(*columns).write.insertInto(history_table)
    spark.sql(f"INSERT INTO {labels_table} VALUES ('hot', array('Chess'))")
    summary_view = publish_dashboard(spark, *names)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    summary_df = spark.table(summary_view)
    summary_df.collect()
    plan = summary_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"SortMergeJoin\(skew=true\) \[url", plan)) == 2


def test_visit_count_shuffles_visits_only_for_joins(spark, names, configure):
    summary_view = publish_dashboard(spark, *names)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    visits_df = spark.table(summary_view).select("domain", "topic", "visits")
    assert (
        sum({"domain", "url"} <= columns for columns in get_shuffled_columns(visits_df))
        == 3
    )
    assert_same_rows(visits_df, [("a", None, 2), (None, None, 1)])
