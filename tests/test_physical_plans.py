"""Test physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from tabtrail.plans import fact, parse_exports, quality
from tabtrail.reports import coverage, habits, navigation, sessions, time_spent, videos
from tabtrail.sources.keyed_table import KeyedTable
from tabtrail.sources.warehouse import read_table
from tabtrail.topics import replies, taxonomy


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        parse_exports.browser_visits,
        parse_exports.video_history,
        quality.data_quality_report,
        replies.labels_from_replies,
        taxonomy.topic_cooccurrence,
        sessions.scrolling_runs,
        habits.weekday_hour_heatmap,
        navigation.search_terms,
        coverage.analytics_site_overlap,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, awkward_dir, query):
    forbidden_operators = "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin"
    assert not re.search(
        forbidden_operators, get_executed_plan(query(spark, awkward_dir))
    )


def test_fact_table_scans_titles_once_and_joins_only_slice_table(spark, awkward_dir):
    plan = get_executed_plan(
        fact.fact_model(read_table(spark, awkward_dir, "raw_history"))
    )
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]
    assert ["title" in schema for schema in re.findall("ReadSchema: (.*)", plan)] == [
        True,
        False,
    ]
    assert plan.split("BroadcastExchange")[0].count("Exchange") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(time_spent.top_domains_by_dwell(spark, awkward_dir)),
    )


def test_records_are_parsed_only_after_repartitioning(spark, awkward_dir):
    pre_shuffle_plan = get_executed_plan(videos.top_channels(spark, awkward_dir)).split(
        "Exchange"
    )[-1]
    assert "content-cell" not in pre_shuffle_plan and "href" not in pre_shuffle_plan


def test_key_filter_is_pushed_down_to_keyed_table_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for version in range(2):
        table.upsert(spark.range(9), version)
    assert "GreaterThan(id,5)" in get_executed_plan(table.read().where("id > 5"))
