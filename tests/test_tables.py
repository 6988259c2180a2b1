"""Tests for warehouses, keyed table upserts, model rebuilds and incremental refreshes."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tabtrail.operators.checks import ColumnChecks, run_checks
from tabtrail.plans import build, fact, session_refresh, staging
from tabtrail.sources import catalog, paths
from tabtrail.sources.keyed_table import KeyedTable
from tabtrail.sources.scratch import get_scratch_dir, stage, temporary_stages
from tabtrail.sources.warehouse import Sandbox, Warehouse, read_table
from tests.support.compare import assert_same_rows
from tests.support.jobs import get_shuffled_columns


def test_stage_writes_to_configured_scratch_dir(spark):
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or get_scratch_dir(spark)
    files = stage(spark.range(3)).inputFiles()
    assert files and all(scratch_dir.removeprefix("file:") in path for path in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_stages_deletes_only_files_staged_in_scope(spark):
    outer_df = stage(spark.range(3))
    with temporary_stages():
        temp_file, *_ = stage(outer_df).inputFiles()
    assert outer_df.count() == 3 and not paths.exists(spark, temp_file)


def test_reads_keep_separate_snapshots_within_one_query_plan(
    spark, awkward_dir, tmp_path
):
    settings_df = read_table(spark, awkward_dir, "site_settings")
    warehouse = Warehouse(spark, tmp_path)
    counts = []
    for _ in range(2):
        warehouse.append("site_settings", settings_df)
        counts.append(warehouse.read("site_settings").agg(F.count("domain")))
    assert_same_rows(counts[0].union(counts[1]), [(6,), (12,)])


def test_sandbox_does_not_modify_source_table(spark, awkward_dir):
    sandbox = Sandbox(spark, awkward_dir)
    original_df = sandbox.read("site_settings")
    sandbox.append("site_settings", original_df.limit(2))
    assert (
        sandbox.read("site_settings").count(),
        sandbox.written("site_settings").count(),
    ) == (8, 2)
    sandbox.replace("site_settings", original_df.limit(1))
    assert sandbox.read("site_settings").count() == 1
    assert read_table(spark, awkward_dir, "site_settings").count() == 6


def test_publish_creates_missing_table_and_unpublish_keeps_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        catalog.publish(warehouse, "url_topics")
    assert spark.sql("SELECT count(topics) FROM default.url_topics").first()[0] == 0
    catalog.unpublish(warehouse, "url_topics")
    assert warehouse.exists("url_topics") and not spark.catalog.tableExists(
        "url_topics"
    )

    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="lose data"):
        catalog.unpublish(warehouse, "managed")


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, value bigint", ["key"])
    assert table.version() == -1 and table.read().isEmpty()
    rng, expected = random.Random(2), {}
    for version in [*range(10), 14, 15, 16]:
        changes = [
            (key, version, rng.random() < 0.3)
            for key in rng.sample([None, *"abcdefghij"], 3)
        ]
        changes_df = spark.createDataFrame(
            changes, "key string, value bigint, _deleted boolean"
        )
        table.upsert(changes_df, version)
        table.upsert(changes_df.withColumn("value", -F.col("value")), version)
        expected.update(
            {key: None if deleted else value for key, value, deleted in changes}
        )
    assert_same_rows(
        table.read(), [pair for pair in expected.items() if pair[1] is not None]
    )
    assert len(table.unused_folders()) == 10


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(2), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(9).filter("id < 8 OR raise_error('stopped') IS NULL"), 1
        )
    assert (table.version(), table.read().count()) == (0, 2)
    table.upsert(spark.range(3), 1)
    assert (table.version(), table.read().count()) == (1, 3)


def test_rebuild_with_views_matches_directly_computed_fact_table(
    spark, awkward_dir, tmp_path
):
    source = Warehouse(spark, awkward_dir)
    build.rebuild_models(source, "raw_history", tmp_path, views=[staging.TIMES_TABLE])
    models = build.rebuild_models(
        source,
        "raw_history",
        tmp_path,
        [staging.TIMES_TABLE],
        ["account_id"],
        fact.TOPIC_COLUMNS,
    )
    fact_df = fact.fact_model(source.read("raw_history"), ["account_id"])
    assert_same_rows(
        models[fact.FACT_TABLE],
        fact.with_topic_columns(fact_df, source.read("url_topics")).collect(),
    )
    assert spark.catalog.tableExists(staging.TIMES_TABLE)
    assert not Warehouse(spark, tmp_path).exists(staging.TIMES_TABLE)


def test_rebuild_from_catalog_table_creates_persistent_view(
    spark, awkward_dir, tmp_path
):
    visits_df = read_table(spark, awkward_dir, "raw_history")
    spark.sql("CREATE DATABASE analytics")
    visits_df.drop("favicon_url").withColumn("extra", F.lit(1)).write.saveAsTable(
        "analytics.visits"
    )
    source = Warehouse(spark, tmp_path, {"raw_history": "analytics.visits"})
    build.rebuild_models(
        source, "raw_history", tmp_path, [fact.FACT_TABLE], database="analytics"
    )

    view = f"analytics.{fact.FACT_TABLE}"
    new_session = spark.newSession()
    assert new_session.catalog.getTable(view).tableType == "VIEW"
    assert_same_rows(new_session.table(view), fact.fact_model(visits_df).collect())
    with pytest.raises(ValueError, match="read-only"):
        source.append("raw_history", visits_df)


def test_out_of_order_visit_upserts_match_full_rebuild(spark, awkward_dir, tmp_path):
    visits_df = read_table(spark, awkward_dir, "raw_history")
    table = session_refresh.open_session_table(spark, str(tmp_path))
    is_recent = F.expr("datetime > timestamp_ntz'2025-04-20 00:00:00' AND id % 2 = 0")
    is_late = F.expr("id % 7 = 0 OR account_id = 6")
    table.upsert(
        session_refresh.compute_account_sessions(
            visits_df.filter(~is_recent & ~is_late)
        ),
        0,
    )
    for batch_filter in (is_recent, is_late):
        session_refresh.upsert_visits(table, visits_df.filter(batch_filter))
    assert_same_rows(
        table.read(), session_refresh.compute_account_sessions(visits_df).collect()
    )
    assert session_refresh.upsert_visits(table, visits_df.filter(is_recent)).isEmpty()


def test_checks_count_violations_and_pass_on_empty_table(spark):
    child_df = spark.createDataFrame(
        [(key,) for key in (1, 2, 2, None, None, 9, 9, 9)], "key int"
    )
    tables = {
        "child": child_df,
        "empty": child_df.limit(0),
        "parent": spark.range(1, 4).selectExpr("int(id)"),
    }
    checks = [
        ColumnChecks("child", "key", parent=("parent", "id")),
        ColumnChecks("empty", "key", unique=False),
    ]
    assert_same_rows(
        run_checks(checks, tables).select("table_name", "check_name", "failures"),
        [
            ("child", "unique", 2),
            ("child", "not_null", 2),
            ("child", "relationships", 3),
            ("empty", "not_null", 0),
        ],
    )


@pytest.mark.parametrize("buckets", [0, 2])
def test_written_since_returns_appended_rows_without_shuffle(spark, tmp_path, buckets):
    warehouse = Sandbox(spark, tmp_path)
    spend_df = spark.range(3).selectExpr(
        "string(id) AS domain", "id AS classified_urls"
    )
    warehouse.bucket_by_site("site_spend", buckets)
    for _ in range(2):
        snapshot_df = warehouse.written("site_spend")
        assert warehouse.written_since("site_spend", snapshot_df).isEmpty()
        warehouse.append("site_spend", spend_df)
        appended_df = warehouse.written_since("site_spend", snapshot_df)
        assert get_shuffled_columns(appended_df) == []
        assert_same_rows(appended_df, spend_df.collect())

    warehouse.replace("site_spend", spend_df)
    with pytest.raises(ValueError, match="replaced"):
        warehouse.written_since("site_spend", snapshot_df)


def test_column_and_foreign_key_checks_share_one_shuffle(spark):
    data = {"child": (1, 2, 2, None, None, 9, 9, 9), "parent": (1, 1, 2, 3, 3, None)}
    tables = {
        name: spark.createDataFrame(list(zip(ids)), "key int")
        for name, ids in data.items()
    }
    report_df = run_checks(
        [ColumnChecks("child", "key", parent=("parent", "key"))], tables
    )
    assert sum("value" in cols for cols in get_shuffled_columns(report_df)) == 1
    assert_same_rows(
        report_df.select("check_name", "failures"),
        [("unique", 2), ("not_null", 2), ("relationships", 3)],
    )
