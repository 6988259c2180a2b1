"""Test the end-to-end refresh against independent reference implementations of its steps."""

from collections import defaultdict

import pytest

from tabtrail.plain_sql import render_sql
from tabtrail.plans import refresh
from tabtrail.plans.fact import fact_model, with_all_labels
from tabtrail.plans.quality import REPORT_TABLE
from tabtrail.sources.warehouse import Sandbox, Warehouse
from tabtrail.topics.keyword_model import KEYWORD_MODEL
from tabtrail.topics.language_model import RecordedModel
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_table_rows,
)
from tests.support.jobs import get_shuffled_columns


def run_refresh(warehouse):
    exports_df = warehouse.read("browser_exports")
    llm_calls_df = warehouse.read("llm_calls")
    return refresh.refresh_warehouse(
        warehouse,
        exports_df,
        model=RecordedModel(llm_calls_df),
        labelling_model=KEYWORD_MODEL,
    )


def test_fact_table_and_quality_checks_reflect_incremental_load(
    spark, data_dir, tmp_path
):
    warehouse = Sandbox(spark, data_dir)
    fact_df, checks_df = run_refresh(warehouse)

    full_history_sql = f"FROM raw_history UNION ALL BY NAME FROM ({render_sql('history_incremental_load')})"
    run_sql(data_dir, full_history_sql).write_parquet(f"{tmp_path}/raw_history.parquet")
    Warehouse(spark, tmp_path).replace("url_topics", warehouse.read("url_topics"))
    base_fact_df = fact_df.drop("is_new", "label_sources", "topics")
    assert_matches_sql(base_fact_df, tmp_path, render_sql("account_browsing_activity"))
    assert_matches_sql(checks_df, tmp_path, render_sql("data_quality_report"))

    sources = defaultdict(set)
    topics = defaultdict(set)
    appended_labels = warehouse.written("url_topics").toArrow().to_pylist()
    for label in read_table_rows(data_dir, "url_topics") + appended_labels:
        sources[label["url"]].add(
            label.get("label_source", "stored").removesuffix("_failed")
        )
        topics[label["url"]] |= set(label["topics"]) - {None}
    existing_ids = {visit["id"] for visit in read_table_rows(data_dir, "raw_history")}
    rows = fact_df.collect()
    for row in rows:
        assert row.is_new == (row.id not in existing_ids)
        assert row.label_sources == (
            sorted(sources[row.url]) if row.url in sources else None
        )
        assert row.topics == (sorted(topics[row.url]) if row.url in topics else None)
    assert any(row.is_new and "llm" in (row.label_sources or []) for row in rows)


def test_restart_after_interruption_does_not_duplicate_visits_or_labels(
    spark, awkward_dir, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    warehouse = Sandbox(spark, awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "fact_model", interrupt)
        run_refresh(warehouse)
    tables = ("raw_history", "discovered_topics", "refined_topics", "url_topics")
    rows_before = {name: warehouse.written(name).collect() for name in tables}

    fact_df = run_refresh(warehouse).fact
    for name in tables:
        assert_same_rows(warehouse.written(name), rows_before[name])
    assert fact_df.count() == warehouse.read("raw_history").dropna(subset="url").count()
    assert warehouse.exists(REPORT_TABLE)
    loaded_ids = [
        (visit.id,) for visit in rows_before["raw_history"] if visit.url is not None
    ]
    assert loaded_ids
    assert_same_rows(fact_df.filter("is_new").select("id"), loaded_ids)


def test_site_settings_without_model_raise_before_loading(spark, awkward_dir):
    warehouse = Sandbox(spark, awkward_dir)
    exports_df = warehouse.read("browser_exports")
    settings_df = warehouse.read("site_settings")
    with pytest.raises(ValueError, match="needs a model"):
        refresh.refresh_warehouse(warehouse, exports_df, settings_df)
    assert warehouse.written("raw_history").isEmpty()


def test_label_join_does_not_shuffle_derived_url_columns(spark, awkward_dir, configure):
    warehouse = Warehouse(spark, awkward_dir)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = fact_model(warehouse.read("raw_history"), ["account_id"])
    labelled_df = with_all_labels(fact_df, warehouse.read("url_topics"))
    shuffled_cols = set().union(*get_shuffled_columns(labelled_df))
    assert "url" in shuffled_cols
    assert not [
        name
        for name in shuffled_cols
        if name.startswith(("path_level", "domain_depth"))
    ]
    assert_same_rows(labelled_df.drop("label_sources", "topics"), fact_df.collect())
