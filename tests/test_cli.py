"""End-to-end CLI tests for a single user, using synthetic exports and a stub model."""

import json

import pytest

from tabtrail.cli import main
from tabtrail.plans.fact import FACT_TABLE
from tabtrail.sources.warehouse import Warehouse
from tabtrail.topics.keyword_model import label_by_keyword
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_same_rows


def make_model():
    topics = json.dumps({name: {} for name in ("Chess", "Garden", "Travel")})
    return lambda prompt: label_by_keyword(prompt) if "TAXONOMY" in prompt else topics


MODEL = make_model()


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def write_export(export_dir, filename, titles):
    visits = [
        {
            "time_usec": len(title) * 3_600 * 10**6,
            "title": title,
            "url": f"https://www.a.test/{title}",
        }
        for title in titles
    ]
    export_dir.mkdir(exist_ok=True)
    (export_dir / filename).write_text(json.dumps({"Browser History": visits}))


def test_builds_labelled_fact_table_from_exports(spark, run, tmp_path):
    export_dir = tmp_path / "exports"
    csv_dir = tmp_path / "csv"
    warehouse_dir = tmp_path / "warehouse"
    write_export(export_dir, "History.json", ["Chess", "Garden"])
    run("to-csv", "browser", export_dir, csv_dir)
    run("load", "csv", csv_dir, warehouse_dir)
    write_export(export_dir, "Later.json", ["Garden", "Weather"])
    run("load", "new-json", export_dir, warehouse_dir)
    run(
        "topics",
        warehouse_dir,
        "--sites",
        "a.test",
        "--scrolling-urls",
        "/Wea",
        "--model",
        f"{__name__}:MODEL",
    )
    run("build", warehouse_dir, "--topic-column", "labels=a.test")
    run("query", "reports.sessions.session_summary", warehouse_dir)
    run("stream", "sessions", warehouse_dir / "raw_history.parquet", warehouse_dir)

    warehouse = Warehouse(spark, warehouse_dir)
    assert_same_rows(
        warehouse.read(FACT_TABLE).select("id", "session_id", "labels"),
        [(1, 1, ["Chess"]), (2, 2, ["Garden"]), (3, 3, ["Other", "Scrolling"])],
    )
    assert warehouse.read("session_summary").count() == 3
    assert run("check", warehouse_dir) == 0
    warehouse.append("url_topics", warehouse.read("url_topics"))
    assert run("check", warehouse_dir) == 1


def test_refresh_without_topics_then_with_topics(spark, run, tmp_path):
    export_dir = tmp_path / "exports"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    columns = ["title", "is_new", "label_sources", "topics"]
    write_export(export_dir, "History.json", ["Chess"])
    assert run("refresh", export_dir, warehouse.root) == 0
    assert_same_rows(
        warehouse.read(FACT_TABLE).select(columns), [("Chess", True, None, None)]
    )

    write_export(export_dir, "Later.json", ["Chess", "Garden"])
    topic_args = ["--sites", "a.test", "--model", f"{__name__}:MODEL"]
    assert run("refresh", export_dir, warehouse.root, *topic_args) == 0
    assert_same_rows(
        warehouse.read(FACT_TABLE).select(columns),
        [("Chess", False, ["llm"], ["Chess"]), ("Garden", True, ["llm"], ["Garden"])],
    )


def test_retry_refused_page_then_migrate(spark, run, tmp_path):
    page = {"domain": "a.test", "url": "u", "title": "Garden", "first_id": 1}
    write_table(tmp_path, "refused_pages", [page])
    write_table(
        tmp_path, "refined_topics", [{"domain": "a.test", "topic_name": "Chess"}]
    )
    warehouse = Warehouse(spark, tmp_path)
    topic_args = ["--sites", "a.test", "--model", f"{__name__}:MODEL"]
    assert run("retry", tmp_path, "--refused-too", *topic_args) == 0
    assert warehouse.read("url_topics").first().topics == ["Other"]
    run("migrate", "spring", tmp_path, *topic_args)
    assert_same_rows(
        warehouse.read("url_topics").select("url", "topics"), [("u", ["Garden"])]
    )


def test_topics_command_requires_model(run, tmp_path):
    with pytest.raises(SystemExit, match="--model"):
        run("topics", tmp_path, "--sites", "a.test")
