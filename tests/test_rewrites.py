"""Tests for failed and interrupted writes to path-based and catalog tables."""

import shutil
import uuid

import pytest

from tabtrail.plans import build
from tabtrail.plans.fact import FACT_TABLE
from tabtrail.sources import catalog
from tabtrail.sources.warehouse import Warehouse
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_same_rows


def labels(spark, count, fails_at=-1):
    return spark.range(count).selectExpr(
        "'a' AS domain",
        f"string(assert_true(id != {fails_at}, 'stopped')) AS title",
        "string(id) AS url",
        "array('Chess') AS topics",
        "'llm' AS label_source",
    )


def get_row_counts(warehouse):
    return [warehouse.read(name).count() for name in ("other", "url_topics")]


@pytest.fixture(params=["folder", "catalog"])
def warehouse(request, spark, tmp_path):
    names = (
        {"url_topics": f"labels_{uuid.uuid4().hex}"}
        if request.param == "catalog"
        else {}
    )
    seeded_warehouse = Warehouse(spark, tmp_path, names)
    assert not seeded_warehouse.exists("url_topics")
    seeded_warehouse.append("url_topics", labels(spark, 5))
    seeded_warehouse.replace("other", spark.range(5))
    return seeded_warehouse


def test_failed_append_and_rewrite_leave_tables_unchanged(spark, warehouse):
    with pytest.raises(Exception, match="stopped"):
        warehouse.append("url_topics", labels(spark, 40, fails_at=39))
    with pytest.raises(Exception, match="stopped"):
        warehouse.rewrite(
            {"other": spark.range(1), "url_topics": labels(spark, 9, fails_at=8)}
        )
    assert get_row_counts(warehouse) == [5, 5]


def test_rewrite_interrupted_during_copy_is_atomic_and_recovers(
    spark, warehouse, tmp_path
):
    class InterruptedWarehouse(Warehouse):
        def _overwrite(self, name, df, buckets=0):
            super()._overwrite(name, df.limit(0))
            raise InterruptedError

    replacements = {
        name: warehouse.read(name).limit(2) for name in ("url_topics", "other")
    }
    with pytest.raises(InterruptedError):
        InterruptedWarehouse(spark, tmp_path, warehouse.catalog_tables).rewrite(
            replacements
        )
    assert get_row_counts(warehouse) == [2, 2]
    warehouse.append("url_topics", labels(spark, 1))
    assert get_row_counts(warehouse) == [2, 3]
    assert get_row_counts(Warehouse(spark, tmp_path / "_drafts")) == [0, 0]


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append("url_topics", labels(spark, 3).coalesce(1))
    (data_file,) = tmp_path.glob("url_topics.parquet/*.parquet")
    orphan_dir = (
        data_file.parent / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(data_file, orphan_dir / "part-killed.parquet")
    warehouse.append("url_topics", labels(spark, 1))
    assert warehouse.read("url_topics").count() == 4


def test_append_to_catalog_table_resolves_columns_by_name(spark, tmp_path):
    table = f"labels_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table} (topics array<string>, note int, URL string, title string, "
        "domain string) USING orc PARTITIONED BY (domain)"
    )
    spark.sql(f"INSERT INTO {table} VALUES (array('Old'), 7, 'u', 't', 'b')")
    spark.sql(
        f"CREATE VIEW {table}_view AS SELECT domain, url, topics, note FROM {table}"
    )
    warehouse = Warehouse(spark, tmp_path, {"url_topics": table, "raw_history": table})
    warehouse.append("url_topics", labels(spark, 1))

    view_df = spark.newSession().table(f"{table}_view")
    assert_same_rows(view_df, [("b", "u", ["Old"], 7), ("a", "0", ["Chess"], None)])
    assert_same_rows(
        warehouse.read("url_topics").select("label_source"), [(None,), ("llm",)]
    )
    with pytest.raises(ValueError, match="lose its columns note"):
        warehouse.rewrite({"url_topics": labels(spark, 1)})
    with pytest.raises(ValueError, match="read-only"):
        warehouse.rewrite({"raw_history": labels(spark, 1)})
    assert warehouse.read("url_topics").count() == 2


def test_rewrite_rejects_dropped_columns_and_missing_drafts(spark, tmp_path):
    write_table(
        tmp_path, "url_topics", [{"domain": "a", "url": "u", "checked_by": "someone"}]
    )
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(ValueError, match="lose its columns checked_by"):
        warehouse.bucket_by_site("url_topics")
    with pytest.raises(ValueError, match="not been drafted"), warehouse.rewriting(
        ["url_topics"]
    ):
        pass
    assert warehouse.read("url_topics").count() == 1


def test_published_table_is_readable_after_bucketing(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    database = f"published_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    warehouse.append("url_topics", labels(spark, 2))
    catalog.publish(warehouse, "url_topics", database)
    warehouse.bucket_by_site("url_topics")
    warehouse.append("url_topics", labels(spark, 1))
    published_df = spark.newSession().table(f"{database}.url_topics")
    assert_same_rows(published_df.select("url"), zip("010"))


def test_failed_rebuild_preserves_existing_models(spark, tmp_path, monkeypatch):
    source = Warehouse(spark, tmp_path)
    target = Warehouse(spark, tmp_path / "models")
    write_table(tmp_path, "raw_history", [{"id": 1, "url": "u"}])
    build.rebuild_models(source, "raw_history", target.root)
    write_table(tmp_path, "raw_history", [{"id": 1, "url": "u"}, {"id": 2, "url": "v"}])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            build, "fact_from_staging", lambda *_: labels(spark, 2, fails_at=1)
        )
        build.rebuild_models(source, "raw_history", target.root)
    assert [target.read(name).count() for name in build.MODELS] == [1, 1, 1, 1]
    assert (
        build.rebuild_models(source, "raw_history", target.root)[FACT_TABLE].count()
        == 2
    )
