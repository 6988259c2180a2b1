"""Test dormant account erasure on synthetic rows, using "secret" to mark data to be erased."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tabtrail.cli import main
from tabtrail.plans.erasure import (
    REPORT_TABLE,
    find_dormant_accounts,
    erase_dormant_accounts,
)
from tabtrail.sources.warehouse import Warehouse
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_same_rows

EARLY = datetime(2025, 1, 31, 23, 59, 59)
CUT_OFF = datetime(2025, 2, 1)


@pytest.fixture
def warehouse(spark, tmp_path):
    def create_table(name, columns, *rows):
        write_table(tmp_path, name, [dict(zip(columns.split(), row)) for row in rows])

    create_table(
        "raw_history",
        "id account_id datetime url title",
        (1, 1, EARLY, "secret", "Secret"),
        (2, 1, None, "shared", "Shared"),
        (3, 2, CUT_OFF, "shared", None),
        (4, 3, EARLY, None, "Shared"),
    )
    upload_cols = "file_id account_id uploaded_at content"
    create_table(
        "video_exports", upload_cols, (1, 3, CUT_OFF, "kept"), (2, 4, EARLY, "secret")
    )
    create_table(
        "url_topics", "domain url", ("a", "secret"), ("a", "shared"), ("a", None)
    )
    create_table("label_queue", "domain url", ("b", "secret"))
    pages = [{"title": "", "url": url} for url in ("shared", "secret")]
    create_table("llm_calls", "call_id entries", (1, pages), (2, pages[:1]), (3, None))
    create_table(
        "model_replies",
        "prompt_id stage domain reply",
        ("1", "assign", "a", '{"secret": {}}'),
    )
    create_table(
        "refined_topics",
        "domain example_titles",
        ("a", ["Secret", None, "Shared"]),
        ("a", None),
    )
    return Warehouse(spark, tmp_path)


def test_account_with_visit_or_upload_on_or_after_cutoff_is_not_dormant(warehouse):
    assert_same_rows(find_dormant_accounts(warehouse, date(2025, 2, 1)), [(1,), (4,)])
    assert find_dormant_accounts(warehouse, date(2025, 1, 31)).isEmpty()


def test_rerun_after_interruption_erases_data_from_all_files(
    spark, warehouse, tmp_path
):
    class InterruptedWarehouse(Warehouse):
        def _overwrite(self, name, df, buckets=0):
            super()._overwrite(name, df.limit(0))
            raise InterruptedError

    with pytest.raises(InterruptedError):
        erase_dormant_accounts(InterruptedWarehouse(spark, tmp_path), date(2025, 2, 1))
    main(["erase", str(tmp_path), "--dormant-since", "2025-02-01"], spark)

    files = [path for path in tmp_path.rglob("*.parquet") if path.is_file()]
    assert (
        "secret"
        not in repr([pq.read_table(file).to_pylist() for file in files]).lower()
    )
    expected_remaining = {
        ("raw_history", "id"): [3, 4],
        ("video_exports", "content"): ["kept"],
        ("url_topics", "url"): ["shared", None],
        ("llm_calls", "call_id"): [2, 3],
        ("refined_topics", "example_titles"): [[None, "Shared"], None],
    }
    for (name, column), values in expected_remaining.items():
        assert_same_rows(warehouse.read(name).select(column), zip(values))
    assert (
        warehouse.read(REPORT_TABLE).filter("rows_deleted + rows_changed > 0").isEmpty()
    )
