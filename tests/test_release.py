"""Test atomic publishing of all models using a few synthetic visits."""

import uuid

import pytest
from pyspark.sql import functions as F

from tabtrail.cli import main
from tabtrail.plans.build import MODELS
from tabtrail.plans.fact import FACT_TABLE
from tabtrail.plans.release import FAILED_CHECKS_TABLE, ReleaseAttempt, ReleaseManager
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_same_rows


def history(spark, *ids):
    rows = [
        (visit_id, None, "", f"https://a.test/{visit_id}", "a.test") for visit_id in ids
    ]
    schema = "id long, datetime timestamp_ntz, title string, url string, domain string"
    return {"raw_history": spark.createDataFrame(rows, schema).coalesce(1).cache()}


@pytest.fixture
def releases(spark):
    return ReleaseManager(spark, f"live_{uuid.uuid4().hex}")


def test_readers_see_only_complete_validated_builds(spark, releases, tmp_path):
    reader_session = spark.newSession()
    report_view = releases.name("report")

    def get_visible_row_counts():
        tables = [*map(releases.name, MODELS), report_view]
        counts_sql = " UNION ALL ".join(
            f"SELECT count(*) FROM {table}" for table in tables
        )
        return {count for (count,) in reader_session.sql(counts_sql).collect()}

    def interrupt(fact_df):
        assert get_visible_row_counts() == {2}
        raise KeyboardInterrupt

    assert releases.publish(history(spark, 1, 2)) == ReleaseAttempt(1, "published", 0)
    spark.sql(
        f"CREATE VIEW {report_view} AS SELECT url FROM {releases.name(FACT_TABLE)}"
    )
    failing_filter = F.expr("assert_true(id < 3, 'disk full') IS NULL")
    failed_attempt = releases.publish(
        history(spark, 1, 2, 3), enrich=lambda df: df.filter(failing_filter)
    )
    assert "disk full" in failed_attempt.error
    assert releases.publish(history(spark, 1, 1, 2)) == ReleaseAttempt(3, "rejected", 2)
    with pytest.raises(KeyboardInterrupt):
        releases.publish(history(spark, 1), enrich=interrupt)
    assert_same_rows(
        reader_session.table(releases.name(FAILED_CHECKS_TABLE))[
            "attempt", "table_name", "check_name"
        ],
        [(3, "raw_history", "unique"), (3, "browsing_activity", "unique")],
    )

    write_table(tmp_path, "raw_history", [{"id": n, "url": str(n)} for n in range(4)])
    assert (
        main(["release", str(tmp_path), releases.database, "--check-labels"], spark)
        == 0
    )
    assert get_visible_row_counts() == {4}
    expected_outcomes = ["published", "failed", "rejected", "stopped", "published"]
    assert [attempt.outcome for attempt in releases.attempts()] == expected_outcomes
    plan = (
        reader_session.table(report_view)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "= 5)" in plan and "subquery" not in plan

    with pytest.raises(ValueError, match="never published"):
        releases.roll_back(3)
    main(["roll-back", releases.database, "1"], spark)
    assert get_visible_row_counts() == {2} and releases.live_attempt() == 1
    spark.sql(
        f"ALTER TABLE {releases.name(f'{FACT_TABLE}_builds')} DROP PARTITION (build = 5)"
    )
    with pytest.raises(ValueError, match="dropped"):
        releases.roll_back(5)


def test_publish_does_not_overwrite_tables_owned_by_other_jobs(spark, releases):
    spark.sql(f"CREATE DATABASE {releases.database}")
    spark.sql(f"CREATE VIEW {releases.name(FACT_TABLE)} AS SELECT 1 AS id")
    with pytest.raises(ValueError, match="wasn't published this way"):
        releases.publish(history(spark, 1))
    assert releases.live_attempt() is None and releases.attempts() == []
