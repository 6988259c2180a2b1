"""Test labelling during model outages and refusals, using synthetic sites, pages and models."""

from pathlib import Path

import pytest

from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Sandbox, Warehouse
from tabtrail.streaming.labelling import UrlLabels
from tabtrail.topics import retry_queue
from tabtrail.topics.labelling import classify, drain_queue
from tabtrail.topics.language_model import TextModel, complete_prompts
from tabtrail.topics.site_spend import SPEND_TABLE, get_spend_warehouse, with_spend
from tabtrail.topics.sites import TopicOptions
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_same_rows
from tests.support.jobs import get_shuffled_columns

BATCH_SIZE_4_OPTIONS = TopicOptions(labelling_batch_size=4)


def make_visit_rows(ids, domain="a"):
    return [
        {"id": n, "domain": domain, "url": f"{domain}{n}", "title": "Chess"}
        for n in ids
    ]


def visits(spark, *row_lists):
    return spark.createDataFrame(
        sum(row_lists, []), "id long, domain string, url string, title string"
    )


def limits(spark, **limit_by_site):
    schema = "domain string, llm_limit long, scrolling_urls string"
    return spark.createDataFrame(
        [(*site_limit, None) for site_limit in limit_by_site.items()], schema
    )


def get_status_by_url(warehouse):
    rows = retry_queue.get_page_outcomes(warehouse).collect()
    assert len(rows) == len({row.url for row in rows})
    return {row.url: row.status for row in rows}


def expected_statuses(status, ids, domain="a"):
    return {f"{domain}{n}": status for n in ids}


@pytest.fixture
def warehouse(spark, tmp_path):
    write_table(
        tmp_path, "refined_topics", [{"domain": d, "topic_name": "Chess"} for d in "ab"]
    )
    return Warehouse(spark, tmp_path)


def test_refused_page_does_not_affect_other_pages(spark, warehouse, requests):
    classify_args = (
        warehouse,
        visits(spark, make_visit_rows(range(100))),
        limits(spark, a=40),
    )
    classify(*classify_args, requests.model(refuses='"a9"'))
    expected = expected_statuses("llm", range(40)) | expected_statuses(
        "model", range(40, 100)
    )
    assert get_status_by_url(warehouse) == expected | {"a9": "refused"}
    refused_df = warehouse.read(retry_queue.REFUSED_TABLE).select("url", "error")
    assert_same_rows(refused_df, [("a9", "ValueError: blocked")])
    assert len(requests.since_last_look()) == 2 + 10

    classify(*classify_args, requests.model(refuses='"a9"'))
    assert requests.since_last_look() == []

    retry_queue.requeue_refused(warehouse)
    drain_queue(warehouse, limits(spark, a=40), requests.model())
    assert get_status_by_url(warehouse) == expected and requests.since_last_look() == [
        ["a9"]
    ]


def test_stream_does_not_lose_urls_during_outage(warehouse, tmp_path, requests):
    write_table(tmp_path, "site_settings", [{"domain": "a", "llm_limit": 40}])
    input_dir = tmp_path / "in"
    input_dir.mkdir()

    def run_stream(model, ids=()):
        if ids:
            write_table(input_dir, f"from-{ids[0]}", make_visit_rows(ids))
        UrlLabels(warehouse, str(tmp_path / "job"), model).catch_up(str(input_dir))
        return get_status_by_url(warehouse)

    unavailable_model = requests.model(down_for="")
    run_stream(unavailable_model, range(10, 110))
    queued_statuses = expected_statuses("waiting", range(110)) | expected_statuses(
        "unanswered", range(10, 50)
    )
    assert run_stream(unavailable_model, range(10)) == queued_statuses
    assert run_stream(requests.model()) == expected_statuses(
        "model", range(110)
    ) | expected_statuses("llm", range(10, 50))


def test_idle_stream_backs_off_and_recovers_without_new_visits(
    warehouse, tmp_path, requests
):
    write_table(tmp_path, "site_settings", [{"domain": "a", "llm_limit": 40}])
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    write_table(input_dir, "only", make_visit_rows(range(3)))
    job = UrlLabels(
        warehouse, str(tmp_path / "job"), requests.model(down_for=""), retry_seconds=5
    )
    query = job.start(str(input_dir), interval="1 second")
    query.processAllAvailable()
    real_await_termination = query.awaitTermination
    timeouts = []

    def fake_await_termination(timeout):
        timeouts.append(timeout)
        if len(timeouts) == 2:
            job.model = requests.model()
        if len(timeouts) == 4:
            query.stop()
        return real_await_termination(0.05)

    query.awaitTermination = fake_await_termination
    job.attend(query)
    assert timeouts == [5, 10, 5, 5]
    assert get_status_by_url(warehouse) == expected_statuses("llm", range(3))
    assert requests.since_last_look() == [["a0", "a1", "a2"]] * 3


def test_sites_drain_independently_and_use_updated_limits(spark, warehouse, requests):
    visits_df = visits(
        spark, make_visit_rows(range(10)), make_visit_rows(range(6), "b")
    )
    classify(
        warehouse,
        visits_df,
        limits(spark, a=8, b=0),
        requests.model(down_for='"a5"'),
        BATCH_SIZE_4_OPTIONS,
    )
    expected_a = (
        expected_statuses("llm", range(4))
        | expected_statuses("unanswered", range(4, 8))
        | expected_statuses("waiting", (8, 9))
    )
    assert get_status_by_url(warehouse) == expected_a | expected_statuses(
        "waiting", range(6), "b"
    )

    expected_b = expected_statuses("llm", range(4), "b") | expected_statuses(
        "model", (4, 5), "b"
    )
    drain_queue(warehouse, limits(spark, b=1), requests.model(), BATCH_SIZE_4_OPTIONS)
    assert get_status_by_url(warehouse) == expected_a | expected_b

    requests.since_last_look()
    drain_queue(warehouse, limits(spark, a=4), requests.model(), BATCH_SIZE_4_OPTIONS)
    assert (
        get_status_by_url(warehouse)
        == expected_statuses("llm", range(4))
        | expected_statuses("model", range(4, 10))
        | expected_b
    )
    assert requests.since_last_look() == []


def test_interruption_before_saving_queue_does_not_repeat_requests(
    spark, warehouse, requests, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    settings_df = limits(spark, a=9)
    classify(
        warehouse,
        visits(spark, make_visit_rows(range(3))),
        settings_df,
        requests.model(down_for=""),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retry_queue, "keep_only", interrupt)
        drain_queue(warehouse, settings_df, requests.model())
    drain_queue(warehouse, settings_df, requests.model())
    assert get_status_by_url(warehouse) == expected_statuses("llm", range(3))
    assert len(requests.since_last_look()) == 2


def test_task_stops_retrying_during_model_outage(spark, warehouse, tmp_path):
    def complete(prompt):
        with Path(tmp_path, "calls").open("a") as call_log:
            call_log.write(".")
        raise ValueError("an error that this model's owner doesn't count as a refusal")

    model = TextModel(
        complete, "down", tasks=1, backoff_seconds=0, refusals=(PermissionError,)
    )
    complete_prompts(
        warehouse, spark.range(20).selectExpr("string(id) AS prompt"), model
    )
    assert len((tmp_path / "calls").read_text()) == 3 * 3 + 17


def test_single_site_batch_reads_only_its_bucket(spark, warehouse, tmp_path, requests):
    labels_df = spark.range(200).selectExpr(
        "if(id < 3, 'a', string(id)) AS domain",
        "'Chess' AS title",
        "'a' || id AS url",
        "array('Chess') AS topics",
        "'llm' AS label_source",
    )
    warehouse.bucket_by_site("url_topics", 4)
    warehouse.append("url_topics", labels_df)
    (site_bucket_file,) = warehouse.read_sites(
        "url_topics", limits(spark, a=0)
    ).inputFiles()
    files = tmp_path.glob("url_topics.parquet/*/*.parquet")
    other_bucket_contents = {
        file: file.read_bytes()
        for file in files
        if file.parent.name not in site_bucket_file
    }
    assert len(other_bucket_contents) == 3

    for file, content in other_bucket_contents.items():
        file.write_bytes(bytes(len(content)))
    batch_df = visits(
        spark, make_visit_rows(range(300, 306)), make_visit_rows(range(3))
    )
    classify(
        warehouse, batch_df, limits(spark, a=4), requests.model(), BATCH_SIZE_4_OPTIONS
    )
    for file, content in other_bucket_contents.items():
        file.write_bytes(content)
    new_statuses = expected_statuses("llm", range(300, 304)) | expected_statuses(
        "model", (304, 305)
    )
    assert (
        get_status_by_url(warehouse)
        == expected_statuses("llm", range(200)) | new_statuses
    )


def test_exhausted_budget_spend_is_cached_until_limit_is_raised(spark, tmp_path):
    write_table(
        tmp_path,
        "url_topics",
        make_visit_rows(range(5)) + make_visit_rows(range(2), "b"),
    )
    warehouse = Sandbox(spark, tmp_path)
    warehouse.bucket_by_site("url_topics", 2)

    def get_spend_by_site(labels_df, **limit_by_site):
        spend_df = with_spend(
            warehouse, limits(spark, **limit_by_site), labels_df, BATCH_SIZE_4_OPTIONS
        )
        return dict(spend_df.select("domain", "classified_urls").collect())

    labels_df = warehouse.read("url_topics")
    assert get_spend_by_site(labels_df, a=4, b=4) == {"a": 5, "b": 2}
    assert get_spend_by_site(labels_df.limit(0), a=4, b=4) == {"a": 5, "b": 0}
    assert get_spend_by_site(labels_df.limit(0), a=6) == {"a": 0}
    warehouse.rewrite({"url_topics": labels_df.limit(1)})
    assert warehouse.bucket_count("url_topics") == 2
    assert not get_spend_warehouse(warehouse).exists(SPEND_TABLE)


def test_batching_and_routing_shuffle_pages_once(spark, warehouse, configure):
    pages_df = spark.range(6_000).selectExpr(
        "id", "'a' AS domain", "sha2(string(id), 256) AS url", "'Chess' AS title"
    )
    warehouse.replace("url_topics", pages_df.filter("id < 3000"))
    settings_df = stage(limits(spark, a=3_005))
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    routed_df = retry_queue.route_pending_pages(
        warehouse, pages_df, settings_df, BATCH_SIZE_4_OPTIONS
    )
    assert (
        sum(
            "title" in shuffled_cols
            for shuffled_cols in get_shuffled_columns(routed_df)
        )
        == 1
    )
    assert_same_rows(routed_df.groupBy("route").count(), [("llm", 8), ("model", 2_992)])
