"""Tests for topic discovery, refinement, labelling and failure recovery, using fake LLMs."""

import json
import time
import uuid
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from tabtrail.plain_sql import render_sql
from tabtrail.sources.warehouse import Sandbox, Warehouse
from tabtrail.topics import discovery, labelling, refinement, run, sites
from tabtrail.topics.keyword_model import label_by_keyword
from tabtrail.topics.language_model import REPLIES_TABLE, TextModel, complete_prompts
from tabtrail.topics.sites import TopicOptions
from tests.support import plain_replies
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_same_rows, run_sql, read_table_rows
from tests.support.plain_classifier import fit_reference_classifiers


def run_reference_sql(data_dir, name):
    return run_sql(data_dir, render_sql(name)).to_arrow_table().to_pylist()


def get_first_replies(data_dir, stage):
    calls = plain_replies.distinct_calls(read_table_rows(data_dir, "llm_calls"), stage)
    return {
        (call["domain"], 0 if stage == "refine" else call["batch_no"]): call["reply"]
        for call in reversed(calls)
    }


def expected_discoveries(data_dir):
    replies = get_first_replies(data_dir, "discover")
    seen = {
        (row["domain"], row["topic_name"])
        for row in read_table_rows(data_dir, "discovered_topics")
    }
    for site in run_reference_sql(data_dir, "topic_stage_gates"):
        domain = site["domain"]
        for batch_no in range(
            0 if site["discovery_ready"] else -(-site["entries"] // 1000)
        ):
            for name, details in plain_replies.extract_topics(
                replies.get((domain, batch_no))
            ).items():
                if (domain, name) not in seen:
                    seen.add((domain, name))
                    yield domain, name, batch_no, *details


def expected_refinements(data_dir):
    replies = get_first_replies(data_dir, "refine")
    seen = {
        (row["domain"], row["topic_name"])
        for row in read_table_rows(data_dir, "refined_topics")
    }
    for site in run_reference_sql(data_dir, "topic_stage_gates"):
        for name, details in plain_replies.extract_topics(
            replies.get((site["domain"], 0))
        ).items():
            if not site["refinement_ready"] and (site["domain"], name) not in seen:
                yield site["domain"], name, *details, True, site["discovered_rows"]


def test_discovery_batches_contain_each_sampled_visit_once(spark, data_dir):
    visits = defaultdict(list)
    for visit in sorted(
        read_table_rows(data_dir, "raw_history"), key=lambda visit: visit["id"]
    ):
        visits[visit["domain"]].append((visit["title"], visit["url"]))
    batches = defaultdict(list)
    for row in sorted(discovery.discovery_batches(spark, data_dir).collect()):
        pages = [(page["title"], page["url"]) for page in json.loads(row.payload)]
        assert (row.batch_no, row.entries) == (len(batches[row.domain]), len(pages))
        batches[row.domain].append(pages)
    for site in run_reference_sql(data_dir, "topic_stage_gates"):
        site_batches = batches.pop(site["domain"], [])
        assert Counter(sum(site_batches, [])) == Counter(
            visits[site["domain"]][: site["entries"]]
        )
        assert all(len(batch) == 1000 for batch in site_batches[:-1])
    assert not batches


def test_discovery_order_depends_on_seed_and_is_uncorrelated_with_ids(spark):
    history_df = spark.range(600).selectExpr(
        "id", "'a' AS domain", "string(id) AS title", "'u' AS url"
    )
    settings_df = spark.sql("SELECT 'a' AS domain, 0L AS sample_limit")

    def get_visit_order(df, seed):
        options = TopicOptions(discovery_batch_size=50, shuffle_seed=seed)
        batches = sorted(
            discovery.build_discovery_batches(df, settings_df, options).collect()
        )
        return [
            int(page["title"])
            for batch in batches
            for page in json.loads(batch.payload)
        ]

    order = get_visit_order(history_df, 1)
    assert (
        order
        == get_visit_order(history_df.repartition(5), 1)
        != get_visit_order(history_df, 2)
    )
    assert abs(np.corrcoef(order, range(600))[0, 1]) < 0.15


def test_discover_topics(spark, data_dir):
    expected = list(expected_discoveries(data_dir))
    assert expected
    assert_same_rows(discovery.discover_topics(spark, data_dir), expected)


def test_refine_topics(spark, data_dir):
    domains = {site["domain"] for site in read_table_rows(data_dir, "site_settings")}
    existing = [
        row
        for row in read_table_rows(data_dir, "refined_topics")
        if row["domain"] in domains
    ]
    expected = [
        *[(*row.values(), False, None) for row in existing],
        *expected_refinements(data_dir),
    ]
    assert_same_rows(refinement.refine_topics(spark, data_dir), expected)


def test_labelling_payloads_round_trip_through_json(spark, data_dir):
    taxonomies = defaultdict(list)
    batches = defaultdict(list)
    sorted_topics_sql = "FROM refined_topics ORDER BY topic_name, description"
    for domain, name, description, *_ in run_sql(
        data_dir, sorted_topics_sql
    ).fetchall():
        taxonomies[domain].append({"name": name, "description": description})
    for page in sorted(
        run_reference_sql(data_dir, "llm_budget_routing"),
        key=lambda page: page["first_id"],
    ):
        if page["domain"] in taxonomies:
            batches[page["domain"], page["batch_no"]].append(
                {"title": page["title"], "url": page["url"]}
            )

    payloads = labelling.labelling_payloads(spark, data_dir).collect()
    assert sorted(row[:2] for row in payloads) == sorted(batches)
    for row in payloads:
        assert json.loads(row.entries_json) == batches[row[:2]]
        assert row.urls == [page["url"] for page in batches[row[:2]]]
        assert json.loads(row.topics_json) == taxonomies[row.domain]


def test_classify_urls(spark, data_dir):
    routes = {
        (p["domain"], p["url"]): p["route"]
        for p in run_reference_sql(data_dir, "llm_budget_routing")
    }
    labels = {
        (p["domain"], p["url"]): p
        for p in run_reference_sql(data_dir, "assign_topics_batch")
    }
    llm_labels = [
        label for page_key, label in labels.items() if routes[page_key] == "llm"
    ]
    models = fit_reference_classifiers(
        read_table_rows(data_dir, "url_topics") + llm_labels
    )

    appended_rows = labelling.classify_urls(spark, data_dir).collect()
    assert sorted(row[:4] for row in appended_rows) == sorted(
        (*page_key, label["title"], routes[page_key])
        for page_key, label in labels.items()
        if routes[page_key] == "llm" or page_key[0] in models
    )
    assert {row.label_source for row in appended_rows} == {"llm", "model"}
    for row in appended_rows:
        if row.label_source == "llm":
            assert row.topics == labels[row[:2]]["topics"]
        else:
            assert models[row.domain].allows(row.title, row.topics)


def test_topic_modeling_run(spark, data_dir, tmp_path):
    added = {
        "discovered": list(expected_discoveries(data_dir)),
        "refined": list(expected_refinements(data_dir)),
    }
    for name in ("raw_history", "site_settings", "url_topics"):
        write_table(tmp_path, name, read_table_rows(data_dir, name))
    for stage, rows in added.items():
        new_rows = [{"domain": row[0], "topic_name": row[1]} for row in rows]
        write_table(
            tmp_path,
            f"{stage}_topics",
            read_table_rows(data_dir, f"{stage}_topics") + new_rows,
        )

    pending = run_reference_sql(tmp_path, "llm_budget_routing")
    topics_by_page = {
        (p["domain"], p["url"]): p["topics"]
        for p in run_reference_sql(tmp_path, "assign_topics_batch")
    }
    trained_domains = {
        row["domain"] for row in run_reference_sql(tmp_path, "training_rows")
    }
    visit_counts = Counter(
        visit["domain"] for visit in read_table_rows(data_dir, "raw_history")
    )
    expected = []
    for site in run_reference_sql(tmp_path, "topic_stage_gates"):
        domain = site["domain"]
        site_pages = [page for page in pending if page["domain"] == domain]
        llm_pages = [
            page
            for page in site_pages
            if page["route"] == "llm" and site["refined_rows"]
        ]
        trainable = domain in trained_domains or any(
            page["title"] is not None for page in llm_pages
        )
        model_urls = (
            len(site_pages) - len(llm_pages)
            if trainable and site["refined_rows"]
            else 0
        )
        discovered, refined = (
            sum(row[0] == domain for row in rows) for rows in added.values()
        )
        other_urls = sum(
            "Other" in topics_by_page[domain, page["url"]] for page in llm_pages
        )
        expected.append(
            (
                domain,
                visit_counts[domain],
                discovered,
                site["discovered_rows"],
                refined,
                site["refined_rows"],
            )
            + (
                len(llm_pages),
                model_urls,
                other_urls,
                len(site_pages) - len(llm_pages) - model_urls,
            )
        )
    assert_same_rows(run.topic_modeling_run(spark, data_dir), expected)


@pytest.fixture
def call_log(tmp_path_factory):
    """Return the directory where the :func:`make_logging_model` fake writes one file per call."""
    return tmp_path_factory.mktemp("calls")


def make_logging_model(call_log, refuses="\0", **options):
    def complete(prompt):
        Path(call_log, uuid.uuid4().hex).write_text(prompt, encoding="utf-8")
        if refuses in prompt:
            raise ConnectionError("refused")
        if "and why" in prompt:
            return '{"Chess Study": {"reasoning": "rooks"}, "Made Up": {}}'
        if "TAXONOMY" in prompt:
            return label_by_keyword(prompt)
        return json.dumps(
            {name: {"description": name} for name in ("Chess", "Garden", "Travel")}
        )

    return TextModel(complete, "test", **{"attempts": 1, **options})


def read_logged_calls(call_log):
    return sorted(path.read_text(encoding="utf-8") for path in call_log.iterdir())


def test_prompts_are_deduplicated_and_only_failures_are_retried(
    spark, tmp_path, call_log
):
    warehouse = Warehouse(spark, tmp_path)
    prompts_df = spark.createDataFrame(
        [("a",), ("a",), ("bad",), (None,), ("",)], "prompt string"
    )
    first_df = complete_prompts(
        warehouse, prompts_df, make_logging_model(call_log, "bad", calls_per_task=3)
    )
    assert_same_rows(
        first_df.drop("reply"),
        [
            ("", 1, False, None),
            ("a", 2, False, None),
            ("bad", 1, True, "ConnectionError: refused"),
        ],
    )
    assert read_logged_calls(call_log) == ["", "a", "bad"]

    retry_df = complete_prompts(warehouse, prompts_df, make_logging_model(call_log))
    assert retry_df.filter("failed OR error IS NOT NULL").isEmpty()
    assert read_logged_calls(call_log) == ["", "a", "bad", "bad"]


def test_small_prompts_are_distributed_across_all_partitions(spark, tmp_path):
    model = TextModel(
        lambda prompt: str(TaskContext.get().partitionId()), "task number"
    )
    prompts_df = spark.range(200).selectExpr("string(id) AS prompt")
    replies_df = complete_prompts(Warehouse(spark, tmp_path), prompts_df, model)
    assert replies_df.select("reply").distinct().count() == 8


def test_initial_run_isolates_site_failure_and_rerun_resumes(
    spark, awkward_dir, tmp_path, call_log
):
    write_table(tmp_path, "raw_history", read_table_rows(awkward_dir, "raw_history"))
    warehouse = Warehouse(spark, tmp_path)
    settings_df = (
        Warehouse(spark, awkward_dir).read("site_settings").filter("llm_limit >= 30")
    )
    assert (
        sites.get_stage_status(warehouse, settings_df)
        .filter("discovery_ready")
        .isEmpty()
    )

    def run_pipeline(model):
        return {
            row.domain: row
            for row in run.model_topics(warehouse, settings_df, model).collect()
        }

    first_run = run_pipeline(make_logging_model(call_log, refuses="on news.example"))
    assert (
        first_run["forum.example"].llm_urls,
        first_run["forum.example"].unlabelled_urls,
    ) == (120, 0)
    assert (
        first_run["news.example"].refined_total
        == first_run["news.example"].llm_urls
        == 0
    )
    failures_df = (
        warehouse.read(REPLIES_TABLE)
        .filter("error IS NOT NULL")
        .select("domain", "stage")
    )
    assert_same_rows(
        failures_df, [("news.example", "discover"), ("news.example", "refine")]
    )

    second_run = run_pipeline(make_logging_model(call_log))
    assert (
        second_run["forum.example"].llm_urls
        == second_run["forum.example"].discovered_added
        == 0
    )
    assert (
        second_run["news.example"].llm_urls,
        second_run["news.example"].unlabelled_urls,
    ) == (40, 0)

    calls = read_logged_calls(call_log)
    labels = warehouse.read("url_topics").collect()
    third_run = run_pipeline(make_logging_model(call_log))
    assert all(
        row.discovered_added == row.refined_added == 0 for row in third_run.values()
    )
    assert read_logged_calls(call_log) == calls
    assert_same_rows(warehouse.read("url_topics"), labels)


def test_transient_failure_is_retried_with_backoff(spark, tmp_path):
    call_times = []

    def complete(prompt):
        call_times.append(time.monotonic())
        if len(call_times) < 3:
            raise TimeoutError("busy")
        return str(call_times[2] - call_times[1] >= 0.1)

    model = TextModel(complete, "busy", backoff_seconds=0.05)
    prompts_df = spark.sql("SELECT 'a' AS prompt")
    assert (
        complete_prompts(Warehouse(spark, tmp_path), prompts_df, model).first().reply
        == "True"
    )


def test_interrupted_run_repeats_at_most_one_batch_of_llm_calls(
    spark, tmp_path, call_log
):
    class InterruptedWarehouse(Warehouse):
        def append(self, name, df, commit_each_task=False):
            if self.exists(name):
                df.collect()
                raise RuntimeError("stopped")
            super().append(name, df, commit_each_task)

    model = make_logging_model(call_log, tasks=1, wave_size=40)
    prompts_df = spark.range(120).selectExpr("string(id) AS prompt")
    with pytest.raises(RuntimeError, match="stopped"):
        complete_prompts(InterruptedWarehouse(spark, tmp_path), prompts_df, model)
    assert (
        complete_prompts(Warehouse(spark, tmp_path), prompts_df, model)
        .filter("failed")
        .isEmpty()
    )
    calls = read_logged_calls(call_log)
    assert len(set(calls)) == 120 and len(calls) <= 120 + 55


def test_request_batches_read_disjoint_files_and_limit_task_count(
    spark, tmp_path, configure
):
    parallelism = spark.sparkContext.defaultParallelism
    input_files = []
    task_counts = []
    configure({"spark.sql.shuffle.partitions": str(3 * parallelism)})

    class SpyModel(TextModel):
        def answer(self, requests_df):
            result_df = super().answer(requests_df)
            input_files.extend(requests_df.inputFiles())
            task_counts.append(result_df.rdd.getNumPartitions())
            return result_df

    model = SpyModel(str.upper, "upper", wave_size=40)
    prompts_df = spark.range(120).selectExpr("'p' || id AS prompt")
    for _ in range(2):
        replies_df = complete_prompts(Warehouse(spark, tmp_path), prompts_df, model)
        assert_same_rows(
            replies_df.select("prompt", "reply"),
            [(f"p{n}", f"P{n}") for n in range(120)],
        )
    assert task_counts == [parallelism] * 3
    assert len(set(input_files)) == len(input_files)


def test_llm_outage_defers_labels_without_consuming_budget(spark, tmp_path, call_log):
    write_table(tmp_path, "refined_topics", [{"domain": "a", "topic_name": "Chess"}])
    write_table(tmp_path, "site_settings", [{"domain": "a", "llm_limit": 5}])
    warehouse = Sandbox(spark, tmp_path)
    options = TopicOptions(labelling_batch_size=2)
    visits_df = spark.range(9).selectExpr(
        "id", "'a' AS domain", "'Chess' AS title", "'p' || id AS url"
    )

    def run_labelling(model):
        labelling.classify(
            warehouse, visits_df, warehouse.read("site_settings"), model, options
        )
        return warehouse.read("url_topics").select("url", "label_source", "topics")

    expected = [(f"p{n}", "llm" if n < 6 else "model", ["Chess"]) for n in range(9)]
    assert_same_rows(
        run_labelling(make_logging_model(call_log, '"p3"')),
        expected[:2] + expected[4:6],
    )
    assert_same_rows(run_labelling(make_logging_model(call_log)), expected)


def test_unparseable_batch_reply_is_recorded_as_llm_failed(spark, awkward_dir):
    warehouse = Sandbox(spark, awkward_dir)
    visits_df = spark.sql(
        "SELECT 1L AS id, 'forum.example' AS domain, 'Chess' AS title, 'p' AS url"
    )
    model = TextModel(lambda prompt: "I would rather not.", "test")
    labelling.classify(warehouse, visits_df, warehouse.read("site_settings"), model)
    labels_df = warehouse.written("url_topics").select("url", "label_source", "topics")
    assert_same_rows(labels_df, [("p", "llm_failed", [])])


@pytest.mark.parametrize("job", [discovery.discover, refinement.refine])
def test_truncated_reply_does_not_block_later_runs(spark, tmp_path, call_log, job):
    write_table(tmp_path, "raw_history", [{"id": 1, "domain": "a", "title": "Chess"}])
    write_table(tmp_path, "site_settings", [{"domain": "a"}])
    warehouse = Warehouse(spark, tmp_path)
    truncating = TextModel(lambda prompt: '{"Chess": {}, "Ga', "test")
    healthy = make_logging_model(call_log)
    settings_df = warehouse.read("site_settings")
    added = [
        job(warehouse, settings_df, model).count()
        for model in (truncating, healthy, healthy)
    ]
    assert added == [0, 3, 0] and len(read_logged_calls(call_log)) == 1


def test_explain_returns_explanation_or_failure_status_for_every_page(
    spark, tmp_path, call_log
):
    write_table(
        tmp_path, "refined_topics", [{"domain": "a", "topic_name": "Chess Study"}]
    )
    pages_df = spark.createDataFrame(
        [("a", None, "u"), ("unmodelled", "t", "v"), ("a", "refused", "w")],
        "domain string, title string, url string",
    )
    assert_same_rows(
        labelling.explain(
            Warehouse(spark, tmp_path),
            pages_df,
            make_logging_model(call_log, "refused"),
        ),
        [
            ("a", "u", None, "Chess Study", "rooks", True, "ok"),
            ("a", "u", None, "Made Up", None, False, "ok"),
            ("unmodelled", "v", "t", None, None, False, "no_taxonomy"),
            ("a", "w", "refused", None, None, False, "no_reply"),
        ],
    )
