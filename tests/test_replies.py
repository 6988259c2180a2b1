"""Test parsing of LLM replies. All replies used here are synthetic."""

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabtrail.sources.scratch import stage
from tabtrail.sources.warehouse import Sandbox
from tabtrail.topics import label_merge, replies, spending
from tests.support import plain_replies as plain
from tests.support.compare import assert_same_rows, read_table_rows

STATUS_CASES = {
    None: ("no_reply", None),
    "": ("no_object", None),
    "} backwards {": ("no_object", None),
    "{}": ("ok", []),
    'Sure! {"b": 1, "a": [2,], "b": 3,} Done.': ("ok", ["a", "b"]),
    "{'it\\'s': 'a \"b\"', bare_1: null, 2é: true}": ("ok", ["2é", "bare_1", "it's"]),
    '{"http://a/*b*/,}": 1, // note\n /* "x": */ "\\u00e9": 2}': (
        "ok",
        ["http://a/*b*/,}", "é"],
    ),
    '{"a": 1, /* then */ }': ("ok", ["a"]),
    '{"~": 1, "": 2, a: 3, "a": 4}': ("ok", ["", "a", "~"]),
    '{"a": {}} and {"b": {}}': ("invalid", None),
    '{"a": {}}, {"b": {}}': ("invalid", None),
    '{"a": 1}, {"": 0}] {}': ("invalid", None),
    '{"a": {"b": 1}, "c": {"d"': ("invalid", None),
    "{,}": ("invalid", None),
    '{"a": [1,,]}': ("invalid", None),
    "{a-b: 1}": ("invalid", None),
    '{"a": NaN}': ("invalid", None),
    '{"a": word}': ("invalid", None),
    '{"a": {"b": "\\q"}}': ("invalid", None),
    '{"a": "line\nbreak"}': ("invalid", None),
}


def get_reply_statuses(spark, texts):
    calls_df = spark.createDataFrame([(text,) for text in texts], "reply string")
    return replies.with_reply_status(calls_df).select("reply", "status", "member_names")


def test_reply_status_requires_single_json_object(spark):
    assert_same_rows(
        get_reply_statuses(spark, STATUS_CASES),
        [(text, *expected) for text, expected in STATUS_CASES.items()],
    )


def test_fuzzed_replies_match_reference_parser(spark):
    rng = random.Random(3)
    noise_tokens = [*"{}[],:'\"\\/*\n a1-", "//", "/*", "*/", "null", ""]
    valid_replies = [
        text for text, (status, _) in STATUS_CASES.items() if status == "ok"
    ]
    valid_replies.append(
        json.dumps({"u": {"classes": ["a", 1.5e3, {"b": [None]}]}, "v": {}})
    )
    texts = set()
    for text in rng.choices(valid_replies, k=6_000):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos] + rng.choice(noise_tokens) + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    parsed_replies = {text: plain.parse_reply(text) for text in texts}
    expected = [
        (text, status, members if members is None else sorted(members))
        for text, (status, members) in parsed_replies.items()
    ]
    assert_same_rows(get_reply_statuses(spark, texts), expected)


def test_very_long_reply_is_not_truncated(spark):
    reply = json.dumps(
        {f"topic {n}": {"description": 'a "b", ' * 2_000} for n in range(200)}
    )
    topics_df = replies.extract_reply_topics(
        spark.createDataFrame([(1, reply)], "call_id int, reply string")
    )
    assert topics_df.select(F.count("*"), F.min(F.length("description"))).first() == (
        200,
        14_000,
    )


def test_reply_json_extract(spark, data_dir):
    expected = []
    for call in plain.distinct_calls(read_table_rows(data_dir, "llm_calls")):
        status, members = plain.parse_reply(call["reply"])
        expected.append(
            (
                call["call_id"],
                call["stage"],
                status,
                members if members is None else sorted(members),
            )
        )
    assert_same_rows(replies.reply_json_extract(spark, data_dir), expected)


def test_topics_from_replies(spark, data_dir):
    expected = [
        (
            call["call_id"],
            name,
            call["domain"],
            call["stage"],
            call["batch_no"],
            *details,
        )
        for call in plain.distinct_calls(
            read_table_rows(data_dir, "llm_calls"), "discover", "refine"
        )
        for name, details in plain.extract_topics(call["reply"]).items()
    ]
    assert_same_rows(replies.topics_from_replies(spark, data_dir), expected)


def test_labels_from_replies(spark, data_dir):
    expected = plain.extract_labels(
        read_table_rows(data_dir, "llm_calls"),
        read_table_rows(data_dir, "site_settings"),
    )
    assert_same_rows(replies.labels_from_replies(spark, data_dir), expected)


def test_assign_topics_explained(spark, data_dir):
    known_topics = {
        (row["domain"], row["topic_name"])
        for row in read_table_rows(data_dir, "refined_topics")
    }
    expected = []
    for call in plain.distinct_calls(read_table_rows(data_dir, "llm_calls"), "explain"):
        page = (call["entries"] or [None])[0] or {}
        domain = call["domain"]
        for topic, value in (plain.parse_reply(call["reply"])[1] or {}).items():
            reasoning = plain.get_string_member(value, "reasoning")
            is_known = (domain, topic) in known_topics
            expected.append(
                (
                    call["call_id"],
                    topic,
                    domain,
                    page.get("url"),
                    page.get("title"),
                    reasoning,
                    is_known,
                )
            )
    assert_same_rows(replies.assign_topics_explained(spark, data_dir), expected)


def test_classification_merge(spark, data_dir):
    merged = {}
    for row in read_table_rows(data_dir, "url_topics"):
        if row["url"] is not None:
            title, topics, _ = merged.get(
                (row["domain"], row["url"]), (None, set(), None)
            )
            min_title = min({title, row["title"]} - {None}, default=None)
            merged[row["domain"], row["url"]] = (
                min_title,
                topics | set(row["topics"]) - {None},
                "kept",
            )
    candidates = plain.extract_labels(
        read_table_rows(data_dir, "llm_calls"),
        read_table_rows(data_dir, "site_settings"),
    )
    candidates.sort(
        key=lambda label: (bool(set(label[6]) - {"Scrolling"}), label[0], -label[1])
    )
    best_labels = {
        (domain, url): (title, set(topics))
        for _, _, domain, title, url, _, topics in candidates
    }
    for page, (title, topics) in best_labels.items():
        if page not in merged:
            merged[page] = (title, topics, "inserted")
        elif topics - {"Scrolling"} and not merged[page][1] - {"Scrolling"}:
            merged[page] = (title, topics, "updated")
    expected = [
        (*page, title, sorted(topics), action)
        for page, (title, topics, action) in merged.items()
    ]
    assert_same_rows(label_merge.classification_merge(spark, data_dir), expected)


@pytest.fixture
def merged_warehouse(spark, awkward_dir):
    warehouse = Sandbox(spark, awkward_dir)
    rerun_merge(warehouse)
    return warehouse


def rerun_merge(warehouse):
    return label_merge.merge_replies(
        warehouse, warehouse.read("llm_calls"), warehouse.read("site_settings")
    )


def test_merge_is_idempotent(merged_warehouse, awkward_dir):
    rows_before = merged_warehouse.read("url_topics").collect()
    assert rerun_merge(merged_warehouse).filter("action != 'kept'").isEmpty()
    assert_same_rows(merged_warehouse.read("url_topics"), rows_before)
    null_url_rows = [
        row for row in read_table_rows(awkward_dir, "url_topics") if row["url"] is None
    ]
    assert merged_warehouse.read(label_merge.REJECTED_TABLE).count() == len(
        null_url_rows
    )


@pytest.mark.parametrize("labels_are_gone", [False, True])
def test_interrupted_publish_recovers_without_data_loss_or_duplicates(
    merged_warehouse, spark, awkward_dir, monkeypatch, labels_are_gone
):
    interrupted_warehouse = Sandbox(spark, awkward_dir)

    def fail_on_labels_replace(name, df):
        if name != "url_topics":
            return Sandbox.replace(interrupted_warehouse, name, df)
        if labels_are_gone:
            Sandbox.replace(interrupted_warehouse, name, df.limit(0))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(interrupted_warehouse, "replace", fail_on_labels_replace)
        rerun_merge(interrupted_warehouse)
    rerun_merge(interrupted_warehouse)
    for table in ("url_topics", label_merge.REJECTED_TABLE):
        assert_same_rows(
            interrupted_warehouse.read(table), merged_warehouse.read(table).collect()
        )


def test_merge_preserves_labels_written_without_success_marker(merged_warehouse):
    labels_df = merged_warehouse.read("url_topics")
    extended_df = stage(
        labels_df.union(labels_df.limit(1).withColumn("url", F.lit("added elsewhere")))
    )
    writer = extended_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(merged_warehouse.path("url_topics"), mode="overwrite")
    rerun_merge(merged_warehouse)
    assert_same_rows(merged_warehouse.read("url_topics"), extended_df.collect())


def test_model_call_health(spark, data_dir):
    grouped_calls = defaultdict(list)
    for call in plain.distinct_calls(read_table_rows(data_dir, "llm_calls")):
        grouped_calls[call["domain"], call["stage"]].append(call)
    expected = []
    for key, calls in grouped_calls.items():
        status_counts = Counter(plain.parse_reply(call["reply"])[0] for call in calls)
        counts = [
            status_counts[status]
            for status in ("ok", "no_reply", "no_object", "invalid")
        ]
        expected.append(
            (*key, len(calls), *counts, max(call["called_at"] for call in calls))
        )
    assert_same_rows(spending.model_call_health(spark, data_dir), expected)


def test_very_long_url_does_not_invalidate_batch(spark):
    url = "data:" + "a" * 200_000
    statuses_df = get_reply_statuses(spark, [json.dumps({url: {}, "b": {}})]).drop(
        "reply"
    )
    assert_same_rows(statuses_df, [("ok", ["b", url])])
