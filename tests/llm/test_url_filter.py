"""Test URL verdicts against a brute-force evaluation of every rule on every URL."""

import random

import pytest

from tabtrail.llm.queries import URL_RULES, page_url_verdicts
from tabtrail.llm.url_filter import create_rule_table, with_url_verdict
from tabtrail.plain_sql import render_sql
from tests.llm.corpora import make_corpus, untouched, with_clashing_columns
from tests.support.compare import assert_matches_sql


def make_pages_df(spark, urls):
    return make_corpus(spark, [(None, url) for url in urls], ("page_id", "url"))


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    long_path = "/es/" + "x/" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "http://A.Example.ORG/en/15?/": (
            "a.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/#a": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        f"x://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    }
    pages_df = with_clashing_columns(make_pages_df(spark, 2 * list(expected)))
    pages_df = pages_df.selectExpr("*", "1 AS rule", "2 AS host")
    result = with_url_verdict(pages_df, create_rule_table(spark, URL_RULES)).collect()
    assert len(result) == 2 * len(expected) and all(map(untouched, result))
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in result} == expected


@pytest.mark.parametrize("prefix_bytes, broadcast_limit", [(1, "-1"), (4, "10m")])
def test_rules_with_ties_and_colliding_prefixes(
    spark, configure, prefix_bytes, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(1)

    def make_host_and_path(min_path_length):
        path = "".join(rng.choices("xy/", k=rng.randint(min_path_length, 4)))
        return ".".join(rng.choices("abcd", k=rng.randint(1, 4))), path and f"/{path}"

    rules = [
        (*make_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = ["http://{}{}".format(*make_host_and_path(0)) for _ in range(400)]
    invalid_rules = [(None, "/", "allow"), ("a", "/", None), ("b", "/", "maybe")]
    rules_df = spark.createDataFrame(
        rules + invalid_rules, "host string, path string, verdict string"
    )
    for row in with_url_verdict(
        make_pages_df(spark, urls), rules_df, "block", prefix_bytes
    ).collect():
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "block", None)
        )[2:]


def test_handles_empty_pages_or_rules(spark):
    assert (
        with_url_verdict(
            make_pages_df(spark, []), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    unmatched_df = with_url_verdict(
        make_pages_df(spark, ["http://a.org/"]), create_rule_table(spark, [])
    )
    assert unmatched_df.select("rule", "verdict").collect() == [(None, "allow")]


def test_report_matches_sql_on_sample_data(spark, sample_dir):
    report_df = page_url_verdicts(spark, sample_dir)
    assert_matches_sql(report_df, sample_dir, render_sql("page_url_verdicts"))
