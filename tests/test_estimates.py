"""Test approximate aggregations and topic discovery against ground truth."""

import math
import random
from collections import Counter, defaultdict

from tabtrail.plain_sql import render_sql
from tabtrail.reports import estimates
from tabtrail.topics import title_topics
from tests.support.compare import assert_same_rows, run_sql, read_table_rows


def test_approx_domain_reach(spark, data_dir):
    query = """
        SELECT domain, date_trunc('month', datetime)::DATE AS month,
               count(*), count(DISTINCT url), count(DISTINCT account_id)
        FROM raw_history
        WHERE datetime IS NOT NULL AND url IS NOT NULL AND domain IS NOT NULL
        GROUP BY domain, ROLLUP (month)"""
    exact_counts = {row[:2]: row[2:] for row in run_sql(data_dir, query).fetchall()}
    for row in estimates.approx_domain_reach(spark, data_dir).collect():
        visits, *distinct_counts = exact_counts.pop(row[:2])
        assert row.visits == visits
        assert all(
            abs(approx - exact) <= max(1, 0.03 * exact)
            for approx, exact in zip(row[3:], distinct_counts)
        )
    assert not exact_counts


def test_large_site_reach_ignores_duplicates_and_row_order(spark):
    visits_df = spark.range(200_000).selectExpr(
        "'a' AS domain",
        "string(id) AS url",
        "id % 30000 AS account_id",
        "timestamp_ntz'2025-01-01' AS datetime",
    )

    def compute_reach(df):
        return estimates.estimate_reach(estimates.build_monthly_sketches(df)).drop(
            "visits"
        )

    baseline = compute_reach(visits_df.coalesce(1)).collect()
    assert all(
        abs(row.urls / 200_000 - 1) < 0.03 and abs(row.accounts / 30_000 - 1) < 0.03
        for row in baseline
    )
    assert_same_rows(compute_reach(visits_df.union(visits_df).repartition(5)), baseline)


def test_approx_gap_percentiles(spark, data_dir):
    query = f"""
        SELECT domain, list(gap_ahead ORDER BY gap_ahead) FROM ({render_sql("account_timeline")})
        WHERE gap_ahead IS NOT NULL AND domain IS NOT NULL
        GROUP BY ROLLUP (domain)"""
    gaps_by_domain = dict(run_sql(data_dir, query).fetchall())
    for domain, count, *quantiles in estimates.approx_gap_percentiles(
        spark, data_dir
    ).collect():
        gaps = gaps_by_domain.pop(domain)
        assert count == len(gaps)
        for q, gap in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.005) * count)
            max_rank = math.ceil((q + 0.005) * count)
            assert gap in gaps[max(min_rank, 1) - 1 : max_rank]
    assert not gaps_by_domain


def assert_frequency_bounds(reported, counts):
    total = counts.total()
    assert {url for url, n in counts.items() if n >= total / 1000} <= {
        row.url for row in reported
    }
    for url, visits, total_visits in reported:
        assert total_visits == total and counts[url] >= total / 2000
        assert 0 <= visits - counts[url] <= total / 2000


def test_approx_frequent_urls(spark, data_dir):
    counts = Counter(
        visit["url"]
        for visit in read_table_rows(data_dir, "raw_history")
        if visit["url"] is not None
    )
    assert_frequency_bounds(
        estimates.approx_frequent_urls(spark, data_dir).collect(), counts
    )


def test_frequent_urls_when_sketch_capacity_is_exceeded(spark):
    visits_df = spark.range(400_000).selectExpr(
        "string(if(id % 2 = 0, id % 1000, id)) AS url"
    )
    counts = Counter(str(n if n % 2 else n % 1000) for n in range(400_000))
    assert_frequency_bounds(
        estimates.estimate_frequent_urls(visits_df).collect(), counts
    )


def test_discovers_known_topics_in_synthetic_titles(spark):
    rng = random.Random(8)
    topic_words = {
        name: [f"{name}{letter}" for letter in "abcdefgh"]
        for name in ("chess", "garden", "guitar")
    }
    noise_words = "the les guide best update weekly 2025".split()
    titles = [
        " ".join(
            [
                *rng.sample(words, 3),
                *rng.sample(noise_words, 2),
                f"rare{n}",
                "- Hobbies",
            ]
        )
        for n, words in enumerate(rng.choices(list(topic_words.values()), k=300))
    ]
    rows = [
        *[("hobbies.test", title) for title in [*titles, None, "", "?"]],
        ("lonely.test", "chessa"),
    ]
    topics = title_topics.find_title_topics(
        spark.createDataFrame(rows, "domain string, title string")
    ).collect()

    title_counts = Counter()
    for topic in topics:
        (topic_name,) = {word[:-1] for word in topic.typical_words[:3]}
        assert topic.domain == "hobbies.test" and all(
            topic_name in title for title in topic.example_titles
        )
        title_counts[topic_name] += topic.titles
    assert (
        len(topics) <= 5
        and set(title_counts) == set(topic_words)
        and title_counts.total() >= 285
    )


def test_discovery_handles_many_topics_and_imbalanced_sizes(spark):
    rng = random.Random(3)
    topic_sizes = {("many.test", f"theme{n}x"): 100 for n in range(30)}
    topic_sizes |= {
        ("uneven.test", f"field{n}x"): 100 if n else 3_000 for n in range(4)
    }
    noise_words = "guide best update weekly review".split()
    rows = [
        (
            site,
            " ".join(
                [
                    *(name + suffix for suffix in rng.sample("abcdefgh", 3)),
                    *noise,
                    str(n),
                ]
            ),
        )
        for (site, name), size in topic_sizes.items()
        for n in range(size)
        for noise in [rng.sample(noise_words, 2)]
    ]
    visits_df = spark.createDataFrame(rows, "domain string, title string")
    topics = title_topics.find_title_topics(visits_df).collect()
    title_counts = Counter()
    for topic in topics:
        title_counts[
            topic.domain, topic.example_titles[0].split()[0][:-1]
        ] += topic.titles
    assert all(
        abs(title_counts[key] - size) <= size / 20 for key, size in topic_sizes.items()
    )
    assert len(topics) <= 1.5 * len(topic_sizes)


def test_title_topics_cover_only_sites_without_llm_budget(spark, data_dir):
    llm_domains = {
        site["domain"]
        for site in read_table_rows(data_dir, "site_settings")
        if site["llm_limit"] != 0
    }
    titles = defaultdict(set)
    for visit in read_table_rows(data_dir, "raw_history"):
        titles[visit["domain"]].add(visit["title"])
    topics = title_topics.title_topic_discovery(spark, data_dir).collect()
    assert topics and len({row[:2] for row in topics}) == len(topics)
    for topic in topics:
        assert topic.domain not in llm_domains and topic.typical_words
        assert (
            set(topic.example_titles) <= titles[topic.domain]
            and 2 <= topic.titles <= topic.visits
        )
