"""Tests for frequent subsequence mining (against brute force) and browsing routines."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tabtrail.operators.sequences import find_frequent_subsequences
from tabtrail.plain_sql import render_sql
from tabtrail.reports.routines import browsing_routines, find_routines
from tests.support.compare import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("block_length", [2, 100])
def test_frequent_subsequences_match_brute_force(spark, block_length):
    rng = random.Random(3)
    sequences = [rng.choices("aabbcde", k=rng.randint(1, 9)) for _ in range(25)]
    support = Counter(
        pattern
        for items in sequences
        for length in range(1, len(items) + 1)
        for pattern in set(combinations(items, length))
    )
    rows = [
        (key, *step)
        for key, items in enumerate(sequences)
        for step in enumerate(items, 1)
    ]
    steps_df = spark.createDataFrame(rows, "key int, position long, item string")
    assert_same_rows(
        find_frequent_subsequences(steps_df, ["key"], 5, block_length),
        [(list(pattern), count) for pattern, count in support.items() if count >= 5],
    )


def test_routines_collapse_consecutive_repeats_and_count_all_sessions(spark):
    sessions = [
        ["a", None, "a"],
        ["a", "a"],
        ["a", "rare", "a"],
        ["a", "b", "b", "a"],
        # Visits with a null domain keep this session active for 30 minutes.
        ["a", None, None, "b"],
        [None],
    ]
    visits = [
        (day % 2, datetime(2025, 1, day) + timedelta(minutes=10 * step), site)
        for day, sites in enumerate(sessions, 1)
        for step, site in enumerate(sites)
    ]
    history_df = spark.createDataFrame(
        [
            (visit_id, *visit)
            for visit_id, visit in enumerate([*visits, (0, None, "a")])
        ],
        "id long, account_id long, datetime timestamp_ntz, domain string",
    )
    assert_same_rows(
        find_routines(history_df, least_sessions=1, one_in=5),
        [(["a", "a"], 2, 2 / 6), (["a", "b"], 2, 2 / 6)],
    )


def test_routines_match_reference_sql(spark, sample_dir):
    routines_df = browsing_routines(spark, sample_dir)
    assert_matches_sql(routines_df, sample_dir, render_sql("browsing_routines"))
