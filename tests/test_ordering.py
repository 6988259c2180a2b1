"""Sliced windows match a single unsliced window and distribute hot keys across tasks."""

from datetime import datetime
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabtrail.operators.ordering import (
    MIN_ROWS_SETTING,
    Ordering,
    with_global_row_number,
)
from tabtrail.plans import fact, staging
from tabtrail.sources.warehouse import read_table
from tests.support.compare import assert_same_rows

KEY_STRATEGY = st.sampled_from(["hot", "hot", "hot", None, None, "cold", "🌱"])
VALUE_STRATEGY = st.sampled_from(
    [None, None, "", "a", "a", "a", "é", "\uffff", "🌱", 'q"\\']
)


@given(st.lists(st.tuples(KEY_STRATEGY, VALUE_STRATEGY), min_size=40, max_size=120))
def test_window_functions_match_brute_force(spark, pairs):
    rows = [(key, value, row_id) for row_id, (key, value) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "key string, value string, id bigint")
    ordering = Ordering.of(df, ["key"], ["value", "id"])
    assert ordering.cuts

    expected = {"numbers": [], "greatest": [], "neighbours": []}
    rows.sort(key=lambda row: (repr(row[0]), row[1] is None, row[1] or "", row[2]))
    for _, group in groupby(rows, lambda row: row[0]):
        ids, decrease_count = [row[2] for row in group], 0
        for row_number, (prev_id, row_id, next_id) in enumerate(
            zip([None, *ids], ids, [*ids[1:], None]), 1
        ):
            decrease_count += prev_id is not None and row_id < prev_id
            expected["numbers"].append((row_id, row_number))
            expected["greatest"].append((row_id, max(ids[:row_number])))
            expected["neighbours"].append((row_id, prev_id, next_id, decrease_count))

    decrease_flag = F.expr("if(id < previous.id, 1, 0)")
    neighbours_df = ordering.with_neighbours(df, ["id"], {"drops": decrease_flag})
    running_max_df = ordering.with_running_max(df, "greatest", F.col("id"))
    assert_same_rows(
        ordering.numbered(df, "place").select("id", "place"), expected["numbers"]
    )
    assert_same_rows(running_max_df.select("id", "greatest"), expected["greatest"])
    assert_same_rows(
        neighbours_df.select("id", "previous.id", "next.id", "drops"),
        expected["neighbours"],
    )


@pytest.mark.parametrize("hot_time", ["id", "7", "NULL"])
@pytest.mark.parametrize("keys", [[], ["account"]])
def test_hot_key_is_split_across_tasks(spark, configure, keys, hot_time):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(60_000).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id % 1000) AS account",
        f"if(id % 3 = 0, {hot_time}, id) AS time",
    )
    numbered_df = Ordering.of(df, keys, ["time", "id"]).numbered(df, "place")
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("place") > 0).alias("rows")
    )
    assert partition_counts_df.agg(F.max("rows")).first()[0] < 60_000 / 8


def test_small_or_evenly_distributed_keys_are_not_split(spark, configure):
    df = spark.range(5_000).selectExpr("id", "id % 500 AS even", "0 AS single")
    assert not Ordering.of(df, ["even"], ["id"]).cuts
    assert not Ordering.of(df.limit(0), [], ["id"]).cuts
    configure({MIN_ROWS_SETTING: "10000"})
    assert not Ordering.of(df, ["single"], ["id"]).cuts


def test_sessions_at_every_threshold(spark):
    quick = "Quick Switching"
    sustained = "Sustained Engagement"
    session_break = "Session Break"
    visits = [
        ("03 06:59:59.9", None, None, 1, ">20 min", session_break, 1, 1),
        ("03 07:00:00.1", 1, 1, 15, "<15 seconds", quick, 1, 1),
        ("03 07:00:15", 15, 0, 16, "<15 seconds", quick, 1, 1),
        ("03 07:00:31", 16, 0, 60, "15-60 seconds", quick, 1, 1),
        ("03 07:01:31", 60, 1, 61, "15-60 seconds", quick, 1, 1),
        ("03 07:02:32", 61, 1, 180, "1 min to 3 min", sustained, 1, 1),
        ("03 07:05:32", 180, 3, 207, "1 min to 3 min", sustained, 1, 1),
        ("03 07:08:59", 207, 3, 241, "3 min to 20 min", sustained, 1, 1),
        ("03 07:13:00", 241, 5, 59, "3 min to 20 min", sustained, 1, 2),
        ("03 07:13:59", 59, 0, 1141, "15-60 seconds", quick, 1, 2),
        ("03 07:33:00", 1141, 20, 11999, "3 min to 20 min", sustained, 2, 3),
        ("03 10:52:59", 11999, 199, 12000, "3 min to 20 min", sustained, 3, 4),
        ("03 14:12:59", 12000, 200, 12001, ">20 min", sustained, 4, 5),
        ("03 17:33:00", 12001, 201, 0, ">20 min", session_break, 5, 6),
        ("03 17:33:00", 0, 0, 23210, "<15 seconds", quick, 5, 6),
        ("03 23:59:50", 23210, 386, 15, ">20 min", session_break, 6, 7),
        ("04 00:00:05", 15, 1, None, "<15 seconds", quick, 6, 7),
        (None, None, None, None, ">20 min", session_break, 6, 7),
        (None, None, None, None, ">20 min", session_break, 7, 8),
    ]
    history_df = spark.createDataFrame(
        [
            (n, time and datetime.fromisoformat(f"2025-08-{time}"))
            for n, (time, *_) in enumerate(visits)
        ],
        "id bigint, datetime timestamp_ntz",
    )
    expected = [(visit_id, *values) for visit_id, (_, *values) in enumerate(visits)]
    assert_same_rows(staging.build_sessions_model(history_df), expected)


@pytest.mark.parametrize("partitions", ["1", "50"])
def test_fact_table_does_not_depend_on_partitioning(
    spark, configure, awkward_dir, partitions
):
    history_df = read_table(spark, awkward_dir, "raw_history")
    expected = fact.fact_model(history_df, ["account_id", "client_id"]).collect()
    configure({"spark.sql.shuffle.partitions": partitions})
    assert_same_rows(
        fact.fact_model(history_df.repartition(3), ["account_id", "client_id"]),
        expected,
    )


@pytest.mark.parametrize("partitions, coalescing", [("16384", "true"), ("23", "false")])
def test_global_row_number_does_not_inline_long_sort_keys_in_plan(
    spark, configure, capsys, partitions, coalescing
):
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": coalescing,
        }
    )
    titles = [
        None,
        "",
        "🌱",
        *("a" * length + suffix for length in (199, 200, 900) for suffix in " b"),
    ]
    rows = [(titles[n % len(titles)], n * 7 % 500) for n in range(500)]
    df = spark.createDataFrame(rows, "title string, tie int")
    numbered_df = with_global_row_number(df, ["title", "tie"], "number")
    rows.sort(key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert_same_rows(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(rows, 1)]
    )
    numbered_df.explain("extended")
    plan = capsys.readouterr().out
    assert "aaaa" not in plan and len(plan) < 20_000


def test_many_slice_boundaries_are_read_from_table_not_inlined(
    spark, configure, capsys
):
    df = spark.range(3_000)
    configure({"spark.sql.shuffle.partitions": "16384"})
    ordering = Ordering.of(df, [], ["id"])
    configure({"spark.sql.shuffle.partitions": "8"})
    numbered_df = ordering.numbered(df, "number")
    assert len(ordering.cuts) > 2_000
    assert_same_rows(numbered_df, [(n, n + 1) for n in range(3_000)])
    neighbours_df = ordering.with_neighbours(df, ["id"], {"total": F.col("id")})
    assert neighbours_df.filter(
        "total != id * (id + 1) / 2 OR previous.id != id - 1"
    ).isEmpty()
    numbered_df.explain("extended")
    assert "false,2047]" not in capsys.readouterr().out
