"""Test line deduplication against an in-memory reference implementation, using synthetic texts."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabtrail.llm.line_dedup import clean_batch, remove_frequent_lines
from tabtrail.llm.line_runs import LineRuns
from tabtrail.llm.queries import document_frequent_lines
from tabtrail.plain_sql import render_sql
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    untouched,
    with_clashing_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def reference_dedup(rows, min_docs, min_chars=1):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_lines = [(text or "").split("\n") for _, text in rows]
    doc_freq = Counter(key for lines in doc_lines for key in set(map(normalize, lines)))
    frequent = {
        key for key in doc_freq if doc_freq[key] >= min_docs and len(key) >= min_chars
    }
    for (doc_id, text), lines in zip(rows, doc_lines):
        retained_lines = [line for line in lines if normalize(line) not in frequent]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def random_rows(seed, count):
    rng = random.Random(seed)

    def random_line():
        content = rng.choice(["é", "É", "ab", "AB", ""]) + rng.choice(
            ["", str(rng.randrange(40))]
        )
        return (
            rng.choice(["", " ", "\t\x0b"])
            + content
            + rng.choice(["", "\r", "\N{NO-BREAK SPACE}"])
        )

    return [
        (n, "\n".join(random_line() for _ in range(rng.randrange(12))))
        for n in range(count)
    ]


def make_hashes_df(spark, *values):
    return spark.createDataFrame(
        [(value, 0) for value in values], "high long, low long"
    )


@pytest.mark.parametrize(
    "least_docs, least_chars, batches", [(4, 1, 1), (4, 1, 5), (3, 3, 2)]
)
def test_matches_reference_for_any_batch_count(spark, least_docs, least_chars, batches):
    rows = random_rows(1, 200)
    cleaned = remove_frequent_lines(
        make_corpus(spark, rows), least_docs, least_chars, batches
    )
    assert_same_rows(cleaned, reference_dedup(rows, least_docs, least_chars))


def test_handles_edge_cases_and_column_name_collisions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    many_lines = "\n".join(map(str, range(60_000)))
    rows = [
        *edge_case_rows(),
        (20, many_lines),
        (21, many_lines[:200_000]),
        (22, "own\n" * 30),
    ]
    internal_columns = (
        "dropped",
        "batch",
        "high",
        "low",
        "line_no",
        "lines",
        "is_first",
    )
    docs = with_clashing_columns(make_corpus(spark, rows))
    docs = docs.withColumns(
        dict.fromkeys([*internal_columns, "n_lines"], F.lit("mine"))
    )
    cleaned = remove_frequent_lines(docs, least_docs=2, batches=2)
    assert all(
        untouched(r) and {r[name] for name in internal_columns} == {"mine"}
        for r in cleaned.collect()
    )
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_dedup(rows, 2),
    )


def test_handles_empty_corpus(spark):
    cleaned = remove_frequent_lines(make_corpus(spark, []))
    assert cleaned.collect() == [] and cleaned.columns == [
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    ]


def test_incremental_dedup_handles_restarts_and_batch_replay(spark, tmp_path):
    rows = random_rows(2, 90)
    for batch_no, rows_seen in [(0, 30), (1, 60), (2, 90), (0, 90)]:
        batch_slice = slice(30 * batch_no, 30 * batch_no + 30)
        runs = LineRuns(spark, tmp_path / "it's here", limit=3, buckets=2 + batch_no)
        cleaned = clean_batch(runs, batch_no, make_corpus(spark, rows[batch_slice]))
        assert_same_rows(
            cleaned, list(reference_dedup(rows[:rows_seen], 3))[batch_slice]
        )
    with pytest.raises(ValueError, match="another limit"):
        LineRuns(spark, tmp_path / "it's here", limit=4, buckets=2)


def test_runs_are_sorted_compacted_and_skip_already_frequent_lines(spark, tmp_path):
    runs = LineRuns(spark, tmp_path, 2, buckets=2)
    tables_before = spark.catalog.listTables()
    for batch_no in range(5):
        runs.add(
            batch_no,
            make_hashes_df(spark, -1, *range(20 * batch_no, 20 * batch_no + 20)),
        )
    assert [run[:3] for run in runs.runs()] == [(2, 0, 3), (0, 4, 4)]
    assert (
        len(list(tmp_path.iterdir())) == 2
        and spark.catalog.listTables() == tables_before
    )
    hashes_per_file = [
        pq.read_table(file)["high"].to_pylist() for file in tmp_path.glob("*/*.parquet")
    ]
    assert len(hashes_per_file) == 4 and all(
        values == sorted(values) for values in hashes_per_file
    )
    assert sorted(sum(hashes_per_file, [])) == list(range(-1, 100))
    assert_same_rows(runs.frequent(), [(-1, 0)])


def test_stored_runs_are_merged_and_joined_without_a_shuffle(
    spark, tmp_path, monkeypatch
):
    def capture_plan_and_write(self, entries, *args):
        plans.append(entries._jdf.queryExecution().executedPlan().toString())
        original_write(self, entries, *args)

    plans, original_write = [], LineRuns._write
    monkeypatch.setattr(LineRuns, "_write", capture_plan_and_write)
    runs = LineRuns(spark, tmp_path, 1, buckets=8)
    for batch_no in range(4):
        runs.add(batch_no, make_hashes_df(spark, batch_no))
    first_batch_plan, _, merge_plan, _, last_batch_plan = plans
    assert last_batch_plan.count("SortMergeJoin") == 2
    assert last_batch_plan.count("Exchange") == first_batch_plan.count("Exchange")
    assert "SortMergeJoin" in merge_plan and "Exchange" not in merge_plan


def test_incomplete_run_is_ignored(spark, tmp_path):
    runs = LineRuns(spark, tmp_path, 2, buckets=2)
    runs.add(0, make_hashes_df(spark, 1, 2))
    with pytest.raises(Exception, match="stopped"):
        runs.add(
            1,
            make_hashes_df(spark, 1, 3).filter(
                "high < 3 OR raise_error('stopped') IS NULL"
            ),
        )
    runs.add(1, make_hashes_df(spark, 2, 3))
    assert_same_rows(runs.frequent(), [(2, 0)])


def test_report_matches_sql_on_sample_data(spark, sample_dir):
    report = document_frequent_lines(spark, sample_dir)
    assert_matches_sql(report, sample_dir, render_sql("document_frequent_lines"))
    assert not report.filter("n_dropped > 0").isEmpty()
