"""Test benchmark decontamination against a brute-force sliding-window search."""

import pickle
import random
import re

import pytest

from tabtrail.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    with_contamination,
)
from tabtrail.llm.queries import document_contamination
from tabtrail.llm.suffix_automaton import SuffixAutomaton
from tabtrail.plain_sql import render_sql
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    untouched,
    with_clashing_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def reference_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_search(items, words, window):
    coverage_mask = ["."] * len(words)
    matched_ids = set()
    for item_id, item in items:
        width = min(window, len(item))
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                coverage_mask[start : start + width] = "x" * width
                matched_ids.add(item_id)
    return [
        match.span() for match in re.finditer("x+", "".join(coverage_mask))
    ], matched_ids


def make_benchmark(spark, items):
    return make_corpus(spark, items, ("item_id", "text"))


@pytest.mark.parametrize("window", [1, 2, 4, 7])
def test_automaton_matches_reference_on_overlapping_items(window):
    rng = random.Random(window)
    for _ in range(300):
        lengths = rng.choices(range(12), k=rng.randint(0, 7))
        items = [
            (n % 5, rng.choices("abc", k=length)) for n, length in enumerate(lengths)
        ]
        words = rng.choices("aaabbbcccd", k=rng.randint(0, 60)) + (
            items[0][1] if items else []
        )
        assert SuffixAutomaton(items, window).search(words) == reference_search(
            items, words, window
        )


@pytest.mark.parametrize("window", [1, 3, 13])
def test_matches_cross_lane_boundaries_but_not_text_boundaries(window):
    rng = random.Random(window)
    for _ in range(40):
        items = [
            (n, rng.choices("abcdef", k=rng.choice([2, 5, 13, 14, 200])))
            for n in range(4)
        ]
        words = sum((rng.choice(items)[1][rng.randrange(3) :] for _ in range(12)), [])
        boundaries = sorted(rng.choices(range(len(words) + 1), k=9))
        texts = [
            words[start:end]
            for start, end in zip([0, *boundaries], [*boundaries, None])
        ] + [[]]
        expected = [reference_search(items, text, window) for text in texts]
        assert SuffixAutomaton(items, window).search_all(texts) == expected


def test_automaton_serializes_to_under_100_bytes_per_word():
    rng = random.Random(0)
    items = [(n, [b"w%d" % rng.randrange(3000) for _ in range(50)]) for n in range(400)]
    pickled = pickle.dumps(SuffixAutomaton(items, 13))
    assert len(pickled) < 100 * 50 * len(items)
    assert pickle.loads(pickled).search([b"x", *items[7][1][3:20]]) == ([(1, 18)], {7})


@pytest.mark.parametrize("automaton_words", [200_000, 400])
def test_edge_case_rows_with_single_or_multiple_benchmark_shards(
    spark, automaton_words
):
    items = [
        (10, random_text(5, 60)),
        (9, random_text(5, 20).upper()),
        (9, random_text(6, 13)),
        (None, "One!"),
    ]
    items += [(3, None), (4, "?!"), (5, random_text(9, 150)), (5, random_text(9, 150))]
    items += [(6, random_text(7, 12) + " x")]
    docs_df = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    rule = ContaminationRule(automaton_words=automaton_words)
    result = with_contamination(docs_df, make_benchmark(spark, items), rule).collect()

    assert len(result) == len(edge_case_rows())
    for row in result:
        words = reference_words(row.text)
        spans, matched_ids = reference_search(
            [(n, reference_words(text)) for n, text in items], words, 13
        )
        n_hit = sum(end - start for start, end in spans)
        assert (row.n_words, row.n_hit, row.hit_words) == (len(words), n_hit, spans)
        assert row.item_ids == sorted(map(str, matched_ids - {None}))
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= len(words))
        assert untouched(row, ["n_words"])


def test_sharded_benchmark_scans_corpus_at_most_three_times(spark):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    items = [(n, random_text(n, 5 + n % 30)) for n in range(400)]
    rows = [
        (
            n,
            f"{random_text(1000 + n, 9)} {random_text(n, 20)}. {random_text(399 - n, 15)}",
        )
        for n in range(150)
    ]
    rows_read = spark.sparkContext.accumulator(0)
    docs_df = make_corpus(spark, rows)
    rule = ContaminationRule(automaton_words=400)
    result_df = with_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        make_benchmark(spark, items),
        rule,
    )
    assert_same_rows(
        result_df, with_contamination(docs_df, make_benchmark(spark, items)).collect()
    )
    assert rows_read.value <= 3 * len(rows)


def test_drops_documents_at_coverage_threshold_and_removes_spans_below_it(spark):
    rows = [
        (1, f"{random_text(1, 38)} Quick, fox"),
        (2, f"é: Quick, fox. {random_text(1, 38)}"),
        (3, None),
    ]
    docs_df = with_clashing_columns(make_corpus(spark, [*rows, (4, "quick foxes")]))
    cleaned_df = decontaminate(docs_df, make_benchmark(spark, [(1, "quick fox")]))
    result = cleaned_df.collect()
    assert cleaned_df.columns == docs_df.columns and all(map(untouched, result))
    assert dict(row[:2] for row in result) == {
        2: f"é: {random_text(1, 38)}",
        3: None,
        4: "quick foxes",
    }


def test_empty_tables(spark):
    assert (
        decontaminate(
            make_corpus(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert decontaminate(
        make_corpus(spark, [(1, "a")]), make_benchmark(spark, [])
    ).collect() == [(1, "a")]


def test_report_matches_sql_on_sample_data(spark, sample_dir):
    result_df = document_contamination(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, render_sql("document_contamination"))
