"""Test repeated passage detection against a brute-force count of all sliding windows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabtrail.llm import suffix_runs
from tabtrail.llm.corpus import to_utf8_bytes, row_key
from tabtrail.llm.queries import document_repeated_passages
from tabtrail.llm.suffix_dedup import remove_repeated_passages, with_repeated_spans
from tabtrail.llm.suffix_runs import Fragment, Suffix, merge_runs, pack_run, unpack_run
from tabtrail.llm.suffix_sort import SortLimits, find_repeated_spans
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    untouched,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, read_table_rows


def reference_spans(texts, window):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + window] for d in encoded for i in range(len(d) - window + 1)
    )
    for text in encoded:
        covered = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                covered[start : start + window] = b"x" * window
        yield [match.span() for match in re.finditer(b"x+", covered)]


def assert_spans_match_reference(result, rows, window):
    texts = [text for _, text in rows]
    expected = [
        (*row, spans) for row, spans in zip(rows, reference_spans(texts, window))
    ]
    actual = [(r.doc_id, r.text, list(map(tuple, r.repeated_spans))) for r in result]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def random_sorted_runs(rng, count):
    def random_suffix():
        return Suffix(
            bytes(rng.choices(b"ab", k=rng.randint(0, 12))), b"\x00z", -1, 2**62, 7
        )

    return [
        sorted(random_suffix() for _ in range(rng.randint(1, 30))) for _ in range(count)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_packed_runs_merge_in_order_with_common_prefix_lengths(count):
    runs = random_sorted_runs(random.Random(count), count)
    merged = list(merge_runs([unpack_run(pack_run(run)) for run in runs]))
    expected = sorted(suffix for run in runs for suffix in run)
    keys = [b"", *(suffix.after for suffix in expected)]
    lcp_lengths = [len(os.path.commonprefix(pair)) for pair in zip(keys, keys[1:])]
    assert merged == list(zip(lcp_lengths, expected))


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    runs = [
        list(unpack_run(pack_run(run)))
        for run in random_sorted_runs(random.Random(1), 20)
    ]
    original_common_prefix = suffix_runs.common_prefix
    matched_lengths = []

    def common_prefix_spy(left, right, known):
        matched_lengths.append(original_common_prefix(left, right, known) - known)
        return known + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    merged_lcp_total = sum(lcp for lcp, _ in merge_runs(list(map(iter, runs))))
    assert sum(matched_lengths) == merged_lcp_total - sum(
        lcp for run in runs for lcp, _ in run
    )


@pytest.mark.parametrize("key_bytes", [1, 5, 30, 40])
def test_sampled_suffixes_cover_each_window_exactly_once(key_bytes):
    texts = [random_text(1, 200).encode(), b"a" * 90, b"ab" * 20, b"x" * 41]
    fragments = [Fragment(row_id, 0, 1000, text) for row_id, text in enumerate(texts)]
    sampled = [
        s.fragment() for s in suffix_runs.sample_suffixes(fragments, 40, key_bytes)
    ]

    def extract_windows(source_fragments):
        return sorted(
            (fragment.row_id, fragment.start + i, fragment.data[i : i + 40])
            for fragment in source_fragments
            for i in range(len(fragment.data) - 39)
        )

    assert extract_windows(sampled) == extract_windows(fragments)


@pytest.mark.parametrize(
    "window, limits",
    [
        (16, SortLimits()),
        (17, SortLimits(run_suffixes=150, fan_in=4, crowd=2)),
        (1, SortLimits()),
    ],
)
def test_matches_reference_on_binary_alphabet_with_many_near_matches(
    spark, window, limits
):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 150)))) for n in range(90)]
    rows += [(90, "c" * 17), (91, "de" * 40), (92, "f" * 16)]
    result = with_repeated_spans(make_corpus(spark, rows), window, limits).collect()
    assert_spans_match_reference(result, rows, window)


def test_frequent_passage_is_deferred_then_resolved_to_exact_byte_spans(spark):
    passage = random_text(0, 70)
    rows = [
        (n, f"{random_text(n, 40)} {passage[n % 5 :]} {random_text(-n - 500, 40)}")
        for n in range(1, 300)
    ]
    rows += [
        (300, f"<{passage.encode()[3:203].decode(errors='ignore')}>"),
        (301, passage[:150]),
    ]
    docs = make_corpus(spark, rows)
    fragments = docs.select(
        *row_key(), F.lit(0).alias("start"), to_utf8_bytes().alias("data")
    )
    assert (
        not find_repeated_spans(fragments, 200, 25, SortLimits(crowd=8))
        .dropna()
        .isEmpty()
    )
    assert_spans_match_reference(
        with_repeated_spans(docs, limits=SortLimits(crowd=8)).collect(), rows, 200
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = edge_case_rows()[-1][1]
    rows = [*edge_case_rows(), (7, long_text[110_000:130_000]), (8, "z" * 140_000)]
    result = with_repeated_spans(
        with_clashing_columns(make_corpus(spark, rows))
    ).collect()
    assert_spans_match_reference(result, rows, 200)
    assert all(untouched(row, ["repeated_spans"]) for row in result)


def test_removal_respects_utf8_boundaries_and_keeps_all_rows(spark):
    # In UTF-8, é and © share their last byte; é and è share their first byte.
    rows = [
        (1, "1é-shared-é1"),
        (2, "2©-shared-è2"),
        (3, None),
        (4, "-shared-"),
        (5, "alone"),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    cleaned = remove_repeated_passages(docs, min_bytes=8)
    result = cleaned.collect()
    assert cleaned.columns == docs.columns and all(map(untouched, result))
    assert {r.doc_id: r.text for r in result} == {
        1: "11",
        2: "22",
        3: None,
        4: "",
        5: "alone",
    }


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short"), (3, None)]])
def test_handles_empty_corpus_and_texts_shorter_than_window(spark, rows):
    assert_spans_match_reference(
        with_repeated_spans(make_corpus(spark, rows)).collect(), rows, 200
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = []
    for doc, spans in zip(docs, reference_spans([doc["text"] for doc in docs], 200)):
        data, offsets = doc["text"].encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(data),
                len(data) - len(retained_bytes),
                len(spans),
                digest,
            )
        )
    assert_same_rows(document_repeated_passages(spark, sample_dir), expected)
