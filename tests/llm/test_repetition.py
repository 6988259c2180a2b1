"""Test repetition metrics against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from tabtrail.llm.queries import document_repetition
from tabtrail.llm.repetition import RepetitionLimits, with_repetition_metrics
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    untouched,
    with_clashing_columns,
)
from tests.support.compare import read_table_rows


def reference_metrics(text, lengths):
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text or "")
    lines = (text or "").split("\n")
    dup_lines = [
        split_words(line)
        for n, line in enumerate(lines)
        if split_words(line) and line in lines[:n]
    ]
    repeated_words, dup_chars = {}, {}
    for n in lengths:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts, first_index = Counter(ngrams), {
            ngram: i for i, ngram in reversed(list(enumerate(ngrams)))
        }
        repeated = [(i, ngram) for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        repeated_words[n] = len({i + k for i, _ in repeated for k in range(n)})
        dup_positions = {
            i + k for i, ngram in repeated if first_index[ngram] < i for k in range(n)
        }
        dup_chars[n] = sum(len(words[i]) for i in dup_positions)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(dup_lines),
        "dup_line_chars": sum(len(word) for line in dup_lines for word in line),
        "repeated_ngram_words": repeated_words,
        "dup_ngram_chars": dup_chars,
    }


def test_metrics_match_reference_for_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(0)
    pieces = ["a ", "a ", "é# ", "b\n", "b\r\n", "\n"]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(pieces, k=n))) for n in range(200)
    ]
    result = with_repetition_metrics(
        with_clashing_columns(make_corpus(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        expected = reference_metrics(row.text, range(5, 11))
        assert {name: row[name] for name in expected} == expected
        assert untouched(row, ["n_words"])


def test_rule_fails_only_above_its_threshold(spark):
    rows = [
        (1, "a\na\nbcd"),
        (2, "a\na\nbc"),
        (3, "a b a b"),
        (4, "a b a b a"),
        (5, random_text(1, 99)),
    ]
    limits = RepetitionLimits(line_share=0.2, ngram_shares={2: 0.5})
    docs = make_corpus(spark, [*rows, (6, None), (7, "a | b")])
    result = with_repetition_metrics(docs, limits).collect()
    failed = {row.doc_id: row.failed_rules for row in result if row.failed_rules != []}
    assert failed == {2: ["duplicate_lines"], 4: ["duplicate_2_grams"], 7: ["symbols"]}


def test_handles_empty_corpus_and_rejects_empty_ngram_limits(spark):
    assert with_repetition_metrics(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        with_repetition_metrics(
            make_corpus(spark, []), RepetitionLimits(ngram_shares={})
        )


def test_report_keeps_high_quality_documents_in_sample_data(spark, sample_dir):
    report = {
        row.doc_id: row for row in document_repetition(spark, sample_dir).collect()
    }
    for doc in read_table_rows(sample_dir, "documents"):
        row, expected = report[doc["doc_id"]], reference_metrics(doc["text"], [8])
        n_words = expected["n_words"]
        n_repeated = expected["repeated_ngram_words"][8]
        assert row[1:6] == (*list(expected.values())[:4], n_repeated)
        assert row.base_failed == (n_words < 20 or 100 * n_repeated > 30 * n_words)
        assert row.kept == (not row.base_failed and not row.failed_rules)
    high_quality = [
        report[row["doc_id"]]
        for row in read_table_rows(sample_dir, "labels")
        if row["quality"]
    ]
    assert sum(row.kept for row in high_quality) >= 0.97 * sum(
        not row.base_failed for row in high_quality
    )
