"""Test license detection on known notices and against a brute-force scan with every rule."""

import random
import re

import pytest

from tabtrail.llm.license_rules import LicenseRule, load_builtin_rules, parse_rules
from tabtrail.llm.licenses import with_licenses
from tabtrail.llm.queries import document_licenses
from tabtrail.llm.words import WORD_PATTERN
from tabtrail.plain_sql import render_sql
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    untouched,
    with_clashing_columns,
)
from tests.support.compare import assert_matches_sql

# These notices are synthetic test data and do not describe this repository's license.
LICENSE_NOTICE_CASES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photo: CC-BY-NC-SA; map: cc by": ["cc-by-nc-sa", "cc-by"],
    "See https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "Creative Commons Namensnennung - Nicht kommerziell": ["cc-by-nc"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Dual: the MIT\nLicence or the Apache License, Version 2.0": ["mit", "apache-2.0"],
    "Neither the name of Example Ltd nor the names of its contributors may be used to endorse or "
    "promote products": ["bsd-3-clause"],
    "Copyright (c) 2031 Example Ltd. ALL RIGHTS RESERVED.": ["reserved"],
    "Tous droits RÉSERVÉS": ["reserved"],
    "This file is not licensed under the MIT License.": [],
    "Ich fahre mit dem Zug; small rights reserved, cc byte": [],
}


def reference_mentions(text, rules):
    normalized = " " + " ".join(re.findall(WORD_PATTERN, (text or "").lower())) + " "
    return sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            rf" (?:{rule.expression})(?= )".replace(r"\w", r"\S"), normalized
        )
    )


def test_detects_known_notices(spark):
    result = with_licenses(
        make_corpus(spark, list(enumerate(LICENSE_NOTICE_CASES)))
    ).collect()
    assert {
        row.text: [match.label for match in row.licenses] for row in result
    } == LICENSE_NOTICE_CASES
    assert all((row.license_score > 0) == bool(row.licenses) for row in result)


def test_keyword_prefilter_keeps_all_matches_on_edge_case_rows(spark):
    rules = load_builtin_rules()
    rng = random.Random(0)
    assert len(rules) >= 250
    phrases = [re.sub(r"\([^()]*\)\?", "", rule.pattern) for rule in rules] + list(
        LICENSE_NOTICE_CASES
    )
    rows = edge_case_rows() + [
        (n, f"{text}, {rng.choice(phrases)}") for n, text in enumerate(phrases)
    ]
    result = with_licenses(with_clashing_columns(make_corpus(spark, rows))).collect()
    assert len(result) == len(rows)
    for row in result:
        assert sorted(m[:3] for m in row.license_mentions) == reference_mentions(
            row.text, rules
        )
        assert untouched(row, ["n_words"])


def test_resolves_overlaps_by_containment_priority_and_order(spark):
    rules = parse_rules(
        "[outer]\nfamily a a b c\n[inner]\ntag b b\n[twin]\nfamily a a b c\n"
        "[stronger]\ntext d c d\n[equal]\nfamily e c e\n[weaker]\nphrase f c f"
    )
    expected = {
        "a b c": ["outer"],
        "a b c d": ["stronger"],
        "a b c e": ["outer", "equal"],
        "a b c f": ["outer"],
        "b a b c b": ["inner", "outer"],
    }
    result = with_licenses(
        make_corpus(spark, list(enumerate(expected))), rules
    ).collect()
    assert {
        row.text: [match.label for match in row.licenses] for row in result
    } == expected


def test_handles_repeated_notices_and_empty_corpus(spark):
    result_df = with_licenses(
        make_corpus(spark, [(1, "All rights reserved. " * 30_000)])
    )
    assert result_df.selectExpr("size(license_mentions)", "size(licenses)").first() == (
        30_000,
        1,
    )
    assert with_licenses(make_corpus(spark, [])).collect() == []


def test_report_matches_sql_on_sample_data(spark, sample_dir):
    report_df = document_licenses(spark, sample_dir)
    assert_matches_sql(
        report_df.select(report_df.columns[:6]),
        sample_dir,
        render_sql("license_phrases"),
    )
    actual_labels = set(
        report_df.select("base_labels", "labels", "resolved_labels").collect()
    )
    assert {
        ("cc-by", "cc-by,cc-by-nc", "cc-by-nc"),
        ("", "mit", "mit"),
        ("", "", ""),
    } <= actual_labels


@pytest.mark.parametrize(
    "pattern", ["(gnu )?gpl", "gnu(s)? gpl", "gnu gpl|agpl", "(a|b)gnu gpl"]
)
def test_rejects_keyword_not_required_by_pattern(pattern):
    with pytest.raises(ValueError, match="required words"):
        LicenseRule("gpl", "name", ("gnu",), pattern)
