"""Test spelling variant detection against a brute-force all-pairs comparison of synthetic words."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabtrail.llm.position_index import PositionIndex
from tabtrail.llm.spelling import (
    VariantRule,
    assign_candidate_blocks,
    find_spelling_variants,
    extract_word_occurrences,
)
from tests.llm.corpora import make_corpus, edge_case_rows, with_clashing_columns
from tests.support.compare import assert_same_rows


def is_within_one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if a == b or len(longer) - len(shorter) > 1:
        return False
    prefix_len = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(shorter))
    return longer[prefix_len + 1 :] == shorter[prefix_len + (len(a) == len(b)) :]


def reference_variants(occurrences, rule):
    counts = {
        word: count
        for word, count in Counter(occurrences).items()
        if word and len(word) >= rule.least_length and count >= rule.least_count
    }
    neighbours = {
        word: sorted((-counts[w], w) for w in counts if is_within_one_edit(word, w))
        for word in counts
    }
    forms = {
        w: neighbours[w][0][1]
        for w in counts
        if neighbours[w] and -neighbours[w][0][0] >= rule.ratio * counts[w]
    }
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, counts[word], len(
            neighbours[word]
        ), counts.get(forms.get(word))


def table(spark, words):
    return spark.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))


@pytest.mark.parametrize("length", [1, 2, 5])
def test_index_finds_each_one_edit_pair_at_exactly_one_position(length):
    all_words = [
        word
        for n in (length, length - 1)
        for word in itertools.product("ab🙂", repeat=n)
    ]
    words = [
        "".join(word)
        for word in random.Random(1).sample(all_words, len(all_words) * 3 // 4)
    ]
    neighbours = [
        [
            n
            for n, b in enumerate(words)
            if is_within_one_edit(a, b) and length in (len(a), len(b))
        ]
        for a in words
    ]
    index = PositionIndex(words, length)
    counts, first_neighbour = index.near_words(0, length)
    assert counts.tolist() == list(map(len, neighbours))
    assert first_neighbour[counts > 0].tolist() == [
        indices[0] for indices in neighbours if indices
    ]
    assert (sum(index.near_words(n, n + 1)[0] for n in range(length)) == counts).all()


@pytest.mark.parametrize(
    "rule",
    [
        VariantRule(),
        VariantRule(least_length=1, least_count=1, ratio=1.5, block_letters=20),
    ],
)
def test_matches_reference_on_dense_vocabulary_with_ties(spark, rule):
    rng = random.Random(2)
    words = ["".join(rng.choices("aaé￮🙂", k=rng.randint(1, 8))) for _ in range(900)]
    occurrences = [word for word in words for _ in range(rng.choice([1, 3, 3, 6, 13]))]
    variants = find_spelling_variants(
        table(spark, [*occurrences, None, None, None, "", "", ""]), rule
    )
    assert_same_rows(variants, reference_variants(occurrences, rule))


def test_long_variant_chain_resolves_to_root(spark):
    chain = ["b" * n + "a" * (9 - n) for n in range(10)]
    occurrences = [word for n, word in enumerate(chain) for _ in range(3 * 2**n)]
    variants = find_spelling_variants(table(spark, occurrences)).select(
        "word", "form", "root"
    )
    assert_same_rows(variants, zip(chain, [*chain[1:], None], [chain[-1]] * 10))


def test_common_prefix_does_not_skew_block_sizes(spark):
    suffixes = map("".join, itertools.product("abcdefg", repeat=4))
    words = table(spark, [f"unterwasser{suffix}" for suffix in suffixes]).withColumn(
        "n", F.lit(3)
    )
    block_sizes = (
        assign_candidate_blocks(words, 1500)
        .groupBy("length", "first", "end", "block")
        .count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < 7**4 / 6


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_word = "ab" * 2500
    rows = [
        *edge_case_rows(),
        *[(30, "Éclair éclair2ÉCLAIR, ÉCLAIRs straße×STRASSE İstanbul")] * 3,
        (31, f"{long_word} " * 6 + f"{long_word[:3001]}{long_word[3002:]}\n" * 3),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows)).selectExpr(
        "*", "1 AS word", "2 AS n"
    )
    words = [
        word for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    expected = list(
        reference_variants(
            [word.encode().lower().decode() for word in words], VariantRule()
        )
    )
    assert ("éclair", "Éclair", "Éclair", 3, 1, 6) in expected
    assert any(form == long_word for _, form, *_ in expected)
    occurrences = extract_word_occurrences(docs).selectExpr(
        "*", "'mine' AS n", "'mine' AS root"
    )
    assert_same_rows(find_spelling_variants(occurrences), expected)


def test_handles_empty_corpus(spark):
    variants = find_spelling_variants(extract_word_occurrences(make_corpus(spark, [])))
    assert variants.collect() == []
    assert variants.columns == ["word", "form", "root", "n", "n_near", "form_n"]
