"""Test hard negative mining on synthetic vectors against brute-force Python integer scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabtrail.llm.hard_negatives import MiningRule, mine_hard_negatives
from tabtrail.llm.residues import (
    PRIMES,
    compute_exact_scores,
    select_primes,
    compute_residues,
)
from tests.support.compare import assert_same_rows, read_table_rows


def table(spark, rows, label_type=pa.int32()):
    ids, labels, vectors = zip(*rows) if rows else ((), (), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "label": pa.array(labels, label_type),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def reference_triples(rows, is_anchor, rule=MiningRule()):
    quantized = [
        (i, label, [math.floor(rule.scale * x) for x in vector])
        for i, label, vector in rows
    ]
    for anchor_id, anchor_label, anchor_vector in (
        row for row in quantized if is_anchor(row[0])
    ):
        scores = [
            (i, label, sum(a * b for a, b in zip(anchor_vector, vector)))
            for i, label, vector in quantized
        ]
        scores.sort(key=lambda row: (-row[2], row[0]))
        positives = [
            (i, score)
            for i, label, score in scores
            if label == anchor_label and i != anchor_id
        ]
        for positive_id, positive_score in positives[: rule.positives]:
            low, high = (
                rule.low_percent * positive_score,
                rule.high_percent * positive_score,
            )
            negatives = [
                (i, s)
                for i, label, s in scores
                if label != anchor_label and low <= 100 * s <= high
            ]
            for rank, (negative_id, score) in enumerate(negatives[: rule.negatives], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@pytest.mark.parametrize(
    "size, width", [(1, 3), (256, 64), (2**15, 2000), (2**24 + 3, 700), (2**30, 7)]
)
def test_scores_are_exact_beyond_float32_precision(size, width):
    rng = np.random.default_rng(size)
    left, right = (
        rng.integers(-size, size + 1, (num_rows, width)) for num_rows in (9, 14)
    )
    left[0], right[0], right[1] = size, size, -size
    expected = left.astype(object) @ right.T.astype(object)
    left = left.astype(float)
    right = right.astype(float)
    primes = select_primes(left, right)
    residues = compute_residues(left, primes), compute_residues(right, primes)
    assert residues[0].dtype == np.float32
    assert compute_exact_scores(*residues, primes).tolist() == expected.tolist()


def test_max_residues_sum_without_rounding_error():
    for prime in PRIMES:
        vectors = np.full((1, 5000), prime // 2, float)
        residues = compute_residues(vectors, PRIMES), compute_residues(-vectors, PRIMES)
        assert (
            compute_exact_scores(*residues, PRIMES).item() == -5000 * (prime // 2) ** 2
        )


def test_raises_when_scores_overflow_int64():
    with pytest.raises(OverflowError, match="smaller scale"):
        select_primes(np.array([[2.0**32]]), np.array([[2.0**31]]))


@pytest.mark.parametrize(
    "count, rule",
    [
        (300, MiningRule(block_components=60, scale=2)),
        (
            2040,
            MiningRule(
                positives=2, negatives=4, low_percent=0, high_percent=100, scale=3
            ),
        ),
        (150, MiningRule(scale=2**30)),
    ],
)
def test_ties_and_duplicate_vectors_across_tiles(spark, count, rule):
    rng = random.Random(count)
    rows = [
        (
            i,
            rng.choice("aaabcd"),
            [rng.uniform(-1, 1) if i % 3 else 0.5 for _ in range(4)],
        )
        for i in rng.sample(range(-count, count), count)
    ]
    expected = list(reference_triples(rows, lambda i: i % 7 == 0, rule))
    triples_df = mine_hard_negatives(
        table(spark, rows, pa.string()), F.col("vec_id") % 7 == 0, rule
    )
    assert len(expected) > 100
    assert_same_rows(triples_df, expected)


def test_score_bounds_are_inclusive(spark):
    scores = {1: 96, 2: 95, 3: 50, 4: 49, 5: 50}
    rows = [
        (0, 0, [1]),
        (9, 0, [100]),
        (8, 0, [-100]),
        *((i, 1, [s]) for i, s in scores.items()),
    ]
    triples_df = mine_hard_negatives(
        table(spark, rows), F.col("vec_id") == 0, MiningRule(scale=1)
    )
    assert_same_rows(
        triples_df,
        [(0, 9, 1, 2, 100, 95), (0, 9, 2, 3, 100, 50), (0, 9, 3, 5, 100, 50)],
    )


def test_edge_case_rows_and_clashing_columns(spark):
    valid_rows = [
        (-(2**63), 0, [1.0, 1.0]),
        (2**63 - 1, 0, [1.0, 0.5, 9.0]),
        (1, 0, []),
        (2, 1, [1.0]),
        (3, 1, [0.0] * 3000),
        (4, 2, [0.6, 0.6]),
    ]
    ignored_rows = [
        *valid_rows,
        (4, 3, [1.0, 0.1]),
        (None, 1, [1.0, 0.1]),
        (5, None, [1.0, 0.1]),
        (6, 1, None),
        *(
            (7, 1, [1.0, invalid_value])
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    clashing_names = "is_anchor tile turn windows window score place row width anchor_id rank".split()
    embeddings_df = table(spark, valid_rows + ignored_rows).withColumns(
        dict.fromkeys(clashing_names, F.lit("mine"))
    )
    expected = list(reference_triples(valid_rows, lambda _: True))
    assert {row[-1] for row in expected} > {0}
    assert_same_rows(
        mine_hard_negatives(embeddings_df, F.col("is_anchor") == "mine"), expected
    )


def test_returns_no_triples_without_rows_or_anchors(spark):
    assert mine_hard_negatives(table(spark, []), F.lit(True)).collect() == []
    embeddings_df = table(spark, [(1, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.7])])
    assert (
        mine_hard_negatives(embeddings_df, F.lit(None).cast("boolean")).collect() == []
    )


def test_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        (r["vec_id"], r["label"], r["embedding"])
        for r in read_table_rows(sample_dir, "embeddings")
    ]
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    triples_df = mine_hard_negatives(embeddings_df, F.col("vec_id") % 10 == 0)
    assert_same_rows(triples_df, reference_triples(rows, lambda i: i % 10 == 0))
