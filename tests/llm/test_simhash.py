"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tabtrail.llm import pivots
from tabtrail.llm.pivots import compute_pivot_distances, iter_candidate_pairs
from tabtrail.llm.queries import document_near_duplicates
from tabtrail.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    shard_fingerprints,
)
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    untouched,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, read_table_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bit_counts = [bits.count("1") for bits in zip(*hashes)]
    return sum(
        1 << 63 - position
        for position, count in enumerate(bit_counts)
        if 2 * count > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def reference_groups(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def reference_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({value for _, value in fingerprints}, 2)
    for doc_id, fingerprint in fingerprints:
        ids = [
            other_id
            for other_id, value in fingerprints
            if value in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_pivot_distances_give_lower_bound_on_hamming_distance():
    left, right = np.random.default_rng(0).integers(0, 2**64, (2, 2000), np.uint64)
    lower_bound = np.abs(
        compute_pivot_distances(left) - compute_pivot_distances(right)
    ).max(axis=1)
    assert (lower_bound <= np.bitwise_count(left ^ right)).all()
    assert (lower_bound > 2).mean() > 0.99


def make_clustered_fingerprints(seed, distance):
    rng = random.Random(seed)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(700)]
    neighbours = [
        flip_bits(centre, rng.randint(distance, distance + 1)) for centre in centres
    ]
    dense_cluster = [flip_bits(centres[0], rng.randint(1, 4)) for _ in range(700)]
    return np.unique(
        np.array([0, 2**64 - 1, *centres, *neighbours, *dense_cluster], np.uint64)
    )


def find_candidate_pairs(values, max_distance):
    batches = iter_candidate_pairs(values, max_distance)
    return {
        (min(pair), max(pair)) for batch in batches for pair in zip(*map(list, batch))
    }


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_pivot_filter_has_no_false_negatives(distance):
    values = make_clustered_fingerprints(distance, distance)
    is_close = np.triu(np.bitwise_count(values[:, None] ^ values) <= distance, 1)
    assert is_close.sum() > 300 and set(
        zip(*is_close.nonzero())
    ) <= find_candidate_pairs(values, distance)


def test_pivot_filter_prunes_unrelated_pairs(monkeypatch):
    values = np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64)
    assert find_candidate_pairs(values, 2) == set()
    monkeypatch.setattr(pivots, "PIVOTS", np.zeros(64, np.uint64))
    assert len(find_candidate_pairs(values, 2)) > 10_000


def test_sharding_dense_cluster_avoids_skew_and_preserves_components(spark):
    values = make_clustered_fingerprints(0, 2).tolist()
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values], "fingerprint long"
    )
    assert (
        shard_fingerprints(fingerprints_df, 2, 12)
        .groupBy("share")
        .count()
        .filter("count > 8 * 12")
        .isEmpty()
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(fingerprints_df, 2, 12).collect()
    ]
    assert connected_components(values, edges) == reference_groups(values, 2)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, configure, distance
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(distance)
    values = set()
    for bits, max_flips, count in [
        (range(64), 2, 200),
        (range(14), 7, 400),
        (range(40, 64), 5, 400),
    ]:
        centre = rng.getrandbits(64)
        for _ in range(count):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, max_flips)))
            )
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(fingerprints_df, distance).collect()
    ]
    assert connected_components(values, edges) == reference_groups(values, distance)


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = edge_case_rows()[-1][1]
    rows = [*edge_case_rows(), (20, long_text + " more"), (21, "ONE\n"), (None, "a\tB")]
    expected = [
        (doc_id, to_signed_int64(value), min_id)
        for doc_id, value, min_id in reference_components(rows)
    ]
    assert_same_rows(
        find_near_duplicate_groups(with_clashing_columns(make_corpus(spark, rows))),
        expected,
    )


def test_keeps_exactly_one_row_per_group(spark):
    base = random_text(1, 5000)
    unique_text = random_text(2, 30)
    rows = [
        (9, base),
        (4, base + " end"),
        (4, base + " end"),
        (None, base),
        (None, unique_text),
    ]
    docs = with_clashing_columns(
        make_corpus(spark, [*rows, (7, None), (8, ""), (7, "other")])
    )
    deduplicated = drop_near_duplicates(docs)
    result = deduplicated.collect()
    assert deduplicated.columns == docs.columns and all(map(untouched, result))
    expected = [(4, base + " end"), (7, None), (7, "other"), (None, unique_text)]
    assert sorted((row[:2] for row in result), key=repr) == sorted(expected, key=repr)


def test_handles_empty_corpus(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in reference_components(rows)
    ]
    assert_same_rows(document_near_duplicates(spark, sample_dir), expected)
