"""Pivot-based Hamming distance search over 64-bit fingerprints.

Pivots are reference fingerprints. By the triangle inequality, if two fingerprints differ in at most
d bits, their distances to any pivot differ by at most d. A pair is therefore pruned when its rows
of the distance table differ by more than d in any coordinate. Only the rest are compared bitwise.

Most pairs are pruned in bulk by splitting a group at its median distance to one pivot, into two
partitions that overlap by d. Pairs within a small group are then checked in all coordinates.
"""

from collections.abc import Iterator

import numpy as np

PIVOTS = np.random.default_rng(0).integers(0, 2**64, 64, np.uint64)

# Groups of up to this many fingerprints are not split further.
_SMALL_GROUP_SIZE = 128

# Break-even point: two partitions of this fraction hold about as many pairs as the whole group.
_MAX_SPLIT_RATIO = 0.7

# About 1 in 3,000 unrelated pairs passes this many coordinates and needs the full check.
_PREFILTER_COORDINATES = 8


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row per fingerprint with its Hamming distance to each pivot."""
    columns = [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]
    return np.stack(columns, axis=1).view(np.int8)


def split_into_disjoint_masks(bits: int, max_distance: int) -> list[int]:
    """Split the set ``bits`` into ``max_distance + 1`` masks, so close pairs match under one."""
    bit_masks = [1 << position for position in range(64) if bits >> position & 1]
    return [
        sum(bit_masks[offset :: max_distance + 1]) for offset in range(max_distance + 1)
    ]


def find_spanning_edges(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the connected components of close pairs."""
    distinct = np.unique(fingerprints)
    parents = np.arange(len(distinct))
    for left, right in iter_candidate_pairs(distinct, max_distance):
        is_close = np.bitwise_count(distinct[left] ^ distinct[right]) <= max_distance
        _union(parents, left[is_close], right[is_close])
    roots = distinct[_find_roots(parents, np.arange(len(distinct)))]
    return distinct[distinct != roots], roots[distinct != roots]


def iter_candidate_pairs(
    distinct: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that no pivot prunes. Every close pair appears at least once."""
    distance_table = compute_pivot_distances(distinct)
    groups = [np.arange(len(distinct))]
    while groups:
        members = groups.pop()
        if len(members) > max(_SMALL_GROUP_SIZE, 2**max_distance):
            pivot_partitions = _split_by_pivot(distance_table[members], max_distance)
            partitions = pivot_partitions or _split_dense_cluster(
                distinct[members], max_distance
            )
            groups += [members[partition] for partition in partitions]
        elif len(members) > 1:
            left, right = _find_pairs_within_distance(
                distance_table[members], max_distance
            )
            yield members[left], members[right]


def _rank_pivots_by_spread(rows: np.ndarray) -> np.ndarray:
    """Return pivot indices in descending order of the spread of the rows' distances to them."""
    return np.argsort(-np.abs(rows - rows[::-1]).sum(axis=0, dtype=np.int32))


def _split_by_pivot(rows: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Return near and far row masks for the highest-spread pivot, or [] if that saves no work."""
    distances = rows[:, _rank_pivots_by_spread(rows)[0]]
    count_below = np.cumsum(np.bincount(distances + 1, minlength=66 + max_distance))
    # If a close pair's smaller distance is below the cutoff, both are near; otherwise both are far.
    max_sizes = np.maximum(count_below[max_distance:], len(rows) - count_below[:66])
    cutoff = max_sizes.argmin()
    if max_sizes[cutoff] > _MAX_SPLIT_RATIO * len(rows):
        return []
    return [distances < cutoff + max_distance, distances >= cutoff]


def _split_dense_cluster(
    distinct: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Split a cluster of near-duplicates, which have similar distances to every pivot.

    Fingerprints are bucketed by subsets of the varying bits, and small buckets are coalesced.
    More than 2**d distinct values vary in more than d bits, so no bucket holds the whole cluster.
    """
    varying_bits = int(np.bitwise_or.reduce(distinct ^ distinct[0]))
    target_size = _SMALL_GROUP_SIZE // 2
    for mask in split_into_disjoint_masks(varying_bits, max_distance):
        keys = distinct & np.uint64(mask)
        order = np.argsort(keys)
        _, starts, sizes = np.unique(keys[order], return_index=True, return_counts=True)
        is_group_start = (np.diff(starts // target_size) > 0) | (
            sizes[1:] > target_size
        )
        yield from np.split(order, starts[1:][is_group_start])


def _find_pairs_within_distance(
    rows: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a small group's row pairs whose Chebyshev distance is at most ``max_distance``."""
    top_coords = np.ascontiguousarray(
        rows[:, _rank_pivots_by_spread(rows)[:_PREFILTER_COORDINATES]].T
    )
    lower_bounds = np.abs(top_coords[:, :, None] - top_coords[:, None, :]).max(axis=0)
    left, right = np.divmod(np.flatnonzero(lower_bounds <= max_distance), len(rows))
    left, right = left[left < right], right[left < right]
    is_candidate = np.abs(rows[left] - rows[right]).max(axis=1) <= max_distance
    return left[is_candidate], right[is_candidate]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while (parents[roots] != roots).any():
        parents[nodes] = roots = parents[roots]
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
