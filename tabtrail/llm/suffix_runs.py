"""Sample suffixes, and front-code and merge sorted runs of them."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard


class Fragment(NamedTuple):
    """A slice of one row's text, beginning at byte offset ``start``."""

    row_id: int
    row_digest: int
    start: int
    data: bytes


class Suffix(NamedTuple):
    """The bytes ``before`` and ``after`` a sampled ``position``, truncated to its windows."""

    after: bytes
    before: bytes
    row_id: int
    row_digest: int
    position: int

    def fragment(self) -> Fragment:
        """Return the fragment covering all windows that this suffix represents."""
        start = self.position - len(self.before)
        return Fragment(self.row_id, self.row_digest, start, self.before + self.after)


# Sorted suffixes, each with the length of its longest common prefix (LCP) with the previous one.
SortedRun = Iterator[tuple[int, Suffix]]

_EXHAUSTED = (-1, None)
_PACKED_DTYPE = np.dtype("<i8")
_FIELDS_PER_SUFFIX = 6


def sample_suffixes(
    fragments: Sequence[Fragment], window: int, key_bytes: int
) -> list[Suffix]:
    """Sample a sparse set of suffixes that represents every ``window``-byte substring.

    Each window selects its minimizer: the position whose next ``key_bytes`` bytes have the lowest
    hash, with ties going to the leftmost. Adjacent windows usually share a minimizer, so few
    positions are selected. Equal windows select the same offset, so their suffixes have the same
    key. Every fragment must be at least one window long.
    """
    data = b"".join(fragment.data for fragment in fragments)
    hashes = _sliding_reduce(
        np.frombuffer(data, np.uint8).astype(np.uint32), key_bytes, _mix_hashes
    )
    hash_and_position = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    minimizers = _sliding_reduce(hash_and_position, window - key_bytes + 1, np.minimum)

    sizes = np.array([len(fragment.data) for fragment in fragments])
    starts = np.cumsum(sizes) - sizes
    window_ends = starts + sizes - window + 1
    change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    bounds = np.union1d(change_points, np.concatenate([starts, window_ends]))
    fragment_ids = np.searchsorted(starts, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < window_ends[fragment_ids]
    fragment_ids = fragment_ids[is_valid]
    span_starts = bounds[:-1][is_valid]
    span_ends = bounds[1:][is_valid] + window - 1
    positions = minimizers[span_starts] & 0x7FFFFFFF

    columns = (
        span_starts,
        positions,
        span_ends,
        positions - starts[fragment_ids],
        fragment_ids,
    )
    suffixes = []
    for span_start, position, span_end, offset, fragment_id in zip(
        *(column.tolist() for column in columns)
    ):
        row_id, row_digest, start, _ = fragments[fragment_id]
        after = data[position:span_end]
        before = data[span_start:position]
        suffixes.append(Suffix(after, before, row_id, row_digest, start + offset))
    return suffixes


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    mixed += right
    mixed *= np.uint32(0x85EBCA6B)
    return mixed


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes are equal."""
    end = min(len(left), len(right))
    if known == end or left[known] != right[known]:
        return known
    diff_bits = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def pack_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code and compress sorted suffixes, omitting each one's LCP with the previous one."""
    metadata, chunks, previous = [], [], b""
    for after, before, *location in suffixes:
        lcp = common_prefix(previous, after)
        metadata.append((lcp, len(before), len(after) - lcp, *location))
        chunks += before, after[lcp:]
        previous = after
    header = np.append(len(metadata), np.array(metadata).T).astype(_PACKED_DTYPE)
    return zstandard.compress(b"".join([header.tobytes(), *chunks]))


def unpack_run(packed: bytes) -> SortedRun:
    """Decode a run serialised by :func:`pack_run`."""
    data = zstandard.decompress(packed)
    count = np.frombuffer(data, _PACKED_DTYPE, 1).item()
    metadata = np.frombuffer(
        data, _PACKED_DTYPE, count * _FIELDS_PER_SUFFIX, _PACKED_DTYPE.itemsize
    )
    end = _PACKED_DTYPE.itemsize + metadata.nbytes
    after = b""
    for lcp, before_len, tail_len, *location in zip(
        *metadata.reshape(-1, count).tolist()
    ):
        start = end
        tail_start = end + before_len
        end = end + before_len + tail_len
        after = after[:lcp] + data[tail_start:end]
        yield lcp, Suffix(after, data[start:tail_start], *location)


def merge_runs(runs: Sequence[SortedRun]) -> SortedRun:
    """Merge sorted runs with an LCP loser tree.

    See Bingmann et al., "Engineering Parallel String Sorting" (2017).

    Each loser stores its LCP with the suffix that beat it. When a run's next suffix moves up the
    tree, its LCP and those of the losers on its path are therefore all relative to the last suffix
    emitted. The suffix with the longer LCP sorts first, so no bytes need to be compared. On a tie,
    the comparison starts after the common prefix.
    """
    num_runs = len(runs)
    heads: list[Suffix | None] = [None] * num_runs
    lcps = [0] * num_runs
    losers: list[int | None] = [None] * num_runs

    def advance_run(run: int) -> int | None:
        lcps[run], heads[run] = next(runs[run], _EXHAUSTED)
        node = (run + num_runs) >> 1
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = run
                return None
            if lcps[opponent] > lcps[run]:
                losers[node], run = run, opponent
            elif lcps[opponent] == lcps[run] >= 0:
                current = heads[run].after
                other = heads[opponent].after
                lcp = common_prefix(current, other, lcps[run])
                if other[lcp : lcp + 1] < current[lcp : lcp + 1]:
                    losers[node], run = run, opponent
                lcps[losers[node]] = lcp
            node >>= 1
        return run

    winner = None
    for run in range(num_runs):
        winner = advance_run(run)
    while winner is not None and heads[winner] is not None:
        yield lcps[winner], heads[winner]
        winner = advance_run(winner)
