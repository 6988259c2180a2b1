"""Find repeated substrings with one distributed merge sort of sampled suffixes.

Each task sorts a bounded number of suffixes at a time and hash-partitions them by key into
front-coded runs. A Spark shuffle groups the runs by *cell* (hash bucket), and a loser tree merges
each group. If the number of cells exceeds the fan-in of one merge, multiple merge levels are used.

Before each shuffle, identical suffixes are reported as repeats and deduplicated. If a key is still
skewed, its suffixes are *deferred*: a marker is shuffled in their place, and any suffix later
grouped with that marker is deferred too. A merge therefore receives at most ``crowd`` suffixes per
key from each run.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtrail.llm.batches import iter_batch_slices
from tabtrail.llm.corpus import ROW_KEY
from tabtrail.llm.suffix_groups import split_run_by_key, find_repeated_suffixes
from tabtrail.llm.suffix_runs import (
    Fragment,
    Suffix,
    merge_runs,
    pack_run,
    sample_suffixes,
    unpack_run,
)
from tabtrail.operators.layout import (
    repartition_round_robin,
    register_pickle_by_value,
    get_shuffle_partitions,
)

# Each row holds a packed run, a repeated span, or a deferred fragment (a span with its data).
_SCHEMA = "cell int, run binary, row_id long, row_digest long, start long, end long, data binary"
_ARROW_SCHEMA = pa.schema(
    [
        ("cell", pa.int32()),
        ("run", pa.binary()),
        *((name, pa.int64()) for name in (*ROW_KEY, "start", "end")),
        ("data", pa.binary()),
    ]
)

_MARKER_POSITION = -1
_SAMPLE_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class SortLimits:
    """Per-task limits that bound memory usage without affecting results.

    ``run_suffixes`` is the number of suffixes sorted or merged at once, at about 600 bytes each.
    ``fan_in`` is the approximate maximum number of runs per merge, and ``crowd`` is the maximum
    number of suffixes with the same key in one run.
    """

    run_suffixes: int = 150_000
    fan_in: int = 4096
    crowd: int = 64

    def __post_init__(self):
        if min(self.run_suffixes, self.fan_in - 1, self.crowd) < 1:
            raise ValueError("limits must be positive, and fan_in at least 2")


def find_repeated_spans(
    fragments: DataFrame, window: int, key_bytes: int, limits: SortLimits
) -> DataFrame | None:
    """Return the row key, ``start`` and ``end`` of repeated spans and deferred fragments.

    Only deferred fragments have non-null ``data``. Every repeated window is covered by one of the
    two. Returns None if no fragment is at least one window long.

    ``fragments`` must have the fields of :class:`Fragment` and must not contain the same window
    position twice.
    """
    num_windows = F.length("data") - window + 1
    fragments = fragments.select(*Fragment._fields).filter(num_windows > 0)
    expected_suffixes = fragments.agg(
        F.sum(1 + num_windows / (window - key_bytes + 2) * 2)
    ).first()[0]
    if expected_suffixes is None:
        return None
    num_partitions = get_shuffle_partitions(fragments)
    num_cells = num_partitions * math.ceil(
        expected_suffixes / limits.run_suffixes / num_partitions
    )
    levels = max(1, math.ceil(math.log(num_cells, limits.fan_in)))
    sorter = _DistributedSuffixSort(
        window, key_bytes, limits, levels, math.ceil(num_cells ** (1 / levels))
    )

    register_pickle_by_value()
    # A retried task must produce the same runs, so its input order has to be deterministic.
    df = fragments.sortWithinPartitions(*ROW_KEY, "start").mapInArrow(
        sorter.form_runs, _SCHEMA
    )
    for level in range(1, levels + 1):
        df = (
            repartition_round_robin(df, "cell")
            .groupBy("cell")
            .applyInArrow(sorter.merger(level), _SCHEMA)
        )
    return df.drop("cell", "run")


class _MatchCollector:
    """Collect the repeated spans and deferred fragments found during one sort or merge."""

    def __init__(self):
        self._spans: list[tuple[int, int, int, int]] = []
        self._deferred: list[Fragment] = []

    def repeated(self, suffix: Suffix, backward: int, forward: int) -> None:
        position = suffix.position
        self._spans.append(
            (suffix.row_id, suffix.row_digest, position - backward, position + forward)
        )

    def without_copies(self, suffixes: Iterable[Suffix]) -> list[Suffix]:
        """Deduplicate identical suffixes, recording all their occurrences as repeated."""
        first_seen: dict[tuple[bytes, bytes], Suffix] = {}
        for suffix in suffixes:
            first = first_seen.setdefault((suffix.after, suffix.before), suffix)
            if first is not suffix:
                for duplicate in (first, suffix):
                    self.repeated(
                        duplicate, len(duplicate.before), len(duplicate.after)
                    )
        return list(first_seen.values())

    def defer(self, suffixes: Iterable[Suffix]) -> None:
        self._deferred.extend(map(Suffix.fragment, suffixes))

    def rows(self) -> Iterator[tuple]:
        """Yield the row key, start, end and data, merging overlapping repeated spans per text."""
        for key, spans in groupby(sorted(self._spans), lambda span: span[:2]):
            *_, start, end = next(spans)
            for *_, next_start, next_end in spans:
                if next_start > end:
                    yield *key, start, end, None
                    start = next_start
                end = max(end, next_end)
            yield *key, start, end, None
        for *key, start, data in self._deferred:
            yield *key, start, start + len(data), data


@dataclass(frozen=True)
class _DistributedSuffixSort:
    """Executor-side sort and merge steps over ``fan ** levels`` cells.

    Each shuffle shifts one more base-``fan`` digit of the key's hash into the cell ID, so after
    the last shuffle the cell ID depends only on the key.
    """

    window: int
    key_bytes: int
    limits: SortLimits
    levels: int
    fan: int

    def form_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes: list[Suffix] = []
        for fragments in self._portions(batches):
            suffixes += sample_suffixes(fragments, self.window, self.key_bytes)
            if len(suffixes) >= self.limits.run_suffixes:
                yield from self._sort_and_send(suffixes).to_batches()
                suffixes = []
        if suffixes:
            yield from self._sort_and_send(suffixes).to_batches()

    def merger(self, level: int):
        def merge(table: pa.Table) -> pa.Table:
            cell = table["cell"][0].as_py()
            runs = [
                unpack_run(run) for run in sorted(table["run"].drop_null().to_pylist())
            ]
            groups = split_run_by_key(merge_runs(runs), self.key_bytes)
            if level < self.levels:
                result = self._send(
                    ([suffix for _, suffix in g] for g in groups), cell, level
                )
            else:
                result = self._match(group for group in groups if len(group) > 1)
            previous_results = table.filter(table["run"].is_null()).cast(_ARROW_SCHEMA)
            return pa.concat_tables([result, previous_results])

        return merge

    def _portions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[Fragment]]:
        """Yield bounded lists of fragments, splitting long ones with overlap to keep all windows."""
        fragments, size, overlap = [], 0, self.window - 1
        for batch in iter_batch_slices(batches, "data"):
            for *key, start, data in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                for offset in range(0, len(data) - overlap, _SAMPLE_BATCH_SIZE):
                    chunk = data[offset : offset + _SAMPLE_BATCH_SIZE + overlap]
                    fragments.append(Fragment(*key, start + offset, chunk))
                    size += len(chunk)
                    if size >= min(_SAMPLE_BATCH_SIZE, self.limits.run_suffixes):
                        yield fragments
                        fragments, size = [], 0
        if fragments:
            yield fragments

    def _sort_and_send(self, suffixes: list[Suffix]) -> pa.Table:
        initial_cell = hash(suffixes[0][2:]) % self.fan**self.levels
        suffixes.sort(key=attrgetter("after"))
        groups = groupby(suffixes, lambda suffix: suffix.after[: self.key_bytes])
        return self._send((list(group) for _, group in groups), initial_cell, 0)

    def _send(self, groups: Iterable[list[Suffix]], cell: int, level: int) -> pa.Table:
        """Partition sorted per-key groups into runs for the next merge level."""
        collector = _MatchCollector()
        runs: dict[int, list[Suffix]] = defaultdict(list)
        place_value = self.fan**level
        for group in groups:
            key = group[0].after[: self.key_bytes]
            if len(group) > 1:
                suffixes = _drop_markers(group)
                has_marker = len(suffixes) < len(group)
                group = collector.without_copies(suffixes)
                if has_marker or len(group) > self.limits.crowd:
                    collector.defer(group)
                    group = [Suffix(key, b"", 0, 0, _MARKER_POSITION)]
            runs[zlib.crc32(key) // place_value % self.fan] += group
        packed = {cell * self.fan + digit: pack_run(run) for digit, run in runs.items()}
        return self._table(packed, collector)

    def _match(self, groups: Iterable) -> pa.Table:
        collector = _MatchCollector()
        for group in groups:
            suffixes = _drop_markers(suffix for _, suffix in group)
            if len(suffixes) < len(group):
                collector.defer(collector.without_copies(suffixes))
            else:
                for repeat in find_repeated_suffixes(group, self.window):
                    collector.repeated(*repeat)
        return self._table({}, collector)

    def _table(self, runs: dict[int, bytes], collector: _MatchCollector) -> pa.Table:
        num_cells = self.fan**self.levels
        rows = [(cell % num_cells, run, *[None] * 5) for cell, run in runs.items()]
        rows += [(hash(span[:3]) % num_cells, None, *span) for span in collector.rows()]
        columns = zip(*rows) if rows else [[]] * len(_ARROW_SCHEMA)
        return pa.table(list(map(list, columns)), schema=_ARROW_SCHEMA)


def _drop_markers(suffixes: Iterable[Suffix]) -> list[Suffix]:
    return [suffix for suffix in suffixes if suffix.position != _MARKER_POSITION]
