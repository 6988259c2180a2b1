"""Find repeated substrings within groups of sorted suffixes that share a key prefix."""

from bisect import bisect
from collections.abc import Iterator, Sequence

from tabtrail.llm.suffix_runs import SortedRun, Suffix, common_prefix

SuffixGroup = Sequence[tuple[int, Suffix]]


def split_run_by_key(run: SortedRun, key_bytes: int) -> Iterator[SuffixGroup]:
    """Split a sorted run wherever adjacent suffixes share fewer than ``key_bytes`` bytes."""
    group: list[tuple[int, Suffix]] = []
    for entry in run:
        if entry[0] < key_bytes and group:
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def find_repeated_suffixes(
    group: SuffixGroup, window: int
) -> Iterator[tuple[Suffix, int, int]]:
    """Yield each suffix that matches another over at least ``window`` bytes.

    Each result is ``(suffix, backward length, forward length)``. A match extends forward over the
    longest common prefix (LCP) of two suffixes, and backward as far as their preceding bytes are
    equal. Adjacent blocks of the sorted group are merged from the longest LCP to the shortest, and
    each block is kept sorted by its reversed preceding bytes. The best matches in a merge are then
    adjacent in that order, so no other pairs need to be compared.
    """
    backward = [0] * len(group)
    forward = [0] * len(group)

    def merge_blocks(left: list, right: list, lcp: int) -> list:
        smaller, larger = sorted((left, right), key=len)
        for reversed_before, index in smaller:
            insert_pos = bisect(larger, (reversed_before, index))
            for neighbour_reversed, neighbour in larger[
                max(insert_pos - 1, 0) : insert_pos + 1
            ]:
                backward_lcp = common_prefix(reversed_before, neighbour_reversed)
                if backward_lcp + lcp >= window:
                    for i in (index, neighbour):
                        backward[i], forward[i] = max(backward[i], backward_lcp), max(
                            forward[i], lcp
                        )
            larger.insert(insert_pos, (reversed_before, index))
        return larger

    block_stack: list[tuple[list, int]] = []
    lcp_with_next = [*(lcp for lcp, _ in group[1:]), 0]
    for index, ((_, suffix), lcp) in enumerate(zip(group, lcp_with_next)):
        block = [(suffix.before[::-1], index)]
        while block_stack and block_stack[-1][1] >= lcp:
            block = merge_blocks(block, *block_stack.pop())
        block_stack.append((block, lcp))
    return (
        (suffix, bwd, fwd)
        for (_, suffix), bwd, fwd in zip(group, backward, forward)
        if fwd
    )
