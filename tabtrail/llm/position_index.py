"""A bit-sliced index for finding words at edit distance 1, comparing 64 words per operation."""

from collections.abc import Iterator, Sequence

import numpy as np

# Caps the size of each bitset array in a search: number of queries times 64-bit words per query.
_WORDS_PER_BITSET = 1 << 15


class PositionIndex:
    """Maps each (position, letter) to a bitset of the words with that letter at that position.

    Words must have ``length`` or ``length - 1`` letters, and are right-padded with letter code 0.
    """

    def __init__(self, words: Sequence[str], length: int):
        word_lengths = np.fromiter(map(len, words), np.intp, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        alphabet, letters = np.unique(code_points, return_inverse=True)
        self._letters = np.zeros((len(words), length + 1), np.int32)
        self._letters[np.arange(length + 1) < word_lengths[:, None]] = letters + 1
        self._length = length
        self._is_long = word_lengths == length

        slot, bit = np.divmod(np.arange(len(words))[:, None], 64)
        self._sets = np.zeros(
            (length + 1, len(alphabet) + 1, -(-len(words) // 64)), np.uint64
        )
        indices = np.arange(length + 1), self._letters, slot
        np.bitwise_or.at(self._sets, indices, np.uint64(1) << bit.astype(np.uint64))

    def near_words(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's neighbor count at edit distance 1 and lowest neighbor index, if any.

        A pair counts only if it includes a full-length word and its first mismatch is in
        ``range(start, end)``. That position is unique, so disjoint ranges never share a pair.
        """
        counts, min_indices = [], []
        for neighbors in self._near_sets(range(start, end)):
            slot = (neighbors != 0).argmax(axis=1)
            bits = neighbors[np.arange(len(neighbors)), slot]
            counts.append(np.bitwise_count(neighbors).sum(axis=1, dtype=np.int64))
            min_indices.append(
                64 * slot + np.bitwise_count(~bits & (bits - np.uint64(1)))
            )
        return np.concatenate(counts), np.concatenate(min_indices)

    def _near_sets(self, edit_positions: range) -> Iterator[np.ndarray]:
        """Yield neighbor bitsets for batches of queries, tracking four match states per query.

        ``exact`` holds the indexed words with no mismatch so far. The other states have used their
        one edit, and align with the query at the same, previous or next position, respectively.
        """
        bitsets = self._sets
        short_words = self._sets[self._length - 1, 0]
        all_words = bitsets[self._length, 0]
        batch_size = max(1, _WORDS_PER_BITSET // len(all_words))
        for start in range(0, len(self._letters), batch_size):
            queries = self._letters[start : start + batch_size]
            exact = np.tile(all_words, (len(queries), 1))
            replaced, deleted, inserted = np.zeros((3, *exact.shape), np.uint64)
            for position, letter in enumerate(queries.T[:-1]):
                matches = bitsets[position][letter]
                replaced &= matches
                deleted &= bitsets[position - 1][letter]
                if position in edit_positions:
                    first_mismatch = exact & ~matches
                    replaced |= first_mismatch
                    deleted |= first_mismatch
                    inserted |= first_mismatch
                inserted &= bitsets[position + 1][letter]
                exact &= matches
            is_long = self._is_long[start : start + batch_size, None]
            yield np.where(
                is_long,
                replaced & ~short_words | deleted & short_words,
                inserted & ~short_words,
            )
