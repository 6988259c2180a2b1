"""Generalised suffix automaton for matching word sequences against test items."""

from collections.abc import Sequence
from itertools import chain, count, repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_START, _NOWHERE = 0, -1

# ID for out-of-vocabulary words. Also used as the separator between texts.
_UNKNOWN = -1

# Lane length, in windows. Each lane also reads about one window of preceding context.
_LANE_WINDOWS = 6

MatchResult = tuple[list[tuple[int, int]], set[str]]


class SuffixAutomaton:
    """Match any contiguous word sequence of the items, using space linear in their total length.

    A *window* is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Each state represents the sequences that have the same set of end positions. Its suffix link
    points to the state of their longest suffix that also ends at other positions.

    States, edges and the window-to-item mapping are stored as flat integer arrays, so the automaton
    can be built once, sent cheaply to any number of tasks, and searched with vectorised operations.
    """

    def __init__(self, items: Sequence[tuple[str, Sequence[bytes]]], window_words: int):
        self._window_words = window_words
        self._item_ids = [item_id for item_id, words in items if words]
        texts = [words for _, words in items if words]
        self._numbers = dict(zip(dict.fromkeys(chain.from_iterable(texts)), count()))
        builder = _AutomatonBuilder()
        for words in texts:
            builder.add([self._numbers[word] for word in words])
        self._link, self._longest = np.array([builder.link, builder.longest], np.int32)
        self._edge_key, self._edge_target = builder.sorted_edges(len(self._numbers))

        word_ids, starts = self._numbered(texts)
        state, length = self._longest_matches(word_ids)
        # A full item is the longest sequence of its state, since no word precedes it in that item.
        short_ends = starts[1:][np.diff(starts) <= window_words] - 2
        is_short_item = np.zeros(len(self._link), bool)
        is_short_item[state[short_ends]] = True
        self._short = self._nearest(is_short_item)
        self._window = self._nearest(self._longest[self._link] < window_words)

        ends = np.concatenate([short_ends, np.flatnonzero(length >= window_words)])
        state_items = (
            self._window[state[ends]],
            np.searchsorted(starts, ends, "right") - 1,
        )
        self._owned_state, self._owner = np.unique(
            np.array(state_items, np.int32), axis=1
        ).copy()

    def search(self, words: Sequence[bytes]) -> MatchResult:
        """Return the maximal spans of ``words`` covered by windows, and the matched item IDs."""
        return self.search_all([words])[0]

    def search_all(self, texts: Sequence[Sequence[bytes]]) -> list[MatchResult]:
        """Return the :meth:`search` result for each text, computed in a single pass."""
        word_ids, starts = self._numbered(texts)
        state, length = self._longest_matches(word_ids)
        # A state's own item matches only if the match reaches the state's maximum length.
        short = self._short[
            np.where(length == self._longest[state], state, self._link[state])
        ]
        is_window = length >= self._window_words
        widths = np.where(is_window, self._window_words, self._longest[short])

        hit_pos = np.flatnonzero(widths)
        text_ids = np.searchsorted(starts, hit_pos, "right") - 1
        window = np.where(is_window[hit_pos], self._window[state[hit_pos]], _START)
        hits = (
            text_ids,
            hit_pos + 1 - starts[text_ids],
            widths[hit_pos],
            window,
            short[hit_pos],
        )
        results = [([], set()) for _ in texts]
        for text_id, end, width, window, item_state in zip(
            *(column.tolist() for column in hits)
        ):
            spans, states = results[text_id]
            states.add(window)
            while item_state != _START and item_state not in states:
                states.add(item_state)
                item_state = self._short[self._link[item_state]]
            start = end - width
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
        return [
            (spans, self._items_of(states) if spans else set())
            for spans, states in results
        ]

    def _numbered(
        self, texts: Sequence[Sequence[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word IDs, with a separator after each text, and the texts' start offsets."""
        ends = np.cumsum([0, *map(len, texts)])
        word_ids = map(self._numbers.get, chain.from_iterable(texts), repeat(_UNKNOWN))
        separated = np.insert(
            np.fromiter(word_ids, np.int32, ends[-1]), ends[1:], _UNKNOWN
        )
        return separated, ends + np.arange(len(ends))

    def _longest_matches(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the state and length of the longest match ending at each word.

        The input is split into lanes that advance in lockstep. Each lane starts a window early,
        so lengths are exact up to the window size. Longer matches report at least that size.
        """
        overlap = self._window_words - 1
        stride = _LANE_WINDOWS * self._window_words
        padded = np.pad(
            word_ids,
            (overlap, stride - len(word_ids) % stride),
            constant_values=_UNKNOWN,
        )
        steps = sliding_window_view(padded, overlap + stride)[::stride].T.copy()
        matches = np.zeros((1 + len(steps), 2, steps.shape[1]), np.int32)
        for step, step_word_ids in enumerate(steps):
            matches[step + 1] = self._read(*matches[step], step_word_ids)
        return (
            matches[1 + overlap :].transpose(1, 2, 0).reshape(2, -1)[:, : len(word_ids)]
        )

    def _read(
        self, state: np.ndarray, length: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lane's state and length by one word, following suffix links on a miss."""
        is_known = word_ids != _UNKNOWN
        # The start state's edges come first, one per word, so they can be indexed by word ID.
        next_state = self._edge_target[word_ids]
        next_length = is_known.astype(np.int32)
        lanes = np.flatnonzero(is_known & (state != _START))
        state, length = state[lanes], length[lanes]
        while len(lanes):
            keys = state * np.int64(len(self._numbers)) + word_ids[lanes]
            edges = np.searchsorted(self._edge_key, keys)
            has_edge = self._edge_key[edges] == keys
            next_state[lanes[has_edge]] = self._edge_target[edges[has_edge]]
            next_length[lanes[has_edge]] = length[has_edge] + 1
            state = self._link[state]
            is_active = ~has_edge & (state != _START)
            lanes, state = lanes[is_active], state[is_active]
            length = self._longest[state]
        return next_state, next_length

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Map each state to its nearest suffix-link ancestor (or itself) selected by ``mask``.

        States without one map to the start state.
        """
        nearest = np.where(mask, np.arange(len(mask), dtype=np.int32), self._link)
        nearest[_START] = _START
        while not np.array_equal(next_nearest := nearest[nearest], nearest):
            nearest = next_nearest
        return nearest

    def _items_of(self, states: set[int]) -> set[str]:
        state_ids = np.fromiter(states, np.int32)
        bounds = (
            np.searchsorted(self._owned_state, state_ids, side)
            for side in ("left", "right")
        )
        item_indices = np.concatenate(
            [self._owner[start:end] for start, end in zip(*bounds)]
        )
        return {self._item_ids[index] for index in np.unique(item_indices)}


class _AutomatonBuilder:
    """Build the automaton incrementally, one word ID at a time."""

    def __init__(self):
        self._edges: list[dict[int, int]] = [{}]
        self.link = [_NOWHERE]
        self.longest = [0]

    def add(self, word_ids: Sequence[int]) -> None:
        state = _START
        for word in word_ids:
            state = self._extend(state, word)

    def sorted_edges(self, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (state, word) edge keys and their target states.

        A trailing sentinel edge keeps binary searches in bounds and maps unknown words to the
        start state.
        """
        keys = [
            state * vocab_size + word
            for state, edges in enumerate(self._edges)
            for word in edges
        ]
        targets = [target for edges in self._edges for target in edges.values()]
        keys, order = np.unique(
            [*keys, len(self._edges) * vocab_size], return_index=True
        )
        return keys, np.array([*targets, _START], np.int32)[order]

    def _extend(self, last: int, word: int) -> int:
        if word in self._edges[last]:
            return self._direct_successor(last, word)
        state = self._new_state({}, _START, self.longest[last] + 1)
        while last != _NOWHERE and word not in self._edges[last]:
            self._edges[last][word] = state
            last = self.link[last]
        if last != _NOWHERE:
            self.link[state] = self._direct_successor(last, word)
        return state

    def _direct_successor(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` followed by ``word``.

        The edge's target is cloned if it also represents longer sequences.
        """
        target = self._edges[state][word]
        max_length = self.longest[state] + 1
        if self.longest[target] == max_length:
            return target
        clone = self._new_state(
            self._edges[target].copy(), self.link[target], max_length
        )
        self.link[target] = clone
        while state != _NOWHERE and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self.link[state]
        return clone

    def _new_state(self, edges: dict[int, int], link: int, max_length: int) -> int:
        self._edges.append(edges)
        self.link.append(link)
        self.longest.append(max_length)
        return len(self._edges) - 1
