"""Count WordPiece tokens in linear time, without materializing the tokens."""

from collections import deque
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tabtrail.llm.batches import (
    SliceFunction,
    apply_to_texts,
    split_words,
    sum_by_group,
)
from tabtrail.llm.corpus import to_valid_text, with_fields
from tabtrail.llm.vocabularies import CONTINUATION_PREFIX, read_word_pieces

# Words are split on whitespace, and each punctuation mark or ASCII symbol is a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")

_WORD_CACHE_SIZE = 1 << 18
_WORD_ROOT, _CONTINUATION_ROOT = 0, 1


def with_token_counts(docs_df: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add each text's token counts under greedy longest-match WordPiece tokenization.

    ``n_words`` counts words and punctuation marks, and ``n_tokens`` counts their tokens. A word
    that greedy matching can't tokenize is one unknown token, and also counts in ``n_unknown``.
    Matching is case-sensitive, words may be of any length, and null or blank texts get zero counts.
    Only the driver needs access to the vocabulary file; see
    :func:`~tabtrail.llm.vocabularies.read_word_pieces` for the supported formats.
    """
    vocabulary = docs_df.sparkSession.sparkContext.broadcast(
        read_word_pieces(vocabulary_file)
    )
    schema = "n_words long, n_tokens long, n_unknown long"
    return with_fields(
        docs_df,
        apply_to_texts(
            to_valid_text(), schema, lambda: _make_token_counter(vocabulary.value)
        ),
    )


def _make_token_counter(vocabulary: Sequence[str]) -> SliceFunction:
    automaton = LongestMatchAutomaton(vocabulary)

    @lru_cache(_WORD_CACHE_SIZE)
    def count_chunk_tokens(chunk: str) -> tuple[int, int, int]:
        counts = [automaton.count(word) for word in _WORD_PATTERN.findall(chunk)]
        num_unknown = counts.count(0)
        return len(counts), sum(counts) + num_unknown, num_unknown

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        chunks, chunk_ids, text_indices = split_words(texts)
        counts = np.array(list(map(count_chunk_tokens, chunks.to_pylist()))).reshape(
            -1, 3
        )
        return [
            sum_by_group(text_indices, column[chunk_ids], len(texts))
            for column in counts.T
        ]

    return count_tokens


class LongestMatchAutomaton:
    """A vocabulary trie with the failure links of Song et al., "Fast WordPiece Tokenization".

    When a node has no edge for the next character, greedy matching emits tokens from the start of
    the consumed input until the remaining suffix is in the trie again. The node's failure link
    points to that suffix and ``_popped`` holds the number of tokens emitted, so no character is
    read twice.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(token) for token in vocabulary}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _CONTINUATION_ROOT, 1
                else:
                    self._link(parent, char, node)
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of tokens in the word, or 0 if greedy matching fails."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, num_tokens = _WORD_ROOT, 0
        for char in word:
            while char not in edges[node]:
                node, num_tokens = failure[node], num_tokens + popped[node]
                if node is None:
                    return 0
            node = edges[node][char]
        while node != _CONTINUATION_ROOT:
            node, num_tokens = failure[node], num_tokens + popped[node]
            if node is None:
                return 0
        return num_tokens

    def _insert(self, token: str) -> int:
        chars = token.removeprefix(CONTINUATION_PREFIX) or token
        node = _WORD_ROOT if chars == token else _CONTINUATION_ROOT
        for char in chars:
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, parent: int, char: str, node: int) -> None:
        suffix_node = self._failure[parent]
        num_tokens = self._popped[parent]
        while suffix_node is not None and char not in self._edges[suffix_node]:
            suffix_node, num_tokens = (
                self._failure[suffix_node],
                num_tokens + self._popped[suffix_node],
            )
        if suffix_node is not None:
            self._failure[node], self._popped[node] = (
                self._edges[suffix_node][char],
                num_tokens,
            )
