"""Repetition metrics and quality filters for individual documents."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtrail.llm.batches import apply_to_texts, split_words, sum_by_group
from tabtrail.llm.corpus import to_valid_text, with_fields

SYMBOLS = r"[#*$%&|<>]"

# Maximum fraction of characters in duplicate n-grams, keyed by n. From Rae et al.,
# "Scaling Language Models" (2021), table A1.
_NGRAM_MAX_FRACTIONS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_TOTAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionLimits:
    """Maximum fractions of a text's word characters allowed in duplicate lines and n-grams.

    A separator repeated after every word, as in a menu, produces no duplicate n-grams.
    ``symbols_per_word`` limits that kind of repetition.
    """

    line_share: float = 0.20
    ngram_shares: Mapping[int, float] = field(default_factory=_NGRAM_MAX_FRACTIONS.copy)
    symbols_per_word: float = 0.1


def with_repetition_metrics(
    docs: DataFrame, limits: RepetitionLimits | None = None
) -> DataFrame:
    """Add repetition metrics for each text, and list the limits it exceeds in ``failed_rules``.

    Words are split on ASCII whitespace and lines on ``\\n``. Character counts include only the
    code points in words. The metrics are:

    - ``n_words``, ``word_chars`` and ``n_symbols`` (characters matching ``SYMBOLS``);
    - ``n_dup_lines`` and ``dup_line_chars``: non-blank lines that duplicate an earlier line;
    - ``repeated_ngram_words``: for each n, the words in n-grams that occur at least twice,
      including the first occurrence;
    - ``dup_ngram_chars``: for each n, the characters in n-grams that duplicate an earlier one.

    Words in overlapping n-grams are counted once. A null or blank text gets zero for every metric
    and passes all rules. A fraction equal to its limit also passes.
    """
    limits = limits or RepetitionLimits()
    lengths = sorted(limits.ngram_shares)
    if not lengths or lengths[0] < 1:
        raise ValueError("limits need one or more positive n-gram lengths")
    ngram_columns = ("repeated_ngram_words", "dup_ngram_chars")
    schema = ", ".join(
        [
            *(f"{n} long" for n in _TOTAL_COLUMNS),
            *(f"{n} array<long>" for n in ngram_columns),
        ]
    )
    metrics = apply_to_texts(
        to_valid_text(), schema, lambda: partial(measure, lengths=lengths)
    )
    return (
        with_fields(docs, metrics)
        .withColumns(
            {name: F.map_from_arrays(F.lit(lengths), name) for name in ngram_columns}
        )
        .withColumn("failed_rules", _failed_rules(limits))
    )


def _failed_rules(limits: RepetitionLimits) -> Column:
    violations = {
        "duplicate_lines": F.try_divide("dup_line_chars", "word_chars")
        > limits.line_share
    }
    for n, max_fraction in sorted(limits.ngram_shares.items()):
        dup_fraction = F.try_divide(F.col("dup_ngram_chars")[n], "word_chars")
        violations[f"duplicate_{n}_grams"] = dup_fraction > max_fraction
    violations["symbols"] = (
        F.try_divide("n_symbols", "n_words") > limits.symbols_per_word
    )
    return F.array_compact(
        F.array(
            *[F.when(is_violated, name) for name, is_violated in violations.items()]
        )
    )


def measure(texts: pa.Array, lengths: Collection[int]) -> list:
    """Compute the :func:`with_repetition_metrics` values for a batch, one sequence per metric."""
    n_texts = len(texts)
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    line_to_text = pc.list_parent_indices(lines_per_text).to_numpy()
    vocabulary, word_ids, word_to_line = split_words(lines)
    word_to_text = line_to_text[word_to_line]
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    char_offsets = np.concatenate([[0], np.cumsum(word_lengths, dtype=np.int64)])

    line_chars = sum_by_group(word_to_line, word_lengths, len(lines))
    line_keys = _hash_ids_per_text(
        line_to_text, pc.dictionary_encode(lines).indices.to_numpy()
    )
    is_dup_line = _flag_duplicates(line_keys)[1] & (line_chars > 0)

    repeated_words, dup_chars = [], []
    for n, repeat_starts, dup_starts in _iter_repeated_ngrams(
        _hash_ids_per_text(word_to_text, word_ids), lengths
    ):
        repeated_words.append(
            sum_by_group(
                word_to_text[repeat_starts],
                _ngram_ends(repeat_starts, n) - repeat_starts,
                n_texts,
            )
        )
        covered_chars = (
            char_offsets[_ngram_ends(dup_starts, n)] - char_offsets[dup_starts]
        )
        dup_chars.append(sum_by_group(word_to_text[dup_starts], covered_chars, n_texts))

    return [
        sum_by_group(word_to_text, None, n_texts),
        sum_by_group(line_to_text, line_chars, n_texts),
        pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
        sum_by_group(line_to_text[is_dup_line], None, n_texts),
        sum_by_group(line_to_text[is_dup_line], line_chars[is_dup_line], n_texts),
        np.transpose(repeated_words).tolist(),
        np.transpose(dup_chars).tolist(),
    ]


def _hash_ids_per_text(text_indices: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Hash each (text index, id) pair to a well-mixed, collision-free 64-bit key."""
    keys = ((text_indices + 1) << 32 | ids).astype(np.uint64)
    for _ in range(2):
        keys *= _HASH_BASE
        keys ^= keys >> np.uint64(32)
    return keys


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash occurs more than once, and whether it occurs earlier."""
    # Dictionary codes are assigned in order of first appearance.
    codes = pc.dictionary_encode(pa.array(hashes)).indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return np.bincount(codes)[codes] > 1, ~is_first


def _iter_repeated_ngrams(
    keys: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with the start positions of repeated n-grams, with and without first occurrences.

    Each n-gram's rolling hash extends the hash of its (n-1)-word prefix. A unique n-gram cannot be
    the prefix of a longer repeat, so it is pruned.
    """
    starts = np.arange(len(keys))
    hashes = np.zeros(len(keys), np.uint64)
    for n in range(1, max(lengths) + 1):
        starts = starts[: np.searchsorted(starts, len(keys) - n, "right")]
        hashes = hashes[: len(starts)] * _HASH_BASE + keys[starts + n - 1]
        if n in lengths:
            is_repeated, seen_before = _flag_duplicates(hashes)
            yield n, starts[is_repeated], starts[seen_before]
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]


def _ngram_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return each n-gram's end position, clipped to the next start to avoid overlaps."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
