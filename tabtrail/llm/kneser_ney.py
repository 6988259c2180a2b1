"""Interpolated Kneser-Ney bigram language models for non-toxic and toxic text.

If trained independently, the two models would differ mostly by sampling noise: the rare words and
topic mix of each sample. Summed over a document, that noise outweighs the few informative words.
Both models therefore start from pooled counts, and an n-gram gets class-specific weights only if
its document frequency is significantly skewed toward one class.

With pooled counts n, class weights w and a discount of 1, the model for class c is::

    P(b | a) = ((n(a b) - 1) w(a b) + followers(a) P(b)) / total(a)
    P(b)     = ((predecessors(b) - 1) + words / UNSEEN_VOCABULARY_SIZE) w(b) / total

where ``followers`` and ``predecessors`` count distinct words, and the totals normalize each
distribution to sum to 1. Singletons are discounted to zero, so they need not be stored.

Most forms of an inflected or compound word are too rare to learn from, so a long word is emitted
as two tokens: its stem, then the full word. An unseen form still benefits from its stem's counts,
and the (stem, word) bigram distinguishes frequent words that only share a prefix.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabtrail.llm.hashing import find, encode_letters, hash_ranges, build_hash_table

# Size of the open vocabulary for the lowest-order uniform distribution.
UNSEEN_VOCABULARY_SIZE = 1e6

# Stems are fixed-length prefixes, which keeps stemming language-independent.
STEM_LENGTH = 5

# Start-of-text token, used as the context of the first word.
_TEXT_START = 0

# Bigrams need this multiple of the unigram threshold, as whole passages repeat across documents.
_BIGRAM_EVIDENCE_THRESHOLD = 3

# Score in batches to bound memory use regardless of text length.
_WORDS_PER_BATCH = 1 << 15


class Bigrams(NamedTuple):
    """Parallel arrays of each token's preceding token, own 32-bit hash and text index."""

    before: np.ndarray
    word: np.ndarray
    text: np.ndarray


def extract_bigrams(texts: pa.Array, with_stems: bool = True) -> Bigrams:
    """Return bigrams of lowercase alphanumeric tokens, optionally with stems before long words."""
    letters = encode_letters(" ".join(["", *texts.to_pylist(), ""]))
    starts, ends = (np.flatnonzero(np.diff(letters != 0)) + 1).reshape(-1, 2).T
    tokens_per_word = 1 + (with_stems & (ends - starts > STEM_LENGTH))
    starts = np.repeat(starts, tokens_per_word)
    ends = np.repeat(ends, tokens_per_word)
    stem_idx = np.flatnonzero(starts[:-1] == starts[1:])
    ends[stem_idx] = starts[stem_idx] + STEM_LENGTH
    word = hash_ranges(letters, starts, ends)
    # Invert stem hashes so that a stem does not collide with a short word of the same spelling.
    word[stem_idx] = ~word[stem_idx]

    text_ends = np.cumsum(pc.utf8_length(texts).to_numpy() + 1)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_ends), prepend=0)
    )
    prev_word = np.where(
        np.diff(text_idx, prepend=-1) == 0, np.roll(word, 1), _TEXT_START
    )
    return Bigrams(prev_word, word, text_idx)


def bigram_keys(prev_word: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Pack each pair of 32-bit word hashes into one 64-bit key."""
    return prev_word.astype(np.int64) << 32 | word.view(np.uint32)


class ClassModels(NamedTuple):
    """Both models. Tables have non-toxic and toxic columns, and a final row for unseen n-grams."""

    words: np.ndarray
    word_slots: np.ndarray
    word_probability: np.ndarray
    backoff_share: np.ndarray
    pairs: np.ndarray
    pair_slots: np.ndarray
    pair_probability: np.ndarray

    def log_likelihoods(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's token count, non-toxic log-likelihood and toxic log-likelihood."""
        prev_word, word, text_idx = extract_bigrams(texts)
        sums = np.zeros((2, len(texts)))
        for start in range(0, len(word), _WORDS_PER_BATCH):
            batch = slice(start, start + _WORDS_PER_BATCH)
            log_probs = np.log(self.probabilities(prev_word[batch], word[batch]))
            for class_sums, class_log_probs in zip(sums, log_probs.T):
                np.add.at(class_sums, text_idx[batch], class_log_probs)
        return np.bincount(text_idx, minlength=len(texts)), *sums

    def probabilities(self, prev_word: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return P(word | prev_word) for each bigram, with one column per class."""
        prev_idx, word_idx = (
            find(self.words, self.word_slots, hashes) for hashes in (prev_word, word)
        )
        pair_idx = find(self.pairs, self.pair_slots, bigram_keys(prev_word, word))
        lower_order = self.word_probability.take(word_idx, axis=0).astype(np.float64)
        backoff_prob = self.backoff_share.take(prev_idx, axis=0) * lower_order
        return self.pair_probability.take(pair_idx, axis=0) + backoff_prob


def estimate_models(
    words: pa.Table, pairs: pa.Table, totals: dict[str, int]
) -> ClassModels:
    """Estimate both models from the counts of words and bigrams seen more than once.

    ``words`` has columns ``word``, ``predecessors`` and ``followers``; ``pairs`` has ``before``,
    ``word`` and ``count``. Both have the document frequencies ``docs`` and ``toxic_docs``.
    ``totals`` has the number of ``words`` and the sums of their other columns, including rare words.
    """
    words = words.sort_by("word")
    vocab = words["word"].to_numpy()
    word_stats = {
        name: np.append(words[name].to_numpy(), 0) for name in words.column_names
    }
    pair_stats = {name: pairs[name].to_numpy() for name in pairs.column_names}
    word_slots = build_hash_table(vocab)
    prev_idx, word_idx = (
        find(vocab, word_slots, pair_stats[name]) for name in ("before", "word")
    )

    toxic_prior = (totals["toxic_docs"] + 1) / (totals["docs"] + 2)
    priors = np.array([[1 - toxic_prior, toxic_prior]])
    word_weights = _compute_class_weights(word_stats, priors, 1)
    # In a known bigram, the second word contributes only the evidence it adds to the first.
    posterior = _normalize_rows(priors * word_weights[prev_idx])
    expected = _normalize_rows(posterior * word_weights[word_idx])
    pair_weights = (
        expected
        / posterior
        * _compute_class_weights(pair_stats, expected, _BIGRAM_EVIDENCE_THRESHOLD)
    )

    discount_mass = totals["words"] + 1
    pooled_mass = (
        np.maximum(word_stats["predecessors"] - 1, 0)[:, None]
        + discount_mass / UNSEEN_VOCABULARY_SIZE
    )
    normalizer = (
        totals["predecessors"] + 1 + (pooled_mass * (word_weights - 1)).sum(axis=0)
    )

    pair_mass = (pair_stats["count"] - 1)[:, None] * pair_weights
    backoff_mass = np.maximum(word_stats["followers"], 1)[:, None]
    retained_mass = np.stack(
        [np.bincount(prev_idx, mass, len(backoff_mass)) for mass in pair_mass.T], axis=1
    )

    keys = bigram_keys(pair_stats["before"], pair_stats["word"])
    order = np.argsort(keys)
    return ClassModels(
        words=vocab,
        word_slots=word_slots,
        word_probability=(pooled_mass * word_weights / normalizer).astype(np.float32),
        backoff_share=(backoff_mass / (retained_mass + backoff_mass)).astype(
            np.float32
        ),
        pairs=keys[order],
        pair_slots=build_hash_table(keys[order]),
        pair_probability=np.vstack(
            [(pair_mass / (retained_mass + backoff_mass)[prev_idx])[order], [0, 0]],
            dtype=np.float32,
        ),
    )


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _compute_class_weights(
    counts: dict[str, np.ndarray], expected: np.ndarray, threshold: float
) -> np.ndarray:
    """Return each class's smoothed ratio of observed to ``expected`` document share per n-gram.

    Weights are 1 unless the log-likelihood ratio reaches ``threshold`` times log(number of
    n-grams). That logarithm approximates the largest value expected by chance across all n-grams.
    """
    doc_freq = counts["docs"][:, None]
    observed = np.stack(
        [counts["docs"] - counts["toxic_docs"], counts["toxic_docs"]], axis=1
    )
    log_ratio = (
        observed
        * np.log(np.maximum(observed, 1) / (np.maximum(doc_freq, 1) * expected))
    ).sum(axis=1)
    is_significant = log_ratio >= threshold * np.log(len(doc_freq) + 1)
    return np.where(
        is_significant[:, None], (observed + expected) / (doc_freq + 1) / expected, 1
    )
