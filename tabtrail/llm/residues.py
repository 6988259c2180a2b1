"""Exact inner products of integer vectors using float32 matrix multiplication.

A float32 represents integers exactly only up to 2**24, which inner products of quantised
embeddings quickly exceed. Arithmetic modulo a small prime stays within that range, so the matrices
are multiplied once per prime and each score is reconstructed from its residues using the Chinese
remainder theorem.
"""

import math
from collections.abc import Sequence

import numpy as np

# The nine largest primes below 256. Their product exceeds 2**64.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# Residues are at most 125 in magnitude, so a sum of this many products stays below 2**23.
_TERMS_PER_BATCH = 512


def select_primes(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """Return the fewest ``PRIMES`` needed to reconstruct any inner product of left and right rows."""
    max_norms = [
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    ]
    # Cauchy-Schwarz bound, with a margin for rounding error in the norms.
    bound = math.prod(max_norms) * (1 + 1e-9)
    if not bound < 2**63:
        raise OverflowError("scores may not fit in 64 bits; use a smaller scale")
    n_primes = next(
        n for n in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:n]) > 2 * bound
    )
    return PRIMES[:n_primes]


def compute_residues(vectors: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """Return the zero-centered residues of integer ``vectors``, one float32 matrix per prime."""
    return np.stack(
        [_reduce_centered(np.fmod(vectors, p).astype(np.float32), p) for p in primes]
    )


def compute_exact_scores(
    left: np.ndarray, right: np.ndarray, primes: Sequence[int]
) -> np.ndarray:
    """Return all pairwise inner products as int64, given both sides' :func:`compute_residues`.

    Garner's algorithm computes each score's mixed-radix digits, with the primes as radices. The
    digits are centered on zero, so negative scores keep their sign.
    """
    digits = []
    for prime, left_residues, right_residues in zip(primes, left, right):
        digit = _modular_matmul(left_residues, right_residues, prime)
        for prev_prime, prev_digit in zip(primes, digits):
            digit -= prev_digit
            digit *= pow(prev_prime, -1, prime)
            _reduce_centered(digit, prime)
        digits.append(digit)
    scores = digits.pop().astype(np.int64)
    while digits:
        scores *= primes[len(digits) - 1]
        scores += digits.pop().astype(np.int8)
    return scores


def _modular_matmul(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, left.shape[1], _TERMS_PER_BATCH):
        terms = slice(start, start + _TERMS_PER_BATCH)
        total += left[:, terms] @ right[:, terms].T
        _reduce_centered(total, prime)
    return total


def _reduce_centered(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce modulo ``prime`` in place. Below 2**23, float32 quotients always round correctly."""
    multiples = np.rint(values / prime)
    multiples *= prime
    values -= multiples
    return values
