"""Preconditioner that cheaply approximates the inverse Hessian, so L-BFGS converges in few passes.

A frequent unigram nearly always occurs within an in-vocabulary bigram. Weight can then shift between
the unigram and its bigrams with almost no change in scores, so only the L2 penalty contributes
curvature in that direction. With diagonal preconditioning, steps in that direction would shrink as
a site's row count grows.

Instead, a unigram's weight is split into one component for the bigrams it starts and one for those
it ends. A bigram's curvature applies to its own weight plus those two components, and a unigram
keeps only the curvature of its occurrences outside in-vocabulary bigrams. Eliminating the bigrams
from this system leaves two equations per unigram. Parameter and gradient arrays have one row per
label, with the intercept first.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np


class TermStructure(NamedTuple):
    """Per-column ``idf``, plus the column indices of bigrams (``pairs``) and their two unigrams."""

    idf: np.ndarray
    pairs: np.ndarray
    firsts: np.ndarray
    seconds: np.ndarray


def link_bigram_terms(vocabulary: Sequence[str], idf: Sequence[float]) -> TermStructure:
    """Map bigrams to their unigrams. A bigram with an out-of-vocabulary word counts as a unigram."""
    term_to_column = {term: column for column, term in enumerate(vocabulary, 1)}
    links = [
        (column, *map(term_to_column.get, term.split(" ")))
        for term, column in term_to_column.items()
    ]
    bigram_links = [link for link in links if len(link) == 3 and all(link)]
    return TermStructure(
        np.array([1, *idf], np.float32),
        *np.array(bigram_links, np.int32).reshape(-1, 3).T
    )


def build_preconditioner(
    terms: TermStructure, hessian_first_row: np.ndarray, hessian_diagonal: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a positive definite map from gradients to steps, using parts of the log loss Hessian."""
    idf, (bigrams, *unigram_indices) = terms.idf.astype(float), terms[1:]
    intercept_curvature = np.maximum(hessian_first_row[:, :1], 1)
    means = hessian_first_row / intercept_curvature
    # With the IDF divided out, a unigram has the same feature value as the bigram that contains it.
    occurrences = hessian_first_row / idf
    curvature = hessian_diagonal / idf**2
    penalty = 1 / idf**2
    bigram_curvature = curvature[:, bigrams] + penalty[bigrams]
    coupling = curvature[:, bigrams] / bigram_curvature

    def sum_by_unigram(unigrams: np.ndarray, bigram_values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(unigrams, row, len(idf)) for row in bigram_values])

    def compute_component_curvature(unigrams: np.ndarray) -> np.ndarray:
        bigram_fraction = sum_by_unigram(
            unigrams, occurrences[:, bigrams]
        ) / np.maximum(occurrences, 1e-30)
        standalone_curvature = np.maximum(
            curvature * (1 - bigram_fraction), 1e-6 * penalty
        )
        return standalone_curvature + sum_by_unigram(
            unigrams, coupling * penalty[bigrams]
        )

    first_curvature, second_curvature = map(
        compute_component_curvature, unigram_indices
    )
    determinant = first_curvature * second_curvature + penalty * (
        first_curvature + second_curvature
    )

    def precondition(gradients: np.ndarray) -> np.ndarray:
        # Mean-centring each term decouples it from the intercept.
        centred = (gradients - means * gradients[:, :1]) / idf
        centred[:, 0] = 0
        first_rhs, second_rhs = (
            centred - sum_by_unigram(unigrams, coupling * centred[:, bigrams])
            for unigrams in unigram_indices
        )
        first_steps = (
            second_curvature * first_rhs + penalty * (first_rhs - second_rhs)
        ) / determinant
        second_steps = (
            first_curvature * second_rhs + penalty * (second_rhs - first_rhs)
        ) / determinant
        steps = first_steps + second_steps
        unigram_steps = first_steps[:, terms.firsts] + second_steps[:, terms.seconds]
        steps[:, bigrams] = (
            centred[:, bigrams] / bigram_curvature - coupling * unigram_steps
        )
        steps /= idf
        steps[:, :1] = gradients[:, :1] / intercept_curvature - rowwise_dot(
            means, steps
        )
        return steps

    return precondition


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return row-wise dot products as a column vector.

    Avoids BLAS, whose threads would compete with other tasks for CPU.
    """
    return np.einsum("ij,ij->i", left, right)[:, None]
