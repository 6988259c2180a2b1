"""Tests for the classifier solver's preconditioner (an inverse Hessian approximation)."""

import numpy as np
import pytest

from tabtrail.classifier.scaling import link_bigram_terms, build_preconditioner


def test_bigram_is_linked_only_if_both_unigrams_are_in_vocabulary():
    terms = link_bigram_terms(["aa", "aa aa", "aa bb", "aa zz", "bb"], [1, 2, 2, 2, 1])
    assert list(zip(terms.pairs, terms.firsts, terms.seconds)) == [(2, 1, 1), (3, 1, 5)]


@pytest.mark.parametrize(
    "vocabulary", [[], ["aa"], ["aa", "aa aa", "aa bb", "aa zz", "bb"]]
)
@pytest.mark.parametrize("curvature", [0, 1, 1e6])
def test_preconditioner_is_symmetric_positive_definite(vocabulary, curvature):
    rng = np.random.default_rng(0)
    num_params = len(vocabulary) + 1
    terms = link_bigram_terms(vocabulary, 1 + 5 * rng.random(num_params - 1))
    curvature_stats = curvature * rng.random((2, 1, num_params)).repeat(
        num_params, axis=1
    )
    inverse_hessian = build_preconditioner(terms, *curvature_stats)(np.eye(num_params))
    assert inverse_hessian == pytest.approx(inverse_hessian.T)
    assert np.linalg.eigvalsh(inverse_hessian).min() > 0
