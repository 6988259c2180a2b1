"""Reference implementation of the per-site classifier using dense linear algebra."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import groupby, pairwise
from unicodedata import category

import numpy as np

# A label scoring this close to the decision boundary (zero) may or may not be predicted.
_DECISION_TOLERANCE = 1e-3


def extract_terms(title: str) -> list[str]:
    """Tokenize a title into lowercase unigrams and bigrams."""
    runs = groupby(title.lower(), lambda char: char == "_" or category(char)[0] in "LN")
    words = [word for is_word, run in runs if len(word := "".join(run)) > 1 and is_word]
    return words + [" ".join(pair) for pair in pairwise(words)]


class ReferenceClassifier:
    """One-vs-rest logistic regression on TF-IDF features, fitted to convergence."""

    def __init__(self, examples: list[tuple[str, set[str]]]):
        self.rows = len(examples)
        doc_freq = Counter(
            term for title, _ in examples for term in set(extract_terms(title))
        )
        self.idf = {
            term: math.log((1 + self.rows) / (1 + n)) + 1
            for term, n in doc_freq.items()
        }
        self.index = {term: index for index, term in enumerate(self.idf)}
        self.positives = Counter(label for _, labels in examples for label in labels)
        features = np.array([self.vector(title) for title, _ in examples])
        # The weights lie in the row space, which has far fewer dimensions than the vocabulary.
        basis = np.linalg.qr(features.T)[0]
        reduced_features = features @ basis
        self.fits = {}
        for label, count in self.positives.items():
            if count < self.rows:
                params, objective = _fit_newton(
                    reduced_features,
                    np.array([label in labels for _, labels in examples]),
                )
                self.fits[label] = (basis @ params[:-1], params[-1], objective)

    def vector(self, title: str) -> np.ndarray:
        """Return the title's L2-normalized TF-IDF vector."""
        vector = np.zeros(len(self.idf))
        for term in extract_terms(title):
            if term in self.idf:
                vector[self.index[term]] += self.idf[term]
        return vector / (np.linalg.norm(vector) or 1)

    def bounds(self, title: str | None) -> tuple[set[str], set[str]]:
        """Return the required and allowed labels for a title, given the decision tolerance."""
        if not title:
            return {"None"}, {"None"}
        vector = self.vector(title)
        scores = dict.fromkeys(self.positives, math.inf)
        scores.update(
            {label: vector @ fit[0] + fit[1] for label, fit in self.fits.items()}
        )
        return tuple(
            {label for label, score in scores.items() if score > threshold}
            for threshold in (_DECISION_TOLERANCE, -_DECISION_TOLERANCE)
        )

    def allows(self, title: str | None, topics: list[str]) -> bool:
        """Return whether ``topics`` is a valid prediction for the title."""
        required, allowed = self.bounds(title)
        return required <= set(topics) <= allowed and topics == sorted(set(topics))


def fit_reference_classifiers(
    label_rows: Iterable[dict],
) -> dict[str, ReferenceClassifier]:
    """Fit a classifier for each site that has at least one row with a title and a label."""
    examples_by_domain = defaultdict(list)
    for row in label_rows:
        if row["title"] is not None and (topics := set(row["topics"]) - {None}):
            examples_by_domain[row["domain"]].append((row["title"], topics))
    return {
        domain: ReferenceClassifier(examples)
        for domain, examples in examples_by_domain.items()
    }


def _fit_newton(features: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, float]:
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.ones(features.shape[1]), 0)
    params = np.zeros(design_matrix.shape[1])
    while True:
        probs = 1 / (1 + np.exp(-design_matrix @ params))
        gradient = penalty * params + design_matrix.T @ (probs - target)
        if np.abs(gradient).max() < 1e-9:
            loss = np.logaddexp(
                0, np.where(target, -1, 1) * (design_matrix @ params)
            ).sum()
            return params, float(params @ (penalty * params) / 2 + loss)
        params -= np.linalg.solve(
            np.diag(penalty) + design_matrix.T * (probs * (1 - probs)) @ design_matrix,
            gradient,
        )
