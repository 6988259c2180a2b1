"""Logistic regression for a block of labels at once, for single-task or distributed training.

The objective is half the squared L2 norm of the weights plus the summed log loss. A *point* is a
parameter vector: the unregularized intercept followed by the weights. A block has one row per point.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tabtrail.classifier.scaling import (
    TermStructure,
    rowwise_dot,
    link_bigram_terms,
    build_preconditioner,
)

MAX_ITERATIONS = 1_000

_GRADIENT_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10
_MAX_BACKTRACKING_STEPS = 20

# At this many rows or more, frequent terms contribute far more curvature than the L2 penalty, so
# without preconditioning the iteration count would grow with the size of the site.
_ROWS_TO_RESCALE = 10_000

# Curvature is computed on each of the first N passes, then on every Nth pass.
_RESCALING_PASSES = 8


class SparseDesignMatrix:
    """A sparse matrix built from COO entries sorted by row, with an intercept column prepended."""

    def __init__(
        self,
        row_indices: np.ndarray,
        col_indices: np.ndarray,
        values: np.ndarray,
        num_rows: int,
    ):
        row_offsets = np.searchsorted(row_indices, np.arange(num_rows))
        self._starts = row_offsets + np.arange(num_rows)
        self._column = np.insert(col_indices + 1, row_offsets, 0)
        self._value = np.insert(values, row_offsets, 1)
        self._lengths = np.diff(self._starts, append=len(self._value))
        self.cells = len(self._value)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Compute the dot product of every point with every row in one sparse multiplication."""
        products = points.take(self._column, axis=1)
        products *= self._value
        return np.add.reduceat(products, self._starts, axis=1)

    def log_loss(
        self,
        copies: np.ndarray,
        targets: np.ndarray,
        points: np.ndarray,
        curvature: bool = False,
    ) -> np.ndarray:
        """Return the log loss followed by its gradient for each point.

        Rows are weighted by ``copies``, and results are additive across rows. If ``curvature`` is
        set, the first row and the diagonal of the Hessian are appended.
        """
        scores, bin_indices = self.scores(points), self._column
        if len(points) > 1:
            bin_indices = (
                bin_indices + points.shape[1] * np.arange(len(points))[:, None]
            ).ravel()

        def sum_by_column(row_weights: np.ndarray, values: np.ndarray) -> np.ndarray:
            entries = row_weights.repeat(self._lengths, axis=1)
            entries *= values
            return np.bincount(bin_indices, entries.ravel(), points.size).reshape(
                points.shape
            )

        losses = (
            np.log1p(np.exp(-np.abs(scores))) + np.maximum(scores, 0) - targets * scores
        )
        probabilities = 0.5 + 0.5 * np.tanh(scores / 2)
        residuals = copies * (probabilities - targets)
        sums = [(copies * losses).sum(axis=1), sum_by_column(residuals, self._value)]
        if curvature:
            hessian_weights = copies * probabilities * (1 - probabilities)
            sums += [
                sum_by_column(hessian_weights, self._value),
                sum_by_column(hessian_weights, self._value**2),
            ]
        return np.column_stack(sums)


class LabelProblem(NamedTuple):
    """One label to fit, with its site's row count and vocabulary size (``terms``)."""

    domain: str
    label: str
    training_rows: int
    positive_rows: int
    terms: int


class LbfgsOptimizer:
    """Batched L-BFGS that optimizes labels in lockstep and can be pickled between iterations.

    ``waiting`` holds the indices of the labels whose log losses must be evaluated at ``trials``.
    Once it is empty, ``fits`` is complete. A label that is positive for every row gets no weights.

    For sites with many rows, steps are preconditioned using the measured curvature and the
    ``links`` between bigrams and their unigrams. This changes the optimization path, but not the
    minimum or the convergence criterion.
    """

    def __init__(
        self,
        problems: Sequence[LabelProblem],
        history_size: int = _LBFGS_HISTORY_SIZE,
        links: TermStructure | None = None,
    ):
        self.fits = [problem._asdict() for problem in problems]
        row_counts, positive_counts, vocab_sizes = np.array(
            [problem[2:] for problem in problems]
        ).T
        active_labels = np.flatnonzero(positive_counts < row_counts)
        positive_rate = positive_counts[active_labels] / row_counts[active_labels]
        self._point = np.zeros((len(active_labels), vocab_sizes.max() + 1))
        self._point[:, 0] = np.log(positive_rate / (1 - positive_rate))
        # Every row contributes to the intercept's gradient, so scale its steps by inverse curvature.
        self._scale = 1 / (
            row_counts[active_labels] * positive_rate * (1 - positive_rate)
        )
        self._curvature = None
        self._rescales = row_counts.max() >= _ROWS_TO_RESCALE
        self._links = links or link_bigram_terms([], np.ones(vocab_sizes.max()))
        self._memory = []
        self._remembered_steps = history_size
        self._here = None
        self._passes = 0
        self._steps = 0
        self._cuts = 0
        self.waiting, self.trials = active_labels, self._point

    def __getstate__(self) -> dict:
        """Downcast the history and curvature, which only affect the search direction."""
        return self.__dict__ | {
            "_memory": [
                (*map(_to_half_precision, pair), step_curvature)
                for *pair, step_curvature in self._memory
            ],
            "_curvature": (
                None if self._curvature is None else np.float32(self._curvature)
            ),
        }

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._memory = [
            (*(values * scale for values, scale in pair), step_curvature)
            for *pair, step_curvature in self._memory
        ]

    @property
    def wants_curvature(self) -> bool:
        """Whether the next log loss evaluation should include curvature."""
        is_due = (
            self._passes < _RESCALING_PASSES or self._passes % _RESCALING_PASSES == 0
        )
        return bool(self._rescales and is_due)

    def advance(self, log_losses: np.ndarray) -> None:
        """Accept the trial points, or backtrack on those that fail the Armijo condition."""
        trial_eval, curvature = np.hsplit(log_losses, [1 + self.trials.shape[1]])
        weights = self.trials[:, 1:]
        current_eval = self._here
        self._passes += 1
        trial_eval[:, :1] += rowwise_dot(weights, weights) / 2
        trial_eval[:, 2:] += weights
        if current_eval is not None:
            step = self.trials - self._point
            grad_delta = trial_eval[:, 1:] - current_eval[:, 1:]
            needs_backtrack = trial_eval[:, :1] > current_eval[:, :1] * (
                1 + 1e-12
            ) + 1e-4 * rowwise_dot(current_eval[:, 1:], step)
            if needs_backtrack.any() and self._cuts < _MAX_BACKTRACKING_STEPS:
                self.trials = np.where(
                    needs_backtrack, self._point + step / 4, self.trials
                )
                self._cuts += 1
                return
            history_entry = step, grad_delta, rowwise_dot(step, grad_delta)
            self._memory = [*self._memory, history_entry][-self._remembered_steps :]
        self._point, self._here, self._cuts = self.trials, trial_eval, 0
        if curvature.size:
            self._curvature = curvature
        self._settle()
        if len(self.waiting):
            self.trials = self._point + _compute_search_direction(
                self._here[:, 1:], self._memory, self._scaling()
            )
        self._steps += 1

    def _scaling(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that multiplies gradients by an approximate inverse Hessian."""
        if self._curvature is None:
            return lambda gradients: np.column_stack(
                [self._scale * gradients[:, 0], gradients[:, 1:]]
            )
        return build_preconditioner(self._links, *np.hsplit(self._curvature, 2))

    def _settle(self) -> None:
        """Record the results of finished labels and remove them from the active set."""
        is_active = np.abs(self._here[:, 1:]).max(axis=1) >= _GRADIENT_TOLERANCE
        is_active &= self._steps < MAX_ITERATIONS
        is_active &= self._memory[-1][2][:, 0] > 0 if self._memory else True
        for index in np.flatnonzero(~is_active):
            fit = self.fits[self.waiting[index]]
            solution = self._point[index]
            weights = solution[1 : fit["terms"] + 1]
            fit.update(
                intercept=solution[0], weights=weights, objective=self._here[index, 0]
            )
        if not is_active.all():
            arrays = self.waiting, self._point, self._scale, self._here
            self.waiting, self._point, self._scale, self._here = (
                array[is_active] for array in arrays
            )
            self._memory = [
                [array[is_active] for array in entry] for entry in self._memory
            ]
            self._curvature = (
                None if self._curvature is None else self._curvature[is_active]
            )


def _compute_search_direction(
    gradient: np.ndarray, history: list, precondition: Callable
) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_delta, step_curvature in reversed(history):
        alphas.append(rowwise_dot(step, direction) / step_curvature)
        direction -= alphas[-1] * grad_delta
    direction = precondition(direction)
    if history:
        _, grad_delta, step_curvature = history[-1]
        direction *= step_curvature / rowwise_dot(grad_delta, precondition(grad_delta))
    for step, grad_delta, step_curvature in history:
        direction += (
            alphas.pop() - rowwise_dot(grad_delta, direction) / step_curvature
        ) * step
    return direction


def _to_half_precision(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows as float16, with the per-row scale factors that keep them in range."""
    scale = np.abs(rows).max(axis=1, keepdims=True) / 2**15
    return np.float16(rows / scale), scale
