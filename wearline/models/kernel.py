"""Support-vector regression with an RBF kernel, solved in the primal so that its cost is linear in the row count.

The kernel is approximated by its projection on a few landmark rows (the Nyström method). They are selected greedily from
all rows until every row's kernel residual is negligible. The ε-insensitive loss is then minimised by
iteratively reweighted least squares, whose normal equations can be summed across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np

from wearline.models.arrays import squared_distances
from wearline.models.passes import (
    FitCoroutine,
    FitResult,
    Learner,
    Predictor,
    AggregateRequest,
)
from wearline.models.readings import TargetProfile, TargetBlock

KERNEL_SUM = "kernel_sum"

# Stop iterating once predictions change by less than this fraction of the typical error.
_CONVERGENCE_TOLERANCE = 1e-4
_ROW_BATCH_SIZE = 1024
# With few landmarks, an iteration uses larger batches of about this many (row, landmark) pairs.
_PAIR_BATCH_SIZE = 49_152


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * squared_distances(points, landmarks))


@dataclass(frozen=True)
class _KernelProjection:
    """A landmark-based feature map whose dot products approximate the kernel."""

    gamma: float
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def onto(cls, landmarks: np.ndarray, gamma: float) -> _KernelProjection:
        return cls(
            gamma,
            landmarks,
            np.linalg.inv(
                np.linalg.cholesky(_rbf_kernel(landmarks, landmarks, gamma))
            ).T,
        )

    def of(self, points: np.ndarray) -> np.ndarray:
        return _rbf_kernel(points, self.landmarks, self.gamma) @ self.whitening

    def columns_of(self, points: np.ndarray) -> np.ndarray:
        """Project as ``of`` does, with one point per column, and append a constant 1 for the intercept.

        One matrix product computes all distances. Points are centred on the landmarks to limit cancellation error.
        """
        centre, coefficients = self._expansion
        expanded = np.ones((len(points) + 2, points.shape[1]))
        features = np.ones((len(coefficients) + 1, points.shape[1]))
        offsets = np.subtract(points, centre[:, None], out=expanded[:-2])
        np.einsum("ij,ij->j", offsets, offsets, out=expanded[-2])
        exponents = coefficients @ expanded
        np.matmul(self.whitening.T, np.exp(exponents, out=exponents), out=features[:-1])
        return features

    @cached_property
    def _expansion(self) -> tuple[np.ndarray, np.ndarray]:
        """The centre, and each landmark's coefficients for a centred point, its squared norm and the constant term."""
        centre = np.median(self.landmarks, axis=0)
        offsets = self.landmarks - centre
        return centre, self.gamma * np.column_stack(
            [2 * offsets, -np.ones(len(offsets)), -(offsets**2).sum(axis=1)]
        )

    def further(
        self, points: np.ndarray, tolerance: float, limit: int
    ) -> tuple[float, np.ndarray]:
        """Return the maximum kernel residual and the additional landmarks selected by pivoted Cholesky."""
        rank = len(self.landmarks)
        factor = np.empty((limit, len(points)))
        pivots = []
        factor[:rank] = self.of(points).T
        residuals = 1 - (factor[:rank] ** 2).sum(axis=0)
        max_residual = residuals.max(initial=0.0)
        while rank < limit and residuals.max(initial=0.0) > tolerance:
            pivots.append(pivot := residuals.argmax())
            residual_row = (
                _rbf_kernel(points[[pivot]], points, self.gamma)[0]
                - factor[:rank, pivot] @ factor[:rank]
            )
            factor[rank] = residual_row / np.sqrt(residuals[pivot])
            residuals = residuals - factor[rank] ** 2
            rank = rank + 1
        return max_residual, points[pivots]


def _iter_batches(
    readings: TargetBlock, n_rows: int = _ROW_BATCH_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(readings.label), n_rows):
        yield readings.values.T[start : start + n_rows], readings.label[
            start : start + n_rows
        ]


def _propose_landmark(
    readings: TargetBlock, state: None, further
) -> tuple[float, np.ndarray]:
    return _merge_proposals(
        *(further(points) for points, _ in _iter_batches(readings)), further=further
    )


def _merge_proposals(
    *proposals: tuple[float, np.ndarray], further
) -> tuple[float, np.ndarray]:
    errors, points = zip(*proposals)
    return max(errors), further(np.vstack(points))[1] if len(points) > 1 else points[0]


def _build_normal_equations(
    readings: TargetBlock,
    state: None,
    projection: _KernelProjection,
    solution: np.ndarray,
    epsilon: float,
    softness: float,
) -> np.ndarray:
    """Return the normal equations of the loss's quadratic upper bound at ``solution``, as an augmented matrix."""
    equations = 0.0
    for points, labels in _iter_batches(
        readings, max(_PAIR_BATCH_SIZE // len(solution), _ROW_BATCH_SIZE)
    ):
        features = projection.columns_of(points.T)
        residuals = labels - solution @ features
        upper_dist, lower_dist = (
            np.maximum(np.abs(residuals - bound), softness)
            for bound in (epsilon, -epsilon)
        )
        sqrt_weights = np.sqrt((1 / upper_dist + 1 / lower_dist) / 2)
        adjusted_labels = labels - epsilon * (lower_dist - upper_dist) / (
            lower_dist + upper_dist
        )
        weighted = np.multiply(features, sqrt_weights, out=features)
        equations = equations + np.column_stack(
            [weighted @ weighted.T, weighted @ (adjusted_labels * sqrt_weights)]
        )
    return equations


def kernel_sum(basis: bytes, weights: np.ndarray) -> Predictor:
    """Return a predictor that computes a weighted sum of RBF kernels. ``basis`` encodes gamma, then the landmarks."""
    decoded = np.frombuffer(basis, "<f8")
    gamma = decoded[0]
    landmarks = decoded[1:].reshape(len(weights), -1)
    return lambda inputs: (_rbf_kernel(inputs, landmarks, gamma) * weights).sum(axis=1)


@dataclass(frozen=True)
class SupportVector(Learner):
    """RBF-kernel regression on unscaled predictors, with gamma = 1 / (predictor count × their joint variance).

    Model diagnostics report the number of ``landmarks`` and ``iterations``, whether it ``converged`` (1 or 0), and
    ``kernel_error``, the maximum kernel approximation error over pairs of training rows. This error is below
    ``kernel_tolerance`` unless ``max_landmarks`` is too low.
    """

    cost: float = 1.0
    epsilon: float = 0.1
    kernel_tolerance: float = 1e-7
    max_landmarks: int = 512
    max_iterations: int = 200

    def learn(self, profile: TargetProfile, task_rows: int) -> FitCoroutine:
        """Select the landmarks, then iterate to convergence. The intercept is not penalised."""
        gamma = (
            1 / (len(profile.edges) * profile.predictor_variance)
            if profile.predictor_variance > 0
            else 1.0
        )
        projection = _KernelProjection.onto(np.empty((0, len(profile.edges))), gamma)
        while True:
            select_landmarks = partial(
                projection.further,
                tolerance=self.kernel_tolerance,
                limit=self.max_landmarks,
            )
            kernel_error, new_landmarks = yield AggregateRequest(
                partial(_propose_landmark, further=select_landmarks),
                partial(_merge_proposals, further=select_landmarks),
            )
            if not len(new_landmarks):
                break
            projection = _KernelProjection.onto(
                np.vstack([projection.landmarks, new_landmarks]), gamma
            )

        abs_label_sum = yield AggregateRequest(
            lambda readings, _: np.abs(readings.label).sum()
        )
        tolerance = _CONVERGENCE_TOLERANCE * (abs_label_sum / profile.n_rows or 1.0)
        penalty = np.diag(np.r_[np.full(len(projection.landmarks), 1 / self.cost), 0.0])
        build_equations = partial(
            _build_normal_equations,
            projection=projection,
            epsilon=self.epsilon,
            softness=10 * tolerance,
        )
        solution, iterations, converged = np.zeros(len(penalty)), 0, False
        while iterations < self.max_iterations and not converged:
            equations = yield AggregateRequest(
                partial(build_equations, solution=solution)
            )
            hessian = equations[:, :-1]
            step = np.linalg.solve(hessian + penalty, equations[:, -1]) - solution
            solution = solution + step
            iterations = iterations + 1
            converged = step @ hessian @ step <= tolerance**2 * hessian[-1, -1]

        fit_stats = {
            "landmarks": len(penalty) - 1,
            "kernel_error": kernel_error,
            "iterations": iterations,
        }
        diagnostics = {
            name: float(value)
            for name, value in {**fit_stats, "converged": converged}.items()
        }
        basis = np.r_[gamma, projection.landmarks.ravel()].astype("<f8").tobytes()
        return FitResult(
            KERNEL_SUM,
            basis,
            projection.whitening @ solution[:-1],
            None,
            False,
            solution[-1],
            diagnostics,
        )
