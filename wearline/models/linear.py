"""Least squares, ridge, lasso and elastic net, for any number of machines in one pass.

All four depend on the data only through counts, means and covariances. Spark aggregates those once for all
targets and candidates, with map-side combining, leaving only a small system to solve per machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from wearline.functions.numeric import quote_identifier
from wearline.models.arrays import from_matrix, to_matrix
from wearline.models.base import Candidate, Models, Task
from wearline.operators.scoring import predict_linear
from wearline.operators.series import Series
from wearline.session import materialize

_MOMENTS_SCHEMA = "n_train bigint, means array<double>, covariances array<double>, lows array<double>, highs array<double>"
# Spark codegen supports up to 100 aggregation buffer fields, which is enough for six columns.
_MAX_COLUMNS_PER_BATCH = 6
# Eigenvalues of a correlation matrix below this are floating-point noise: the predictors are collinear.
_RANK_TOLERANCE = 1e-11
_OPTIMALITY_TOLERANCE = 1e-10
_DESCENT_TOLERANCE = 1e-3
_MAX_ITERATIONS = 20_000
_CONVERGENCE_CHECK_INTERVAL = 10


def _aggregate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce batches of raw rows or partial aggregates to one row of moments (Chan et al.'s parallel algorithm)."""
    count = 0
    means = 0.0
    scatter = 0.0
    mins = np.inf
    maxs = -np.inf
    for batch in filter(len, batches):
        if "covariances" in batch.column_names:
            counts, (partial_means, partial_covs, partial_mins, partial_maxs) = batch[
                "n_train"
            ].to_numpy(), map(to_matrix, batch.columns[1:])
            scatter = scatter + counts @ partial_covs
        else:
            counts = np.ones(len(batch), np.int64)
            partial_means = partial_mins = partial_maxs = np.stack(
                [values.to_numpy() for values in batch.columns]
            ).T
        batch_count = int(counts.sum())
        batch_means = counts @ partial_means / batch_count
        offsets = partial_means - batch_means
        delta = batch_means - means
        between_scatter = (offsets.T * counts) @ offsets + np.outer(delta, delta) * (
            count * batch_count / (count + batch_count)
        )
        count = count + batch_count
        scatter = scatter + between_scatter[np.triu_indices(len(batch_means))]
        means = means + delta * (batch_count / count)
        mins = np.minimum(mins, partial_mins.min(axis=0))
        maxs = np.maximum(maxs, partial_maxs.max(axis=0))
    if count:
        row = {
            "n_train": count,
            "means": means,
            "covariances": scatter / count,
            "lows": mins,
            "highs": maxs,
        }
        yield pa.RecordBatch.from_pylist([row])


def _compute_moments_by_column(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Aggregate the covariance matrix one row at a time to keep the aggregation buffer small enough for codegen."""
    covariances_expr = (
        f"array({', '.join(f'covar_pop(_value, {name})' for name in columns)})"
    )
    moments_expr = f"""struct(_index, count(*) AS n_train, avg(_value) AS means, min(_value) AS lows, max(_value) AS highs,
                       slice({covariances_expr}, _index + 1, {len(columns)}) AS covariances)"""
    return (
        df.selectExpr(
            *keys,
            *columns,
            f"posexplode_outer(array({', '.join(columns)})) AS (_index, _value)",
        )
        .groupBy(*keys, "_index")
        .agg(expr(f"{moments_expr} AS entry"))
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(entry)) AS entries"))
        .selectExpr(
            *keys,
            "entries[0].n_train AS n_train",
            "flatten(entries.covariances) AS covariances",
            *(f"entries.{name}" for name in ("means", "lows", "highs")),
        )
    )


def compute_moments(df: DataFrame, task: Task) -> DataFrame:
    """Compute ``n_train`` and arrays of the means, covariances, minima and maxima of the task's columns per group.

    With grouping keys these are built-in aggregates, so ``df`` may be a streaming DataFrame. Without keys, each
    partition is reduced by matrix products instead, which stays fast for hundreds of column pairs.
    """
    columns = [quote_identifier(name) for name in task.columns]
    if not task.keys:
        values_df = df.selectExpr(
            *(f"{name} AS _{index}" for index, name in enumerate(columns))
        )
        partition_moments_df = values_df.mapInArrow(_aggregate_moments, _MOMENTS_SCHEMA)
        return partition_moments_df.repartition(1).mapInArrow(
            _aggregate_moments, _MOMENTS_SCHEMA
        )
    if len(columns) > _MAX_COLUMNS_PER_BATCH and not df.isStreaming:
        return _compute_moments_by_column(df, task.keys, columns)
    pairs = combinations_with_replacement(columns, 2)
    moment_exprs = {
        "means": (f"sum({name}) / count(*)" for name in columns),
        "covariances": (
            f"var_pop({a})" if a == b else f"covar_pop({a}, {b})" for a, b in pairs
        ),
        "lows": (f"min({name})" for name in columns),
        "highs": (f"max({name})" for name in columns),
    }
    aggregates = (
        expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in moment_exprs.items()
    )
    return df.groupBy(*task.keys).agg(expr("count(*) AS n_train"), *aggregates)


def _solve_min_norm(gram: np.ndarray, cov_xy: np.ndarray) -> np.ndarray:
    """Solve stacked systems ``gram @ w = cov_xy``, returning the minimum-norm solution for rank-deficient ones.

    The rank is computed from the correlation matrix so that it does not depend on the sensors' units.
    """
    std = np.sqrt(np.einsum("gii->gi", gram))
    scale = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
    correlation = gram * scale[:, :, None] * scale[:, None, :]
    np.einsum("gii->gi", correlation)[:] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    directions = eigenvectors * scale[:, :, None]
    inv_eigenvalues = np.divide(
        1.0, eigenvalues, out=np.zeros_like(eigenvalues), where=is_nonzero
    )
    weights = np.einsum(
        "gik,gk->gi",
        directions,
        inv_eigenvalues * np.einsum("gjk,gj->gk", directions, cov_xy),
    )
    is_singular = ~is_nonzero.all(axis=1)
    null_space = (directions * ~is_nonzero[:, None, :])[is_singular]
    weights[is_singular] -= np.einsum(
        "gij,gj->gi", null_space @ np.linalg.pinv(null_space), weights[is_singular]
    )
    return weights * (std > 0)


def _solve_l1_regularized(
    gram: np.ndarray, cov_xy: np.ndarray, l1: float
) -> np.ndarray:
    """Minimise ``w @ gram @ w / 2 - cov_xy @ w + l1 * |w|`` for stacked systems.

    Coordinate descent identifies the non-zero weights long before their values converge, so those are
    solved for directly and accepted as soon as they satisfy the KKT conditions.
    """
    solutions = np.zeros_like(cov_xy)
    pending, weights = np.arange(len(cov_xy)), np.zeros_like(cov_xy)
    for _ in range(_MAX_ITERATIONS // _CONVERGENCE_CHECK_INTERVAL):
        gram_diag = np.maximum(np.einsum("gii->gi", gram), np.finfo(float).tiny)
        for j in list(range(cov_xy.shape[1])) * _CONVERGENCE_CHECK_INTERVAL:
            residual_cov = (
                cov_xy[:, j]
                - (gram[:, j] * weights).sum(axis=1)
                + gram_diag[:, j] * weights[:, j]
            )
            weights[:, j] = (residual_cov - residual_cov.clip(-l1, l1)) / gram_diag[
                :, j
            ]
        signs = np.sign(weights)
        is_active = signs != 0
        direct_solution = _solve_min_norm(
            gram * is_active[:, :, None] * is_active[:, None, :],
            (cov_xy - l1 * signs) * is_active,
        )
        is_optimal = _satisfies_kkt_conditions(
            gram, cov_xy, l1, direct_solution, _OPTIMALITY_TOLERANCE
        )
        solutions[pending] = np.where(is_optimal[:, None], direct_solution, weights)
        pending, gram, cov_xy, weights = (
            array[~is_optimal] for array in (pending, gram, cov_xy, weights)
        )
        if not len(pending):
            return solutions
    # With collinear predictors, the direct solution can miss an optimum that coordinate descent has reached.
    if not _satisfies_kkt_conditions(
        gram, cov_xy, l1, weights, _DESCENT_TOLERANCE
    ).all():
        raise ArithmeticError(
            f"A sparse linear fit has not converged in {_MAX_ITERATIONS} sweeps."
        )
    return solutions


def _satisfies_kkt_conditions(
    gram: np.ndarray,
    cov_xy: np.ndarray,
    l1: float,
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    neg_gradient = cov_xy - np.einsum("gij,gj->gi", gram, weights)
    violation = np.where(
        weights != 0,
        np.abs(neg_gradient - l1 * np.sign(weights)),
        np.abs(neg_gradient) - l1,
    )
    return ~(violation > tolerance * (l1 + np.abs(cov_xy))).any(axis=1)


@dataclass(frozen=True)
class LinearModels(Models):
    """One row per model, with its ``intercept`` and ``terms``, matching the schema of the fleet's stored models."""

    family = "linear"

    @classmethod
    def fit(
        cls, train: DataFrame, task: Task, candidates: Sequence[Linear]
    ) -> LinearModels:
        return cls(
            task,
            materialize(
                fit_from_moments(compute_moments(train, task), task, candidates)
            ),
        )

    def predict(self, df: DataFrame, series: Series | None) -> DataFrame:
        return predict_linear(
            df, self.table.select(*self.task.model_key, "intercept", "terms"), series
        )

    def weights(self) -> DataFrame:
        return self.table.select(
            *self.task.model_key, inline("terms").alias("predictor", "weight")
        )


@dataclass(frozen=True)
class Linear(Candidate):
    """Minimises half the mean squared error + ``l1``·Σ|w| + (``l2`` + ``ridge``/rows)·Σw²/2.

    Predictors are not scaled and the intercept is not penalised.
    """

    l1: float = 0.0
    l2: float = 0.0
    ridge: float = 0.0
    family = "linear"

    def coefficients(
        self, gram: np.ndarray, cov_xy: np.ndarray, n_rows: np.ndarray
    ) -> np.ndarray:
        """Solve for the coefficients, given the predictors' covariances with each other and with the target."""
        gram = gram + (self.l2 + self.ridge / n_rows)[:, None, None] * np.eye(
            cov_xy.shape[1]
        )
        return (
            _solve_l1_regularized(gram, cov_xy, self.l1)
            if self.l1
            else _solve_min_norm(gram, cov_xy)
        )


def _solve_batches(
    task: Task, candidates: Sequence[Linear], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = task.columns
    row_idx, col_idx = np.triu_indices(len(columns))
    for batch in batches:
        n_groups = batch.num_rows
        n_rows = batch["n_train"].to_numpy()
        mins = to_matrix(batch["lows"])
        maxs = to_matrix(batch["highs"])
        # Merging partial aggregates leaves floating-point noise in a constant column's moments, which must be exact.
        varies = mins < maxs
        means = np.where(varies, to_matrix(batch["means"]), mins)
        covariance = np.empty((n_groups, len(columns), len(columns)))
        covariance[:, row_idx, col_idx] = covariance[:, col_idx, row_idx] = to_matrix(
            batch["covariances"]
        )
        covariance = np.where(varies[:, :, None] & varies[:, None, :], covariance, 0.0)
        overflowed = ~np.isfinite(covariance).all(axis=(1, 2))
        covariance[overflowed], means[overflowed] = 0.0, np.nan
        for target in task.targets:
            y = columns.index(target.name)
            x = [columns.index(name) for name in target.predictors]
            for candidate in candidates:
                weights = candidate.coefficients(
                    covariance[:, x][:, :, x], covariance[:, x, y], n_rows
                )
                yield pa.RecordBatch.from_pydict(
                    {
                        **{name: batch[name] for name in (*task.keys, "n_train")},
                        "target": pa.repeat(target.name, n_groups),
                        "model": pa.repeat(candidate.name, n_groups),
                        "train_min": mins[:, y],
                        "train_max": maxs[:, y],
                        "intercept": means[:, y] - (weights * means[:, x]).sum(axis=1),
                        "predictor": pa.repeat(
                            pa.scalar(target.predictors, pa.list_(pa.string())),
                            n_groups,
                        ),
                        "coefficient": from_matrix(weights + 0.0),
                    }
                )


def fit_from_moments(
    moments_df: DataFrame, task: Task, candidates: Sequence[Linear]
) -> DataFrame:
    """Fit one model row per group, target and candidate from ``compute_moments`` output, vectorised across groups."""
    schema = task.schema(
        moments_df,
        "n_train bigint, target string, model string, train_min double, train_max double, "
        "intercept double, predictor array<string>, coefficient array<double>",
    )
    return moments_df.mapInArrow(
        partial(_solve_batches, task, candidates), schema
    ).selectExpr(
        "* EXCEPT (predictor, coefficient)",
        "arrays_zip(predictor, coefficient) AS terms",
    )
