"""Training data for the tree and kernel learners: NumPy blocks, binned once by column quantiles."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, xxhash64

from wearline.functions.numeric import quote_identifier
from wearline.models.arrays import to_matrix
from wearline.models.base import Task
from wearline.schema import MACHINE, READING_ID
from wearline.workflow import Target

# Rank error of the quantile sketch, as a fraction of the average number of rows per bin.
_BIN_EDGE_ERROR = 1 / 16


def profile_columns(train_df: DataFrame, task: Task) -> DataFrame:
    """Compute ``n_rows`` and a ``profile`` of each column (bin edges, min, max, mean and variance) per group.

    The quantile sketch uses every row. Quantile levels are denser in the tails, where equal-frequency bins would be
    far too wide.
    """
    uniform_levels = np.arange(1, task.bins) / task.bins
    quantiles = ", ".join(
        f"{level}D" for level in uniform_levels**2 * (3 - 2 * uniform_levels)
    )
    stats_sql = ", ".join(
        f"struct(percentile_approx({name}, array({quantiles}), {round(task.bins / _BIN_EDGE_ERROR)}) AS edges, "
        f"min({name}) AS low, max({name}) AS high, avg({name}) AS mean, var_pop({name}) AS variance)"
        for name in map(quote_identifier, task.columns)
    )
    profiles_df = train_df.groupBy(*task.keys).agg(
        expr("count(*) AS n_rows"), expr(f"array({stats_sql}) AS profile")
    )
    return profiles_df.filter("n_rows > 0")


def pack_training_rows(
    train_df: DataFrame, task: Task, *passthrough_cols: str
) -> DataFrame:
    """Select the keys, passthrough columns, the task's columns as a ``_values`` array and a per-reading ``_seed``."""
    values = array(*map(quote_identifier, task.columns)).alias("_values")
    return train_df.select(
        *task.keys,
        *passthrough_cols,
        values,
        xxhash64(MACHINE, READING_ID).alias("_seed"),
    )


class Block(NamedTuple):
    """A subset of a group's readings. ``values`` and ``bins`` have one row per task column."""

    values: np.ndarray
    bins: np.ndarray
    seeds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, column_stats: list[dict]) -> Block:
        """Bin rows from ``pack_training_rows`` using their group's profile, sorted by seed for determinism."""
        table = table.sort_by("_seed")
        values = np.ascontiguousarray(to_matrix(table["_values"]).T)
        bins = np.array(
            [
                np.searchsorted(stats["edges"], column)
                for stats, column in zip(column_stats, values)
            ]
        )
        seeds = table["_seed"].to_numpy().view(np.uint64)
        return cls(
            values,
            bins.astype(np.min_scalar_type(len(column_stats[0]["edges"]))),
            seeds,
        )


class TargetBlock(NamedTuple):
    """A block projected for one target: one row per predictor, plus the mean-centred ``label``."""

    values: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    seeds: np.ndarray

    def draws(self, streams: np.ndarray) -> np.ndarray:
        """Return a uniform random number per stream and reading (SplitMix64), independent of partitioning."""
        mixed = self.seeds + streams.astype(np.uint64)[:, None] * np.uint64(
            0x9E3779B97F4A7C15
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ mixed >> shift) * np.uint64(multiplier)
        return (mixed >> 11).view(np.int64) / 2**53


class TargetView(NamedTuple):
    """The indices of a target and its predictors in the task's columns, plus the target's mean."""

    predictors: list[int]
    target: int
    mean: float

    def of(self, block: Block) -> TargetBlock:
        """Project a block for this target, using a constant predictor if the target has none."""
        values = (
            block.values[self.predictors]
            if self.predictors
            else np.zeros_like(block.values[:1])
        )
        return TargetBlock(
            values,
            self.bins_of(block).bins,
            block.values[self.target] - self.mean,
            block.seeds,
        )

    def bins_of(self, block: Block) -> TargetBlock:
        """Return a block containing only the predictors' bins."""
        bins = [block.bins[column] for column in self.predictors] or [
            np.zeros_like(block.bins[self.target])
        ]
        return TargetBlock(None, np.array(bins), None, None)

    @property
    def binned_columns(self) -> list[int]:
        """The indices of the columns that ``bins_of`` reads."""
        return self.predictors or [self.target]


@dataclass(frozen=True)
class TargetProfile:
    """Statistics for one target, available before the first pass. Each predictor's last bin edge is infinite."""

    view: TargetView
    n_rows: int
    edges: np.ndarray
    predictor_variance: float
    low: float
    high: float

    @classmethod
    def of(cls, group_profile: dict, task: Task, target: Target) -> TargetProfile:
        """Extract a target's statistics from a ``profile_columns`` row."""
        predictor_indices = list(map(task.columns.index, target.predictors))
        target_index = task.columns.index(target.name)
        label_stats = group_profile["profile"][target_index]
        predictor_stats = [
            group_profile["profile"][index] for index in predictor_indices
        ] or [label_stats]
        edges = np.array([[*stats["edges"], np.inf] for stats in predictor_stats])
        variance = np.mean([stats["variance"] for stats in predictor_stats]) + np.var(
            [stats["mean"] for stats in predictor_stats]
        )
        view = TargetView(
            predictor_indices,
            target_index,
            min(max(label_stats["mean"], label_stats["low"]), label_stats["high"]),
        )
        return cls(
            view,
            group_profile["n_rows"],
            edges,
            variance,
            label_stats["low"],
            label_stats["high"],
        )

    @property
    def span(self) -> float:
        """The width of the target's range."""
        return self.high - self.low


class LocalDataset(NamedTuple):
    """The complete in-memory training data for one target of a group."""

    grid: TargetProfile
    readings: TargetBlock
