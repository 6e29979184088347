"""Rolling statistics over a trailing row window. Results are null unless the window is full and all values are finite.

Spark re-aggregates a sliding frame for every row, which is cheap for small windows but dominates runtime at 50 rows.
This module provides two equivalent implementations: window expressions, and vectorized NumPy for larger windows.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import cached_property
from typing import TypeVar

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    get,
    kurtosis,
    lit,
    sort_array,
    sqrt,
    stddev_samp,
    when,
)

from wearline.functions.numeric import divide, is_finite

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Supported statistics and the minimum window size each requires.
STATISTICS = {
    "max": 1,
    "min": 1,
    "mean": 1,
    "median": 1,
    "std": 2,
    "rms": 1,
    "crest": 1,
    "form": 1,
    "skew": 3,
    "kurt": 4,
}


def _unbiased_skew(skewness: Numbers, n: float) -> Numbers:
    return skewness * (math.sqrt(n * (n - 1)) / (n - 2))


def _unbiased_kurtosis(excess_kurtosis: Numbers, n: float) -> Numbers:
    return (excess_kurtosis * (n + 1) + 6) * ((n - 1) / ((n - 2) * (n - 3)))


class RollingWindow:
    """A window over a column's last ``size`` values, ending at the current row, or the previous row if ``lagged``."""

    def __init__(
        self, value: Column, window_spec: WindowSpec, size: int, lagged: bool = False
    ):
        frame_end = -1 if lagged else 0
        self._size = size
        self._value = when(is_finite(value), value)
        self._frame = window_spec.rowsBetween(frame_end - size + 1, frame_end)
        self._complete = count(self._value).over(self._frame) == size

    def statistic(self, name: str) -> Column:
        """Return the window expression for a statistic listed in ``STATISTICS``."""
        if self._size < STATISTICS[name]:
            return lit(None).cast("double")
        return when(self._complete, getattr(self, f"_{name}"))

    @cached_property
    def _max(self) -> Column:
        return F.max(self._value).over(self._frame)

    @cached_property
    def _min(self) -> Column:
        return F.min(self._value).over(self._frame)

    @cached_property
    def _mean(self) -> Column:
        return F.sum(self._value).over(self._frame) / self._size

    @cached_property
    def _median(self) -> Column:
        sorted_values = sort_array(collect_list(self._value).over(self._frame))
        return (
            get(sorted_values, (self._size - 1) // 2)
            + get(sorted_values, self._size // 2)
        ) / 2

    @cached_property
    def _std(self) -> Column:
        return stddev_samp(self._value).over(self._frame)

    @cached_property
    def _rms(self) -> Column:
        return sqrt(F.sum(self._value * self._value).over(self._frame) / self._size)

    @cached_property
    def _crest(self) -> Column:
        return divide(self._max, self._rms)

    @cached_property
    def _form(self) -> Column:
        return divide(self._rms, self._mean)

    @cached_property
    def _skew(self) -> Column:
        """Bias-corrected skewness; 0 for a constant window (stuck sensor)."""
        corrected = _unbiased_skew(
            F.skewness(self._value).over(self._frame), self._size
        )
        return coalesce(corrected, lit(0.0))

    @cached_property
    def _kurt(self) -> Column:
        """Bias-corrected excess kurtosis; -3 for a constant window (stuck sensor)."""
        corrected = _unbiased_kurtosis(
            kurtosis(self._value).over(self._frame), self._size
        )
        return coalesce(corrected, lit(-3.0))


def compute_rolling_stats(
    values: np.ndarray, size: int, stat_names: Collection[str]
) -> list[np.ndarray]:
    """Compute the requested ``STATISTICS`` over trailing windows of ``size`` values, with NaN where undefined."""
    padded = np.concatenate(
        [np.full(size - 1, np.nan), np.where(np.isfinite(values), values, np.nan)]
    )
    windows = sliding_window_view(padded, len(values))
    window_max = windows.max(axis=0)
    window_min = windows.min(axis=0)
    is_constant = window_max == window_min
    mean = np.where(is_constant, window_max, windows.sum(axis=0) / size)
    rms = np.where(
        is_constant,
        np.abs(window_max),
        np.sqrt(np.einsum("ij,ij->j", windows, windows) / size),
    )
    stats = {
        "max": window_max,
        "min": window_min,
        "mean": mean,
        "rms": rms,
        "crest": window_max / rms,
        "form": rms / mean,
    }
    if "median" in stat_names:
        stats["median"] = np.median(windows, axis=0)
    if {"std", "skew", "kurt"} & set(stat_names):
        centered, n = windows - mean, np.float64(size)
        squares = centered * centered
        m2 = squares.sum(axis=0) / n
        m3, m4 = (
            np.einsum("ij,ij->j", squares, factor) / n for factor in (centered, squares)
        )
        stats["std"] = np.sqrt(m2 * n / (n - 1))
        stats["skew"] = np.where(is_constant, 0.0, _unbiased_skew(m3 / m2**1.5, n))
        stats["kurt"] = np.where(
            is_constant, -3.0, _unbiased_kurtosis(m4 / m2**2 - 3, n)
        )
    return [
        stats[name] if size >= STATISTICS[name] else np.full(len(values), np.nan)
        for name in stat_names
    ]
