"""Iterative learners and a scheduler that shares passes over the training data between them.

Each fit is a coroutine that yields requests for statistics and is sent the results. Requests from all targets,
candidates and trees being fitted are batched into the same Spark job, so the job count is set by the learner that
needs the most passes, regardless of the number of models. Results do not depend on how the readings are partitioned
into blocks, so a typical machine, whose readings fit in one block, can use the same learners inside a single task.
"""

from __future__ import annotations

import gc
import heapq
import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import count, groupby
from typing import Any, ClassVar, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from wearline.models.base import Candidate
from wearline.models.readings import (
    LocalDataset,
    TargetProfile,
    TargetBlock,
    TargetView,
)

Predictor = Callable[[np.ndarray], np.ndarray]

# Each pass replays pending updates, and the resulting state is cached at this interval. The interval lines up with
# the end of boosted trees of typical depth, so their expensive final updates are rarely replayed.
_PASSES_PER_CACHE = 6
_PASSES_PER_CHECKPOINT = 192
# Reduce directly on the driver up to this many partitions; use treeReduce above it.
_MAX_DIRECT_REDUCE_PARTITIONS = 32
# Approximate size limit for a shuffle shared between fits, and the target shuffle read size per task.
_MAX_SHUFFLE_BYTES = 2 << 30
_BYTES_PER_TASK = 64 << 20


class UpdateRequest(NamedTuple):
    """Request to set each block's state (initially None) to ``step(readings, state)``. Needs no extra pass."""

    step: Callable[[TargetBlock, Any], Any]


class AggregateRequest(NamedTuple):
    """Request to aggregate ``measure(readings, state)`` across all blocks."""

    measure: Callable[[TargetBlock, Any], Any]
    combine: Callable[[Any, Any], Any] = operator.add


class ShuffleRequest(NamedTuple):
    """Request to reduce by key and apply ``finish(key, value)``, for partial results too large to collect.

    ``deal(readings)`` emits at most one partial result for each of the ``n_keys`` keys, in ascending key order.
    ``n_bytes`` is an approximate upper bound on their total size across all blocks.
    """

    deal: Callable[[TargetBlock], Iterable[tuple[int, Any]]]
    combine: Callable[[Any, Any], Any]
    finish: Callable[[int, Any], Any]
    n_keys: int
    n_bytes: int = 0


class FitResult(NamedTuple):
    """A fitted model of the mean-centred target: basis functions of a given ``form``, their weights and an offset.

    ``within_range`` marks models that average training targets, whose predictions must stay within the training
    range despite floating-point error. ``diagnostics`` holds convergence metrics for approximate fits.
    """

    form: str
    basis: bytes
    weights: np.ndarray
    importances: np.ndarray | None
    within_range: bool
    offset: float = 0.0
    diagnostics: dict[str, float] | None = None


FitCoroutine = Generator[
    UpdateRequest | AggregateRequest | ShuffleRequest, Any, FitResult
]


class Learner(Candidate, ABC):
    """A candidate model that is fitted in multiple passes over the readings."""

    family: ClassVar[str] = "iterative"
    # Whether the learner copies the labels into its state before its first pass, and then reads only the bins.
    keeps_labels: ClassVar[bool] = False

    @abstractmethod
    def learn(self, profile: TargetProfile, rows_per_task: int) -> FitCoroutine:
        """Fit one target. ``rows_per_task`` is an approximate limit per task and must not affect the model."""

    def learn_together(self, datasets: Sequence[LocalDataset]) -> list[FitResult]:
        """Fit short series with the same predictor count. Overrides may share work but must match ``learn``."""
        return [
            run_fit_locally(self.learn(profile, profile.n_rows), readings)
            for profile, readings in datasets
        ]


class FitJob(NamedTuple):
    """A fit in progress, with the group and the columns that it reads."""

    group: int
    view: TargetView
    fit: FitCoroutine
    keeps_labels: bool = False


def run_fit_locally(fit: FitCoroutine, readings: TargetBlock) -> FitResult:
    """Run a fit to completion on a single in-memory block."""
    state = response = None
    while True:
        updates, request = _advance_fit(fit, response)
        for update in updates:
            state = update.step(readings, state)
        if isinstance(request, FitResult):
            return request
        if isinstance(request, AggregateRequest):
            response = request.measure(readings, state)
        else:
            response = {
                key: request.finish(key, value) for key, value in request.deal(readings)
            }


def run_fits_on_cluster(jobs: list[FitJob], blocks_rdd: RDD) -> list[FitResult]:
    """Run all fits in lockstep over an RDD of (group, block). Requires a checkpoint directory on the SparkContext."""
    results = {}
    responses = dict.fromkeys(range(len(jobs)))
    pending = {fit_id: (job.group, job.view.of, []) for fit_id, job in enumerate(jobs)}
    readers = [job.view.bins_of if job.keeps_labels else job.view.of for job in jobs]
    state_rdd = blocks_rdd.map(lambda record: (*record, {}))
    previous_rdd = blocks_rdd
    try:
        for n_passes in count():
            requests = {}
            for fit_id, response in responses.items():
                updates, request = _advance_fit(jobs[fit_id].fit, response)
                pending[fit_id][2].extend(update.step for update in updates)
                (results if isinstance(request, FitResult) else requests)[
                    fit_id
                ] = request
            if not requests:
                return [results[fit_id] for fit_id in range(len(jobs))]
            pending = {fit_id: pending[fit_id] for fit_id in requests}
            if n_passes % _PASSES_PER_CACHE == 0:
                previous_rdd.unpersist()
                apply_updates = partial(
                    _apply_pending_updates,
                    pending,
                    _get_required_bin_columns([jobs[fit_id] for fit_id in pending]),
                )
                previous_rdd, state_rdd = state_rdd, state_rdd.map(
                    apply_updates
                ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
                pending = {
                    fit_id: (jobs[fit_id].group, readers[fit_id], [])
                    for fit_id in pending
                }
                if n_passes % _PASSES_PER_CHECKPOINT == 0:
                    state_rdd.checkpoint()
            responses = _execute_requests(state_rdd, pending, requests)
    finally:
        previous_rdd.unpersist()
        state_rdd.unpersist()


def _advance_fit(
    fit: FitCoroutine, response: Any
) -> tuple[list[UpdateRequest], AggregateRequest | ShuffleRequest | FitResult]:
    """Resume a fit until it finishes or yields an aggregate or shuffle request, collecting its state updates."""
    updates = []
    try:
        request = fit.send(response)
        while isinstance(request, UpdateRequest):
            updates.append(request)
            request = next(fit)
    except StopIteration as stop:
        return [], stop.value
    return updates, request


def _replay_updates(
    pending: Mapping, record: tuple
) -> Iterator[tuple[int, TargetBlock, Any]]:
    """Replay pending updates and yield (fit ID, readings, state) for each fit that reads this block."""
    # Spark runs garbage collection after every task. Freezing the imported libraries saves more time than a short
    # pass takes.
    if not gc.get_freeze_count():
        gc.freeze()
    block_group, block, states = record
    for fit_id, (group, reader, steps) in pending.items():
        if group == block_group:
            readings = reader(block)
            state = states.get(fit_id)
            for step in steps:
                state = step(readings, state)
            yield fit_id, readings, state


def _get_required_bin_columns(jobs: list[FitJob]) -> set[int] | None:
    """Return the binned columns that the fits still read, or None if any fit needs more than bins."""
    if not all(job.keeps_labels for job in jobs):
        return None
    return {column for job in jobs for column in job.view.binned_columns}


def _apply_pending_updates(
    pending: Mapping, columns: set[int] | None, record: tuple
) -> tuple:
    """Return a block with its updated states. Unused data is pruned because every pass loads the whole record."""
    group, block, _ = record
    states = {fit_id: state for fit_id, _, state in _replay_updates(pending, record)}
    if columns:
        block = block._replace(
            values=None,
            bins={column: block.bins[column] for column in columns},
            seeds=None,
        )
    return group, block, states


def _execute_requests(
    state_rdd: RDD,
    pending: Mapping,
    requests: Mapping[int, AggregateRequest | ShuffleRequest],
) -> dict[int, Any]:
    aggregations = {
        fit_id: request
        for fit_id, request in requests.items()
        if isinstance(request, AggregateRequest)
    }
    shuffles = {
        fit_id: request
        for fit_id, request in requests.items()
        if fit_id not in aggregations
    }
    responses = {}
    for batch, run_batch in (
        (aggregations, _run_aggregations),
        *((chunk, _run_shuffles) for chunk in _batch_shuffle_requests(shuffles)),
    ):
        if batch:
            responses |= run_batch(
                state_rdd, {fit_id: pending[fit_id] for fit_id in batch}, batch
            )
    return responses


def _batch_shuffle_requests(
    shuffles: Mapping[int, ShuffleRequest],
) -> Iterator[dict[int, ShuffleRequest]]:
    """Batch requests by size so that shuffle files for all targets and candidates need not be on disk at once."""
    batch = {}
    for fit_id, request in shuffles.items():
        if (
            batch
            and sum(shuffle.n_bytes for shuffle in (*batch.values(), request))
            > _MAX_SHUFFLE_BYTES
        ):
            yield batch
            batch = {}
        batch[fit_id] = request
    yield batch


def _run_aggregations(
    state_rdd: RDD, pending: Mapping, aggregations: Mapping[int, AggregateRequest]
) -> dict[int, Any]:
    def aggregate_block(record: tuple) -> dict[int, Any]:
        return {
            fit_id: aggregations[fit_id].measure(*args)
            for fit_id, *args in _replay_updates(pending, record)
        }

    def merge(left: dict[int, Any], right: dict[int, Any]) -> dict[int, Any]:
        merged = {
            fit_id: aggregations[fit_id].combine(left[fit_id], right[fit_id])
            for fit_id in left.keys() & right
        }
        return left | right | merged

    partials_rdd = state_rdd.map(aggregate_block)
    return (
        partials_rdd.reduce(merge)
        if state_rdd.getNumPartitions() <= _MAX_DIRECT_REDUCE_PARTITIONS
        else partials_rdd.treeReduce(merge, 3)
    )


def _run_shuffles(
    state_rdd: RDD, pending: Mapping, shuffles: Mapping[int, ShuffleRequest]
) -> dict[int, dict]:
    def map_side_combine(blocks: Iterator[tuple]) -> Iterator[tuple]:
        blocks = [record[:2] for record in blocks]
        for fit_id, (group, reader, _) in pending.items():
            request, get_key = shuffles[fit_id], operator.itemgetter(0)
            map_outputs = [
                request.deal(reader(block))
                for block_group, block in blocks
                if block_group == group
            ]
            for key, pairs in groupby(heapq.merge(*map_outputs, key=get_key), get_key):
                yield (fit_id, key), reduce(
                    request.combine, (value for _, value in pairs)
                )

    def reduce_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        merged = {}
        for fit_key, value in records:
            merged[fit_key] = (
                shuffles[fit_key[0]].combine(merged[fit_key], value)
                if fit_key in merged
                else value
            )
        return (
            (fit_id, key, shuffles[fit_id].finish(key, value))
            for (fit_id, key), value in merged.items()
        )

    n_keys = sum(request.n_keys for request in shuffles.values())
    n_bytes = sum(request.n_bytes for request in shuffles.values())
    n_partitions = min(
        n_keys, max(state_rdd.getNumPartitions(), n_bytes // _BYTES_PER_TASK)
    )
    results_rdd = (
        state_rdd.mapPartitions(map_side_combine)
        .partitionBy(n_partitions, hash)
        .mapPartitions(reduce_partition)
    )
    responses = {fit_id: {} for fit_id in shuffles}
    for fit_id, key, result in results_rdd.collect():
        responses[fit_id][key] = result
    results_rdd.cleanShuffleDependencies(blocking=True)
    return responses
