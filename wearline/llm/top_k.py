"""Exact top-k inner-product search, using score-at-a-time traversal of an impact-ordered index (Anh and Moffat 2006).

Each shard of vectors is indexed by dimension. A posting's *impact* is its quantized value, and postings with the same
dimension and impact form a segment. Scores accumulate over segments in descending order of absolute impact. The error
from a vector's unread postings and from rounding is bounded by the product of two norms, so after some level only a
few candidates can still be in a query's top k. Traversal then terminates early and the candidates are rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from wearline.session import get_num_partitions

IMPACT_LEVELS = 32
# A query terminates early once its candidate count is at most k plus this fraction of the shard.
RESCORE_FRACTION = 0.03

_QUERY_BATCH_SIZE = 64
# Try early termination only once at most this fraction of the vectors' squared norm is unread; it would fail earlier.
_UNREAD_FRACTION = 0.05
# Safety margin on every bound, well above the rounding error of floating-point sums.
_TOLERANCE = 1e-9


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each ``embedding`` component multiplied by ``scale`` and floored to a long.

    Embeddings that are null or contain a null, NaN or infinity are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 5, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. A query never matches its own id, ties go to the
    smaller id, and a query with fewer than ``k`` candidates returns them all. Short vectors are zero-padded, and scores
    that overflow a long are clamped. Rows with a null id, vector or component are dropped. Duplicate ids count once,
    with their highest score. Other columns are ignored, and the result is empty if either input is.

    Each task searches about ``block_rows`` vectors for about as many queries; nothing is broadcast.
    """

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = (
            list(_search_shard(query_block, shard, k))
            if len(query_block) and len(shard)
            else []
        )
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 3).T),
            ["query_id", "vec_id", "score"],
        )

    queries, vectors = _complete(queries), _complete(vectors)
    n_queries = queries.count()
    n_vectors = vectors.count()
    n_blocks = n_queries // block_rows + 1
    n_shards = n_vectors // block_rows + 1
    n_partitions = get_num_partitions(vectors.sparkSession, n_queries * n_vectors)
    query_blocks, shards = (
        df.repartition(n_partitions, "block", "shard").groupBy("block", "shard")
        for df in (
            queries.select(
                "*",
                _hash_bucket(n_blocks).alias("block"),
                _explode_buckets(n_shards).alias("shard"),
            ),
            vectors.select(
                "*",
                _explode_buckets(n_blocks).alias("block"),
                _hash_bucket(n_shards).alias("shard"),
            ),
        )
    )
    matches = query_blocks.cogroup(shards).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    best_scores = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _complete(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_buckets - 1)))


class _ImpactLevel(NamedTuple):
    """The segments (dimension, impact, rows) for one absolute impact, and each vector's residual norm after them."""

    segments: list[tuple[int, float, np.ndarray]]
    unread: np.ndarray


class ImpactIndex:
    """An impact-ordered inverted index over one shard's vectors."""

    def __init__(self, vectors: np.ndarray):
        residual = vectors.astype(float)
        self.norms = np.linalg.norm(residual, axis=1)
        step = max(1.0, np.abs(residual).max() / IMPACT_LEVELS)
        impacts = np.rint(residual / step).astype(np.int8)
        self.levels: list[_ImpactLevel] = []
        for magnitude in range(IMPACT_LEVELS, 0, -1):
            segments = []
            for impact in (magnitude, -magnitude):
                dimensions, rows = np.nonzero(impacts.T == impact)
                residual[rows, dimensions] -= impact * step
                offsets = [*np.flatnonzero(np.diff(dimensions, prepend=-1)), len(rows)]
                segments += [
                    (dimensions[start], impact * step, rows[start:end])
                    for start, end in pairwise(offsets)
                ]
            self.levels.append(
                _ImpactLevel(
                    segments, np.linalg.norm(residual, axis=1) + _TOLERANCE * self.norms
                )
            )

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index with candidate rows guaranteed to contain its top ``k``, including ties."""
        n_vectors = len(self.norms)
        pending, weights = np.arange(len(queries)), np.ascontiguousarray(
            queries.T, float
        )
        scores, kth = np.zeros((n_vectors, len(queries))), max(n_vectors - k, 0)
        for level in self.levels:
            for dimension, impact, rows in level.segments:
                scores[rows] += impact * weights[dimension]
            is_last_level = level is self.levels[-1]
            if not is_last_level and level.unread @ level.unread > _UNREAD_FRACTION * (
                self.norms @ self.norms
            ):
                continue
            error_bound = np.outer(np.linalg.norm(weights, axis=0), level.unread)
            is_candidate = (
                scores.T + error_bound
                >= np.partition(scores.T - error_bound, kth)[:, kth, None]
            )
            is_done = is_last_level | (
                is_candidate.sum(axis=1) <= k + RESCORE_FRACTION * n_vectors
            )
            yield from zip(pending[is_done], map(np.flatnonzero, is_candidate[is_done]))
            if is_done.all():
                return
            pending, weights, scores = (
                a.compress(~is_done, axis=-1) for a in (pending, weights, scores)
            )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int
) -> Iterator[tuple[int, int, int]]:
    queries, vectors = np.vsplit(
        _build_matrix(query_block["vector"].chunks + shard["vector"].chunks),
        [len(query_block)],
    )
    query_ids = query_block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    index = ImpactIndex(vectors)
    dtype = (
        np.int64
        if index.norms.max() * np.linalg.norm(queries, axis=1).max() < 2.0**62
        else object
    )
    # Over-fetch so that k distinct ids remain after dropping duplicates and the query's own id.
    fetch_k = k + 1 + len(vec_ids) - len(np.unique(vec_ids))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        for offset, rows in index.possible_members(
            queries[start : start + _QUERY_BATCH_SIZE], fetch_k
        ):
            query_id, query = query_ids[start + offset], queries[start + offset]
            rows = rows[vec_ids[rows] != query_id]
            scores = (
                (vectors[rows].astype(dtype) @ query.astype(dtype))
                .clip(1 - 2**63, 2**63 - 1)
                .astype(np.int64)
            )
            order = np.lexsort((vec_ids[rows], -scores))
            top_indices = order[
                np.sort(np.unique(vec_ids[rows[order]], return_index=True)[1])[:k]
            ]
            yield from ((query_id, vec_ids[rows[i]], scores[i]) for i in top_indices)


def _build_matrix(arrays: list[pa.ListArray]) -> np.ndarray:
    sizes = np.concatenate([pc.list_value_length(arr).to_numpy() for arr in arrays])
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.concatenate(
        [arr.flatten().to_numpy() for arr in arrays]
    )
    return matrix
