"""Split texts into pieces keyed so that identical byte windows can be grouped, wherever they occur.

A window's *anchor* is its winnowing fingerprint: the minimum hash of its fixed-length substrings (Schleimer, Wilkerson
and Aiken 2003). Identical windows share an anchor, and adjacent windows usually do too. A *piece* is the text spanned
by consecutive windows that share one occurrence of an anchor, so periodic text yields identical pieces, one per period.
Hashes are only used to partition the windows: collisions add work but do not affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_distinct, lit, xxhash64

from wearline.llm.batches import HASH_MULTIPLIER, chunks, flatten_binary
from wearline.session import materialize_to_parquet

_BYTE_HASHES = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows. Each spans the byte range [``first``, ``end``) of the text at index ``row``."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def find_shared_pieces(
    segments_df: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once. These cover every occurrence of every duplicate window.

    ``segments_df`` has ``doc``, ``start`` and ``content`` (at least ``window_bytes`` bytes); the result adds ``anchor``.
    A singleton anchor identifies its only piece, which avoids a skewed join of the counts on frequent anchors.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "content"):
            runs = _find_window_runs(chunk["content"], window_bytes, anchor_bytes)
            position_cols = {
                "segment": chunk["segment"].take(runs.row),
                "first": runs.first,
            }
            yield pa.record_batch({"anchor": runs.anchor, **position_cols})

    def extract_shared_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "content"):
            runs, texts = (
                _find_window_runs(chunk["content"], window_bytes, anchor_bytes),
                chunk["content"].to_pylist(),
            )
            singleton_keys = (
                pc.list_parent_indices(chunk["lone"]).to_numpy() << 32
                | chunk["lone"].flatten().to_numpy()
            )
            is_shared = ~np.isin(
                runs.row << 32 | runs.first, singleton_keys, assume_unique=True
            )
            row_indices, starts, ends, anchors = (field[is_shared] for field in runs)
            contents = [
                texts[i][start:end]
                for i, start, end in zip(
                    row_indices.tolist(), starts.tolist(), ends.tolist()
                )
            ]
            position_cols = {
                "doc": chunk["doc"].take(row_indices),
                "start": chunk["start"].to_numpy()[row_indices] + starts,
            }
            yield pa.record_batch(
                {
                    **position_cols,
                    "content": pa.array(contents, pa.binary()),
                    "anchor": anchors,
                }
            )

    keyed_df = segments_df.select(
        "doc", "start", "content", xxhash64("doc", "start").alias("segment")
    )
    anchors_df = keyed_df.select("segment", "content").mapInArrow(
        extract_anchors, "anchor long, segment long, first long"
    )
    anchor_counts_df = anchors_df.groupBy("anchor").agg(
        count("*").alias("sightings"),
        F.min("segment").alias("segment"),
        F.min("first").alias("first"),
    )
    singletons_by_segment = (
        anchor_counts_df.filter("sightings = 1")
        .repartition("segment")
        .groupBy("segment")
    )
    # If segment keys collide, singleton offsets cannot be attributed to one segment, so keep all of their pieces.
    collisions_df = (
        keyed_df.groupBy("segment")
        .agg(count_distinct("doc", "start").alias("n"))
        .filter("n > 1")
    )
    excluded_df = materialize_to_parquet(
        singletons_by_segment.agg(collect_list("first").alias("lone")).join(
            collisions_df, "segment", "left_anti"
        )
    )
    schema = segments_df.select(
        "doc", "start", "content", lit(0).cast("long").alias("anchor")
    ).schema.toNullable()
    return keyed_df.join(excluded_df, "segment", "left").mapInArrow(
        extract_shared_pieces, schema
    )


def _find_window_runs(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> _WindowRuns:
    data, offsets = flatten_binary(texts)
    hashes = _rolling_reduce(
        _BYTE_HASHES[data],
        anchor_bytes,
        lambda a, b, step: a * np.uint64(pow(HASH_MULTIPLIER, step, 2**64)) + b,
    )
    anchors = _rolling_reduce(
        hashes, window_bytes - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
    )

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
        hashes[: len(anchors) - 1] == anchors[:-1]
    )
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window_bytes + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    ends = boundaries[1:] + window_bytes - 1
    row_indices = offsets.searchsorted(starts, "right") - 1
    runs = (
        row_indices,
        starts - offsets[row_indices],
        ends - offsets[row_indices],
        anchors[starts].view(np.int64),
    )
    within_row = ends <= offsets[row_indices + 1]
    return _WindowRuns(*(field[within_row] for field in runs))


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:], step)
        covered_width = covered_width + step
    return values
