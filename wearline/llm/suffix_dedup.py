"""Exact substring deduplication with suffix arrays (Lee et al. 2022), built by the difference-cover algorithm.

Suffixes that start with the same window of bytes are adjacent in a suffix array, and all but the first occurrence are
duplicates. A single array over the whole corpus would shuffle hundreds of bytes per byte of text, so suffixes are first
sharded by their window's anchor, which keeps equal windows together, and each shard builds its own array.
Skewed anchors with too much text for one task are split again using longer anchors, and any that remain skewed fall
back to a distributed sort. All paths produce the same exact result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    conv,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from wearline.llm.anchors import find_shared_pieces
from wearline.llm.batches import CHUNK_BYTES, chunks, flatten_binary
from wearline.llm.corpus import broadcast_if_small, select_keyed_text
from wearline.llm.difference_cover import (
    with_run_ids,
    with_running_totals,
    build_suffix_array,
    compute_suffix_ranks,
)
from wearline.session import override_conf, get_num_partitions, materialize_to_parquet

# Anchor lengths as fractions of the window. Short anchors produce fewer pieces; long ones are more selective.
ANCHOR_SHARES = (0.32, 0.84, 0.97)

_COMPARISON_BATCH_SIZE = 1 << 14
# Makes Spark delete each step's shuffle files once it is materialized, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, length: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Occurrences may overlap but
    never cross documents. Null ids sort first, and texts with the same id are ordered by their hash.
    Texts shorter than ``length`` are unchanged. A task sorts about half of ``shard_bytes`` at a time, and never an
    anchor with more than ``shard_bytes`` of text.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, end exclusive) and ``kept`` per row.
    ``kept`` is binary because a span boundary may fall inside a multi-byte character.
    """
    if length < 2:
        raise ValueError("A repeat is at least two bytes long.")
    texts = select_keyed_text(docs).select(
        "doc", col("text").cast("binary").alias("content")
    )
    with override_conf(docs.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        repeats = reduce(
            DataFrame.unionByName,
            _find_repeats(_split_into_segments(texts, length), length, shard_bytes),
        )
        merged_spans = materialize_to_parquet(_merge_spans(repeats))
    spans = coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans")
    texts_with_spans = texts.join(merged_spans, "doc", "left").select(
        "doc.doc_id", "content", spans
    )
    return texts_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {_SPANS_SCHEMA}, kept binary"
    )


def _split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping segments of bounded size, so that each window lies in exactly one segment."""
    starts = sequence(
        lit(0).cast("long"), F.length("content") - length, lit(CHUNK_BYTES)
    )
    exploded = texts.filter(F.length("content") >= length).withColumn(
        "start", explode(starts)
    )
    return exploded.withColumn(
        "content",
        substring("content", col("start").cast("int") + 1, CHUNK_BYTES + length - 1),
    )


def _find_repeats(
    segments: DataFrame, length: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``doc``, ``start`` and ``end`` that together cover exactly the windows seen earlier."""
    for fraction in ANCHOR_SHARES:
        pieces = find_shared_pieces(segments, length, max(1, round(fraction * length)))
        pieces = materialize_to_parquet(
            pieces.withColumn("n_bytes", F.length("content"))
        )
        # Deduplicate pieces so their suffixes are sorted only once. Later copies are repeats in their entirety.
        earliest = pieces.groupBy("anchor", "content", "n_bytes").agg(
            F.min(struct("doc", "start")).alias("at")
        )
        distinct = materialize_to_parquet(
            earliest.select("at.*", "content", "anchor", "n_bytes")
        )
        duplicates = pieces.join(distinct, ["doc", "start"], "left_anti")
        yield duplicates.select(
            "doc", "start", (col("start") + col("n_bytes")).alias("end")
        )

        anchor_sizes = distinct.groupBy("anchor").agg(F.sum("n_bytes").alias("load"))
        skewed = broadcast_if_small(
            materialize_to_parquet(anchor_sizes.filter(col("load") > shard_bytes))
        )
        yield _find_repeats_sharded(
            distinct.join(skewed, "anchor", "left_anti"), length, shard_bytes
        )
        if skewed.isEmpty():
            return
        segments = materialize_to_parquet(
            distinct.join(skewed, "anchor", "left_semi").repartition("doc", "start")
        )
    yield _find_repeats_distributed(segments, length)


def _find_repeats_sharded(
    pieces: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        sort_keys = [
            (name, "ascending") for name in ("doc.doc_id", "doc.digest", "start")
        ]
        shard = shard.take(
            pc.sort_indices(shard.flatten(), sort_keys, null_placement="at_start")
        )
        data, offsets = flatten_binary(shard["content"])
        boundaries = np.flatnonzero(
            np.diff(_mark_repeated_windows(data, offsets, length), prepend=False)
        )
        starts = boundaries[::2]
        ends = boundaries[1::2] + length - 1
        row_indices = offsets.searchsorted(starts, "right") - 1
        shift = shard["start"].to_numpy()[row_indices] - offsets[row_indices]
        return pa.table(
            {
                "doc": shard["doc"].take(row_indices),
                "start": starts + shift,
                "end": ends + shift,
            }
        )

    n_bytes = pieces.agg(F.sum("n_bytes")).first()[0] or 0
    shard_id = pmod(xxhash64("anchor"), lit(2 * n_bytes // shard_bytes + 1)).alias(
        "shard"
    )
    n_partitions = get_num_partitions(pieces.sparkSession, n_bytes)
    shards = (
        pieces.select("doc", "start", "content", shard_id)
        .repartition(n_partitions, "shard")
        .groupBy("shard")
    )
    return shards.applyInArrow(
        find_shard_repeats,
        pieces.select("doc", "start", col("start").alias("end")).schema,
    )


def _mark_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of positions whose window also occurs earlier. ``offsets`` delimits the pieces in ``data``."""
    mask = np.arange(len(data)) + length <= np.repeat(offsets[1:], np.diff(offsets))
    suffix_array = build_suffix_array(data.astype(np.int64) + 1, length)
    suffix_array = suffix_array[mask[suffix_array]]
    windows = sliding_window_view(data, length)
    is_run_start = [[True]]
    for start in range(0, len(suffix_array), _COMPARISON_BATCH_SIZE):
        adjacent = windows[suffix_array[start : start + _COMPARISON_BATCH_SIZE + 1]]
        is_run_start.append((adjacent[1:] != adjacent[:-1]).any(axis=1))
    mask[
        np.minimum.reduceat(suffix_array, np.flatnonzero(np.concatenate(is_run_start)))
    ] = False
    return mask


def _find_repeats_distributed(pieces: DataFrame, length: int) -> DataFrame:
    with_totals = materialize_to_parquet(
        with_running_totals(pieces, ["doc", "start"], filled=col("n_bytes"))
    )
    suffixes = with_totals.withColumn(
        "offset", explode(sequence(lit(0), col("n_bytes") - 1))
    ).select(
        "doc",
        (col("start") + col("offset")).alias("start"),
        (col("filled") - col("n_bytes") + col("offset")).alias("position"),
        substring("content", col("offset") + 1, length).alias("prefix"),
    )
    symbol = conv(F.hex(substring("prefix", 1, 1)), 16, 10).cast("long") + 1
    symbols = materialize_to_parquet(
        suffixes.select("position", symbol.alias("symbol"))
    )
    ranks = compute_suffix_ranks(symbols, symbols.count(), length)
    windows = suffixes.filter(F.length("prefix") == length).join(ranks, "position")
    runs = materialize_to_parquet(
        with_run_ids(windows, ["rank", "position"], "prefix").select(
            "doc", "start", "name"
        )
    )
    earliest = (
        runs.groupBy("name")
        .agg(F.min(struct("doc", "start")).alias("at"))
        .select("at.*")
    )
    duplicates = runs.join(earliest, ["doc", "start"], "left_anti")
    return duplicates.select("doc", "start", (col("start") + length).alias("end"))


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges into a sorted ``spans`` array per document."""
    window = Window.partitionBy("doc").orderBy("start", "end")
    max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    labeled = repeats.withColumn("opens", col("start") > max_end).withColumn(
        "run", count_if("opens").over(window)
    )
    runs = labeled.groupBy("doc", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "content"):
        deduplicated = []
        for content, spans in zip(
            chunk["content"].to_pylist(), chunk["spans"].to_pylist()
        ):
            starts, ends = [0, *(span["end"] for span in spans)], [
                *(span["start"] for span in spans),
                len(content),
            ]
            deduplicated.append(
                b"".join(content[start:end] for start, end in zip(starts, ends))
            )
        n_bytes = pc.binary_length(chunk["content"]).cast(pa.int64())
        columns = [
            chunk["doc_id"],
            n_bytes,
            chunk["spans"],
            pa.array(deduplicated, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
