"""Near-duplicate detection by SimHash fingerprints (Charikar 2002), joined on Golay-code keys.

Fingerprints are deduplicated before the search, then bucketed by fuzzy key. Hamming distances are verified within
each bucket. Each task emits a spanning forest of the edges it finds instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from wearline.llm.components import find_connected_components
from wearline.llm.corpus import (
    ascii_lower,
    broadcast_if_small,
    document_key,
    select_keyed_text,
    join_group_values,
    evaluate_once,
    with_group_aggregate,
    exclude_documents,
)
from wearline.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from wearline.session import materialize_to_parquet

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_BATCH_SIZE = 64
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    For each row, returns ``doc`` (the key), ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` (the smallest
    id in the component, null only if all its ids are null) and ``is_first``, which marks the document with that id.
    Ties between texts with the same id are broken by text hash. Null texts and texts without words have fingerprint 0
    and are linked like any other. Duplicate rows get identical results, other columns are ignored, and empty input
    returns an empty DataFrame. Buckets with more than ``bucket_rows`` fingerprints are split without losing any edges.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The Golay keys find every link only up to a distance of {MAX_DISTANCE}."
        )
    fingerprints = materialize_to_parquet(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    distinct_fingerprints = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("eldest"), F.count("*").alias("n_rows")
        )
    )
    roots = find_connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, bucket_rows
        )
    )
    components = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = materialize_to_parquet(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = with_group_aggregate(components, "root", "first", F.min("eldest")["doc"])
    return join_group_values(fingerprints, groups, "fingerprint", "first").select(
        "doc",
        "doc.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("doc") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep only the first document of each near-duplicate group, with all its columns.

    If that document has multiple rows, keep the one that sorts first.
    """
    row_counts = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("doc", "is_first")
        .count()
    )
    duplicates = materialize_to_parquet(row_counts.filter("NOT is_first OR count > 1"))
    unique_docs = exclude_documents(docs, duplicates)
    duplicated_first_docs = duplicates.filter("is_first")
    if duplicated_first_docs.isEmpty():
        return unique_docs
    rows = docs.select(document_key(docs).alias("doc"), struct("*").alias("row"))
    deduplicated = (
        rows.join(broadcast_if_small(duplicated_first_docs), "doc")
        .groupBy("doc")
        .agg(F.min("row").alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc`` and SimHash ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                chunk = batch.slice(offset, _DOCUMENT_BATCH_SIZE)
                yield pa.record_batch(
                    {
                        "doc": chunk["doc"],
                        "fingerprint": _majority_bits(chunk["hashes"]),
                    }
                )

    words = regexp_extract_all(ascii_lower(col("text")), lit(_WORD_PATTERN), 0)
    start_words = F.slice(
        "words", 1, greatest(size("words") - shingle_words + 1, lit(1))
    )
    hashes = transform(
        start_words,
        lambda _, i: xxhash64(array_join(F.slice("words", i + 1, shingle_words), " ")),
    )
    hashed = (
        select_keyed_text(docs)
        .select("doc", evaluate_once(words).alias("words"))
        .select("doc", hashes.alias("hashes"))
    )
    return hashed.mapInArrow(
        fingerprint_batches,
        hashed.select("doc").schema.toNullable().add("fingerprint", "long"),
    )


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    sizes = pc.list_value_length(hashes).to_numpy()
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    histograms = np.stack(
        [
            np.bincount(bin_offsets + byte_values, minlength=len(sizes) * 256)
            for byte_values in hash_bytes.T
        ]
    )
    bit_counts = (
        (histograms.reshape(8, -1, 256) @ _BYTE_TO_BITS)
        .transpose(1, 0, 2)
        .reshape(-1, 64)
    )
    return np.packbits(2 * bit_counts > sizes[:, None]).view(np.int64)


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all pairs within ``max_distance``."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = compute_fuzzy_keys(batch["fingerprint"].to_numpy())
            yield pa.record_batch(
                {"bucket": keys, "fingerprint": batch["fingerprint"].take(row_indices)}
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
            )
            complete_buckets, buffer = np.hsplit(
                buffer, [buffer[0].searchsorted(buffer[0, -1])]
            )
            yield _build_spanning_forest(*complete_buckets, max_distance)
        yield _build_spanning_forest(*buffer, max_distance)

    bucketed = _split_oversized_buckets(
        distinct_fingerprints.mapInArrow(
            assign_buckets, "bucket long, fingerprint long"
        ),
        max_distance,
        bucket_rows,
    )
    return (
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(verify_candidates, "node long, root long")
    )


def _split_oversized_buckets(
    bucketed: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Split oversized buckets while ensuring that every pair within ``max_distance`` still shares a bucket.

    Such pairs agree on at least one of ``max_distance + 1`` interleaved bit masks, so an oversized bucket is first
    split by each mask. A bucket that is still oversized is hashed into slices, and each pair of slices forms a bucket.
    """
    masks = [
        sum(1 << bit for bit in range(offset, 63, max_distance + 1))
        for offset in range(max_distance + 1)
    ]
    mask_keys = array(
        *[
            xxhash64("bucket", lit(mask), col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
    )
    n_slices = ceil(col("count") / bucket_rows)
    slice_id = pmod(xxhash64("fingerprint"), n_slices)
    other_slice_ids = array_remove(sequence(lit(0), n_slices - 1), slice_id)
    slice_pair_keys = transform(
        other_slice_ids,
        lambda other_id: xxhash64(
            "bucket", least(slice_id, other_id), greatest(slice_id, other_id)
        ),
    )

    within_limit = bucketed.limit(0)
    for split_keys in (mask_keys, slice_pair_keys):
        oversized = broadcast_if_small(
            materialize_to_parquet(
                bucketed.groupBy("bucket").count().filter(col("count") > bucket_rows)
            )
        )
        if oversized.isEmpty():
            break
        within_limit = within_limit.unionByName(
            bucketed.join(oversized, "bucket", "left_anti")
        )
        bucketed = materialize_to_parquet(
            bucketed.join(oversized, "bucket").select(
                explode(split_keys).alias("bucket"), "fingerprint"
            )
        )
    return within_limit.unionByName(bucketed)


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Self-join sorted buckets one row offset at a time, merging pairs within ``max_distance`` using union-find."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    left = np.arange(len(fingerprints))
    bucket_ends = buckets.searchsorted(buckets, "right")
    for offset in count(1):
        left = left[left + offset < bucket_ends[left]]
        if not len(left):
            break
        matched = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[matched], node_indices[matched + offset]
        )
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
