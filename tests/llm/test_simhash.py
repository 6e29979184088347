import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from wearline.llm.components import find_connected_components
from wearline.llm.golay import compute_fuzzy_keys, find_nearby_indices
from wearline.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from wearline.sources.tables import create_small_dataframe


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_groups(fingerprints):
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any(
                ((fingerprint ^ member) % 2**64).bit_count() <= 4 for member in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    return {member: group for group in groups for member in group}


def make_near_duplicate_rows():
    words = generate_text(400, "base").split()
    edited_rows = [
        (i, " ".join(words[: 9 * i] + ["edit"] * (i % 7) + words[9 * i + 3 :]))
        for i in range(40)
    ]
    return [
        *edited_rows,
        (50, "ÉA b"),
        (51, "Éa\tB"),
        (52, "éa b"),
        (53, generate_text(80, 53)),
        *make_edge_case_rows(),
    ]


def test_golay_decoding_is_uniform_across_codewords():
    decoded = [
        find_nearby_indices(words)[:, 0].copy()
        for words in np.split(np.arange(1 << 23), 256)
    ]
    assert np.bincount(np.concatenate(decoded)).tolist() == [2048] * 4096


@pytest.mark.parametrize("distance", range(5))
def test_fingerprints_within_max_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    fingerprints = rng.integers(-(2**63), 2**63, 20_000)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.random((len(fingerprints), 64)).argsort(axis=1)[:, :distance], axis=1
    )
    original_keys, flipped_keys = (
        rows << 32 | keys
        for rows, keys in map(
            compute_fuzzy_keys, (fingerprints, fingerprints ^ flip_masks)
        )
    )
    assert len(np.unique(np.intersect1d(original_keys, flipped_keys) >> 32)) == len(
        fingerprints
    )
    assert np.bincount(original_keys >> 32).max() <= 33


def test_groups_match_brute_force(spark, either_join):
    rows = make_near_duplicate_rows()
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    groups = compute_reference_groups([value for _, value in fingerprints])
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if i is not None and other in groups[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    result = find_near_duplicates(create_documents_df(spark, rows)).collect()
    assert max(map(len, groups.values())) > 5
    assert sort_rows(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in result
    ) == sort_rows(expected)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(3)
    fingerprints = {
        -0x1234_5678_9ABC_DEF0 ^ sum(1 << bit for bit in rng.sample(range(63), 4))
        for _ in range(120)
    }
    edges_df = find_near_duplicate_edges(
        create_small_dataframe(
            spark, [(fp,) for fp in fingerprints], "fingerprint long"
        ),
        4,
        bucket_rows=6,
    )
    expected = {
        (node, min(group))
        for node, group in compute_reference_groups(fingerprints).items()
        if node != min(group)
    }
    assert set(map(tuple, find_connected_components(edges_df).collect())) == expected


def test_long_chain_forms_single_component(spark):
    chain = random.Random(5).sample(range(60), 60)
    edges_df = create_small_dataframe(
        spark,
        [sorted(pair)[::-1] for pair in zip(chain, chain[1:])],
        "node long, root long",
    )
    assert sorted(map(tuple, find_connected_components(edges_df).collect())) == [
        (node, 0) for node in range(1, 60)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(50, "copied")
    docs = create_documents_df(
        spark,
        [
            (3, text),
            (2, text),
            (2, text),
            (None, text),
            (4, None),
            (5, ""),
            (None, "alone"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == [
        (2, text),
        (4, None),
        (None, "alone"),
    ]


def test_handles_empty_corpus_and_rejects_unsupported_max_distance(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distance of 4"):
        find_near_duplicates(create_documents_df(spark, []), max_distance=5)
