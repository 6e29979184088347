import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import override_spark_conf
from wearline.llm import suffix_dedup
from wearline.llm.difference_cover import build_suffix_array, compute_suffix_ranks
from wearline.llm.suffix_dedup import remove_repeats
from wearline.sources.tables import create_small_dataframe

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def remove_repeats_reference(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        data = (text or "").encode()
        removed = np.zeros(len(data), np.uint8)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = 1
            seen.add(data[start : start + length])
        spans = [run.span() for run in re.finditer(b"\x01+", removed.tobytes())]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[removed == 0].tobytes(),
        )
    return sort_rows(results[row] for row in rows)


def run_deduplication(spark, rows, **options):
    results = remove_repeats(create_documents_df(spark, rows), **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 2), min_size=1, max_size=90),
    st.integers(1, 100),
    st.sampled_from([1, 2**29]),
)
def test_suffix_array_is_sorted_to_requested_depth(symbols, depth, spacing):
    order = build_suffix_array(np.array(symbols) * spacing, depth).tolist()
    assert sorted(order) == list(range(len(symbols)))
    assert [symbols[i : i + depth] for i in order] == sorted(
        symbols[i : i + depth] for i in order
    )


@pytest.mark.parametrize("text", ["mississippi", "yabbadabbado", "abababababababab"])
def test_distributed_suffix_ranks_match_local_sort(spark, text):
    symbols_df = create_small_dataframe(
        spark, list(enumerate(text.encode())), "position long, symbol long"
    )
    with override_spark_conf(spark, NO_COALESCE_CONF):
        ranks = dict(compute_suffix_ranks(symbols_df, len(text), len(text)).collect())
    assert ranks == {
        i: rank
        for rank, i in enumerate(sorted(range(len(text)), key=lambda i: text[i:]), 1)
    }


def test_remove_repeats_matches_brute_force(spark):
    passage = generate_text(60, "passage")
    original = generate_text(200, "original")
    rows = [
        (i, f"{generate_text(30, i)} {passage[i:]} {generate_text(9, -i)}")
        for i in range(1, 20)
    ]
    rows += [
        (21, original),
        (20, original),
        (22, original.replace(" ka ", " KA ")),
        (23, "ab" * 700),
        (24, "é" * 51),
    ]
    rows += [
        (25, passage[:40]),
        (26, passage[:40]),
        (27, "z" * 100),
        (28, "z" * 99),
        (29, "z" * 100),
        *make_edge_case_rows(),
    ]
    rows += [(999, generate_text(40_000, "long")[110_000:140_000])]
    assert run_deduplication(spark, rows) == remove_repeats_reference(rows, 100)


@pytest.mark.parametrize(
    ("anchor_shares", "shard_bytes"), [((0.32, 0.84), 40), ((0.32,), 1)]
)
def test_longer_anchors_and_distributed_fallback_match_brute_force(
    spark, monkeypatch, anchor_shares, shard_bytes
):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_SHARES", anchor_shares)
    rng = random.Random(1)
    rows = [
        (
            i,
            "".join(
                [*rng.choices("ab", k=30), "a common line", *rng.choices("abé", k=9)]
            ),
        )
        for i in range(40)
    ]
    with override_spark_conf(spark, NO_COALESCE_CONF):
        assert run_deduplication(
            spark, rows, length=9, shard_bytes=shard_bytes
        ) == remove_repeats_reference(rows, 9)


def test_empty_corpus_returns_no_rows(spark):
    assert run_deduplication(spark, []) == []
