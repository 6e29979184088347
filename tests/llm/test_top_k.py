import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from wearline.llm.top_k import ImpactIndex, quantize_embeddings, top_inner_products
from wearline.sources.tables import create_small_dataframe


def brute_force_top_k(queries, vectors, k):
    expected = []
    for query_id, query in queries:
        best_scores = {}
        for vec_id, vector in vectors:
            score = max(
                1 - 2**63, min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
            )
            best_scores[vec_id] = max(score, best_scores.get(vec_id, score))
        ranked = sorted(
            (vec_id for vec_id in best_scores if vec_id != query_id),
            key=lambda vec_id: (-best_scores[vec_id], vec_id),
        )
        expected += [
            (query_id, rank, vec_id, best_scores[vec_id])
            for rank, vec_id in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


def run_top_k_search(spark, queries, vectors, **options):
    input_dfs = (
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "vec_id long, vector array<long>")
        )
        for rows in (queries, vectors)
    )
    return sorted(map(tuple, top_inner_products(*input_dfs, **options).collect()))


@pytest.mark.parametrize(("spread", "block_rows"), [(40, 8192), (40, 25), (0.6, 100)])
def test_top_k_matches_brute_force_with_and_without_ties(spark, spread, block_rows):
    vectors = list(
        enumerate(
            np.random.default_rng(1)
            .normal(0, spread, (400, 12))
            .round()
            .astype(int)
            .tolist()
        )
    )
    assert run_top_k_search(
        spark, vectors[::10], vectors, block_rows=block_rows
    ) == brute_force_top_k(vectors[::10], vectors, 5)


def test_top_k_handles_edge_case_vectors(spark):
    vectors = [
        (0, [1, 2]),
        (1, []),
        (2, [0, 0, 0]),
        (3, [2**62, 5]),
        (4, [-(2**62)]),
        *[(5, [3, 3])] * 9,
        (5, [4, 0]),
    ]
    null_rows = [(None, [9, 9]), (7, None), (8, [1, None])]
    assert run_top_k_search(
        spark, vectors[:5] + null_rows, vectors + null_rows, k=3
    ) == brute_force_top_k(vectors[:5], vectors, 3)
    assert run_top_k_search(spark, vectors[:1], vectors[:2]) == [(0, 1, 1, 0)]
    assert (
        run_top_k_search(spark, vectors, [])
        == run_top_k_search(spark, [], vectors)
        == []
    )


def test_search_terminates_before_reading_lowest_impact_level():
    vectors = np.random.default_rng(2).normal(0, 32, (3000, 64)).astype(int)
    index = ImpactIndex(vectors)
    index.levels[-1] = None
    (_, candidates), *_ = index.possible_members(vectors[:1], 1)
    assert 0 in candidates and len(candidates) < 100


def test_quantization_rounds_down_and_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None, 1.0]),
        (4, [float("nan")]),
        (5, [-float("inf")]),
    ]
    quantized = quantize_embeddings(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
    ).collect()
    assert list(map(tuple, quantized)) == [(1, [128, -1])]
