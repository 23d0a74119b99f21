"""Tests for top-k search against a brute-force reference that scores every pair."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from fillrate.llm import impact_search
from fillrate.llm.impact_search import SearchConfig, build_index, search
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(vectors, query_ids, k, skip_own_id):
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if not (skip_own_id and vec_id == query_id)
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


@pytest.mark.parametrize(
    "spread, skip_own_id", [(2, True), (100, True), (10**8, False)]
)
def test_multi_block_search_is_exact_with_ties_and_duplicate_vectors(
    build, spread, skip_own_id
):
    matrix = np.random.default_rng(spread).integers(-spread, spread, (900, 12))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = build.table(VECTOR_SCHEMA, *vectors.items())
    config = SearchConfig(block_rows=250, batch_queries=20, levels=6)
    result_df = search(
        build_index(vectors_df, config),
        vectors_df.where("vec_id % 20 = 0"),
        5,
        skip_own_id,
        config,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, range(0, 900, 20), 5, skip_own_id
    )


@pytest.mark.parametrize("seed", range(5))
def test_scan_terminates_early_without_pruning_top_k_results(seed):
    rng = np.random.default_rng(seed)
    vectors = (
        np.floor(32 * rng.standard_t(4, (2000, 64))).clip(-160, 160).astype(np.int64)
    )
    queries = vectors[:40]
    block = impact_search.build_index_block(np.arange(2000), vectors, levels=16)
    candidate_mask, postings_read = impact_search.find_top_k_candidates(
        block, queries, 5, rescore_share=0.1
    )

    scores = vectors @ queries.T
    assert candidate_mask[scores >= np.sort(scores, axis=0)[-5]].all()
    assert postings_read < len(block.postings) and candidate_mask.mean() < 0.11
    assert (np.diff(np.abs(block.impacts)) <= 0).all()


def test_ignores_invalid_rows_and_zero_pads_short_vectors(build):
    valid_vectors = {1: [1, 2, 3], 2: [4], 3: [], 4: [0, 0, 0], 5: [-1, -1, -1, 9]}
    invalid_rows = [(None, [9, 9]), (6, None), (7, [1, None]), (8, [2**31, 0])]
    vectors_df = build.table(
        VECTOR_SCHEMA, *valid_vectors.items(), (1, [1, 2, 3]), *invalid_rows
    )
    vectors_df = with_conflicting_columns(vectors_df, "block", "batch", "score", "rank")
    result_df = search(build_index(vectors_df), vectors_df, 10, skip_own_id=True)
    assert sorted(result_df.collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, 10, skip_own_id=True
    )


def test_quantization_floors_components_and_maps_non_finite_values_to_null(build):
    vectors = [[0.5, -0.001, 0.0], [float("nan"), float("-inf"), None, 3e38], None]
    quantized = build.values(
        impact_search.quantize_vector(col("x"), 256), "ARRAY<FLOAT>", vectors
    )
    assert quantized == [[128, -1, 0], [None] * 4, None]


def test_empty_index_or_queries_return_no_results(build):
    empty_df = build.table(VECTOR_SCHEMA)
    single_row_df = build.table(VECTOR_SCHEMA, (1, [1]))
    assert search(build_index(empty_df), single_row_df, 5).collect() == []
    assert search(build_index(single_row_df), empty_df, 5).collect() == []
