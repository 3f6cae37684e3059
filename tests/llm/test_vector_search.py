"""Tests that branch-and-bound vector search exactly matches brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_rows_equal
from tests.llm.corpus import assert_matches_sql
from tillwise.llm import definitions, queries, vector_search
from tillwise.llm.vector_search import top_inner_products
from tillwise.runtime.figures import create_small_dataframe


def create_vectors_df(spark, rows):
    extra_columns = dict.fromkeys(
        ["id", "vector", "score", "rank", "own"], lit("extra")
    )
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).withColumns(extra_columns)


def reference_top_k(rows, k):
    valid_rows = [
        (vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in (row for row in valid_rows if row[0] % 10 == 0):
        scores = [
            (math.sumprod(query[: len(v)], v[: len(query)]), n) for n, v in valid_rows
        ]
        ranked = sorted(
            (-min(max(s, -(2**63)), 2**63 - 1), n) for s, n in scores if n != query_id
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


def assert_matches_reference(spark, rows, k=10, **options):
    vectors_df = create_vectors_df(spark, rows)
    result = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **options
    )
    assert_rows_equal(result, reference_top_k(rows, k))


def test_sample_matches_reference_sql(spark, exports):
    result = queries.nearest_vectors(spark, exports)
    assert_matches_sql(result, exports, definitions.NEAREST_VECTORS)


@pytest.mark.parametrize("block_rows", [25, 8192])
def test_ties_and_edge_case_vectors_match_reference_for_any_block_size(
    spark, block_rows
):
    matrix = np.random.default_rng(1).normal(size=(300, 40))
    matrix[::3] = matrix[0]
    edge_cases = [
        None,
        [],
        [0.0] * 40,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-1e-9] * 40,
        [2.0] * 90,
    ]
    rows = [
        *enumerate(matrix.tolist(), -20),
        *zip(range(1000, 1080, 10), edge_cases),
        (None, [9.0]),
    ]
    assert_matches_reference(spark, [*rows, rows[1]], block_rows=block_rows)


def test_large_scores_are_exact_or_clamped_to_long_range(spark):
    values = [
        [x, y]
        for x in (3e38, 1e30, 2e6, 1.0, -2e6, -3e38)
        for y in (0.001, 0.002, -1.0)
    ]
    assert_matches_reference(spark, list(zip(range(0, 90, 5), values)), k=4)
    assert_matches_reference(
        spark, [(0, [3e38]), (1, [-3e38]), (2, [-2e38]), (3, [-1e38])], k=2
    )


@pytest.mark.parametrize("size", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    assert_matches_reference(
        spark, [(vec_id, [0.5, -vec_id]) for vec_id in range(size)]
    )


def test_bound_prunes_most_candidates_before_final_dimensions():
    candidate_counts = []

    class CountingArray(np.ndarray):
        def take(self, indices):
            candidate_counts.append(len(indices))
            return np.asarray(self).take(indices)

    columns = np.random.default_rng(2).normal(0, 128, (64, 4000)).astype(np.int64)
    squared_norms = (columns**2).sum(axis=0)
    candidates = np.arange(1, 4000)
    vector_search._prune_candidates(
        columns[:, 0], columns.view(CountingArray), squared_norms, candidates, 10
    )
    assert candidate_counts[0] == 3999 and candidate_counts[-1] < 200
