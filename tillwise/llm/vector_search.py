"""Exact top-k inner-product search by columnar branch and bound.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is searched in one
task. Candidates use a columnar layout, with one array per dimension. Each query accumulates scores
a few dimensions at a time, largest magnitude first. By the Cauchy-Schwarz inequality, the remaining
dimensions can add at most the product of the two residual norms, so after each step the candidates
that cannot reach the k-th best score are pruned and the arrays are compacted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillwise.functions.columns import as_column
from tillwise.runtime.workers import ship_package

DIMENSIONS_PER_STEP = 16

_INT64_INFO = np.iinfo(np.int64)
_FLOAT32_MAX = float(np.finfo(np.float32).max)
# Loosens the upper bound by a margin well above any floating-point rounding error.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-9


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, 1-based ``rank``, id and ``score``.

    Each component x is quantized to floor(scale * x), and the score is the exact integer inner
    product. Ties go to the smaller id. Ids are integers, and a query never matches its own id.

    Rows are dropped if the id or vector is null, or a component is null or not a finite float.
    Shorter vectors are zero-padded, and scores are clamped to the range of a long. Duplicate rows
    are kept, and queries with the same id are ranked together. The result is empty if either input
    is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(queries.sparkSession)
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def assign_blocks(
        df: DataFrame, num_blocks: int, num_other_blocks: int
    ) -> DataFrame:
        block = pmod(xxhash64("id", "vector"), lit(num_blocks)).cast("int").alias("own")
        other_block = explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(
            "other"
        )
        return (
            _filter_valid_vectors(df, id_col, vector_col)
            .select("*", block)
            .select("*", other_block)
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k, scale)

    query_groups = assign_blocks(
        queries, num_query_blocks, num_candidate_blocks
    ).groupBy("own", "other")
    candidate_groups = assign_blocks(
        candidates, num_candidate_blocks, num_query_blocks
    ).groupBy("other", "own")
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, id long, score long"
    )
    # Spark also applies this limit before the shuffle, so each task emits at most k rows per query.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k = matches.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.select("query_id", "rank", col("id").alias(id_col), "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(as_column(id_col).cast("bigint"), as_column(vector_col)).toDF(
        "id", "vector"
    )
    is_finite = forall("vector", lambda component: F.abs(component) <= _FLOAT32_MAX)
    return vectors.filter(col("id").isNotNull() & is_finite)


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, scale: int
) -> pa.Table:
    matrix = _quantize_vectors(pa.concat_tables([queries, candidates])["vector"], scale)
    columns = np.ascontiguousarray(matrix[len(queries) :].T)
    sq_norms = (columns * columns).sum(axis=0)
    ids = candidates["id"].to_numpy()

    results = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(queries["id"].to_numpy(), matrix):
        indices, scores = _prune_candidates(
            query, columns, sq_norms, np.flatnonzero(ids != query_id), k
        )
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_k = np.lexsort((ids[indices], ~scores))[:k]
        results.append(
            [np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k]]
        )
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def _prune_candidates(
    query: np.ndarray,
    columns: np.ndarray,
    sq_norms: np.ndarray,
    indices: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune candidates that cannot reach the top ``k``; return the remaining indices and scores."""
    remaining_dims = np.argsort(-np.abs(query), kind="stable")
    scores = np.zeros(len(indices), query.dtype)
    sq_norms = sq_norms[indices]
    threshold = _INT64_INFO.min
    while len(remaining_dims):
        step_dims, remaining_dims = (
            remaining_dims[:DIMENSIONS_PER_STEP],
            remaining_dims[DIMENSIONS_PER_STEP:],
        )
        values = np.stack([columns[dimension].take(indices) for dimension in step_dims])
        scores = scores + query[step_dims] @ values
        sq_norms = sq_norms - (values * values).sum(axis=0)
        if len(indices) > k:
            # Fully scoring the current top k gives a lower bound on the k-th best score.
            top_k = np.argpartition(scores, -k)[-k:]
            full_scores = (
                scores[top_k]
                + query[remaining_dims]
                @ columns[np.ix_(remaining_dims, indices[top_k])]
            )
            threshold = min(max(threshold, full_scores.min()), _INT64_INFO.max)
        if threshold > _INT64_INFO.min:
            max_gain = (
                np.sqrt(
                    sq_norms.astype(float)
                    * float(query[remaining_dims] @ query[remaining_dims])
                )
                * _BOUND_TOLERANCE_FACTOR
            )
            keep = (threshold - scores).astype(float) <= max_gain
            indices, scores, sq_norms = indices[keep], scores[keep], sq_norms[keep]
    return indices, scores


def _quantize_vectors(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Quantize vectors into a zero-padded int64 matrix, or Python ints if int64 could overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    components = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(components * scale)
    if (matrix * matrix).sum(axis=1).max() < 2.0**61:
        return matrix.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(matrix)
