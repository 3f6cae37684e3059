"""Vectorised batch inference for fitted random forests.

MLlib evaluates all trees for one row at a time, and a deep forest is far larger than the CPU
cache. Evaluating one tree at a time over a batch of rows gives identical results much faster.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tillwise.functions.columns import as_column

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def forest_prediction(
    forest: RandomForestRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return predictions bit-identical to ``forest.transform``; features must be continuous."""
    trees = [_parse_tree(text) for text in forest.toDebugString.split("\n  Tree ")[1:]]
    if sum(len(values) for *_, values in trees) != forest.totalNumNodes:
        raise ValueError("The forest must split on continuous features only")

    @pandas_udf("double")
    def predict(*columns: pd.Series) -> pd.Series:
        flat_features = np.column_stack(columns).ravel()
        if np.isnan(flat_features).any():
            raise ValueError("A feature is null or NaN")
        row_offsets = np.arange(0, len(flat_features), len(columns))
        prediction_sum = np.zeros(len(row_offsets))
        for depth, feature_ids, thresholds, left_children, values in trees:
            nodes = np.zeros(len(row_offsets), np.intp)
            for _ in range(depth):
                go_right = flat_features.take(
                    row_offsets + feature_ids.take(nodes)
                ) > thresholds.take(nodes)
                nodes = left_children.take(nodes) + go_right
            prediction_sum += values.take(nodes)
        return pd.Series(prediction_sum / len(trees))

    return predict(*(as_column(name).cast("double") for name in feature_cols))


def _parse_tree(
    debug_string: str,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parse a tree into its depth and per-node feature, threshold, left child and value arrays.

    The right child's index is the left child's plus one. A leaf is its own left child and has an
    infinite threshold, so traversal stays at the leaf.
    """
    nodes = _NODE_PATTERN.findall(debug_string)
    feature_ids = np.zeros(len(nodes), np.intp)
    left_children = np.arange(len(nodes))
    thresholds = np.full(len(nodes), np.inf)
    values = np.zeros(len(nodes))
    stack, next_idx, max_depth = [(0, 0)], 1, 0
    for feature, threshold, value in nodes:
        idx, depth = stack.pop()
        if value:
            values[idx], max_depth = float(value), max(max_depth, depth)
        else:
            feature_ids[idx], thresholds[idx], left_children[idx] = (
                int(feature),
                float(threshold),
                next_idx,
            )
            stack += [(next_idx + 1, depth + 1), (next_idx, depth + 1)]
            next_idx += 2
    return max_depth, feature_ids, thresholds, left_children, values
