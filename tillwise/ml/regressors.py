"""Regression models: ordinary least squares and random forest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
)

from tillwise.ml.examples import SEED
from tillwise.ml.fitting import FOREST_TASK_MEGABYTES, fit_stages

# Eigenvalues of the feature correlation matrix below this are treated as zero (collinearity).
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the model's prediction as a column expression."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel | None:
    """Fit ordinary least squares with an intercept, or return None if ``df`` is empty.

    Spark aggregates the covariances in one pass, leaving a small linear system for the driver. If
    features are collinear or there are too few rows, the minimum-norm solution is returned;
    MLlib's solver would return an arbitrary one.
    """
    columns = [*feature_cols, target_col]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    num_rows, means, has_variance, covariances = df.agg(
        count("*"),
        array(*map(avg, columns)).cast("array<double>"),
        array(*(F.min(name) < F.max(name) for name in columns)),
        array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    if not num_rows:
        return None

    cov_matrix = np.empty((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances):
        # Floating-point error from merging partitions can give constant columns nonzero covariance.
        cov_matrix[i, j] = cov_matrix[j, i] = (
            covariance if has_variance[i] and has_variance[j] else 0.0
        )
    weights = _solve_min_norm(cov_matrix[:-1, :-1], cov_matrix[:-1, -1])
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(intercept, dict(zip(feature_cols, weights.tolist())))


def _solve_min_norm(feature_cov: np.ndarray, target_cov: np.ndarray) -> np.ndarray:
    """Return the minimum-norm ``w`` that solves ``feature_cov @ w == target_cov``.

    Collinearity is detected on standardised features, so a small-scale feature such as a month
    number is not lost next to counts in the billions. The null space is then projected out in the
    original units.
    """
    stddev = np.sqrt(np.diag(feature_cov))
    scale = np.where(stddev > 0, stddev, 1.0)
    eigvals, eigvecs = np.linalg.eigh(feature_cov / np.outer(scale, scale))
    directions = eigvecs / scale[:, None]
    nonzero = eigvals > _RANK_TOLERANCE

    solution = directions[:, nonzero] @ (
        directions[:, nonzero].T @ target_cov / eigvals[nonzero]
    )
    null_basis, _ = np.linalg.qr(directions[:, ~nonzero])
    return solution - null_basis @ (null_basis.T @ solution)


@dataclass(frozen=True)
class RegressionForest:
    """A random forest regressor that considers all features at every split."""

    trees: int = 100
    depth: int = 10
    bins: int = 128
    seed: int = SEED

    def fit(
        self, df: DataFrame, feature_cols: Sequence[str], target_col: str
    ) -> PipelineModel | None:
        """Fit a model whose ``prediction`` stays in the target's range; None if ``df`` is empty.

        MLlib samples each row's bootstrap count independently, so on a tiny dataset a tree may get
        no rows and predict 0. The target is therefore centred for training, and the offset is
        added back to the predictions.
        """
        # Round the offset so that sums of integer targets stay exact in any order.
        offset_expr = least(
            greatest(F.round(avg(target_col)), F.min(target_col)), F.max(target_col)
        )
        num_rows, offset = df.agg(count("*"), offset_expr.cast("double")).first()
        if not num_rows:
            return None
        estimator = RandomForestRegressor(
            labelCol=target_col,
            predictionCol="distance",
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            featureSubsetStrategy="all",
            maxMemoryInMB=FOREST_TASK_MEGABYTES,
            seed=self.seed,
        )
        centred_df = df.withColumn(target_col, col(target_col) - offset)
        add_offset_sql = f"SELECT * EXCEPT (distance), distance + {offset!r}D AS prediction FROM __THIS__"
        stages = fit_stages(estimator, centred_df, feature_cols, num_rows)
        return PipelineModel([*stages, SQLTransformer(statement=add_offset_sql)])
