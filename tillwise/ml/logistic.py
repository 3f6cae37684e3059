"""L2-regularised logistic regression by Newton's method, with one Spark aggregation per step.

With a few features it takes about twenty passes and verifies convergence. MLlib's first-order
solver takes hundreds, and can stall silently on unscaled, nearly separable features.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillwise.runtime.figures import create_small_dataframe


class ConvergenceError(ArithmeticError):
    """Raised when the solver does not converge within the iteration limit."""


class Solution(NamedTuple):
    """Fitted weights (the intercept, then one per feature) and their objective value."""

    weights: np.ndarray
    objective: float


def log_odds_sql(feature_cols: Sequence[str], weights: np.ndarray) -> str:
    """Return the model's log-odds as a SQL expression."""
    return " + ".join(
        f"{w!r}D * {term}"
        for w, term in zip(weights.tolist(), _sql_terms(feature_cols))
    )


def minimise_log_loss(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    penalties: Sequence[float],
    max_iter: int,
    tolerance: float,
) -> Solution:
    """Minimise the total log loss plus an L2 term of ``penalty * weight**2 / 2`` per feature.

    Stops when the next step's estimated relative improvement is within ``tolerance``.
    """
    penalty = np.diag([0.0, *penalties])
    best = Solution(np.zeros(len(penalty)), np.inf)
    step = np.zeros(len(penalty))
    for _ in range(max_iter):
        weights = best.weights - step
        loss, gradient, hessian = _loss_and_derivatives(
            df, label_col, feature_cols, weights
        )
        objective = loss + weights @ penalty @ weights / 2
        if objective > best.objective:
            step /= 2
            continue
        best = Solution(weights, float(objective))
        gradient = gradient + penalty @ weights
        step = np.linalg.lstsq(hessian + penalty, gradient)[0]
        if gradient @ step / 2 <= tolerance * max(objective, 1.0):
            return best
    raise ConvergenceError(
        f"The fit of {label_col} did not converge in {max_iter} passes"
    )


def _sql_terms(feature_cols: Sequence[str]) -> list[str]:
    return ["1", *(f"`{name}`" for name in feature_cols)]


def _loss_and_derivatives(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    terms = _sql_terms(feature_cols)
    upper_indices = np.triu_indices(len(terms))
    summands = [
        "greatest(-margin, 0) + log1p(exp(-abs(margin)))",
        *(f"miss * (1 - 2 * `{label_col}`) * {term}" for term in terms),
        *(
            f"miss * (1 - miss) * {terms[i]} * {terms[j]}"
            for i, j in zip(*upper_indices)
        ),
    ]
    # Use a scalar subquery: literal weights would force codegen and JIT warm-up on every pass.
    weights_subquery = create_small_dataframe(
        df.sparkSession, [(weights.tolist(),)], "weights array<double>"
    ).scalar()
    log_odds = " + ".join(f"_weights[{idx}] * {term}" for idx, term in enumerate(terms))
    loss, *sums = (
        df.withColumn("_weights", weights_subquery)
        .selectExpr("*", f"(2 * `{label_col}` - 1) * ({log_odds}) AS margin")
        .selectExpr("*", "1 / (1 + exp(margin)) AS miss")
        .selectExpr(*(f"sum({summand})" for summand in summands))
        .first()
    )
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_indices] = hessian.T[upper_indices] = sums[len(terms) :]
    return loss, np.array(sums[: len(terms)]), hessian
