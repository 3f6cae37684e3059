"""Exact evaluation of scores, predictions and forecasts, as aggregations.

Labels and predictions are 0 or 1. ``by`` names columns whose groups are evaluated separately,
so that several models or regions take one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillwise.functions.arithmetic import to_wide_decimal
from tillwise.operators.ranking import running_totals

# The four outcomes of a prediction, as (actual, predicted).
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def _safe_divide(part: Column, whole: Column) -> Column:
    return coalesce(try_divide(part, whole), lit(0.0))


def outcome_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """``tn``, ``fp``, ``fn``, ``tp`` and ``accuracy``, which is 0 without rows."""
    counts = [
        count_if((col(label) == actual) & (col(prediction) == predicted)).alias(name)
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    accuracy = _safe_divide(count_if(col(label) == col(prediction)), F.count("*"))
    return df.groupBy(*by).agg(*counts, accuracy.alias("accuracy"))


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, count: str
) -> DataFrame:
    """The number of rows for each pair of ``actual`` and ``predicted``; always four rows."""
    cells = [struct(*map(lit, pair), name) for name, pair in OUTCOMES.items()]
    kind = f"struct<actual: int, predicted: int, {count}: bigint>"
    return outcome_counts(df, label, prediction).select(
        inline(array(*(cell.cast(kind) for cell in cells)))
    )


def classification_report(
    df: DataFrame, label: str, prediction: str, class_names: tuple[str, str]
) -> DataFrame:
    """Precision, recall, F1 and support of both classes, their plain and their weighted mean.

    Always four rows, each with the overall accuracy. A division by zero gives 0.
    """
    tn, fp, fn, tp = map(col, OUTCOMES)

    def figures(
        hits: Column, false_alarms: Column, misses: Column
    ) -> dict[str, Column]:
        return {
            "precision": _safe_divide(hits, hits + false_alarms),
            "recall": _safe_divide(hits, hits + misses),
            "f1": _safe_divide(2 * hits, 2 * hits + false_alarms + misses),
        }

    def line(name: str, values: dict[str, Column], support: Column) -> Column:
        named = {"label": lit(name), **values, "support": support}
        return struct(*(value.alias(column) for column, value in named.items()))

    zero = figures(tn, fn, fp)
    one = figures(tp, fp, fn)
    zeros, ones = tn + fp, tp + fn
    plain = {name: (zero[name] + one[name]) / 2 for name in zero}
    weighted = {
        name: _safe_divide(zero[name] * zeros + one[name] * ones, zeros + ones)
        for name in zero
    }
    lines = array(
        line(class_names[0], zero, zeros),
        line(class_names[1], one, ones),
        line("macro avg", plain, zeros + ones),
        line("weighted avg", weighted, zeros + ones),
    )
    return outcome_counts(df, label, prediction).select(inline(lines), "accuracy")


def _cumulative_counts_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Positives and negatives per distinct score, with running totals from the highest down."""
    levels = df.filter(isnotnull(score)).groupBy(*by, col(score).alias("threshold"))
    counts = levels.agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )
    return running_totals(counts, [desc("threshold")], ["positives", "negatives"], by)


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """For every distinct score as ``threshold``, the positives and negatives at or above it."""
    return _cumulative_counts_by_score(df, label, score, by).select(
        *by,
        "threshold",
        col("positives_through").alias("true_positives"),
        col("negatives_through").alias("false_positives"),
        try_divide("positives_through", "positives_total").alias("tpr"),
        try_divide("negatives_through", "negatives_total").alias("fpr"),
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """``positives``, ``negatives`` and ``auc``: the chance that a positive outscores a negative.

    Ties count half. The pairs are counted, never formed, and ``auc`` is null if there are none.
    """
    negatives = to_wide_decimal("negatives")
    half_wins = F.sum(negatives * (2 * col("positives_through") - col("positives")))
    half_pairs = F.sum(negatives * (2 * col("positives_total")))
    return (
        _cumulative_counts_by_score(df, label, score, by)
        .groupBy(*by)
        .agg(
            zeroifnull(F.sum("positives")).alias("positives"),
            zeroifnull(F.sum("negatives")).alias("negatives"),
            try_divide(half_wins.cast("double"), half_pairs.cast("double")).alias(
                "auc"
            ),
        )
    )


def regression_metrics(
    df: DataFrame, actual: str, forecast: str, by: Sequence[str] = ()
) -> DataFrame:
    """``rows``, ``actual_variance``, ``mae``, ``rmse`` and ``r2`` over the rows with both values.

    ``r2`` is null where all actual values are equal.
    """
    error = col(forecast) - col(actual)
    squared = avg(error * error)
    # Merging partitions can leave a trace of variance among equal values.
    variance = when(F.min(actual) < F.max(actual), var_pop(actual)).otherwise(0.0)
    return (
        df.dropna(subset=[actual, forecast])
        .groupBy(*by)
        .agg(
            F.count("*").alias("rows"),
            variance.alias("actual_variance"),
            avg(F.abs(error)).alias("mae"),
            sqrt(squared).alias("rmse"),
            (1 - try_divide(squared, variance)).alias("r2"),
        )
    )


def flag_best_model(
    figures: DataFrame, merit: Column, models: Sequence[str]
) -> DataFrame:
    """Add ``is_best`` to one row per ``model``: first in ``merit`` order, then first listed."""
    listed = array_position(lit(list(models)), col("model"))
    return figures.withColumn(
        "is_best", row_number().over(Window.orderBy(merit, listed)) == 1
    )
