"""Exact quantiles, equal-frequency bins and IQR outlier bounds.

Spark's ``percentile`` collects all of a group's distinct values in one buffer. This module counts
values and ranks them with distributed running totals, so a quantile is an ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from tillwise.functions.arithmetic import nan_to_null, percentage
from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.operators.combine import attach_scalar
from tillwise.operators.ranking import running_totals

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def _count_by_value(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    values = df.select(*by, as_column(column).alias("value")).filter(
        "value IS NOT NULL"
    )
    return values.groupBy(*by, "value").agg(count("*").alias("rows"))


def cumulative_distribution(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative counts for each group and distinct non-null ``value`` of the column.

    ``rows`` is the value's frequency, ``rows_through`` counts values less than or equal to it,
    and ``rows_total`` is the group total.
    """
    return running_totals(_count_by_value(df, column, by), ["value"], ["rows"], by)


def value_at(position: Column) -> Column:
    """Aggregate a ``cumulative_distribution`` to the value at a 0-based sorted position."""
    return F.min(when(col("rows_through") > position, col("value")))


def quantile(probability: float) -> Column:
    """Aggregate a ``cumulative_distribution`` to a linearly interpolated quantile.

    The quantile is at position ``probability * (n - 1)``. Decimal and integer values are
    interpolated with decimal arithmetic, so the result is exact.
    """
    numerator, denominator = Decimal(str(probability)).as_integer_ratio()
    position = (col("rows_total") - 1) * numerator
    lower = value_at(floor(position / denominator))
    upper = value_at(ceil(position / denominator))
    weight = F.max(position % denominator).cast("int") * (Decimal(1) / denominator)
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def describe(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute per-group count, mean, population stddev, min, max and exact quartiles in one scan."""
    value, frequency = col("value"), col("rows")
    counts = _count_by_value(df, column, by).withColumn("amount", value * frequency)
    mean = col("amount_total").cast("double") / col("rows_total")
    variance = F.sum(frequency * (value - mean) ** 2) / F.sum(frequency)
    stats = {
        "mean": F.max(mean),
        "std": when(count("*") > 1, sqrt(variance)).otherwise(0),
        "min": F.min(value),
        "q1": quantile(0.25),
        "median": quantile(0.5),
        "q3": quantile(0.75),
        "max": F.max(value),
    }
    return (
        running_totals(counts, ["value"], ["rows", "amount"], by)
        .groupBy(*by)
        .agg(
            F.sum(frequency).alias("count"),
            *(c.cast("double").alias(n) for n, c in stats.items()),
        )
    )


def _to_double(column: str) -> Column:
    return nan_to_null(as_column(column).cast("double"))


def column_statistics(
    df: DataFrame, columns: Sequence[str], statistic: Column
) -> dict[str, object]:
    """Evaluate ``statistic`` over each numeric column's ``cumulative_distribution`` in one pass.

    NaN is treated as null, and all-null columns are omitted.
    """
    numeric_df = df.select(*(_to_double(name).alias(name) for name in columns))
    distribution = cumulative_distribution(
        numeric_df.unpivot([], None, "column", "value"), "value", ["column"]
    )
    return dict(distribution.groupBy("column").agg(statistic).collect())


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each column to double and impute null and NaN values with its exact median."""
    medians = column_statistics(df, columns, quantile(0.5))
    imputed = {
        name: coalesce(_to_double(name), lit(medians.get(name))) for name in columns
    }
    return df.withColumns(imputed)


def bin_by_cuts(value: ColumnOrName, edges: Sequence[float | Column]) -> Column:
    """Return the 1-based bin number for ascending ``edges``. Bins are right-inclusive."""
    value = as_column(value)
    return sum(
        ((value > edge).cast("int") for edge in edges), when(value.isNotNull(), 1)
    )


def bin_by_rank(rank: ColumnOrName, row_count: ColumnOrName, bins: int) -> Column:
    """Return the 1-based equal-frequency bin of a unique rank from 1 to ``row_count``."""
    last_index = as_column(row_count) - 1
    return bin_by_cuts(
        (as_column(rank) - 1) * bins, [last_index * i for i in range(1, bins)]
    )


def quantile_bins(df: DataFrame, columns: Mapping[str, str], bins: int) -> DataFrame:
    """Add 1-based equal-frequency bin numbers; ``columns`` maps output names to input columns.

    Unlike with ``ntile``, equal values share a bin, which can leave other bins empty.
    """
    last_index = col("rows_total") - 1
    edges_expr = array(
        *(value_at(floor(last_index * i / bins)) for i in range(1, bins))
    )
    edges = column_statistics(df, sorted(set(columns.values())), edges_expr)
    return df.withColumns(
        {
            output: bin_by_cuts(_to_double(name), edges.get(name, []))
            for output, name in columns.items()
        }
    )


def with_iqr_bounds(
    quartiles: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``iqr``, ``lower_bound`` and ``upper_bound`` to rows that have ``q1`` and ``q3``."""
    iqr = col("q3") - col("q1")
    margin = iqr * lit(Decimal(str(multiplier)))
    return quartiles.withColumns(
        {
            "iqr": iqr,
            "lower_bound": col("q1") - margin,
            "upper_bound": col("q3") + margin,
        }
    )


def outlier_side(value: ColumnOrName) -> Column:
    """Return ``low`` or ``high`` for a value strictly outside its row's IQR bounds, else null."""
    value = as_column(value)
    return when(value < col("lower_bound"), "low").when(
        value > col("upper_bound"), "high"
    )


def _compute_iqr_bounds(distribution: DataFrame, multiplier: float) -> DataFrame:
    return with_iqr_bounds(
        distribution.agg(quantile(0.25).alias("q1"), quantile(0.75).alias("q3")),
        multiplier,
    )


def iqr_outliers(
    df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row with the column's quartiles, IQR bounds, and outlier count and percentage."""
    distribution = cumulative_distribution(df, column)
    bounds = _compute_iqr_bounds(distribution, multiplier)
    outlier_frequency = when(outlier_side("value").isNotNull(), col("rows"))
    outlier_count = zeroifnull(F.sum(outlier_frequency))
    return attach_scalar(distribution, bounds).agg(
        *(F.max(name).cast("double").alias(name) for name in bounds.columns),
        outlier_count.alias("outliers"),
        percentage(outlier_count, F.sum("rows")).alias("outlier_pct"),
    )


def outlier_rows(
    df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows outside the column's IQR bounds, labelled low or high in ``side``."""
    bounds = _compute_iqr_bounds(cumulative_distribution(df, column), multiplier)
    return (
        attach_scalar(df, bounds)
        .withColumn("side", outlier_side(column))
        .filter("side IS NOT NULL")
        .drop(*bounds.columns)
    )
