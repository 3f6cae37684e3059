"""Value counts and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, when

from tillwise.functions.arithmetic import rounded_percentage
from tillwise.functions.columns import as_column
from tillwise.operators.combine import attach_scalar, union_all


def value_counts(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count the rows per distinct value of ``column``, including null."""
    return df.groupBy(column).agg(count("*").alias(count_col))


def share_of_total(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Return ``value_counts`` with each count's ``percentage`` of the total, to two decimals."""
    counts_df = value_counts(df, column, count_col)
    return attach_scalar(
        counts_df, counts_df.agg(F.sum(count_col).alias("_all"))
    ).select(
        column, count_col, rounded_percentage(count_col, "_all").alias("percentage")
    )


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count the non-null values in ``num_bins`` equal-width bins between the minimum and maximum.

    Returns ``bin`` (1-based), ``bin_low``, ``bin_high``, ``row_count`` and the overall ``mean``.
    Empty bins are included and the last bin includes its upper edge. If all values are equal,
    the range is padded by 0.5 on each side. The result is empty if there are no non-null values.
    """
    values_df = df.select(as_column(column).cast("double").alias("value")).dropna()
    counts_df = value_counts(values_df, "value", "row_count")
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    stats_df = counts_df.agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") - F.min("value") + 2 * padding).alias("span"),
        (F.sum(col("value") * col("row_count")) / F.sum("row_count")).alias("mean"),
    )
    low = col("low")
    span = col("span")
    bin_number = col("bin")

    bin_expr = least(floor((col("value") - low) * num_bins / span) + 1, lit(num_bins))
    binned_df = attach_scalar(counts_df, stats_df).select(
        bin_expr.alias("bin"), "row_count"
    )
    zero_counts_df = df.sparkSession.range(1, num_bins + 1, numPartitions=1).select(
        col("id").alias("bin"), lit(0).alias("row_count")
    )
    totals_df = (
        union_all([binned_df, zero_counts_df])
        .groupBy("bin")
        .agg(F.sum("row_count").alias("row_count"))
    )
    return (
        attach_scalar(totals_df, stats_df)
        .filter(low.isNotNull())
        .select(
            bin_number.cast("int").alias("bin"),
            (low + span * (bin_number - 1) / num_bins).alias("bin_low"),
            (low + span * bin_number / num_bins).alias("bin_high"),
            "row_count",
            "mean",
        )
    )
