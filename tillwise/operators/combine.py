"""Operators for combining DataFrames without a join."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of at most one row each into a single row; empty inputs yield nulls."""
    unioned_df = union_all(summary_dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per mapping of column names to aggregates, all computed in a single pass."""
    structs = [
        struct(*(expr.alias(name) for name, expr in spec.items())) for spec in row_specs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def attach_scalar(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row, using a scalar subquery."""
    with_summary_df = df.withColumn("_summary", summary_df.select(struct("*")).scalar())
    return with_summary_df.select("*", "_summary.*").drop("_summary")
