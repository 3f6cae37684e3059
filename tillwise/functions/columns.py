"""Helpers for column names, indicator flags and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats special characters in headers literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def label_by_index(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at the 1-based ``index``, or null if the index is out of range."""
    return get(lit(list(labels)), index - 1)


def label_by_threshold(
    score: Column, thresholds: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the highest threshold met, or ``default``. Null scores return null."""
    cases = [
        when(score >= cutoff, label)
        for cutoff, label in sorted(thresholds, reverse=True)
    ]
    return coalesce(*cases, when(score.isNotNull(), default))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
