"""Window functions for time series aggregated to one row per period.

A series is bounded by the number of calendar periods, so it fits in one task; ``by`` names the
columns that identify it. Lags and rolling means are row-based, so they skip missing periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, avg, count, lag, lead, when


def lag_features(
    df: DataFrame, column: str, order_by: str, lags: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``lag_1`` to ``lag_<lags>``: the column's value that many rows earlier, or null."""
    window = Window.partitionBy(*by).orderBy(order_by)
    return df.withColumns(
        {f"lag_{n}": lag(column, n).over(window) for n in range(1, lags + 1)}
    )


def rolling_mean(
    column: str,
    order_by: str,
    window_size: int,
    by: Sequence[str] = (),
    include_current: bool = True,
) -> Column:
    """Return the trailing mean over ``window_size`` rows, or null if any value is missing.

    The window ends at the current row, or at the previous row if ``include_current`` is false.
    """
    end = 0 if include_current else -1
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(end - window_size + 1, end)
    )
    return when(count(column).over(window) == window_size, avg(column).over(window))


def previous_month_value(column: str, month_col: str, by: Sequence[str] = ()) -> Column:
    """Return the previous calendar month's value, or null; ``month_col`` holds month start dates."""
    window = Window.partitionBy(*by).orderBy(month_col)
    is_consecutive = lag(month_col).over(window) == add_months(month_col, -1)
    return when(is_consecutive, lag(column).over(window))


def time_holdout(order_by: str, periods: int, by: Sequence[str] = ()) -> Column:
    """Label the last ``periods`` rows of each series ``test`` and earlier rows ``train``."""
    future_period = lead(order_by, periods).over(
        Window.partitionBy(*by).orderBy(order_by)
    )
    return when(future_period.isNull(), "test").otherwise("train")
