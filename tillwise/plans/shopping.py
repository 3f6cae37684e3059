"""Order volume by purchase time, across all order statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hour,
    isnotnull,
    lit,
    max_by,
    month,
    struct,
    weekday,
    when,
)

from tillwise.functions.times import month_name, weekday_name
from tillwise.schemas import PURCHASED_AT


def shopping_time_profile(orders: DataFrame) -> DataFrame:
    """Count orders by hour of day, day of week and month of year in a single scan."""
    date_parts = orders.filter(isnotnull(PURCHASED_AT)).select(
        hour(PURCHASED_AT).alias("hour"),
        weekday(PURCHASED_AT).alias("weekday"),
        month(PURCHASED_AT).alias("month"),
    )
    dimension = col("dimension")
    position = col("position")
    label = (
        when(dimension == "weekday", weekday_name(position))
        .when(dimension == "month", month_name(position))
        .otherwise(concat(position.cast("string"), lit(":00")))
    )
    return (
        date_parts.unpivot([], None, "dimension", "position")
        .groupBy(dimension, position)
        .agg(label.alias("label"), count("*").alias("total_orders"))
    )


def peak_shopping_time(orders: DataFrame) -> DataFrame:
    """Return one row with the peak hour and weekday (earliest on ties) and their order counts."""

    def get_peak_value(dimension: str, column: str) -> Column:
        sort_key = struct("total_orders", -col("position"))
        return max_by(column, when(col("dimension") == dimension, sort_key))

    return shopping_time_profile(orders).agg(
        get_peak_value("hour", "position").alias("peak_hour"),
        get_peak_value("hour", "total_orders").alias("peak_hour_orders"),
        get_peak_value("weekday", "label").alias("peak_day"),
        get_peak_value("weekday", "total_orders").alias("peak_day_orders"),
    )
