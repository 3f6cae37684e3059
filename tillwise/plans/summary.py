"""Top-level business KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    isnotnull,
    max_by,
    struct,
    weekday,
    when,
    zeroifnull,
)

from tillwise.functions.arithmetic import percentage, round_money, rounded_ratio
from tillwise.functions.times import weekday_name
from tillwise.operators.combine import combine_summaries
from tillwise.plans.orders import is_delivered, is_late, with_review_totals
from tillwise.schemas import PURCHASED_AT


def executive_summary(
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return revenue, orders, customers, sellers, review score, late rate and peak time in one row.

    Revenue includes all payments regardless of order status, so it exceeds the revenue in
    ``business_overview``. The order count covers delivered orders, paid or not. Each table is
    scanned once.
    """
    return combine_summaries(
        payments.agg(round_money(F.sum("payment_value")).alias("total_revenue")),
        customers.agg(count("customer_id").alias("total_customers")),
        sellers.agg(count("seller_id").alias("total_sellers")),
        _order_metrics(orders, reviews),
    ).select(
        *("total_revenue", "total_orders", "total_customers", "total_sellers"),
        *("avg_review_score", "late_pct", "peak_hour", "peak_day"),
    )


def _order_metrics(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute order and review metrics from totals pre-aggregated by hour and weekday."""
    weight = when(is_delivered(), col("review_rows"))
    hourly_totals = (
        with_review_totals(orders, reviews, "full")
        .groupBy(hour(PURCHASED_AT).alias("hour"), weekday(PURCHASED_AT).alias("day"))
        .agg(
            count("*").alias("orders"),
            count_if(is_delivered() & isnotnull("order_id")).alias("delivered"),
            F.sum(weight).alias("weight"),
            F.sum(weight * is_late()).alias("late"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("scores").alias("scores"),
        )
    )

    def build_sort_key(date_part: str) -> Column:
        order_count = F.sum("orders").over(Window.partitionBy(date_part))
        return when(isnotnull(date_part), struct(order_count, -col(date_part)))

    return hourly_totals.withColumns(
        {"hour_merit": build_sort_key("hour"), "day_merit": build_sort_key("day")}
    ).agg(
        zeroifnull(F.sum("delivered")).alias("total_orders"),
        rounded_ratio(F.sum("score_sum"), F.sum("scores")).alias("avg_review_score"),
        percentage(F.sum("late"), F.sum("weight")).alias("late_pct"),
        max_by("hour", "hour_merit").alias("peak_hour"),
        weekday_name(max_by("day", "day_merit")).alias("peak_day"),
    )
