"""Revenue of delivered orders: overall, by month, by state and by product category.

``paid_orders`` is the output of ``orders.paid_orders``. The ``*_order_value`` metrics are computed
over payments, so an order split across two payments counts as two smaller amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    zeroifnull,
)

from tillwise.functions.arithmetic import round_money, rounded_percentage, rounded_ratio
from tillwise.functions.times import month_start, year_month
from tillwise.operators.ranking import top_k
from tillwise.operators.series import previous_month_value
from tillwise.plans.cleaning import UNKNOWN_CATEGORY
from tillwise.plans.orders import is_delivered, order_categories
from tillwise.schemas import PURCHASED_AT

CATEGORY = "product_category_name"


def top_by_revenue(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``total_revenue``, nulls last, ties broken by ascending key."""
    ranked = top_k(df, [desc("total_revenue"), key], k, "revenue_rank")
    return ranked.select(key, "revenue_rank", *df.drop(key).columns)


def _revenue_aggregates() -> list[Column]:
    return [
        round_money(F.sum("paid")).alias("total_revenue"),
        rounded_ratio(F.sum("paid"), F.sum("payments")).alias("avg_order_value"),
    ]


def business_overview(paid_orders: DataFrame) -> DataFrame:
    """Return one row with order and customer counts, revenue and average, max and min payment."""
    return paid_orders.agg(
        count("*").alias("total_orders"),
        count_distinct("customer_id").alias("total_customers"),
        *_revenue_aggregates(),
        round_money(F.max("largest_payment")).alias("max_order_value"),
        round_money(F.min("smallest_payment")).alias("min_order_value"),
    )


def monthly_revenue(paid_orders: DataFrame) -> DataFrame:
    """Return order count and revenue per purchase month, oldest first, omitting empty months."""
    return (
        paid_orders.filter(isnotnull(PURCHASED_AT))
        .groupBy(year_month(PURCHASED_AT).alias("month"))
        .agg(
            count("*").alias("total_orders"),
            round_money(F.sum("paid")).alias("monthly_revenue"),
        )
        .orderBy("month")
    )


def monthly_revenue_growth(paid_orders: DataFrame) -> DataFrame:
    """Return revenue by purchase month, growth over the prior calendar month and running total."""
    monthly_totals = (
        paid_orders.filter(isnotnull(PURCHASED_AT))
        .groupBy(month_start(PURCHASED_AT).alias("start"))
        .agg(F.sum("paid").alias("amount"))
        .withColumn("previous", previous_month_value("amount", "start"))
    )
    return monthly_totals.select(
        year_month("start").alias("month"),
        round_money("amount").alias("monthly_revenue"),
        rounded_percentage(col("amount") - col("previous"), "previous").alias(
            "growth_pct"
        ),
        round_money(F.sum("amount").over(Window.orderBy("start"))).alias(
            "cumulative_revenue"
        ),
    )


def top_states(paid_orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customer states by revenue, excluding orders with no customer match."""
    per_customer = paid_orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        F.sum("payments").alias("payments"),
        F.sum("paid").alias("paid"),
    )
    per_state = (
        per_customer.join(
            customers.select("customer_id", "customer_state"), "customer_id"
        )
        .groupBy("customer_state")
        .agg(
            F.sum("orders").alias("total_orders"),
            count("*").alias("unique_customers"),
            *_revenue_aggregates(),
        )
    )
    return top_by_revenue(per_state, "customer_state", k)


def approx_state_month_customers(
    orders: DataFrame, customers: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Count delivered orders and estimate distinct customers per state and month.

    A null state or month marks a total over that dimension. Totals merge the HyperLogLog sketches
    built for each state and month instead of rescanning the orders. The default sketch size has
    a standard error of about 0.8%.
    """
    customer_monthly_orders = (
        orders.filter(is_delivered() & isnotnull(PURCHASED_AT))
        .groupBy("customer_id", year_month(PURCHASED_AT).alias("month"))
        .count()
    )
    state_month_sketches = (
        customer_monthly_orders.join(
            customers.select("customer_id", "customer_state").dropna(), "customer_id"
        )
        .groupBy("customer_state", "month")
        .agg(
            F.sum("count").alias("orders"),
            hll_sketch_agg("customer_id", lg_config_k).alias("buyers"),
        )
    )
    return state_month_sketches.cube("customer_state", "month").agg(
        F.sum("orders").alias("total_orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
    )


def top_categories(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    k: int = 15,
    count_units: bool = False,
) -> DataFrame:
    """Return the top ``k`` categories by item revenue, excluding the unknown category.

    ``total_items_sold`` sums the items' sequence numbers within their orders, so items 1, 2 and 3
    give 6. With ``count_units`` it counts the items instead.
    """
    categorized_products = products.filter(col(CATEGORY) != UNKNOWN_CATEGORY)
    per_category = (
        order_categories(items, categorized_products)
        .join(orders.filter(is_delivered()), "order_id", "left_semi")
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("total_orders"),
            F.sum("items" if count_units else "item_numbers").alias("total_items_sold"),
            round_money(F.sum("revenue")).alias("total_revenue"),
            rounded_ratio(F.sum("revenue"), F.sum("prices")).alias("avg_price"),
            round_money(F.sum("freight")).alias("total_freight"),
        )
    )
    return top_by_revenue(per_category, CATEGORY, k)


def category_monthly_growth(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each category's monthly units sold, revenue, revenue share and growth.

    Growth is relative to the prior calendar month, and null if the category had no revenue then.
    """
    order_months = orders.filter(is_delivered() & isnotnull(PURCHASED_AT)).select(
        "order_id", month_start(PURCHASED_AT).alias("start")
    )
    monthly_totals = (
        order_categories(items, products)
        .join(order_months, "order_id")
        .groupBy(CATEGORY, "start")
        .agg(
            count("*").alias("total_orders"),
            F.sum("items").alias("items_sold"),
            zeroifnull(F.sum("revenue")).alias("amount"),
        )
    )
    amount = col("amount")
    with_baselines = monthly_totals.withColumns(
        {
            "previous": previous_month_value("amount", "start", [CATEGORY]),
            "whole_month": F.sum(amount).over(Window.partitionBy("start")),
        }
    )
    return with_baselines.select(
        CATEGORY,
        year_month("start").alias("month"),
        "total_orders",
        "items_sold",
        round_money(amount).alias("revenue"),
        rounded_percentage(amount, "whole_month").alias("share_pct"),
        rounded_percentage(amount - col("previous"), "previous").alias("growth_pct"),
    )
