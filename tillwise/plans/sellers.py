"""Seller performance metrics for delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, zeroifnull

from tillwise.functions.arithmetic import round_money, rounded_ratio, weighted_sum
from tillwise.operators.joins import join_to_one
from tillwise.operators.ranking import ordinal_rank
from tillwise.plans.orders import is_delivered, is_late, with_review_totals
from tillwise.plans.sales import top_by_revenue


def _seller_orders(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate items to one row per seller and delivered order, with the order's review totals."""
    delivered_orders = orders.filter(is_delivered()).select(
        "order_id", is_late().alias("is_late")
    )
    order_metrics = with_review_totals(delivered_orders, reviews)
    seller_items = items.select("order_id", "order_item_id", "seller_id", "price")
    return (
        join_to_one(seller_items, order_metrics, "order_id", seller_items.columns)
        .groupBy("seller_id", *order_metrics.columns)
        .agg(
            count("*").alias("items"),
            count("price").alias("prices"),
            F.sum("price").alias("revenue"),
        )
    )


def top_sellers(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    min_orders: int = 50,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` sellers by revenue among those with at least ``min_orders`` orders.

    Metrics are computed over every item-review pair within an order, so a second review doubles
    the order's revenue. ``seller_scorecard`` counts each item and review once.
    """
    revenue = weighted_sum("revenue", "review_rows")
    avg_score = rounded_ratio(
        weighted_sum("score_sum", "items"), weighted_sum("scores", "items")
    )
    eligible_sellers = (
        _seller_orders(items, orders, reviews)
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            round_money(revenue).alias("total_revenue"),
            rounded_ratio(revenue, weighted_sum("prices", "review_rows")).alias(
                "avg_price"
            ),
            avg_score.alias("avg_review_score"),
        )
        .filter(col("total_orders") >= min_orders)
    )
    seller_locations = sellers.select("seller_id", "seller_state", "seller_city")
    return top_by_revenue(
        seller_locations.join(eligible_sellers, "seller_id"), "seller_id", k
    )


def seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return revenue, rank, late order count and review score per seller with a delivered item."""
    seller_metrics = (
        _seller_orders(items, orders, reviews)
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("items_sold"),
            zeroifnull(F.sum("revenue")).alias("total_revenue"),
            count("*").alias("total_orders"),
            F.sum("is_late").alias("late_orders"),
            rounded_ratio(F.sum("score_sum"), F.sum("scores")).alias(
                "avg_review_score"
            ),
        )
    )
    active_sellers = sellers.select("seller_id", "seller_state").join(
        seller_metrics, "seller_id"
    )
    return (
        ordinal_rank(
            active_sellers, [desc("total_revenue"), "seller_id"], "revenue_rank"
        )
        .withColumn("total_revenue", round_money("total_revenue"))
        .select(
            "seller_id", "seller_state", "revenue_rank", *seller_metrics.columns[1:]
        )
    )
