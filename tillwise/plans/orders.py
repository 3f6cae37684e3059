"""Shared definitions of delivered, late and paid orders, and order-level aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwise.functions.columns import flag
from tillwise.functions.times import calendar_parts, elapsed_days, elapsed_hours
from tillwise.operators.joins import join_to_one
from tillwise.schemas import APPROVED_AT, DELIVERED_AT, PROMISED_AT, PURCHASED_AT

DELIVERED = "delivered"


def is_delivered() -> Column:
    """Return whether the status is exactly ``delivered``; spelling variants do not match."""
    return col("order_status") == DELIVERED


def is_late() -> Column:
    """Return 1 if delivered even a second after the promised time, else 0. Null times give 0."""
    return flag(col(DELIVERED_AT) > col(PROMISED_AT))


def order_features(orders: DataFrame) -> DataFrame:
    """Add delivery time, late flag, purchase date parts and approval time."""
    return orders.withColumns(
        {
            "delivery_time_days": elapsed_days(PURCHASED_AT, DELIVERED_AT),
            "is_late_delivery": is_late(),
            **calendar_parts(PURCHASED_AT, "purchase_"),
            "approval_time_hours": elapsed_hours(PURCHASED_AT, APPROVED_AT),
        }
    )


def paid_orders(
    orders: DataFrame, payments: DataFrame, customer_col: str = "customer_id"
) -> DataFrame:
    """Return the payment count, sum (``paid``), min and max per delivered order with payments.

    Revenue and customer metrics build on this, so they can count orders without a distinct count.
    If one person can have several accounts, set ``customer_col`` to the column of ``orders`` that
    identifies the person.
    """
    totals = payments.groupBy("order_id").agg(
        count("*").alias("payments"),
        F.sum("payment_value").alias("paid"),
        F.min("payment_value").alias("smallest_payment"),
        F.max("payment_value").alias("largest_payment"),
    )
    customer_id = col(customer_col).alias("customer_id")
    delivered = orders.filter(is_delivered()).select(
        "order_id", customer_id, PURCHASED_AT
    )
    return delivered.join(totals, "order_id")


def with_review_totals(
    orders: DataFrame, reviews: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each order's ``scores`` and ``score_sum`` (null if unreviewed) and ``review_rows``.

    ``review_rows`` is the number of rows a left join to reviews would produce for the order.
    Weighting by it reproduces that join's sums without the fan-out.
    """
    totals = reviews.groupBy("order_id").agg(
        count("*").alias("review_rows"),
        count("review_score").alias("scores"),
        F.sum("review_score").alias("score_sum"),
    )
    return orders.join(totals, "order_id", how).fillna({"review_rows": 1})


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate line items to one row per order and product category.

    Rows per order are then bounded by the number of categories, regardless of basket size.
    """
    line_items = items.select(
        "order_id", "order_item_id", "product_id", "price", "freight_value"
    )
    categories = products.select("product_id", "product_category_name")
    return (
        join_to_one(line_items, categories, "product_id", line_items.columns)
        .groupBy("order_id", "product_category_name")
        .agg(
            count("*").alias("items"),
            F.sum("order_item_id").alias("item_numbers"),
            count("price").alias("prices"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )
