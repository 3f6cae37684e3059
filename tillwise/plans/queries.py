"""Cleaned tables, data quality checks and reports built from a directory of raw Parquet exports.

Each function cleans only the sources it needs, on the fly, without writing to the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import quantiles
from tillwise.plans import (
    customers,
    delivery,
    orders,
    quality,
    sales,
    sellers,
    shopping,
    summary,
)
from tillwise.plans.cleaning import categorize_products, load_cleaned
from tillwise.schemas import SOURCE_ROW, SOURCES
from tillwise.sources.csv_fields import parse_records
from tillwise.sources.exports import read_export, read_exports, read_review_records


def _load_cleaned_source(spark: SparkSession, input_dir: str, source: str) -> DataFrame:
    (df,) = load_cleaned(spark, input_dir, source)
    return df.drop(SOURCE_ROW)


def _load_paid_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return orders.paid_orders(*load_cleaned(spark, input_dir, "orders", "payments"))


def _load_products(spark: SparkSession, input_dir: str) -> DataFrame:
    return categorize_products(read_export(spark, input_dir, "products"))


def csv_scan_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw CSV review records into typed columns and flag malformed records."""
    records = read_review_records(spark, input_dir)
    return parse_records(records, "record_text", SOURCES["reviews"].columns).drop(
        "record_text"
    )


def clean_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per order, with its five timestamp columns parsed."""
    return _load_cleaned_source(spark, input_dir, "orders")


def clean_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per customer, with city and state casing normalized."""
    return _load_cleaned_source(spark, input_dir, "customers")


def clean_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per product, with missing categories and measurements filled in."""
    return _load_cleaned_source(spark, input_dir, "products")


def clean_order_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return deduplicated order items, with the shipping deadline parsed."""
    return _load_cleaned_source(spark, input_dir, "order_items")


def clean_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return deduplicated payments with a positive value."""
    return _load_cleaned_source(spark, input_dir, "payments")


def clean_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per review, with placeholders for missing text."""
    return _load_cleaned_source(spark, input_dir, "reviews")


def clean_sellers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per seller, with city and state casing normalized."""
    return _load_cleaned_source(spark, input_dir, "sellers")


def timestamp_parse_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the values in each timestamp column that become null during cleaning."""
    raw_tables = read_exports(spark, input_dir, ["orders", "order_items"])
    return quality.timestamp_parse_report(
        raw_tables["orders"], raw_tables["order_items"]
    )


def repeated_key_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the keys that cleaning deduplicates, and whether their records conflict."""
    return quality.duplicate_key_report(read_exports(spark, input_dir))


def join_coverage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows that each star schema join drops or fans out."""
    names = ("orders", "customers", "order_items", "payments", "reviews", "sellers")
    tables = dict(
        zip(names, load_cleaned(spark, input_dir, *names)),
        products=_load_products(spark, input_dir),
    )
    return quality.join_coverage_report(tables)


def order_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each order's delivery time, late flag, purchase date parts and approval time."""
    (orders_df,) = load_cleaned(spark, input_dir, "orders")
    return orders.order_features(orders_df).drop(*orders_df.drop("order_id").columns)


def payment_outlier_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the IQR bounds of payment values and the number of outliers."""
    return quantiles.iqr_outliers(
        *load_cleaned(spark, input_dir, "payments"), "payment_value"
    )


def payment_outlier_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the payments outside the IQR bounds."""
    return quantiles.outlier_rows(
        *load_cleaned(spark, input_dir, "payments"), "payment_value"
    )


def business_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return order, customer and revenue totals for delivered orders."""
    return sales.business_overview(_load_paid_orders(spark, input_dir))


def monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the delivered order count and revenue per purchase month."""
    return sales.monthly_revenue(_load_paid_orders(spark, input_dir))


def monthly_revenue_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return month-over-month revenue growth and cumulative revenue."""
    return sales.monthly_revenue_growth(_load_paid_orders(spark, input_dir))


def top_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 customer states by revenue."""
    return sales.top_states(
        _load_paid_orders(spark, input_dir),
        *load_cleaned(spark, input_dir, "customers"),
    )


def approx_state_month_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct customers per state and month, with subtotals and a grand total."""
    return sales.approx_state_month_customers(
        *load_cleaned(spark, input_dir, "orders", "customers")
    )


def top_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 15 product categories by item revenue."""
    tables = load_cleaned(spark, input_dir, "orders", "order_items")
    return sales.top_categories(*tables, _load_products(spark, input_dir))


def category_monthly_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each category's monthly revenue, revenue share and month-over-month growth."""
    tables = load_cleaned(spark, input_dir, "orders", "order_items")
    return sales.category_monthly_growth(*tables, _load_products(spark, input_dir))


def top_sellers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 sellers by revenue among those with at least 50 orders."""
    tables = load_cleaned(
        spark, input_dir, "sellers", "order_items", "orders", "reviews"
    )
    return sellers.top_sellers(*tables)


def seller_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return revenue, rank, late order count and review score for each active seller."""
    tables = load_cleaned(
        spark, input_dir, "sellers", "order_items", "orders", "reviews"
    )
    return sellers.seller_scorecard(*tables)


def order_status_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and share of orders per status."""
    return delivery.order_status_mix(*load_cleaned(spark, input_dir, "orders"))


def delivery_stage_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return typical and tail approval, handover and transit times for on-time and late orders."""
    return delivery.delivery_stage_times(*load_cleaned(spark, input_dir, "orders"))


def review_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and share of reviews per score for delivered orders."""
    return delivery.review_distribution(
        *load_cleaned(spark, input_dir, "reviews", "orders")
    )


def review_vs_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average delivery time per review score."""
    return delivery.review_vs_delivery(
        *load_cleaned(spark, input_dir, "reviews", "orders")
    )


def lateness_review_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the impact of late delivery on review scores in each customer state."""
    tables = load_cleaned(spark, input_dir, "orders", "customers", "reviews")
    return delivery.lateness_review_impact(*tables)


def shopping_time_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders by hour of day, day of week and month of year."""
    return shopping.shopping_time_profile(*load_cleaned(spark, input_dir, "orders"))


def peak_shopping_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the peak hour and peak weekday by order count."""
    return shopping.peak_shopping_time(*load_cleaned(spark, input_dir, "orders"))


def executive_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top-level business KPIs as a single row."""
    tables = load_cleaned(
        spark, input_dir, "orders", "customers", "sellers", "payments", "reviews"
    )
    return summary.executive_summary(*tables)


def customer_frequency_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all customers by order frequency, without ties."""
    return customers.customer_frequency_rank(_load_paid_orders(spark, input_dir))


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase month cohort."""
    return customers.cohort_retention(_load_paid_orders(spark, input_dir))


def rfm_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores and segment."""
    return customers.rfm_scores(_load_paid_orders(spark, input_dir))


def rfm_segment_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the size and average spend, frequency and recency of each RFM segment."""
    return customers.rfm_segment_summary(rfm_scores(spark, input_dir))


def customer_lifetime_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's projected annual value and its quartile."""
    return customers.customer_lifetime_value(_load_paid_orders(spark, input_dir))


def clv_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the size, average lifetime value (CLV) and average spend of each CLV quartile."""
    return customers.clv_segments(customer_lifetime_value(spark, input_dir))


def clv_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average customer lifespan, order count, payment and lifetime value."""
    activity = customers.customer_activity(_load_paid_orders(spark, input_dir))
    return customers.clv_summary(customers.with_lifetime_value(activity))


def approx_clv_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each customer a CLV segment using approximate quartiles."""
    return customers.approx_clv_segments(_load_paid_orders(spark, input_dir))


def customer_segment_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate RFM and CLV segments, with the at-risk spend for each combination."""
    return customers.customer_segment_matrix(_load_paid_orders(spark, input_dir))
