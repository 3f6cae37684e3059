"""Generate all business reports from the warehouse tables in a single run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from tillwise.jobs.load import read_star_tables
from tillwise.jobs.publish import publish_reports
from tillwise.operators.combine import union_labelled
from tillwise.plans import delivery, sales
from tillwise.plans.customers import rfm_scores, rfm_segment_summary
from tillwise.plans.orders import paid_orders
from tillwise.plans.payments import payment_mix
from tillwise.plans.sellers import top_sellers
from tillwise.plans.shopping import shopping_time_profile
from tillwise.plans.summary import executive_summary
from tillwise.runtime.figures import report
from tillwise.runtime.scratch import materialize
from tillwise.runtime.threads import run_concurrently
from tillwise.schemas import MASTER_TABLE
from tillwise.sources.warehouse import Warehouse

# Key columns of each report. Reports not listed here have a single row.
ROW_KEYS = {
    "monthly_revenue": ("month",),
    "top_states": ("customer_state",),
    "top_categories": ("product_category_name",),
    "order_status_mix": ("order_status",),
    "delivery_time_distribution": ("bin",),
    "review_distribution": ("review_score",),
    "review_vs_delivery": ("review_score",),
    "shopping_time_profile": ("dimension", "position"),
    "top_sellers": ("seller_id",),
    "payment_mix": ("payment_type",),
    "rfm_segment_summary": ("segment",),
}


def _unpivot_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the numeric non-key columns into ``(row_key, measure, value)`` rows."""
    measure_cols = [
        f.name for f in df.drop(*keys).schema if isinstance(f.dataType, NumericType)
    ]
    row_key = " || ':' || ".join(f"string(`{key}`)" for key in keys) or "string(NULL)"
    values = [col(name).cast("double") for name in measure_cols]
    wide_df = df.select(expr(row_key).alias("row_key"), *values)
    return wide_df.unpivot("row_key", measure_cols, "measure", "value")


def write_business_reports(
    spark: SparkSession, warehouse_folder: str, reports_folder: str
) -> DataFrame:
    """Overwrite the fourteen business reports and return all their measures in long format.

    The result has columns ``report``, ``row_key``, ``measure`` and ``value``. The join of orders
    and payments is materialized once because four reports share it.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    customers, products, sellers = read_star_tables(
        warehouse, "customers", "products", "sellers"
    )
    orders, items, payments, reviews = read_star_tables(
        warehouse, "orders", "order_items", "payments", "reviews"
    )
    master_df, paid_orders_df, _ = run_concurrently(
        spark,
        lambda: warehouse.read(MASTER_TABLE),
        lambda: materialize(paid_orders(orders, payments)),
        lambda: report("table", warehouse.inventory()),
    )

    reports = {
        "rfm_segment_summary": lambda: rfm_segment_summary(rfm_scores(paid_orders_df)),
        "top_sellers": lambda: top_sellers(sellers, items, orders, reviews),
        "top_categories": lambda: sales.top_categories(orders, items, products),
        "top_states": lambda: sales.top_states(paid_orders_df, customers),
        "business_overview": lambda: sales.business_overview(paid_orders_df),
        "monthly_revenue": lambda: sales.monthly_revenue(paid_orders_df),
        "executive_summary": lambda: executive_summary(
            orders, customers, sellers, payments, reviews
        ),
        "order_status_mix": lambda: delivery.order_status_mix(orders),
        "late_delivery_rate": lambda: delivery.late_delivery_rate(master_df),
        "delivery_time_distribution": lambda: delivery.delivery_time_distribution(
            master_df
        ),
        "review_distribution": lambda: delivery.review_distribution(reviews, orders),
        "review_vs_delivery": lambda: delivery.review_vs_delivery(reviews, orders),
        "shopping_time_profile": lambda: shopping_time_profile(orders),
        "payment_mix": lambda: payment_mix(payments),
    }
    published = publish_reports(spark, reports_folder, reports)
    measures = {
        name: _unpivot_measures(df, ROW_KEYS.get(name, ()))
        for name, df in published.items()
    }
    return union_labelled(measures, "report")
