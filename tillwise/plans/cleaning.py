"""Cleaning rules that transform raw records into star schema rows.

Deduplication keeps the entire earliest record for each id. Keyed tables retain its position so
that later batches can be merged by the same rule. Columns not named here pass through unchanged.
``screened`` enables the prefilter in ``operators.dedup``, which affects shuffles, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.text import title_case, upper_case
from tillwise.functions.times import parse_timestamp
from tillwise.operators.dedup import dedup_by_key, dedup_rows
from tillwise.operators.quantiles import fill_median
from tillwise.schemas import (
    ITEM_TIMESTAMP_COLUMNS,
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_MEASUREMENT_COLUMNS,
)
from tillwise.sources.exports import read_export

# Default values for a missing category, review title and review message.
UNKNOWN_CATEGORY = "unknown"
REVIEW_PLACEHOLDERS = {
    "review_comment_title": "No Title",
    "review_comment_message": "No Comment",
}


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each value in the string columns as a timestamp; invalid values become null."""
    return df.withColumns({name: parse_timestamp(name) for name in columns})


def clean_orders(raw: DataFrame, screened: bool = False) -> DataFrame:
    """Deduplicate orders by id, parsing the five timestamps first to reduce shuffle size."""
    return dedup_by_key(
        parse_timestamps(raw, ORDER_TIMESTAMP_COLUMNS), "order_id", screened=screened
    )


def _clean_addresses(raw: DataFrame, entity: str, screened: bool) -> DataFrame:
    city, state = f"{entity}_city", f"{entity}_state"
    deduplicated = dedup_by_key(raw, f"{entity}_id", screened=screened)
    return deduplicated.withColumns({city: title_case(city), state: upper_case(state)})


def clean_customers(raw: DataFrame, screened: bool = False) -> DataFrame:
    """Deduplicate customers by id, title-case the city and upper-case the state."""
    return _clean_addresses(raw, "customer", screened)


def clean_sellers(raw: DataFrame, screened: bool = False) -> DataFrame:
    """Deduplicate sellers by id, title-case the city and upper-case the state."""
    return _clean_addresses(raw, "seller", screened)


def categorize_products(raw: DataFrame, screened: bool = False) -> DataFrame:
    """Deduplicate products by id and fill missing categories.

    This is sufficient for reports that do not use product weight or dimensions.
    """
    deduplicated = dedup_by_key(raw, "product_id", screened=screened)
    return deduplicated.fillna({"product_category_name": UNKNOWN_CATEGORY})


def clean_products(raw: DataFrame, screened: bool = False) -> DataFrame:
    """Apply ``categorize_products``, then impute missing weights and dimensions with medians."""
    return fill_median(categorize_products(raw, screened), PRODUCT_MEASUREMENT_COLUMNS)


def clean_order_items(raw: DataFrame, screened: bool = False) -> DataFrame:
    """Deduplicate item records on their raw values, then parse the shipping deadline."""
    return parse_timestamps(dedup_rows(raw, screened), ITEM_TIMESTAMP_COLUMNS)


def undated_items(raw: DataFrame) -> DataFrame:
    """Return the distinct raw item records with a missing or invalid shipping deadline.

    Some of these records are indistinguishable after cleaning.
    """
    (deadline_col,) = ITEM_TIMESTAMP_COLUMNS
    return dedup_rows(raw.filter(parse_timestamp(deadline_col).isNull()))


def filter_positive_payments(raw: DataFrame) -> DataFrame:
    """Return payment records with a positive value, including duplicates."""
    return raw.filter("payment_value > 0")


def clean_payments(raw: DataFrame, screened: bool = False) -> DataFrame:
    """Return deduplicated payment records with a positive value."""
    return dedup_rows(filter_positive_payments(raw), screened)


def clean_reviews(raw: DataFrame, screened: bool = False) -> DataFrame:
    """Deduplicate reviews by id and fill missing titles and messages with placeholders."""
    return dedup_by_key(raw, "review_id", screened=screened).fillna(REVIEW_PLACEHOLDERS)


CLEANERS: Mapping[str, Callable[..., DataFrame]] = {
    "orders": clean_orders,
    "customers": clean_customers,
    "products": clean_products,
    "order_items": clean_order_items,
    "payments": clean_payments,
    "reviews": clean_reviews,
    "sellers": clean_sellers,
}


def load_cleaned(
    spark: SparkSession, export_dir: str, *sources: str
) -> list[DataFrame]:
    """Read and clean the raw exports for ``sources``, returning them in the given order."""
    return [
        CLEANERS[source](read_export(spark, export_dir, source)) for source in sources
    ]
