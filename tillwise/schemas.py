"""Marketplace source definitions: schemas, primary keys and target tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# A record's position in its source; lower means earlier. This metadata column only determines
# which record is kept when deduplicating by key.
SOURCE_ROW = "source_row"

MONEY_TYPE = "decimal(18,2)"
MASTER_TABLE = "master_dataset"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
HANDED_OVER_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    HANDED_OVER_AT,
    DELIVERED_AT,
    PROMISED_AT,
)
ITEM_TIMESTAMP_COLUMNS = ("shipping_limit_date",)

PRODUCT_MEASUREMENT_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


@dataclass(frozen=True)
class Source:
    """Definition of a raw data source.

    ``columns`` maps the required columns to their raw types; timestamps are still strings.
    ``key`` is the deduplication key, and ``table`` is the target table for the cleaned rows.
    """

    columns: Mapping[str, str]
    key: str | None = None
    table: str | None = None

    @property
    def schema(self) -> str:
        """The raw schema as a DDL string. Keyed sources also include ``SOURCE_ROW``."""
        metadata_columns = {SOURCE_ROW: "bigint"} if self.key else {}
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in {**metadata_columns, **self.columns}.items()
        )


SOURCES: Mapping[str, Source] = {
    "orders": Source(
        {
            "order_id": "string",
            "customer_id": "string",
            "order_status": "string",
            **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "string"),
        },
        key="order_id",
        table="dim_orders",
    ),
    "customers": Source(
        {
            "customer_id": "string",
            "customer_zip_code_prefix": "string",
            "customer_city": "string",
            "customer_state": "string",
        },
        key="customer_id",
        table="dim_customers",
    ),
    "products": Source(
        {
            "product_id": "string",
            "product_category_name": "string",
            **dict.fromkeys(PRODUCT_MEASUREMENT_COLUMNS, "double"),
        },
        key="product_id",
        table="dim_products",
    ),
    "order_items": Source(
        {
            "order_id": "string",
            "order_item_id": "int",
            "product_id": "string",
            "seller_id": "string",
            "shipping_limit_date": "string",
            "price": MONEY_TYPE,
            "freight_value": MONEY_TYPE,
        },
        table="fact_order_items",
    ),
    "payments": Source(
        {
            "order_id": "string",
            "payment_sequential": "int",
            "payment_type": "string",
            "payment_installments": "int",
            "payment_value": MONEY_TYPE,
        },
        table="fact_payments",
    ),
    "reviews": Source(
        {
            "review_id": "string",
            "order_id": "string",
            "review_score": "int",
            "review_comment_title": "string",
            "review_comment_message": "string",
            "review_creation_date": "string",
        },
        key="review_id",
        table="fact_reviews",
    ),
    "sellers": Source(
        {
            "seller_id": "string",
            "seller_zip_code_prefix": "string",
            "seller_city": "string",
            "seller_state": "string",
        },
        key="seller_id",
        table="dim_sellers",
    ),
    "geolocation": Source(
        {
            "geolocation_zip_code_prefix": "string",
            "geolocation_lat": "double",
            "geolocation_lng": "double",
            "geolocation_city": "string",
            "geolocation_state": "string",
        }
    ),
}

# Source name to table name, for the seven sources that make up the star schema.
STAR_TABLES: Mapping[str, str] = {
    name: source.table for name, source in SOURCES.items() if source.table
}

# Schema for raw CSV records that have not been parsed into fields yet.
RECORD_TEXT_SCHEMA = f"{SOURCE_ROW} bigint, record_text string"
