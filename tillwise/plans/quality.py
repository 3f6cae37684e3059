"""Quality reports on data that cleaning and joins would otherwise silently drop or duplicate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillwise.functions.times import parse_timestamp
from tillwise.operators.combine import aggregate_to_rows, union_all, union_labelled
from tillwise.operators.profiling import Link, join_coverage, repeated_keys
from tillwise.schemas import ITEM_TIMESTAMP_COLUMNS, ORDER_TIMESTAMP_COLUMNS, SOURCES

FOREIGN_KEYS = (
    Link("orders", "customers", "customer_id"),
    Link("order_items", "orders", "order_id"),
    Link("order_items", "products", "product_id"),
    Link("order_items", "sellers", "seller_id"),
    Link("payments", "orders", "order_id"),
    Link("reviews", "orders", "order_id"),
)


def timestamp_parse_report(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Report missing, invalid and valid counts and the parsed range of each timestamp column."""
    return union_all(
        [
            _count_parse_results(raw_orders, ORDER_TIMESTAMP_COLUMNS),
            _count_parse_results(raw_items, ITEM_TIMESTAMP_COLUMNS),
        ]
    )


def _count_parse_results(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    parsed = raw.withColumns(
        {f"{name}_parsed": parse_timestamp(name) for name in columns}
    )
    metrics = (
        {
            "column_name": lit(name),
            "missing_values": count("*") - count(name),
            "invalid_values": count(name) - count(f"{name}_parsed"),
            "valid_values": count(f"{name}_parsed"),
            "earliest": F.min(f"{name}_parsed"),
            "latest": F.max(f"{name}_parsed"),
        }
        for name in columns
    )
    return aggregate_to_rows(parsed, metrics)


def duplicate_key_report(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the duplicate keys in each keyed source and whether their records conflict."""
    keys = {name: SOURCES[name].key for name in raw_tables if SOURCES[name].key}
    duplicates = {
        name: repeated_keys(raw_tables[name], key) for name, key in keys.items()
    }
    return union_labelled(duplicates, "source")


def join_coverage_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report unmatched rows and join fan-out for each foreign key between the cleaned sources."""
    return join_coverage(tables, FOREIGN_KEYS)
