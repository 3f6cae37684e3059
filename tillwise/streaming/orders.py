"""Incrementally update daily order counts and monthly revenue.

Orders are deduplicated by keeping the lowest source row number, regardless of purchase time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.arithmetic import round_money
from tillwise.functions.columns import flag
from tillwise.functions.times import year_month
from tillwise.operators.combine import union_all
from tillwise.plans.cleaning import parse_timestamps, filter_positive_payments
from tillwise.plans.orders import is_delivered, is_late
from tillwise.schemas import ORDER_TIMESTAMP_COLUMNS, SOURCE_ROW, PURCHASED_AT, SOURCES
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.core import StreamJob, deduplicate_stream, with_history

DAILY_TABLE = "daily_orders"
REVENUE_TABLE = "monthly_revenue"
_DAILY_SCHEMA = "purchase_date date, total_orders bigint, delivered_orders bigint, late_orders bigint"
_REVENUE_SCHEMA = "month string, total_orders bigint, monthly_revenue decimal(38,2)"


def _read_order_stream(job: StreamJob, inbox: str) -> DataFrame:
    return parse_timestamps(
        job.read(inbox, SOURCES["orders"].schema), ORDER_TIMESTAMP_COLUMNS
    )


def _daily_contributions(job: StreamJob, inbox: str) -> DataFrame:
    """Return each order record's contribution to the daily counts, before deduplication."""
    return _read_order_stream(job, inbox).select(
        "order_id",
        SOURCE_ROW,
        col(PURCHASED_AT).cast("date").alias("purchase_date"),
        lit(1).alias("total_orders"),
        flag(is_delivered()).alias("delivered_orders"),
        (flag(is_delivered()) * is_late()).alias("late_orders"),
    )


def _first_record_aggregates(df: DataFrame) -> list[Column]:
    return [
        min_by(c, SOURCE_ROW).alias(c) for c in df.drop("order_id", SOURCE_ROW).columns
    ]


def start_daily_orders(job: StreamJob, inbox: str) -> StreamingQuery:
    """Count orders, deliveries and late deliveries per purchase date, updating the changed dates.

    Files must arrive in source row order, although order within a micro-batch does not matter.
    This lets each micro-batch read only its own records and the daily counts.
    """
    job.create_totals(DAILY_TABLE, _DAILY_SCHEMA)
    records = _daily_contributions(job, inbox)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = (count(SOURCE_ROW) == F.max("all_records")).alias("is_new")
        first_records = batch_df.groupBy("order_id").agg(
            *_first_record_aggregates(records), is_new
        )
        increments = first_records.filter("is_new AND purchase_date IS NOT NULL")
        job.add_to_totals(DAILY_TABLE, "purchase_date", increments, batch_id)

    return job.start(
        with_history(records, "order_id", count("*").alias("all_records")), write_batch
    )


def start_daily_orders_unordered(job: StreamJob, inbox: str) -> StreamingQuery:
    """Maintain the same counts as ``start_daily_orders``, allowing out-of-order files.

    When a record with a lower source row number arrives, the counts of the record it replaces are
    retracted. Dates with no remaining orders are deleted.
    """
    job.create_totals(DAILY_TABLE, _DAILY_SCHEMA)
    records = _daily_contributions(job, inbox)
    contributions = records.groupBy("order_id").agg(*_first_record_aggregates(records))
    return job.start(
        contributions, partial(job.restate_totals, DAILY_TABLE, "purchase_date")
    )


def start_monthly_revenue(
    job: StreamJob, order_inbox: str, payment_inbox: str
) -> StreamingQuery:
    """Sum payments for delivered orders per purchase month, allowing out-of-order records.

    A stream-stream join would keep all of an order's payments in one task's state. Instead, both
    streams are aggregated to one row per order, and each batch applies the changes to those rows.
    """
    job.create_totals(REVENUE_TABLE, _REVENUE_SCHEMA)
    orders = _read_order_stream(job, order_inbox).select(
        "order_id",
        SOURCE_ROW,
        when(is_delivered(), col(PURCHASED_AT)).alias("earned_at"),
    )
    payments = filter_positive_payments(
        job.read(payment_inbox, SOURCES["payments"].schema)
    )
    events = union_all(
        [orders, deduplicate_stream(payments).select("order_id", "payment_value")]
    )
    paid = F.sum("payment_value")
    contributions = (
        events.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            when(paid.isNotNull(), year_month(min_by("earned_at", SOURCE_ROW))).alias(
                "month"
            ),
            lit(1).alias("total_orders"),
            paid.alias("monthly_revenue"),
        )
    )
    return job.start(contributions, partial(job.restate_totals, REVENUE_TABLE, "month"))


def current_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the streaming revenue table in the format of the ``monthly_revenue`` report."""
    revenue_df = warehouse.read(REVENUE_TABLE)
    return revenue_df.withColumn(
        "monthly_revenue", round_money("monthly_revenue")
    ).orderBy("month")
