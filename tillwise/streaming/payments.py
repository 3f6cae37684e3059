"""Incrementally update each order's payment summary from payments that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.plans.cleaning import filter_positive_payments
from tillwise.plans.payments import order_payment_totals
from tillwise.schemas import MONEY_TYPE, SOURCES
from tillwise.streaming.core import StreamJob, deduplicate_stream

SUMMARY_TABLE = "payment_summary"
_SUMMARY_SCHEMA = f"order_id string, total_payment {MONEY_TYPE}, num_installments int, payment_types bigint"


def _with_payment_type_markers(payments: DataFrame) -> DataFrame:
    """Add a marker row for each payment, containing only its order id and payment type."""
    detail_columns = payments.drop("order_id", "payment_type").columns
    exploded_df = payments.withColumn("is_mark", explode(lit([False, True])))
    return exploded_df.withColumns(
        {c: when(~col("is_mark"), col(c)) for c in detail_columns}
    )


def start_payment_summary(job: StreamJob, inbox: str) -> StreamingQuery:
    """Upsert the summary of each order that receives a new, non-duplicate payment.

    Structured Streaming does not support distinct counts. Deduplication leaves one marker per
    order and payment type, so counting markers gives the distinct count without a set per order.
    """
    job.warehouse.create(SUMMARY_TABLE, _SUMMARY_SCHEMA)
    payments = filter_positive_payments(job.read(inbox, SOURCES["payments"].schema))
    marker_type = when(col("is_mark"), col("payment_type"))
    summaries = (
        deduplicate_stream(
            _with_payment_type_markers(payments.filter("order_id IS NOT NULL"))
        )
        .groupBy("order_id")
        .agg(*order_payment_totals(), count(marker_type).alias("payment_types"))
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        job.warehouse.upsert(SUMMARY_TABLE, batch_df, "order_id")

    return job.start(summaries, write_batch)
