"""Incrementally update a cleaned review table from CSV records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.plans.cleaning import clean_reviews
from tillwise.runtime.threads import run_concurrently
from tillwise.schemas import SOURCE_ROW, RECORD_TEXT_SCHEMA, SOURCES
from tillwise.sources.csv_fields import parse_records
from tillwise.streaming.core import StreamJob, computed, with_history

REVIEWS = SOURCES["reviews"]
REVIEW_TABLE = "ingested_reviews"
QUARANTINE_TABLE = "quarantined_reviews"


def start_review_ingest(job: StreamJob, inbox: str) -> StreamingQuery:
    """Upsert each review's earliest well-formed record, regardless of arrival order.

    Malformed records are quarantined once and never displace a valid record with the same id. The
    state holds only the lowest source row number seen for each review, not its text.
    """
    warehouse = job.warehouse
    warehouse.create(REVIEW_TABLE, REVIEWS.schema)
    warehouse.create(QUARANTINE_TABLE, RECORD_TEXT_SCHEMA)
    records = parse_records(
        job.read(inbox, RECORD_TEXT_SCHEMA), "record_text", REVIEWS.columns
    )
    min_valid_row = F.min(when(~col("is_malformed"), col(SOURCE_ROW))).alias("earliest")

    def write_batch(df: DataFrame, _batch_id: int) -> None:
        first_rows = df.select(col("earliest").alias(SOURCE_ROW))
        valid_df = df.join(first_rows, SOURCE_ROW, "left_semi").select(
            SOURCE_ROW, *REVIEWS.columns
        )
        malformed_df = (
            df.filter("is_malformed").select(SOURCE_ROW, "record_text").distinct()
        )
        with computed(df):
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.upsert(
                    REVIEW_TABLE, clean_reviews(valid_df), REVIEWS.key
                ),
                lambda: warehouse.upsert(QUARANTINE_TABLE, malformed_df, SOURCE_ROW),
            )

    return job.start(with_history(records, REVIEWS.key, min_valid_row), write_batch)
