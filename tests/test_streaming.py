"""Test that streams match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import marketplace
from tests.helpers import assert_matches_sql, assert_rows_equal, run_reference_query
from tillwise import cli
from tillwise.definitions import get_definition_sql
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import orders, payments, reviews
from tillwise.streaming.core import StreamJob

RECORDS = marketplace.make_edge_case_records()
RECORDS["raw_orders"].sort(key=lambda row: row[0])


class FailAfterWriteWarehouse(Warehouse):
    """Warehouse that fails after upserting a batch but before the checkpoint commits it."""

    def upsert(self, *args):
        super().upsert(*args)
        raise InterruptedError


def write_stream_input(base_dir, export, rows):
    input_dir = base_dir / export
    input_dir.mkdir(exist_ok=True)
    temp_file = input_dir / ".unfinished"
    pq.write_table(marketplace.to_arrow_table(export, rows), temp_file)
    temp_file.rename(input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    return str(input_dir)


def make_stream_job(spark, base_dir, warehouse_cls=Warehouse, **options):
    return StreamJob(
        warehouse_cls(spark, str(base_dir / "warehouse")),
        str(base_dir / "checkpoint"),
        **options,
    )


def slice_third(rows, part):
    return rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3]


def stream_in_three_batches(spark, base_dir, start_query, *exports, parts=(0, 1, 2)):
    """Stream the edge-case records in three batches, restarting between them and injecting one failure."""
    job = make_stream_job(spark, base_dir)
    for part in parts:
        input_dirs = [
            write_stream_input(base_dir, export, slice_third(RECORDS[export], part))
            for export in exports
        ]
        if part == 1:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_query(
                    make_stream_job(spark, base_dir, FailAfterWriteWarehouse),
                    *input_dirs,
                ).awaitTermination()
        start_query(job, *input_dirs).awaitTermination()
    return job.warehouse


def test_review_ingest_keeps_earliest_record_and_quarantines_malformed_rows(
    spark, tmp_path, odd_exports
):
    warehouse = stream_in_three_batches(
        spark, tmp_path, reviews.start_review_ingest, "review_csv_records"
    )
    valid_df = warehouse.read(reviews.REVIEW_TABLE).select(
        *reviews.REVIEWS.columns, "source_row"
    )
    assert_matches_sql(valid_df, odd_exports, get_definition_sql("ingested_reviews"))

    malformed_source_rows = (
        run_reference_query(odd_exports, "csv_scan_reviews")
        .query("is_malformed")
        .source_row
    )
    raw_records = dict(RECORDS["review_csv_records"])
    assert len(malformed_source_rows) == 4
    assert_rows_equal(
        warehouse.read(reviews.QUARANTINE_TABLE),
        [(row, raw_records[row]) for row in malformed_source_rows],
    )


def test_daily_orders_counts_each_order_exactly_once(spark, tmp_path, odd_exports):
    warehouse = stream_in_three_batches(
        spark, tmp_path, orders.start_daily_orders, "raw_orders"
    )
    assert_matches_sql(
        warehouse.read(orders.DAILY_TABLE),
        odd_exports,
        get_definition_sql("daily_orders"),
    )
    with pytest.raises(ValueError, match="a second time"):
        orders.start_daily_orders(StreamJob(warehouse, str(tmp_path / "new")), "inbox")


def test_daily_orders_handles_out_of_order_files(spark, tmp_path, odd_exports):
    start_query = orders.start_daily_orders_unordered
    warehouse = stream_in_three_batches(
        spark, tmp_path, start_query, "raw_orders", parts=(2, 1, 0)
    )
    assert_matches_sql(
        warehouse.read(orders.DAILY_TABLE),
        odd_exports,
        get_definition_sql("daily_orders"),
    )


def test_earlier_record_retracts_later_record_and_drops_empty_day(spark, tmp_path):
    job = make_stream_job(spark, tmp_path, state_partitions=2)
    steps = [
        (
            (9, None, "c", "delivered", "2018-03-02 10:00:00"),
            [(date(2018, 3, 2), 1, 1, 0)],
        ),
        (
            (5, None, "c", "shipped", "2018-03-01 10:00:00"),
            [(date(2018, 3, 1), 1, 0, 0)],
        ),
        ((1, None, "c", "created", "pending"), []),
    ]
    for record, expected in steps:
        input_dir = write_stream_input(tmp_path, "raw_orders", [record])
        orders.start_daily_orders_unordered(job, input_dir).awaitTermination()
        assert_rows_equal(job.warehouse.read(orders.DAILY_TABLE), expected)


def test_monthly_revenue_matches_batch_report(spark, tmp_path, odd_exports):
    exports = "raw_orders", "raw_payments"
    warehouse = stream_in_three_batches(
        spark, tmp_path, orders.start_monthly_revenue, *exports
    )
    revenue_df = orders.current_monthly_revenue(warehouse)
    assert_matches_sql(revenue_df, odd_exports, get_definition_sql("monthly_revenue"))


def test_monthly_revenue_updates_order_state_once_per_batch(spark, tmp_path):
    job = make_stream_job(spark, tmp_path, state_partitions=2)
    orders_dir = write_stream_input(
        tmp_path, "raw_orders", [(1, "o", "c", "delivered", "2018-03-31 23:59:59")]
    )
    for payment_number in (1, 2):
        payments_dir = write_stream_input(
            tmp_path, "raw_payments", [("o", payment_number, "voucher", 1, Decimal(60))]
        )
        query = orders.start_monthly_revenue(job, orders_dir, payments_dir)
        query.awaitTermination()
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        assert (
            sum(
                op.numRowsUpdated
                for op in state_operators
                if op.operatorName == "stateStoreSave"
            )
            == 1
        )
        assert_rows_equal(
            orders.current_monthly_revenue(job.warehouse),
            [("2018-03", 1, 60.0 * payment_number)],
        )


def test_running_stream_counts_payment_after_its_order_arrives(spark, tmp_path):
    job = make_stream_job(spark, tmp_path, interval="0 seconds")
    orders_dir = write_stream_input(tmp_path, "raw_orders", [])
    payments_dir = write_stream_input(
        tmp_path, "raw_payments", [("o", 1, "voucher", 1, Decimal(60))]
    )
    query = orders.start_monthly_revenue(job, orders_dir, payments_dir)
    steps = [
        ("raw_orders", [], []),
        (
            "raw_orders",
            [(1, "o", "c", "delivered", "2018-03-31 23:59:59")],
            [("2018-03", 1, 60.0)],
        ),
        (
            "raw_payments",
            [("o", 2, "voucher", 1, Decimal(40))],
            [("2018-03", 1, 100.0)],
        ),
    ]
    try:
        for export, rows, expected in steps:
            write_stream_input(tmp_path, export, rows)
            query.processAllAvailable()
            assert_rows_equal(orders.current_monthly_revenue(job.warehouse), expected)
        operator_names = [op.operatorName for op in query.lastProgress.stateOperators]
        assert sorted(operator_names) == ["dedupe", "stateStoreSave"]
    finally:
        query.stop()


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = make_stream_job(spark, tmp_path)
    input_dir = write_stream_input(
        tmp_path, "raw_payments", [("o", 1, "voucher", 1, Decimal(60))]
    )
    payments.start_payment_summary(job, input_dir).awaitTermination()
    write_stream_input(tmp_path, "raw_payments", [("o", 2, "voucher", 1, Decimal(40))])
    os.utime(f"{input_dir}/2.parquet", (10**9, 10**9))
    payments.start_payment_summary(job, input_dir).awaitTermination()
    assert_rows_equal(job.warehouse.read(payments.SUMMARY_TABLE), [("o", 100, 1, 1)])


def test_cli_processes_available_files_and_restores_session_conf(spark, tmp_path):
    input_dir = write_stream_input(
        tmp_path, "raw_orders", [(1, "o", "c", "shipped", "2017-10-15 00:30:00")]
    )
    job = make_stream_job(spark, tmp_path)
    original_conf = spark.conf.getAll
    path_args = [
        "--warehouse",
        job.warehouse.folder,
        "--checkpoint",
        job.checkpoint_folder,
    ]
    assert (
        cli.main(
            [
                "stream-orders",
                *path_args,
                "--orders",
                input_dir,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert_rows_equal(
        job.warehouse.read(orders.DAILY_TABLE), [(date(2017, 10, 15), 1, 0, 0)]
    )
    assert spark.conf.getAll == original_conf
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
