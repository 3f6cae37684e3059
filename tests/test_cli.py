"""End-to-end CLI tests on a marketplace dataset with a single order."""

import pyarrow.parquet as pq
import pytest

from tests import marketplace
from tillwise import cli
from tillwise.schemas import SOURCES
from tillwise.sources.csv_files import write_csv

CSV_LINES = {
    "orders": "o,c,delivered,2018-03-01 10:00:00",
    "customers": "c,01000,porto,aa",
    "products": "p,toys,1,2,3,4",
    "order_items": "o,1,p,s,,50.00,10.00",
    "payments": "o,1,voucher,1,60.00",
    "reviews": "r,o,5",
    "sellers": "s,02000,vila,bb",
    "geolocation": "01000,-23.5,-46.6,porto,aa",
}


def write_source(path, source, line):
    path.write_text(f"{','.join(SOURCES[source].columns)}\n{line}\n")
    return path


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that returns stdout with spaces removed to ignore table padding."""

    def run_command(*args):
        assert cli.main(list(map(str, args))) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_inspect_load_refresh_and_model_end_to_end(run, tmp_path):
    for source, line in CSV_LINES.items():
        write_source(tmp_path / f"{source}.csv", source, line)
    raw_args = ("--raw", tmp_path)
    warehouse_args = ("--warehouse", tmp_path / "warehouse")

    assert "|reviews|loaded|1|6|3|0|" in run("ingest", *raw_args)
    assert "|payments|payment_value|double|0|" in run("infer-types", *raw_args)
    assert "|sellers|dim_sellers|1|1|1|4|0|" in run(
        "load", *raw_args, *warehouse_args, "--staging", tmp_path
    )
    run("master", *warehouse_args)

    payments_path = write_source(
        tmp_path / "late_payments", "payments", "o,2,voucher,1,40.00"
    )
    reviews_path = write_source(tmp_path / "late_reviews", "reviews", "r,o,1\nlate,o,2")
    run(
        "refresh-master",
        *warehouse_args,
        "--payments",
        payments_path,
        "--reviews",
        reviews_path,
    )
    assert "|master_dataset|2|" in run("tables", *warehouse_args)
    totals_sql = "SELECT max(total_payment), sum(review_score) FROM master_dataset"
    assert "|100.00|7|" in run("sql", totals_sql, *warehouse_args)
    assert "|18250.0|" in run(
        "models", *warehouse_args, "--reports", tmp_path / "reports"
    )


def test_stream_reviews_ingests_records(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    records = marketplace.to_arrow_table(
        "review_csv_records", [(1, CSV_LINES["reviews"])]
    )
    pq.write_table(records, tmp_path / "inbox" / "1.parquet")
    warehouse_args = ("--warehouse", tmp_path / "tables")
    checkpoint_args = ("--checkpoint", tmp_path / "job")
    run(
        "stream-reviews",
        *warehouse_args,
        *checkpoint_args,
        "--reviews",
        tmp_path / "inbox",
    )
    assert "|ingested_reviews|1|\n|quarantined_reviews|0|" in run(
        "tables", *warehouse_args
    )


def test_unrelated_files_in_output_directory_cause_input_error(
    spark, tmp_path, monkeypatch, caplog
):
    (tmp_path / "notes.txt").write_text("keep")
    directory = str(tmp_path)
    monkeypatch.setattr(
        cli.load, "load_warehouse", lambda *_: write_csv(spark.range(1), directory)
    )
    assert (
        cli.main(
            [
                "load",
                "--raw",
                directory,
                "--staging",
                directory,
                "--warehouse",
                directory,
            ]
        )
        == 1
    )
    assert "notes.txt" in caplog.text
