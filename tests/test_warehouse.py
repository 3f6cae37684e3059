"""Test warehouse table replacement, incremental writes and recovery from partial writes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.helpers import assert_rows_equal, physical_plan
from tillwise.jobs.compact import compact_warehouse
from tillwise.runtime.figures import create_small_dataframe
from tillwise.sources.parquet_folders import BucketSpec
from tillwise.sources.warehouse import MissingTableError, Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, "id string, n int")


def test_upsert_replaces_all_rows_with_matching_keys(warehouse, rows):
    warehouse.upsert("t", rows(("a", 1), ("a", 2), ("b", 3), (None, 4)), "id")
    warehouse.upsert("t", rows(("a", 5), (None, 6), ("c", 7), ("c", 7)), "id")
    warehouse.append("t", rows(("a", 8), ("d", 9)))
    warehouse.upsert("t", rows(("d", 10)).select("n", "id"), "id")
    expected = [("a", 5), ("a", 8), ("b", 3), (None, 6), ("c", 7), ("c", 7), ("d", 10)]
    assert_rows_equal(warehouse.read("t"), expected)


def test_replace_overwrites_table_and_preserves_reader_snapshots(warehouse, rows):
    warehouse.replace("t", rows(("a", 1)))
    warehouse.append("t", rows(("b", 2)))
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", rows(("c", 3)))
    assert_rows_equal(warehouse.read("t"), [("c", 3)])
    assert_rows_equal(snapshot_df, [("a", 1), ("b", 2)])
    assert [Path(p).name for p in warehouse.superseded("t")] == [
        "000001.replace",
        "000002.append",
    ]


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    warehouse.replace("t", rows(("a", 1)), tag="first")
    failing_df = (
        rows(("a", 2))
        .repartition(2)
        .withColumn("n", raise_error("made up").cast("int"))
    )
    with pytest.raises(PySparkException):
        warehouse.replace("t", failing_df, tag="second")
    assert_rows_equal(warehouse.read("t"), [("a", 1)])
    assert warehouse.last_tag("t") == "first"


def test_writes_without_success_marker_are_ignored(warehouse, rows, tmp_path):
    warehouse.replace("t", rows(("a", 1)))
    warehouse.upsert("t", rows(("a", 2)), "id")
    (tmp_path / "t" / "000002.upsert.key-id" / "_SUCCESS").unlink()
    assert_rows_equal(warehouse.read("t"), [("a", 1)])
    warehouse.upsert("t", rows(("a", 3)), "id")
    assert_rows_equal(warehouse.read("t"), [("a", 3)])


def get_active_folders(warehouse):
    return sorted({Path(file).parent.name for file in warehouse.read("t").inputFiles()})


def test_small_deltas_are_merged_without_rewriting_base(spark, rows, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), merge_after=3)
    expected = {"base": 0, "0": 0}
    warehouse.replace("t", rows(*expected.items()))
    for batch_id in range(8):
        updates = {None: batch_id, str(batch_id % 5): batch_id}
        warehouse.upsert("t", rows(*updates.items()), "id", tag=f"b-{batch_id}")
        expected |= updates
        base_folder, *delta_folders = get_active_folders(warehouse)
        assert base_folder == "000001.replace" and len(delta_folders) < 3
        assert warehouse.last_tag("t") == f"b-{batch_id}"
    assert_rows_equal(warehouse.read("t"), expected.items())


def test_empty_upsert_or_append_leaves_no_folder(warehouse, rows, tmp_path):
    warehouse.replace("t", rows(("a", 1)))
    warehouse.upsert("t", rows(), "id")
    warehouse.append("t", rows())
    assert os.listdir(tmp_path / "t") == ["000001.replace"]


def test_compaction_writes_plain_parquet_and_removes_superseded_only_on_request(
    spark, warehouse, rows
):
    warehouse.replace("t", rows(("a", 1), ("b", 2)))
    warehouse.upsert("t", rows(("a", 3)), "id")
    for remove_superseded, expected_remaining in ((False, 2), (True, 0)):
        (table,) = compact_warehouse(
            spark, warehouse.folder, remove_superseded
        ).collect()
        assert (Path(table.folder).name, len(table.superseded)) == (
            "000003.replace",
            expected_remaining,
        )
        assert sorted(pq.read_table(table.folder)["n"].to_pylist()) == [2, 3]
    warehouse.upsert("t", rows(("b", 4)), "id")
    assert_rows_equal(warehouse.read("t"), [("a", 3), ("b", 4)])


def test_retention_keeps_recent_folders_and_folders_from_other_runs(
    spark, rows, tmp_path
):
    rows(("a", 0)).write.parquet(str(tmp_path / "t" / "000001.replace"))
    warehouse = Warehouse(spark, str(tmp_path), keep_superseded=1)
    for i in range(3):
        warehouse.replace("t", rows(("a", i)))
    assert [name[5] for name in sorted(os.listdir(tmp_path / "t"))] == ["1", "3", "4"]


def test_compaction_preserves_bucketing_without_persistent_catalog_tables(
    spark, rows, tmp_path
):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path))
    warehouse.replace(
        "t", rows(("a", 1), ("b", 2), (None, 3)), buckets=BucketSpec(4, "id")
    )
    warehouse.upsert("t", rows(("a", 4)), "id")
    warehouse.compact("t")
    totals_df = warehouse.read("t").groupBy("id").sum("n")
    assert "Exchange" not in physical_plan(totals_df)
    assert_rows_equal(totals_df, [("a", 4), ("b", 2), (None, 3)])
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_append_rejects_schema_mismatch(warehouse, rows):
    warehouse.replace("t", rows())
    with pytest.raises(ValueError, match="extra"):
        warehouse.append("t", rows().withColumn("extra", lit(1)))


def test_replace_rejects_path_traversal_in_tag(warehouse, rows):
    with pytest.raises(ValueError, match="tag"):
        warehouse.replace("t", rows(), tag="../elsewhere")


def test_tables_can_be_listed_and_queried_by_name(spark, warehouse, rows, tmp_path):
    assert_rows_equal(warehouse.inventory(), [])
    with pytest.raises(MissingTableError):
        warehouse.read("filled")
    (tmp_path / "not_a_table").mkdir()
    warehouse.replace("filled", rows(("a", 1), ("b", 2)))
    warehouse.replace("bare", rows())
    assert_rows_equal(warehouse.inventory(), [("filled", 2), ("bare", 0)])
    warehouse.register_views()
    assert_rows_equal(spark.sql("SELECT sum(n) FROM filled"), [(3,)])
