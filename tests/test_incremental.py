"""Tests that merging incremental batches into warehouse tables matches a full reload."""

import pytest

from tests.helpers import assert_matches_sql, assert_rows_equal
from tillwise import cli
from tillwise.schemas import SOURCE_ROW, SOURCES, STAR_TABLES
from tillwise.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_latest_write_path(tmp_path, table):
    return max((tmp_path / "warehouse" / table).iterdir())


def test_batch_without_row_numbers_is_numbered_after_existing_orders(
    warehouse, tmp_path
):
    header = ",".join(SOURCES["orders"].columns)
    for batch_id, lines in enumerate(
        ["a,,created\nb,,created", "b,,shipped\nc,,shipped"]
    ):
        path = tmp_path / f"{batch_id}.csv"
        path.write_text(f"{header}\n{lines}\n")
        cli.main(
            ["merge-orders", "--warehouse", warehouse.folder, "--orders", str(path)]
        )
    actual = warehouse.read("dim_orders").select("order_id", "order_status", SOURCE_ROW)
    assert_rows_equal(
        actual, [("a", "created", 1), ("b", "created", 2), ("c", "shipped", 4)]
    )


class FailBeforeUpsertWarehouse(Warehouse):
    def upsert(self, *_):
        raise InterruptedError


class FailBeforeStarSchemaWarehouse(Warehouse):
    """Warehouse that writes the master and internal tables but fails on any star schema table."""

    def _change(self, table, *args):
        if table in STAR_TABLES.values():
            raise InterruptedError
        super()._change(table, *args)
