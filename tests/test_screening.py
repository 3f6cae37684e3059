"""Test that bitmap prefilters reduce shuffle size without changing results."""

import pytest

from tests.helpers import assert_rows_equal, measure_shuffle_bytes, create_wide_df
from tillwise.jobs.load import load_sources
from tillwise.operators import screening
from tillwise.operators.dedup import dedup_by_key, dedup_rows
from tillwise.runtime.figures import create_small_dataframe
from tillwise.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    "words", [1, screening.MOST_WORDS], ids=["a full bitmap", "a sparse one"]
)
def test_prefilter_does_not_change_deduplication_results(spark, monkeypatch, words):
    monkeypatch.setattr(screening, "MOST_WORDS", words)
    df = spark.range(300).selectExpr(
        "id AS source_row", "nullif(id % 250, 7) AS k", "id % 4 v"
    )
    assert_rows_equal(
        dedup_by_key(df, "k", screened=True), dedup_by_key(df, "k").collect()
    )
    with_duplicates_df = df.union(df.filter("source_row < 20"))
    assert_rows_equal(
        dedup_rows(with_duplicates_df, screened=True), dedup_rows(df).collect()
    )


def test_read_after_upsert_shuffles_only_changed_rows(spark, tmp_path):
    df = create_wide_df(spark, tmp_path / "rows")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("t", df)
    warehouse.upsert("t", df.filter("id < 100").selectExpr("id", "'new' AS text"), "id")

    def read_and_check_counts():
        counts_df = warehouse.read("t").selectExpr("count(*)", "count_if(text = 'new')")
        assert_rows_equal(counts_df, [(20_000, 100)])

    assert measure_shuffle_bytes(spark, read_and_check_counts) < 500_000


def test_changes_returns_replaced_and_written_rows(spark, tmp_path):
    def make_df(*values):
        return create_small_dataframe(spark, values, "id string, n int")

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("t", make_df(("a", 1), ("b", 2), (None, 3)))
    version = warehouse.version("t")
    assert all(df.isEmpty() for df in warehouse.changes("t", version))

    warehouse.upsert("t", make_df((None, 4)), "id")
    warehouse.append("t", make_df(("a", 5)))
    replaced_df, written_df = warehouse.changes("t", version)
    assert_rows_equal(replaced_df, [(None, 3)])
    assert_rows_equal(written_df, [(None, 4), ("a", 5)])

    warehouse.compact("t")
    assert [df.count() for df in warehouse.changes("t", version)] == [3, 4]


def test_load_shuffles_only_candidate_duplicates(spark, tmp_path):
    reviews_df = create_wide_df(spark, tmp_path / "rows").selectExpr(
        "id AS source_row",
        "string(id % 19950) AS review_id",
        "'title' AS review_comment_title",
        "text AS review_comment_message",
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        measure_shuffle_bytes(
            spark, lambda: load_sources(warehouse, {"reviews": reviews_df})
        )
        < 1_000_000
    )
    summary_df = warehouse.read("fact_reviews").selectExpr(
        "count(*)", "max(source_row)"
    )
    assert_rows_equal(summary_df, [(19_950, 19_949)])
