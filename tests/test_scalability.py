"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import expr

from tests.helpers import assert_matches_sql, physical_plan
from tillwise.definitions import get_definition_sql
from tillwise.jobs.load import load_sources
from tillwise.plans import queries, sales
from tillwise.plans.orders import paid_orders
from tillwise.sources.exports import read_exports
from tillwise.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_inline_cleaning_allows_predicate_pushdown_and_column_pruning(spark, exports):
    plan = physical_plan(queries.monthly_revenue(spark, exports))
    assert "GreaterThan(payment_value,0.00)" in plan
    assert "order_approved_at" not in plan and "customer_id" not in plan
    assert "review_comment_message" not in physical_plan(
        queries.top_sellers(spark, exports)
    )


def test_executive_summary_scans_each_table_once(spark, exports):
    assert (
        physical_plan(queries.executive_summary(spark, exports)).count(") Scan parquet")
        == 5
    )


def test_partial_deduplication_runs_before_shuffle(spark, exports):
    plan = physical_plan(queries.clean_orders(spark, exports))
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize("query", [queries.top_categories, queries.top_sellers])
def test_hot_keys_are_salted(spark, odd_exports, query):
    assert "_salt" in physical_plan(query(spark, odd_exports))


@pytest.mark.parametrize(
    "query", [queries.customer_frequency_rank, queries.seller_scorecard]
)
def test_global_ranking_avoids_single_partition(spark, exports, query):
    ranked_df = query(spark, exports)
    assert "SinglePartition" not in physical_plan(ranked_df)
    assert len(ranked_df.inputFiles()) == 8


def test_bucketed_tables_join_on_order_id_without_shuffle(spark, exports, tmp_path):
    raw_tables = read_exports(spark, exports, ["orders", "payments"])
    loaded_tables = load_sources(Warehouse(spark, str(tmp_path)), raw_tables, buckets=4)
    paid_df = paid_orders(loaded_tables["orders"], loaded_tables["payments"])
    assert "Exchange" not in physical_plan(paid_df)
    assert_matches_sql(
        sales.monthly_revenue(paid_df), exports, get_definition_sql("monthly_revenue")
    )


def test_table_with_skewed_order_id_is_not_bucketed(spark, exports, tmp_path):
    payments_df = read_exports(spark, exports)["payments"]
    skewed_df = payments_df.withColumn(
        "order_id", expr("if(payment_value > 150, 'hot', order_id)")
    )
    loaded_tables = load_sources(
        Warehouse(spark, str(tmp_path)), {"payments": skewed_df}, buckets=16
    )
    assert "buckets" not in loaded_tables["payments"].inputFiles()[0]
