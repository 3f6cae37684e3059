"""Tests for churn forecasting: no leakage past the cutoff, and consistent results after persisting."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import year

from tests.helpers import assert_matches_sql, assert_rows_equal, pairwise_auc
from tillwise.definitions import get_definition_sql
from tillwise.ml import churn, queries
from tillwise.ml.churn_outlook import EARLIER_CUTOFF, LATER_CUTOFF, OrderHistory
from tillwise.plans.cleaning import load_cleaned
from tillwise.plans.orders import paid_orders
from tillwise.schemas import PURCHASED_AT

SOURCES = ("orders", "payments", "reviews", "order_items")


@pytest.fixture(scope="module")
def history(spark, odd_exports):
    orders, payments, *facts = load_cleaned(spark, odd_exports, *SOURCES)
    return OrderHistory(paid_orders(orders, payments), *facts).stored()


@pytest.mark.parametrize("tables", ["exports", "odd_exports"])
def test_backtest_matches_reference_sql_and_recency_baseline_auc(
    spark, request, tables
):
    exports_dir = request.getfixturevalue(tables)
    result = queries.churn_backtest(spark, exports_dir)
    assert_matches_sql(
        result.drop("probability"),
        exports_dir,
        get_definition_sql("churn_outlook_examples"),
    )
    test_df = result.where("split = 'test'").toPandas()
    assert test_df.probability.between(0, 1).all()
    if tables == "exports":
        baseline_auc = pairwise_auc(test_df.is_churned, test_df.recency_days)
        assert (
            pairwise_auc(test_df.is_churned, test_df.probability) > baseline_auc - 0.03
        )


def test_features_ignore_orders_on_or_after_cutoff(history):
    pre_cutoff_orders = history.paid.where(year(PURCHASED_AT) < EARLIER_CUTOFF.year)
    expected = OrderHistory(pre_cutoff_orders, history.reviews, history.items).features(
        EARLIER_CUTOFF
    )
    assert_rows_equal(history.features(EARLIER_CUTOFF), expected.collect())


def test_materialized_history_joins_items_to_customers_once_across_cutoffs(
    history, monkeypatch
):
    cutoffs = EARLIER_CUTOFF, LATER_CUTOFF
    lazy_history = OrderHistory(history.paid, history.reviews, history.items)
    expected = [lazy_history.features(cutoff).collect() for cutoff in cutoffs]

    monkeypatch.setattr(churn, "join_to_one", Mock(wraps=churn.join_to_one))
    materialized_history = lazy_history.stored()
    for cutoff, rows in zip(cutoffs, expected):
        assert_rows_equal(materialized_history.features(cutoff), rows)
    assert churn.join_to_one.call_count == 1
