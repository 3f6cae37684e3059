"""Test business rules on worked examples, their correction options, and approximate queries."""

import math
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.helpers import (
    assert_rows_equal,
    run_reference_query,
    evaluate_expression,
    create_raw_df,
)
from tillwise.ml import churn, demand
from tillwise.plans import customers, delivery, queries, sales, sellers
from tillwise.plans.cleaning import CLEANERS
from tillwise.plans.orders import order_features, paid_orders
from tillwise.schemas import DELIVERED_AT, PROMISED_AT, PURCHASED_AT

START = datetime(2018, 1, 1)


@pytest.fixture
def clean(spark):
    return lambda source, *records: CLEANERS[source](
        create_raw_df(spark, source, records)
    )


def make_order(order_id="o", customer_id="c", bought=START, **overrides):
    fields = {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": "delivered",
    }
    return {**fields, PURCHASED_AT: str(bought), **overrides}


def payment(value, order_id="o"):
    return {
        "order_id": order_id,
        "payment_value": None if value is None else Decimal(value),
    }


def item(order_item_id, order_id="o", seller_id="s"):
    ids = {"order_id": order_id, "seller_id": seller_id, "product_id": "p"}
    return {**ids, "order_item_id": order_item_id, "price": Decimal(10)}


def make_review(review_id, score, order_id="o"):
    return {"review_id": review_id, "order_id": order_id, "review_score": score}


def test_only_distinct_positive_payments_are_kept(clean):
    payments_df = clean("payments", *map(payment, [10, 10, 0, -1, None]))
    assert_rows_equal(payments_df.select("payment_value"), [(10,)])


def test_delivery_is_late_only_after_promised_time(clean):
    delivery_times = {"a": None, "b": "2018-01-05 00:00:00", "c": "2018-01-05 00:00:01"}
    records = [
        make_order(
            order_id, **{DELIVERED_AT: delivered_at, PROMISED_AT: "2018-01-05 00:00:00"}
        )
        for order_id, delivered_at in delivery_times.items()
    ]
    features_df = order_features(clean("orders", *records))
    assert_rows_equal(
        features_df.select("order_id", "is_late_delivery"),
        [("a", 0), ("b", 0), ("c", 1)],
    )
    assert_rows_equal(delivery.late_delivery_rate(features_df), [(2, 1, 100 / 3)])


@pytest.mark.parametrize(("count_units", "sold"), [(False, 6), (True, 3)])
def test_items_sold_sums_item_ids_unless_count_units_is_set(clean, count_units, sold):
    top_df = sales.top_categories(
        clean("orders", make_order()),
        clean("order_items", *map(item, [1, 2, 3])),
        clean("products", {"product_id": "p", "product_category_name": "toys"}),
        count_units=count_units,
    )
    assert_rows_equal(
        top_df.select("total_items_sold", "total_revenue"), [(sold, 30.0)]
    )


def test_top_sellers_requires_fifty_orders_and_review_fanout_inflates_revenue(clean):
    orders_by_seller = {"small": range(49), "large": range(50)}
    tables = (
        clean("sellers", *({"seller_id": seller_id} for seller_id in orders_by_seller)),
        clean(
            "order_items",
            *(
                item(1, f"o{i}", seller_id)
                for seller_id, indices in orders_by_seller.items()
                for i in indices
            ),
        ),
        clean("orders", *(make_order(f"o{i}") for i in range(50))),
        clean("reviews", make_review("r1", 5, "o0"), make_review("r2", 2, "o0")),
    )
    columns = "seller_id", "total_revenue", "avg_review_score"
    assert_rows_equal(
        sellers.top_sellers(*tables).select(*columns), [("large", 510.0, 3.5)]
    )
    expected_without_fanout = [("large", 500.0, 3.5), ("small", 490.0, 3.5)]
    assert_rows_equal(
        sellers.seller_scorecard(*tables).select(*columns), expected_without_fanout
    )


def test_custom_customer_key_groups_multiple_accounts(clean):
    orders_df = clean(
        "orders", make_order("a", "c1"), make_order("b", "c2")
    ).withColumn("person", lit("p"))
    paid_df = paid_orders(
        orders_df, clean("payments", payment(1, "a"), payment(1, "b")), "person"
    )
    assert_rows_equal(customers.customer_frequency_rank(paid_df), [("p", 2, 1)])


def test_summed_scores_map_to_segments(spark):
    assert evaluate_expression(
        spark, customers.score_to_segment("n"), zip([4, 5, 7, 10, 13]), "n int"
    ) == [
        "Lost Customers",
        "At Risk",
        "Potential Loyalists",
        "Loyal Customers",
        "Champions",
    ]


@pytest.mark.parametrize(("min_days", "value"), [(1, 36_500.0), (365, 100.0)])
def test_single_purchase_clv_uses_minimum_lifespan(clean, min_days, value):
    paid_df = paid_orders(
        clean("orders", make_order()), clean("payments", payment(100))
    )
    actual_df = customers.customer_lifetime_value(paid_df, min_days)
    assert_rows_equal(
        actual_df, [("c", 1, 100.0, 100.0, START, START, 1, value, "Bronze")]
    )


@pytest.mark.parametrize(
    ("options", "monetary", "filled_score"),
    [({}, 600.0, 3.5), ({"fanout": False, "review_fill": "zero"}, 100.0, 0.0)],
)
def test_churn_features_with_and_without_fanout(clean, options, monetary, filled_score):
    paid_df = paid_orders(
        clean("orders", make_order(), make_order("bare", "quiet")),
        clean("payments", payment(60), payment(40), payment(5, "bare")),
    )
    reviews_df = clean("reviews", make_review("r1", 5), make_review("r2", 2))
    items_df = clean("order_items", *map(item, [1, 2, 3]))
    expected = [
        ("c", 0, 1, monetary, 50.0, 3.5, 1, 0),
        ("quiet", 0, 1, 5.0, 5.0, filled_score, 0, 0),
    ]
    assert_rows_equal(
        churn.churn_features(paid_df, reviews_df, items_df, **options), expected
    )


def test_churn_begins_after_180_full_days(clean):
    gaps = {"now": timedelta(0), "almost": timedelta(181, -1), "gone": timedelta(181)}
    orders_df = clean(
        "orders", *(make_order(name, name, START - gap) for name, gap in gaps.items())
    )
    paid_df = paid_orders(
        orders_df, clean("payments", *(payment(1, name) for name in gaps))
    )
    assert_rows_equal(
        churn.churn_labels(paid_df), [("now", 0), ("almost", 0), ("gone", 1)]
    )


@pytest.mark.parametrize(("leakage", "mean"), [(True, 40.0), (False, 30.0)])
def test_lag_features_skip_month_with_only_ten_orders(clean, leakage, mean):
    records = [
        make_order(f"{month}-{i}", bought=datetime(2018, month, 1))
        for month, count in enumerate([20, 10, 30, 40, 50], 1)
        for i in range(count)
    ]
    features_df = demand.demand_features(
        demand.monthly_demand(clean("orders", *records)), leakage
    )
    assert_rows_equal(features_df, [(5, 2018, 5, 50, 40, 30, 20, mean, "test")])


def assert_approx_quantile(estimate, values, probability):
    sorted_values = sorted(map(float, values))
    size = len(values)
    low = max(0, math.floor((probability - 0.001) * size) - 1)
    high = min(size - 1, math.ceil((probability + 0.001) * size))
    assert sorted_values[low] <= estimate <= sorted_values[high]


def test_approx_clv_segments_match_quartile_thresholds(spark, any_exports):
    exact_df = run_reference_query(any_exports, "customer_lifetime_value").dropna(
        subset="predicted_clv"
    )
    approx_df = queries.approx_clv_segments(spark, any_exports)
    expected = zip(exact_df.customer_id, exact_df.predicted_clv)
    assert_rows_equal(approx_df.select("customer_id", "predicted_clv"), expected)
    rows = approx_df.collect()
    for _, clv, *thresholds, segment in rows:
        assert (
            segment
            == customers.CLV_SEGMENTS[sum(clv > threshold for threshold in thresholds)]
        )
    for thresholds in {row[2:5] for row in rows}:
        assert thresholds == rows[0][2:5]
        for threshold, probability in zip(thresholds, (0.25, 0.5, 0.75)):
            assert_approx_quantile(threshold, exact_df.predicted_clv, probability)


def test_approx_customer_counts_are_within_tolerance(spark, any_exports):
    exact_df = run_reference_query(any_exports, "state_month_customers")
    approx_df = queries.approx_state_month_customers(spark, any_exports)
    actual = {row[:2]: row[2:] for row in approx_df.collect()}
    assert len(actual) == len(exact_df)
    for state, month, order_count, customer_count in exact_df.itertuples(index=False):
        assert actual[state, month] == (
            order_count,
            pytest.approx(customer_count, rel=0.05, abs=3),
        )
