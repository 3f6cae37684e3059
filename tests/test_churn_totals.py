"""Tests that churn features stay exact for very large per-customer totals."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.helpers import assert_rows_equal
from tillwise.ml.churn import churn_features
from tillwise.runtime.figures import create_small_dataframe
from tillwise.schemas import PURCHASED_AT


@pytest.mark.parametrize(
    "amount",
    [Decimal("10.01"), Decimal(3 * 10**15), Decimal(9 * 10**15)],
    ids=["within 64 bits", "a sum beyond", "a term beyond"],
)
def test_spending_is_exact_within_and_beyond_64_bits(spark, amount):
    paid_orders = create_small_dataframe(
        spark,
        [(order_id, None, datetime(2018, 1, 1), 1, amount) for order_id in "01"],
        f"order_id string, customer_id string, {PURCHASED_AT} timestamp_ntz, "
        "payments bigint, paid decimal(28,2)",
    )
    reviews = create_small_dataframe(
        spark, [("0", 4), ("1", 5)], "order_id string, review_score int"
    )
    items = spark.range(40).selectExpr(
        "string(id % 2) AS order_id",
        "id AS order_item_id",
        "nullif(id % 4, 0) AS product_id",
    )
    expected = (None, 0, 2, float(40 * amount), float(amount), 4.5, 3, 0)
    assert_rows_equal(churn_features(paid_orders, reviews, items), [expected])
