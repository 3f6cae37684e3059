"""Reports on order status, delivery times and review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    sqrt,
    try_divide,
)

from tillwise.functions.arithmetic import percentage, to_wide_decimal
from tillwise.functions.times import SECONDS_PER_DAY, elapsed_hours, elapsed_seconds
from tillwise.operators.frequencies import histogram, share_of_total
from tillwise.operators.joins import join_to_one
from tillwise.operators.quantiles import cumulative_distribution, quantile
from tillwise.plans.orders import is_delivered, is_late
from tillwise.schemas import APPROVED_AT, DELIVERED_AT, HANDED_OVER_AT, PURCHASED_AT

# The start and end timestamp columns of each delivery stage.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handover": (APPROVED_AT, HANDED_OVER_AT),
    "transit": (HANDED_OVER_AT, DELIVERED_AT),
}


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Return the count and share of orders per status, most frequent first."""
    counts = share_of_total(orders, "order_status", "total_orders")
    return counts.orderBy(desc("total_orders"), "order_status")


def late_delivery_rate(master: DataFrame) -> DataFrame:
    """Return one row with on-time and late counts and the late percentage of delivered rows.

    The master table weights each order by its review count. Pass the output of ``order_features``
    to count each order once.
    """
    late_count = count_if(col("is_late_delivery") == 1)
    return master.filter(is_delivered()).agg(
        (count("*") - late_count).alias("on_time_rows"),
        late_count.alias("late_rows"),
        percentage(late_count, count("*")).alias("late_pct"),
    )


def delivery_time_distribution(
    master: DataFrame, bins: int = 30, max_days: int = 100
) -> DataFrame:
    """Compute the histogram and mean of delivery days for delivered rows in the master table.

    Delivery times under one day or of at least ``max_days`` are excluded as data errors.
    """
    days = col("delivery_time_days")
    valid_df = master.filter(is_delivered() & (days > 0) & (days < max_days))
    return histogram(valid_df, "delivery_time_days", bins).withColumnRenamed(
        "mean", "mean_days"
    )


def delivery_stage_times(orders: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration of each delivery stage in hours.

    Returns one row per stage and late flag, using delivered orders with both stage timestamps.
    """
    hours = [
        elapsed_hours(start, end).alias(stage) for stage, (start, end) in STAGES.items()
    ]
    durations = orders.filter(is_delivered()).select(is_late().alias("is_late"), *hours)
    stages = durations.unpivot("is_late", None, "stage", "hours")
    return (
        cumulative_distribution(stages, "hours", ["stage", "is_late"])
        .groupBy("stage", "is_late")
        .agg(
            F.sum("rows").alias("total_orders"),
            quantile(0.5).alias("median_hours"),
            quantile(0.9).alias("p90_hours"),
        )
    )


def _delivered_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    delivered = orders.filter(is_delivered()).select(
        "order_id", PURCHASED_AT, DELIVERED_AT
    )
    scores = reviews.select("order_id", "review_id", "review_score")
    return join_to_one(scores, delivered, "order_id", ["review_id"])


def review_distribution(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the count and share of reviews per score for delivered orders, highest score first."""
    counts = share_of_total(
        _delivered_reviews(reviews, orders), "review_score", "total_reviews"
    )
    return counts.orderBy(desc("review_score"))


def review_vs_delivery(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the mean delivery time in fractional days per review score, lowest score first."""
    seconds = to_wide_decimal(elapsed_seconds(PURCHASED_AT, DELIVERED_AT))
    avg_days = try_divide(
        F.sum(seconds).cast("double"), count(seconds) * SECONDS_PER_DAY
    )
    return (
        _delivered_reviews(reviews, orders)
        .filter(isnotnull(DELIVERED_AT))
        .groupBy("review_score")
        .agg(avg_days.alias("avg_delivery_days"))
        .orderBy("review_score")
    )


def lateness_review_impact(
    orders: DataFrame, customers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute mean on-time and late scores and the lateness-score correlation per customer state.

    Exact integer sums are rolled up from order to customer to state, so each join is one-to-one.
    Orders with no matching customer are grouped under a null state.
    """
    score = col("review_score").cast("bigint")
    per_order = (
        reviews.filter(score.isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("scores"),
            F.sum(score).alias("points"),
            F.sum(to_wide_decimal(score * score)).alias("squares"),
        )
        .join(orders.filter(is_delivered()), "order_id")
        .withColumns(
            {f"late_{name}": col(name) * is_late() for name in ("scores", "points")}
        )
    )
    metric_cols = ("scores", "points", "squares", "late_scores", "late_points")
    sums = [F.sum(name).alias(name) for name in metric_cols]
    per_state = (
        per_order.groupBy("customer_id")
        .agg(*sums)
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy("customer_state")
        .agg(*sums)
    )

    score_count, score_sum, sum_squares, late_count, late_score_sum = map(
        col, metric_cols
    )

    def co_moment(sum_xy: Column, sum_x: Column, sum_y: Column) -> Column:
        return (
            to_wide_decimal(score_count) * sum_xy - to_wide_decimal(sum_x) * sum_y
        ).cast("double")

    moment_product = co_moment(late_count, late_count, late_count) * co_moment(
        sum_squares, score_sum, score_sum
    )
    correlation = try_divide(
        co_moment(late_score_sum, late_count, score_sum), sqrt(moment_product)
    )
    return per_state.select(
        "customer_state",
        score_count.alias("total_reviews"),
        late_count.alias("late_reviews"),
        try_divide(score_sum - late_score_sum, score_count - late_count).alias(
            "avg_score_on_time"
        ),
        try_divide(late_score_sum, late_count).alias("avg_score_late"),
        correlation.alias("correlation"),
    )
