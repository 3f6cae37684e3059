"""Customer segmentation by recency, frequency and monetary value (RFM) and lifetime value (CLV).

``paid_orders`` arguments take the output of ``plans.orders.paid_orders``. Orders with a null
customer id are grouped as one customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    lit,
    months_between,
    percentile_approx,
    rint,
)

from tillwise.functions.arithmetic import (
    clip_lower,
    round_money,
    rounded_percentage,
    rounded_ratio,
)
from tillwise.functions.columns import (
    ColumnOrName,
    as_column,
    flag,
    label_by_index,
    label_by_threshold,
)
from tillwise.functions.times import elapsed_days, month_start, year_month
from tillwise.operators.combine import attach_scalar
from tillwise.operators.quantiles import (
    SKETCH_ACCURACY,
    bin_by_cuts,
    bin_by_rank,
    quantile_bins,
)
from tillwise.operators.ranking import ordinal_rank
from tillwise.runtime.scratch import materialize
from tillwise.schemas import PURCHASED_AT

# A customer has churned after more than this many days without a purchase.
CHURN_DAYS = 180

DAYS_PER_YEAR = 365
RFM_LEVELS = 5

# The minimum total RFM score for each segment, and the default segment for lower scores.
RFM_SEGMENTS = (
    (13, "Champions"),
    (10, "Loyal Customers"),
    (7, "Potential Loyalists"),
    (5, "At Risk"),
)
LOWEST_RFM_SEGMENT = "Lost Customers"

# Labels for the CLV quartiles, from lowest to highest.
CLV_SEGMENTS = ("Bronze", "Silver", "Gold", "Platinum")


def customer_activity(paid_orders: DataFrame) -> DataFrame:
    """Aggregate order and payment counts, exact spend, and first and last purchase per customer."""
    return paid_orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        F.sum("payments").alias("payments"),
        F.sum("paid").alias("spent"),
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )


def recency(customers: DataFrame) -> Column:
    """Return whole days from each ``last_purchase`` to the latest purchase in ``customers``."""
    return elapsed_days("last_purchase", customers.agg(F.max("last_purchase")).scalar())


def has_churned(recency_days: ColumnOrName, churn_days: int = CHURN_DAYS) -> Column:
    """Return 1 if recency exceeds ``churn_days``, otherwise 0, including for null recency."""
    return flag(as_column(recency_days) > churn_days)


def score_to_segment(score: ColumnOrName) -> Column:
    """Map a total RFM score to its segment name."""
    return label_by_threshold(as_column(score), RFM_SEGMENTS, LOWEST_RFM_SEGMENT)


def _with_frequency_rank(activity: DataFrame) -> DataFrame:
    return ordinal_rank(activity, ["total_orders", "customer_id"], "frequency_rank")


def customer_frequency_rank(paid_orders: DataFrame) -> DataFrame:
    """Rank all customers from 1 by ascending order count, breaking ties by id."""
    counts = customer_activity(paid_orders).select("customer_id", "total_orders")
    return _with_frequency_rank(counts).withColumnRenamed("total_orders", "frequency")


def cohort_retention(paid_orders: DataFrame) -> DataFrame:
    """Compute customer retention by first-purchase month and months since first purchase."""
    purchases = paid_orders.select(
        "customer_id", month_start(PURCHASED_AT).alias("month")
    ).dropna()
    counts = (
        purchases.distinct()
        .withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy(
            year_month("first").alias("cohort"),
            months_between("month", "first").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("customers"))
        .withColumn("size", F.max("customers").over(Window.partitionBy("cohort")))
    )
    return counts.withColumn(
        "retention_pct", rounded_percentage("customers", "size")
    ).drop("size")


def _with_rfm(activity: DataFrame) -> DataFrame:
    ranked = _with_frequency_rank(activity.filter(isnotnull("last_purchase")))
    with_recency = ranked.withColumn("recency", recency(ranked))
    binned = quantile_bins(
        with_recency, {"staleness": "recency", "m_score": "spent"}, RFM_LEVELS
    )
    return (
        attach_scalar(binned, ranked.agg(count("*").alias("population")))
        .withColumn("r_score", RFM_LEVELS + 1 - col("staleness"))
        .withColumn("f_score", bin_by_rank("frequency_rank", "population", RFM_LEVELS))
        .withColumn("rfm_score", col("r_score") + col("f_score") + col("m_score"))
        .withColumn("segment", score_to_segment("rfm_score"))
    )


def rfm_scores(paid_orders: DataFrame) -> DataFrame:
    """Compute R, F and M scores from 1 to 5 for each customer with a purchase timestamp.

    Scores are exact quintiles, 5 being best. Most customers order once, so frequency is scored by
    rank with ties broken by id; equal recency or spend always receives the same score.
    """
    return _with_rfm(customer_activity(paid_orders)).select(
        "customer_id",
        "last_purchase",
        "recency",
        col("total_orders").alias("frequency"),
        round_money("spent").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "segment",
    )


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Return each segment's size and mean spend, frequency and recency, highest spend first."""
    means = [
        avg(name).alias(f"avg_{name}") for name in ("monetary", "frequency", "recency")
    ]
    return (
        rfm.groupBy("segment")
        .agg(count("customer_id").alias("total_customers"), *means)
        .orderBy(desc("avg_monetary"))
    )


def with_lifetime_value(activity: DataFrame, min_lifespan_days: int = 1) -> DataFrame:
    """Add ``predicted_clv``, the annualized spend to date, to ``customer_activity`` rows.

    A single purchase gives a one-day lifespan, so it counts 365 times. Raise ``min_lifespan_days``
    to limit this effect. Lifespan and CLV are null for customers without purchase timestamps.
    """
    metrics = activity.withColumns(
        {
            "avg_order_value": rounded_ratio("spent", "payments"),
            "customer_lifespan_days": elapsed_days("first_purchase", "last_purchase")
            + 1,
        }
    )
    # Divide whole numbers once so that mathematically equal values produce identical doubles.
    yearly_cents = (
        rint(col("avg_order_value") * 100) * col("total_orders") * DAYS_PER_YEAR
    )
    lifespan = clip_lower("customer_lifespan_days", min_lifespan_days)
    return metrics.withColumn("predicted_clv", yearly_cents / (lifespan * 100.0))


def _with_clv_segment(clv: DataFrame) -> DataFrame:
    binned = quantile_bins(clv, {"clv_segment": "predicted_clv"}, len(CLV_SEGMENTS))
    return binned.withColumn(
        "clv_segment", label_by_index(col("clv_segment"), CLV_SEGMENTS)
    )


def customer_lifetime_value(
    paid_orders: DataFrame, min_lifespan_days: int = 1
) -> DataFrame:
    """Return each customer's CLV, its input metrics and its exact quartile segment."""
    clv = materialize(
        with_lifetime_value(customer_activity(paid_orders), min_lifespan_days)
    )
    return _with_clv_segment(clv).select(
        "customer_id",
        "total_orders",
        round_money("spent").alias("total_spent"),
        "avg_order_value",
        "first_purchase",
        "last_purchase",
        "customer_lifespan_days",
        "predicted_clv",
        "clv_segment",
    )


def clv_segments(lifetime_values: DataFrame) -> DataFrame:
    """Return customer count, mean CLV and mean spend per quartile, lowest first."""
    return (
        lifetime_values.filter(isnotnull("clv_segment"))
        .groupBy("clv_segment")
        .agg(
            count("customer_id").alias("customers"),
            avg("predicted_clv").alias("avg_clv"),
            avg("total_spent").alias("avg_spent"),
        )
        .orderBy("avg_clv")
    )


def clv_summary(lifetime_values: DataFrame) -> DataFrame:
    """Return one row with the mean customer lifespan, order count, payment value and CLV."""
    return lifetime_values.agg(
        avg("customer_lifespan_days").alias("avg_lifespan_days"),
        avg("total_orders").alias("avg_purchase_frequency"),
        avg("avg_order_value").alias("avg_order_value"),
        avg("predicted_clv").alias("avg_clv"),
    )


def approx_clv_segments(
    paid_orders: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Assign CLV segments using approximate quartiles to avoid a sort.

    The result includes the bin edges, each with a relative rank error of at most ``1 / accuracy``.
    """
    clv = with_lifetime_value(customer_activity(paid_orders)).filter(
        isnotnull("predicted_clv")
    )
    values = materialize(clv.select("customer_id", "predicted_clv"))
    (edges,) = values.agg(
        percentile_approx("predicted_clv", [0.25, 0.5, 0.75], accuracy)
    ).first()
    edges = [lit(edge).cast("double") for edge in edges or [None] * 3]
    return values.withColumns(
        {
            **{f"cut_{index}": edge for index, edge in enumerate(edges, 1)},
            "clv_segment": label_by_index(
                bin_by_cuts("predicted_clv", edges), CLV_SEGMENTS
            ),
        }
    )


def customer_segment_matrix(
    paid_orders: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Summarize customers, spend and churn for each combination of RFM and CLV segment.

    Both segments are added to the same rows, which avoids a customer-level join.
    """
    churned = has_churned("recency", churn_days)
    return (
        _with_clv_segment(
            _with_rfm(with_lifetime_value(customer_activity(paid_orders)))
        )
        .groupBy("segment", "clv_segment")
        .agg(
            count("*").alias("customers"),
            round_money(F.sum("spent")).alias("total_spent"),
            F.sum(churned).alias("churned_customers"),
            round_money(F.sum(col("spent") * churned)).alias("churned_spent"),
            avg("predicted_clv").alias("avg_clv"),
        )
    )
