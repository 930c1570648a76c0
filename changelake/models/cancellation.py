"""Predict order cancellation risk with a logistic regression trained on historical orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.times import HOUR, period_number
from changelake.operators.keyed import skew_aware_join
from changelake.session import materialize

CANCELLED = "cancelled"
# Smooth each customer's cancellation rate with this many pseudo-orders at the overall rate.
_PRIOR_ORDERS = 20
_DAY_PARTS = 8


def score_cancellation_risk(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the predicted ``risk`` and ``was_cancelled`` label of each order created at or after ``cutoff``.

    The model is trained only on earlier orders. Its features cover the amount, the time of day,
    whether an address is present, and the customer's cancellation history.
    """
    labelled = orders.withColumn(
        "was_cancelled", F.equal_null("status", F.lit(CANCELLED))
    )
    train_df, score_df = labelled.where(F.col("created_at") < cutoff), labelled.where(
        F.col("created_at") >= cutoff
    )
    customer_stats = materialize(
        train_df.groupBy("customer_id").agg(
            F.count("*").alias("orders"), F.count_if("was_cancelled").alias("cancels")
        )
    )
    order_count, cancel_count = customer_stats.agg(
        F.zeroifnull(F.sum("orders")), F.zeroifnull(F.sum("cancels"))
    ).first()
    overall_rate = (cancel_count + 1) / (order_count + 2)
    if cancel_count in (0, order_count):
        return score_df.select(
            "order_id", "was_cancelled", F.lit(overall_rate).alias("risk")
        )

    # Exclude each training order from its customer's statistics (leave-one-out) to prevent target leakage.
    label = F.col("was_cancelled").cast("int")
    features = array_to_vector(
        F.array(
            *_build_features(
                F.col("orders") - 1, F.col("cancels") - label, overall_rate
            )
        )
    )
    train_df, score_df = (
        skew_aware_join(df, customer_stats, ["customer_id"], "left")
        for df in (train_df, score_df)
    )
    training_data = train_df.select(label.alias("label"), features.alias("features"))
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5).fit(training_data)

    terms = zip(
        model.coefficients.toArray().tolist(),
        _build_features(F.col("orders"), F.col("cancels"), overall_rate),
    )
    log_odds = sum(
        (weight * feature for weight, feature in terms), F.lit(model.intercept)
    )
    risk = F.round(1 / (1 + F.exp(-log_odds)), 8)
    return score_df.select("order_id", "was_cancelled", risk.alias("risk"))


def _build_features(
    order_count: Column, cancel_count: Column, overall_rate: float
) -> list[Column]:
    amount = F.col("total_amount").cast("double")
    smoothed_rate = (F.zeroifnull(cancel_count) + _PRIOR_ORDERS * overall_rate) / (
        F.zeroifnull(order_count) + _PRIOR_ORDERS
    )
    day_part = F.pmod(
        period_number("created_at", 24 * HOUR / _DAY_PARTS), F.lit(_DAY_PARTS)
    )
    flags = [
        F.zeroifnull(amount) == 0,
        F.col("shipping_address").isNull(),
        F.col("customer_id").isNull(),
        *[day_part == part for part in range(_DAY_PARTS)],
    ]
    numeric_features = [
        F.log1p(F.abs(F.zeroifnull(amount))),
        F.log(smoothed_rate / (1 - smoothed_rate)),
    ]
    return numeric_features + [flag.cast("double") for flag in flags]
