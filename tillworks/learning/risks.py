"""Models for order cancellation risk and repeat purchase probability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
    when,
)

from tillworks.learning.fitting import (
    compute_smoothed_group_effects,
    fit_predict_probability,
)
from tillworks.operators.frames import global_aggregate
from tillworks.operators.joins import skew_safe_join
from tillworks.reports.customers import filter_dated_customer_orders
from tillworks.schemas import CANCELED
from tillworks.session import materialize

_METHOD_PRIOR_ORDERS = 50


def score_cancellation_risk(
    orders: DataFrame, payments: DataFrame, promotion_uses: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on orders before the cutoff and predict the cancellation probability of those on or after it.

    Features are limited to what is known at checkout: the amount, whether a promotion was used, and
    the historical cancellation rate of the payment method.
    """
    promoted_orders = (
        promotion_uses.select("order_id")
        .distinct()
        .withColumn("is_promoted", lit(True))
    )
    orders = materialize(
        orders.filter(col("order_date").isNotNull())
        .select(
            "order_id",
            "total_amount",
            col("order_status").eqNullSafe(CANCELED).alias("is_canceled"),
            (col("order_date") < cutoff).alias("is_past"),
        )
        .join(promoted_orders, "order_id", "left")
    )
    payment_methods = materialize(
        payments.select("order_id", "payment_method").dropna().distinct()
    )

    train_orders = orders.filter("is_past")
    label = col("is_canceled").cast("double")
    base_rate = global_aggregate(train_orders, avg(label))
    residuals = skew_safe_join(
        payment_methods, train_orders, "order_id", "inner"
    ).withColumn("excess", label - base_rate)
    method_risks = compute_smoothed_group_effects(
        residuals, "payment_method", col("excess"), "risk", _METHOD_PRIOR_ORDERS
    )
    payments_with_risk = skew_safe_join(payment_methods, method_risks, "payment_method")
    order_risks = payments_with_risk.groupBy("order_id").agg(
        F.max("risk").alias("method_risk")
    )
    order_features = materialize(orders.join(order_risks, "order_id", "left"))

    features = [
        log1p(greatest("total_amount", lit(0))),
        col("total_amount").isNull(),
        col("is_promoted"),
        100 * col("method_risk"),
    ]
    predictions = fit_predict_probability(
        order_features.filter("is_past"),
        "is_canceled",
        order_features.filter("NOT is_past"),
        features,
    )
    return predictions.select("order_id", "is_canceled", "probability")


def score_repeat_purchase_probability(
    orders: DataFrame, cutoff: dt.date, horizon_days: int
) -> DataFrame:
    """Predict each existing customer's probability of ordering in the `horizon_days` starting at the cutoff.

    Training examples come from earlier cutoffs spaced one horizon apart, back to each customer's first
    order. An order contributes to the features of later cutoffs and to the label of the preceding one.
    """
    label_horizons_back = ceil(datediff(lit(cutoff), "order_date") / horizon_days)
    horizons_back = explode(sequence(lit(0), greatest(label_horizons_back, lit(0))))
    age_days = datediff(lit(cutoff), "order_date") - col("horizons_back") * horizon_days
    prior_order_age = when(age_days > 0, age_days)
    snapshots = materialize(
        filter_dated_customer_orders(orders)
        .withColumn("horizons_back", horizons_back)
        .groupBy("customer_id", "horizons_back")
        .agg(
            count(prior_order_age).alias("earlier_orders"),
            count_if(prior_order_age <= horizon_days).alias("recent_orders"),
            F.min(prior_order_age).alias("days_since_last"),
            F.max(prior_order_age).alias("days_since_first"),
            bool_or((age_days <= 0) & (age_days > -horizon_days)).alias(
                "ordered_again"
            ),
        )
        .filter(col("earlier_orders") > 0)
    )
    estimated_missed_orders = (
        col("days_since_last")
        * col("earlier_orders")
        / (col("days_since_first") + horizon_days)
    )
    features = [
        "earlier_orders",
        "recent_orders",
        "days_since_last",
        "days_since_first",
        estimated_missed_orders,
    ]
    is_current = col("horizons_back") == 0
    predictions = fit_predict_probability(
        snapshots.filter(~is_current),
        "ordered_again",
        snapshots.filter(is_current),
        [log1p(feature) for feature in features],
    )
    return predictions.select(
        "customer_id", "earlier_orders", "ordered_again", "probability"
    )
