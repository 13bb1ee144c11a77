"""Train each model on the tables in `data_dir` before a cutoff and predict from the cutoff onward.

Training excludes data dated at or after the cutoff, so the actual outcomes returned alongside the
predictions can be used to evaluate a model without data leakage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillworks.learning import forecasts, recommendations, risks, segments
from tillworks.reports.customers import compute_rfm_metrics
from tillworks.reports.queries import DEFAULT_AS_OF
from tillworks.sources.shop import Shop

DEFAULT_CUTOFF = dt.date(2025, 9, 1)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    count: int = 10,
    voting_passes: int = recommendations.LABEL_PROPAGATION_ITERATIONS,
) -> DataFrame:
    """Recommend `count` unpurchased products per customer, based on what similar customers bought."""
    shop = Shop(spark, data_dir)
    purchases = recommendations.count_purchases_before(
        shop.orders, shop.order_lines, cutoff
    )
    return recommendations.recommend(purchases, count, voting_passes)


def segment_customers(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, count: int = 5
) -> DataFrame:
    """Cluster customers into `count` segments by recency, frequency and spend."""
    return segments.assign_customer_segments(
        compute_rfm_metrics(Shop(spark, data_dir).orders, as_of), count
    )


def predict_cancellation(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each new order's cancellation probability to identify at-risk revenue early."""
    shop = Shop(spark, data_dir)
    return risks.score_cancellation_risk(
        shop.orders, shop.payments, shop.promotion_uses, cutoff
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2025, 8, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each customer's repeat purchase probability to target promotions at those likely to churn."""
    return risks.score_repeat_purchase_probability(
        Shop(spark, data_dir).orders, cutoff, horizon_days
    )


def predict_delivery_days(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each new shipment's delivery time in days for customer-facing estimates."""
    shop = Shop(spark, data_dir)
    return forecasts.estimate_delivery_days(shop.shipments, shop.orders, cutoff)


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2025, 10, 6),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily unit sales per category over `horizon_days` for inventory planning."""
    shop = Shop(spark, data_dir)
    daily_units = forecasts.aggregate_daily_units(
        shop.orders, shop.order_lines, shop.products
    )
    return forecasts.build_demand_forecast(daily_units, cutoff, horizon_days)
