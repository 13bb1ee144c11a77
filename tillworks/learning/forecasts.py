"""Delivery time and demand forecasts. Both models use grouped aggregates, so fitting takes only a few scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    sequence,
)

from tillworks.functions.measures import count_or_zero, safe_divide
from tillworks.learning.fitting import ROUNDING_DIGITS, compute_smoothed_group_effects
from tillworks.operators.joins import skew_safe_join
from tillworks.reports.fulfilment import LATEST_DELIVERY_DAYS, with_delivery_lag
from tillworks.session import materialize

MAX_PLAUSIBLE_DELIVERY_DAYS = 60
_OUTLIER_DAYS = 3
_PRIOR_SHIPMENTS = 2

_LEVEL_HALF_LIFE_WEEKS = 4
_WEEKDAY_PRIOR_UNITS = 20_000


def estimate_delivery_days(
    shipments: DataFrame, orders: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on shipments ordered before the cutoff and predict delivery time in whole days for the rest.

    Each prediction is the carrier's baseline plus an effect for the order's weekday. Residuals from
    the carrier's median are clipped so that outliers such as lost shipments do not distort the fit.
    Unseen carriers fall back to the global median.
    """
    deliveries_df = materialize(
        with_delivery_lag(shipments, orders, "inner")
        .filter(col("lag_days").between(0, MAX_PLAUSIBLE_DELIVERY_DAYS))
        .select(
            "shipment_id",
            "carrier",
            "lag_days",
            F.weekday("order_date").alias("weekday"),
            "order_date",
        )
    )
    train_df = deliveries_df.filter(col("order_date") < cutoff)
    median_lag = median("lag_days")
    global_median = train_df.agg(
        coalesce(median_lag, lit(LATEST_DELIVERY_DAYS))
    ).first()[0]
    carrier_medians_df = materialize(
        train_df.groupBy("carrier").agg(median_lag.alias("median"))
    )

    baseline = coalesce("median", lit(global_median))
    clipped_residual = greatest(
        least(col("lag_days") - baseline, lit(_OUTLIER_DAYS)), lit(-_OUTLIER_DAYS)
    )
    carrier_effects_df = compute_smoothed_group_effects(
        skew_safe_join(train_df, carrier_medians_df, "carrier"),
        "carrier",
        clipped_residual,
        "shift",
        _PRIOR_SHIPMENTS,
    )
    carrier_stats_df = materialize(
        carrier_medians_df.join(carrier_effects_df, "carrier")
    )
    carrier_effect = coalesce("shift", lit(0))
    weekday_effects_df = compute_smoothed_group_effects(
        skew_safe_join(train_df, carrier_stats_df, "carrier"),
        "weekday",
        clipped_residual - carrier_effect,
        "delay",
        _PRIOR_SHIPMENTS,
    )

    estimate = F.round(
        baseline + carrier_effect + coalesce("delay", lit(0)), ROUNDING_DIGITS
    )
    return (
        skew_safe_join(
            deliveries_df.filter(col("order_date") >= cutoff),
            carrier_stats_df,
            "carrier",
        )
        .join(broadcast(weekday_effects_df), "weekday", "left")
        .select(
            "shipment_id",
            col("lag_days").alias("actual_days"),
            greatest(F.round(estimate), lit(0.0)).alias("predicted_days"),
        )
    )


def aggregate_daily_units(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum the `units` sold per non-null `category` and `calendar_date`, excluding returns."""
    order_dates_df = orders.select(
        "order_id", col("order_date").alias("calendar_date")
    ).dropna()
    categories_df = products.select("product_id", "category").dropna()
    dated_lines_df = skew_safe_join(
        lines.filter(col("quantity") > 0), order_dates_df, "order_id", "inner"
    )
    sales_df = skew_safe_join(dated_lines_df, categories_df, "product_id", "inner")
    return sales_df.groupBy("category", "calendar_date").agg(
        F.sum("quantity").alias("units")
    )


def build_demand_forecast(
    daily_units_df: DataFrame, start_date: dt.date, horizon_days: int
) -> DataFrame:
    """Forecast demand from `aggregate_daily_units` history before `start_date`, and return it with actuals.

    Each forecast is the category's weekly level times the weekday's share of weekly sales. The level
    is an exponentially weighted mean of weekly totals. The category's weekday shares are smoothed
    towards the global shares over the full history; the more it has sold, the less this prior matters.
    """
    daily_units_df = materialize(daily_units_df)
    weeks_ago = floor((datediff(lit(start_date), "calendar_date") - 1) / 7)
    weekday_sales_df = materialize(
        daily_units_df.filter(weeks_ago >= 0)
        .groupBy("category", F.weekday("calendar_date").alias("weekday"))
        .agg(
            F.sum("units").alias("sold"),
            F.sum(col("units") * _decay_weight(weeks_ago)).alias("faded"),
            F.max(weeks_ago + 1).alias("weeks"),
        )
    )
    # Weeks without sales have no rows, so the weights are summed as a geometric series.
    total_weight = (1 - _decay_weight(F.max("weeks"))) / (1 - _decay_weight(lit(1)))
    category_levels_df = weekday_sales_df.groupBy("category").agg(
        (F.sum("faded") / total_weight).alias("weekly_level"),
        count_or_zero(F.sum("sold")).alias("all_sold"),
    )
    global_sales = dict(
        weekday_sales_df.groupBy("weekday").agg(count_or_zero(F.sum("sold"))).collect()
    )
    global_shares = [
        (global_sales.get(weekday, 0) + 1) / (sum(global_sales.values()) + 7)
        for weekday in range(7)
    ]
    prior = _WEEKDAY_PRIOR_UNITS * lit(global_shares)[col("weekday")]
    weekday_share = safe_divide(
        count_or_zero("sold") + prior, col("all_sold") + _WEEKDAY_PRIOR_UNITS
    )

    end_date = start_date + dt.timedelta(days=horizon_days - 1)
    return (
        category_levels_df.withColumn(
            "calendar_date", explode(sequence(lit(start_date), lit(end_date)))
        )
        .withColumn("weekday", F.weekday("calendar_date"))
        .join(weekday_sales_df, ["category", "weekday"], "left")
        .join(daily_units_df, ["category", "calendar_date"], "left")
        .select(
            "category",
            "calendar_date",
            count_or_zero("units").alias("actual_units"),
            F.round(col("weekly_level") * weekday_share, ROUNDING_DIGITS).alias(
                "forecast_units"
            ),
        )
    )


def _decay_weight(weeks: Column) -> Column:
    return F.pow(lit(0.5), weeks / _LEVEL_HALF_LIFE_WEEKS)
