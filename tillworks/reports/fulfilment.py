"""Order fulfilment reports, from placement to delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from tillworks.functions.measures import sum_counts, safe_divide
from tillworks.operators.joins import skew_safe_join
from tillworks.operators.ordered import last_before, sum_before, with_running_aggregates
from tillworks.schemas import CANCELED, DELIVERED, PAID, SHIPPED

# The promised delivery window, in days after the order date.
EARLIEST_DELIVERY_DAYS = 2
LATEST_DELIVERY_DAYS = 7


def get_latest_statuses(status_history: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each order's latest status by status date, and whether it matches the order record."""
    latest_step = F.max(struct("status_date", "seq_no", "order_status"))
    latest_statuses = (
        status_history.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            latest_step["order_status"].alias("latest_status"),
            latest_step["status_date"].alias("status_date"),
            count("*").alias("step_count"),
        )
    )
    joined_statuses = latest_statuses.join(
        orders.select("order_id", "order_status"), "order_id", "left"
    )
    return joined_statuses.withColumn(
        "agrees", col("latest_status") == col("order_status")
    )


def with_previous_step(
    status_history: DataFrame, order_by: list[Column | str]
) -> DataFrame:
    """Add the `previous` step within each order, sorted by `order_by`. Drop steps with no order id or date."""
    steps = status_history.dropna(subset=["order_id", "status_date"])
    steps = steps.select(
        "order_status_id", "order_id", "order_status", "status_date", "seq_no"
    )
    return with_running_aggregates(
        steps,
        ["order_id"],
        order_by,
        previous=last_before(struct("order_status", "status_date")),
    )


def compute_step_durations(status_history: DataFrame) -> DataFrame:
    """Compute the days between consecutive steps of each order, regardless of their status values."""
    return (
        with_previous_step(status_history, ["status_date", "seq_no"])
        .filter(col("previous").isNotNull())
        .select(
            "order_status_id",
            "order_id",
            col("previous.order_status").alias("from_status"),
            col("order_status").alias("to_status"),
            col("previous.status_date").alias("from_date"),
            col("status_date").alias("to_date"),
            datediff("status_date", "previous.status_date").alias("days_between"),
        )
    )


def compute_order_funnel(
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    status_history: DataFrame,
) -> DataFrame:
    """Count placed, paid, shipped and delivered orders per order month. Each stage requires all earlier ones."""
    records_by_stage = {
        "paid": payments.filter(col("payment_status") == PAID),
        "shipped": shipments,
        "delivered": status_history.filter(col("order_status") == DELIVERED),
    }
    stage_counts = [count("*").alias("placed")]
    reached_stage = lit(True)
    for stage, df in records_by_stage.items():
        orders = orders.join(
            df.select("order_id").distinct().withColumn(stage, lit(True)),
            "order_id",
            "left",
        )
        reached_stage &= col(stage)
        stage_counts.append(count_if(reached_stage).alias(stage))
    monthly_counts = orders.groupBy(
        trunc("order_date", "month").alias("month_start")
    ).agg(*stage_counts)
    return monthly_counts.withColumn(
        "delivered_share", safe_divide("delivered", "placed")
    )


def compute_order_backlog(orders: DataFrame, status_history: DataFrame) -> DataFrame:
    """Count opened orders, closed orders and the end-of-day backlog for each day an order opens or closes.

    An order closes when it is first shipped, delivered or canceled, but never before its order date.
    """
    close_dates = (
        status_history.filter(col("order_status").isin(SHIPPED, DELIVERED, CANCELED))
        .groupBy("order_id")
        .agg(F.min("status_date").alias("closed_on"))
    )
    closed_on = when(col("closed_on").isNotNull(), greatest("closed_on", "order_date"))
    daily_counts = (
        orders.filter(col("order_date").isNotNull())
        .join(close_dates, "order_id", "left")
        .select(
            posexplode(array("order_date", closed_on)).alias(
                "is_closing", "calendar_date"
            )
        )
        .dropna()
        .groupBy("calendar_date")
        .agg(
            sum_counts(1 - col("is_closing")).alias("opened"),
            sum_counts("is_closing").alias("closed"),
        )
    )
    net_change = col("opened") - col("closed")
    running_totals = with_running_aggregates(
        daily_counts, [], ["calendar_date"], backlog=sum_before(net_change)
    )
    return running_totals.withColumn("backlog", col("backlog") + net_change)


def with_delivery_lag(shipments: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Join shipments to orders, adding `order_date`, `has_order` and the `lag_days` from order to delivery."""
    order_dates = orders.select("order_id", "order_date", lit(True).alias("has_order"))
    return skew_safe_join(shipments, order_dates, "order_id", how).withColumn(
        "lag_days", datediff("delivery_date", "order_date")
    )


def compute_carrier_delivery_times(
    shipments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of delivery days per carrier and order month.

    Percentiles are derived from cumulative counts per `lag_days` value, which avoids sorting the shipments.
    """
    group_columns = ["carrier", "month_start"]
    lag_counts = (
        with_delivery_lag(shipments, orders, "inner")
        .filter(col("lag_days").isNotNull())
        .groupBy(
            "carrier", trunc("order_date", "month").alias("month_start"), "lag_days"
        )
        .count()
        .withColumn(
            "up_to",
            F.sum("count").over(Window.partitionBy(*group_columns).orderBy("lag_days")),
        )
        .withColumn("all", F.sum("count").over(Window.partitionBy(*group_columns)))
    )

    def compute_percentile(percentile: int) -> Column:
        return F.min(
            when(100 * col("up_to") >= percentile * col("all"), col("lag_days"))
        )

    late_count = sum_counts(when(col("lag_days") > LATEST_DELIVERY_DAYS, col("count")))
    return lag_counts.groupBy(*group_columns).agg(
        sum_counts("count").alias("shipment_count"),
        safe_divide(F.sum(col("lag_days") * col("count")), F.sum("count")).alias(
            "avg_days"
        ),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        safe_divide(late_count, F.sum("count")).alias("late_share"),
    )
