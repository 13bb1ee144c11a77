"""Business rule checks. Each rule adds a `problem` column, which is null for valid records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, datediff, isnan, lit, when

from tillworks.functions.measures import (
    count_or_zero,
    first_matching_label,
    money_or_zero,
)
from tillworks.functions.values import to_money
from tillworks.operators.frames import union_all
from tillworks.operators.joins import skew_safe_join
from tillworks.reports.fulfilment import (
    EARLIEST_DELIVERY_DAYS,
    LATEST_DELIVERY_DAYS,
    with_delivery_lag,
    with_previous_step,
)
from tillworks.schemas import DELIVERED, MONEY_TOTAL, PENDING, SHIPPED, Entity

# The expected sequence of order statuses, and the allowed promotion duration in days.
STATUS_SEQUENCE = (PENDING, SHIPPED, DELIVERED)
SHORTEST_PROMOTION_DAYS = 5
LONGEST_PROMOTION_DAYS = 30


def filter_violations(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null `problem`."""
    return df.filter(col("problem").isNotNull())


def _with_problem_column(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    return df.withColumn("problem", first_matching_label(conditions))


def check_order_totals(
    orders: DataFrame, order_lines: DataFrame, promotion_uses: DataFrame
) -> DataFrame:
    """Check that each order's total is non-null and equals its line subtotals minus its discounts.

    Lines and discounts are each aggregated per order first to avoid join fan-out.
    """
    subtotals = order_lines.groupBy("order_id").agg(
        F.sum("subtotal").alias("line_total")
    )
    discounts = promotion_uses.groupBy("order_id").agg(
        F.sum("discount_applied").alias("discount_total")
    )
    total_columns = [
        money_or_zero(name).alias(name) for name in ("line_total", "discount_total")
    ]
    expected_total = col("line_total") - col("discount_total")
    return (
        orders.join(subtotals, "order_id", "left")
        .join(discounts, "order_id", "left")
        .select("order_id", "total_amount", *total_columns)
        .withColumn(
            "difference", (col("total_amount") - expected_total).cast(MONEY_TOTAL)
        )
        .withColumn("problem", when(~col("difference").eqNullSafe(0), "mismatch"))
    )


def check_payment_amounts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Check that payments, regardless of status, match an existing order and sum to its total."""
    payment_totals = (
        payments.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(count("*").alias("payment_count"), F.sum("amount").alias("payment_total"))
    )
    reconciliation = (
        orders.withColumn("has_order", lit(True))
        .join(payment_totals, "order_id", "full")
        .withColumns(
            {
                "payment_count": count_or_zero("payment_count"),
                "payment_total": money_or_zero("payment_total"),
            }
        )
        .withColumn(
            "difference", (col("payment_total") - col("total_amount")).cast(MONEY_TOTAL)
        )
    )
    conditions = {
        "no_order": col("has_order").isNull(),
        "no_payment": col("payment_count") == 0,
        "no_total": col("total_amount").isNull(),
        "underpaid": col("difference") < 0,
        "overpaid": col("difference") > 0,
    }
    return _with_problem_column(reconciliation, conditions).select(
        "order_id",
        "problem",
        "total_amount",
        "payment_count",
        "payment_total",
        "difference",
    )


def check_line_subtotals(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Check that each line's subtotal equals quantity times catalog price, and that all three are non-null."""
    priced_lines = skew_safe_join(order_lines, products, "product_id").select(
        "order_detail_id",
        "order_id",
        "product_id",
        "quantity",
        "price",
        "subtotal",
        (col("quantity") * col("price")).alias("expected_subtotal"),
    )
    is_mismatch = col("subtotal") != col("expected_subtotal")
    return _with_problem_column(
        priced_lines, {"uncheckable": is_mismatch.isNull(), "mismatch": is_mismatch}
    )


def check_delivery_lags(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Check that each shipment is delivered within the promised window after its order date."""
    lag_days = col("lag_days")
    conditions = {
        "no_order": col("has_order").isNull(),
        "no_date": lag_days.isNull(),
        "before_order": lag_days < 0,
        "too_early": lag_days < EARLIEST_DELIVERY_DAYS,
        "too_late": lag_days > LATEST_DELIVERY_DAYS,
    }
    delivery_lags = with_delivery_lag(shipments, orders, "left")
    return _with_problem_column(delivery_lags, conditions).select(
        "shipment_id", "order_id", "lag_days", "problem"
    )


def check_status_sequences(status_history: DataFrame) -> DataFrame:
    """Check that no step repeats a status or is dated before the step that should precede it."""
    status_position = array_position(lit(list(STATUS_SEQUENCE)), col("order_status"))
    steps = with_previous_step(
        status_history.filter(status_position > 0),
        [status_position, "status_date", "seq_no"],
    ).select(
        "order_status_id",
        "order_id",
        "order_status",
        "status_date",
        col("previous.order_status").alias("previous_status"),
        col("previous.status_date").alias("previous_date"),
    )
    conditions = {
        "repeated_status": col("order_status") == col("previous_status"),
        "date_goes_back": col("status_date") < col("previous_date"),
    }
    return _with_problem_column(steps, conditions)


def check_promotion_windows(
    promotions: DataFrame, promotion_uses: DataFrame
) -> DataFrame:
    """Check that each promotion's duration is within bounds, and add its usage count and total discount."""
    window_days = col("window_days")
    conditions = {
        "no_date": window_days.isNull(),
        "not_after_start": window_days <= 0,
        "too_short": window_days < SHORTEST_PROMOTION_DAYS,
        "too_long": window_days > LONGEST_PROMOTION_DAYS,
    }
    durations = promotions.select(
        "promo_id", datediff("end_date", "start_date").alias("window_days")
    )
    usage_totals = promotion_uses.groupBy("promo_id").agg(
        count("*").alias("use_count"), F.sum("discount_applied").alias("discount_total")
    )
    return (
        _with_problem_column(durations, conditions)
        .join(usage_totals, "promo_id", "left")
        .withColumns(
            {
                "use_count": count_or_zero("use_count"),
                "discount_total": money_or_zero("discount_total"),
            }
        )
    )


def find_invalid_amounts(landed_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find landed records whose amount is missing, non-finite, too large for the warehouse, or negative."""
    amounts = union_all(
        df.select(
            lit(entity.table).alias("table_name"),
            "seq_no",
            col(entity.id.column).alias("record_id"),
            "order_id",
            col(entity.money.column).alias("sent"),
        )
        for entity, df in landed_tables.items()
    ).withColumn("amount", to_money(col("sent")))
    conditions = {
        "missing": col("sent").isNull(),
        "not_finite": isnan("sent") | (F.abs("sent") == float("inf")),
        "overflow": col("amount").isNull(),
        "negative": col("amount") < 0,
    }
    checked_amounts = _with_problem_column(amounts, conditions).select(
        "table_name", "seq_no", "record_id", "order_id", "problem", "amount"
    )
    return filter_violations(checked_amounts).distinct()
