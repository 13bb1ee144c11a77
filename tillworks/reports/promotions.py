"""Promotion usage, discount costs and sales lift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    sequence,
    unix_date,
    when,
)

from tillworks.functions.measures import (
    sum_counts,
    divide_cents,
    money_or_zero,
    money_sum,
    safe_divide,
    to_cents,
)
from tillworks.operators.frames import union_all
from tillworks.operators.joins import skew_safe_join
from tillworks.operators.ordered import (
    sum_before,
    sum_over_group,
    with_running_aggregates,
)
from tillworks.reports.sales import compute_daily_sales
from tillworks.schemas import CENTS, MONEY_TOTAL

_DAYS_PER_BIN = 64


def _is_in_promotion_window() -> Column:
    return col("order_date").between(col("start_date"), col("end_date"))


def flag_promotion_uses(
    promotion_uses: DataFrame, promotions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Flag whether each use's order date is in the promotion window, and compute the days outside it."""
    date_columns = ("order_date", "start_date", "end_date")
    order_date, start, end = map(col, date_columns)
    has_dates = order_date.isNotNull() & start.isNotNull() & end.isNotNull()
    days_outside = (
        when(_is_in_promotion_window(), 0)
        .when(order_date < start, datediff(start, order_date))
        .otherwise(datediff(order_date, end))
    )
    return skew_safe_join(
        skew_safe_join(promotion_uses, orders, "order_id"), promotions, "promo_id"
    ).select(
        "order_promotion_id",
        "order_id",
        "promo_id",
        *date_columns,
        when(has_dates, _is_in_promotion_window()).alias("in_window"),
        when(has_dates, days_outside).alias("days_outside"),
    )


def summarize_campaigns(
    promotion_uses: DataFrame, promotions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate uses, orders, discounts, revenue and the share of in-window uses by campaign type.

    An order's total is counted once per campaign type, even if it used several promotions of that type.
    """
    per_order = (
        skew_safe_join(
            skew_safe_join(promotion_uses, orders, "order_id", "inner"),
            promotions,
            "promo_id",
        )
        .groupBy("campaign_type", "order_id")
        .agg(
            count("*").alias("uses"),
            count_if(_is_in_promotion_window()).alias("uses_in_window"),
            F.sum("discount_applied").alias("discounts"),
            F.max("total_amount").alias("total_amount"),
        )
    )
    return per_order.groupBy("campaign_type").agg(
        sum_counts("uses").alias("use_count"),
        count("*").alias("order_count"),
        money_sum("discounts").alias("discount_total"),
        money_sum("total_amount").alias("revenue"),
        safe_divide(F.sum("uses_in_window"), F.sum("uses")).alias("in_window_share"),
    )


def compute_sales_lift(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare shop-wide sales during each promotion with the immediately preceding period of equal length.

    Promotions are joined to daily totals rather than individual orders. The range join is implemented
    as an equi-join on the date bins covering the baseline and promotion periods.
    """

    def to_date_bin(date_col: Column) -> Column:
        return floor(unix_date(date_col) / _DAYS_PER_BIN)

    order_date, start, end = map(col, ("order_date", "start_date", "end_date"))
    baseline_start = date_sub(start, col("day_count"))
    binned_promotions = (
        promotions.filter(start <= end)
        .withColumn("day_count", datediff(end, start) + 1)
        .withColumn(
            "bin", explode(sequence(to_date_bin(baseline_start), to_date_bin(end)))
        )
    )
    in_promotion = _is_in_promotion_window()
    in_baseline = (baseline_start <= order_date) & (order_date < start)
    period_totals = (
        binned_promotions.join(
            compute_daily_sales(orders).withColumn("bin", to_date_bin(order_date)),
            "bin",
            "left",
        )
        .groupBy("promo_id", "day_count")
        .agg(
            sum_counts(when(in_promotion, col("order_count"))).alias("orders_during"),
            sum_counts(when(in_baseline, col("order_count"))).alias("orders_before"),
            money_sum(when(in_promotion, col("revenue"))).alias("revenue_during"),
            money_sum(when(in_baseline, col("revenue"))).alias("revenue_before"),
        )
    )
    return period_totals.withColumn(
        "lift",
        when(
            col("revenue_before") > 0, safe_divide("revenue_during", "revenue_before")
        ),
    )


def allocate_discounts(lines: DataFrame, promotion_uses: DataFrame) -> DataFrame:
    """Allocate each order's discounts pro rata across its lines with a positive subtotal.

    Rounding is applied to the cumulative allocation rather than per line, so the shares sum
    exactly to the order's total discount.
    """
    line_columns = ["order_detail_id", "order_id", "product_id", "subtotal"]
    subtotal_cents = to_cents(col("subtotal")).cast("bigint").alias("cents")
    discount_cents = to_cents(F.sum("discount_applied")).cast("bigint").alias("granted")
    eligible_lines = lines.filter(col("subtotal") > 0).select(
        *line_columns, subtotal_cents
    )
    running_totals = with_running_aggregates(
        union_all(
            [eligible_lines, promotion_uses.groupBy("order_id").agg(discount_cents)]
        ).dropna(subset="order_id"),
        keys=["order_id"],
        order=["order_detail_id"],
        before=sum_before(col("cents")),
        total=sum_over_group(col("cents")),
        discount=sum_over_group(col("granted")),
    )

    def prorate_discount(cumulative_cents: Column) -> Column:
        return divide_cents(
            col("discount").cast(CENTS) * cumulative_cents.cast(CENTS), col("total")
        )

    line_discount = prorate_discount(col("before") + col("cents")) - prorate_discount(
        col("before")
    )
    return (
        running_totals.filter(col("order_detail_id").isNotNull())
        .select(
            *line_columns,
            money_or_zero(when(col("discount") != 0, line_discount)).alias(
                "discount_share"
            ),
        )
        .withColumn(
            "net_amount", (col("subtotal") - col("discount_share")).cast(MONEY_TOTAL)
        )
    )
