"""Sales dashboard KPIs, computed from the current orders, order lines and products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    countDistinct,
    count_if,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from tillworks.functions.measures import sum_counts, money_sum, safe_divide
from tillworks.operators.frames import global_aggregate
from tillworks.operators.joins import skew_safe_join
from tillworks.operators.ranking import get_top_n
from tillworks.session import materialize

GRAINS = ("day", "week", "month", "quarter", "year")


def drop_orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Drop order lines that have no matching order."""
    return skew_safe_join(lines, orders.select("order_id"), "order_id", "left_semi")


def compute_headline_kpis(
    orders: DataFrame, excluded_statuses: Sequence[str]
) -> DataFrame:
    """Compute revenue, order count and average order value, with and without the excluded statuses.

    Orders without a valid amount are still counted. Both rows are computed in a single pass.
    """

    def build_kpi_struct(scope: str, condition: Column) -> Column:
        revenue = money_sum(when(condition, col("total_amount")))
        return struct(
            lit(scope).alias("order_scope"),
            revenue.alias("total_revenue"),
            count_if(condition).alias("total_orders"),
        )

    is_included = col("order_status").isNull() | ~col("order_status").isin(
        list(excluded_statuses)
    )
    totals = orders.agg(
        array(
            build_kpi_struct("all", lit(True)),
            build_kpi_struct("not_canceled", is_included),
        ).alias("tiles")
    )
    return totals.select(inline("tiles")).withColumn(
        "avg_order_value", safe_divide("total_revenue", "total_orders")
    )


def summarize_orders_by_period(orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and revenue by day, week (starting Monday), month, quarter and year."""
    order_date = col("order_date")
    periods = [
        struct(
            lit(grain).alias("grain"),
            (order_date if grain == "day" else trunc(order_date, grain)).alias(
                "period_start"
            ),
        )
        for grain in GRAINS
    ]
    return (
        orders.filter(order_date.isNotNull())
        .groupBy(order_date, "customer_id")
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("total_amount"))
        .select(inline(array(*periods)), "customer_id", "orders", "total_amount")
        .groupBy("grain", "period_start")
        .agg(
            sum_counts("orders").alias("order_count"),
            countDistinct("customer_id").alias("customer_count"),
            money_sum("total_amount").alias("revenue"),
        )
    )


def get_most_ordered_products(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by distinct order count, breaking ties by ascending product ID."""
    lines_with_product = lines.filter(col("product_id").isNotNull())
    order_counts = lines_with_product.groupBy("product_id").agg(
        countDistinct("order_id").alias("order_count")
    )
    return get_top_n(order_counts, [-col("order_count"), "product_id"], count)


def get_top_products(
    lines: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Enrich `get_most_ordered_products` with product name and category (null for unknown products)."""
    top_products = materialize(get_most_ordered_products(lines, count))
    product_details = products.join(broadcast(top_products), "product_id", "left_semi")
    joined = top_products.join(broadcast(product_details), "product_id", "left")
    return joined.select(
        "rank_no", "product_id", "product_name", "category", "order_count"
    )


def compute_category_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line count, units and pre-discount revenue per category (null for unknown products).

    Lines are pre-aggregated by product so that best sellers do not skew the join.
    """
    per_product = lines.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("subtotal").alias("revenue"),
    )
    return (
        per_product.join(products, "product_id", "left")
        .groupBy("category")
        .agg(
            sum_counts("line_count").alias("line_count"),
            sum_counts("units").alias("units"),
            money_sum("revenue").alias("revenue"),
        )
    )


def revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Extend `compute_category_sales` with each category's `share` of total revenue."""
    category_sales = materialize(compute_category_sales(lines, products))
    return category_sales.withColumn(
        "share",
        safe_divide("revenue", global_aggregate(category_sales, F.sum("revenue"))),
    )
