"""Compute and store the metrics for the six visuals of the sales dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct

from tillworks.functions.measures import sum_counts, divide_cents, money_sum, to_cents
from tillworks.operators.frames import union_all
from tillworks.operators.joins import skew_safe_join
from tillworks.reports.kpis import (
    compute_category_sales,
    drop_orphan_lines,
    get_most_ordered_products,
)
from tillworks.reports.sales import compute_daily_sales
from tillworks.schemas import (
    DIM_PRODUCTS,
    DIM_TIME,
    FACT_ORDER_LINES,
    FACT_ORDERS,
    MONEY_TOTAL,
    TableSchema,
)
from tillworks.session import materialize
from tillworks.sinks.base import TableStore

DASHBOARD = TableSchema(
    "dashboard",
    {"visual": "varchar(50)", "item": "varchar(255)", "figure": MONEY_TOTAL},
)


def compute_dashboard_metrics(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute (`visual`, `item`, `figure`) rows from the current orders, order lines and products.

    Each input is read exactly once, so the visuals stay consistent even during concurrent appends.
    """
    orders = materialize(orders.select("order_id", "order_date", "total_amount"))
    valid_lines = materialize(
        drop_orphan_lines(order_lines, orders).select(
            "order_id", "product_id", "quantity", "subtotal"
        )
    )
    daily_sales = compute_daily_sales(orders)

    totals = daily_sales.agg(
        money_sum("revenue").alias("revenue"),
        sum_counts("order_count").alias("order_count"),
    )
    kpi_metrics = [
        _build_metric_struct("total_revenue", lit(None), col("revenue")),
        _build_metric_struct("total_orders", lit(None), col("order_count")),
        _build_metric_struct(
            "average_order_value",
            lit(None),
            divide_cents(to_cents(col("revenue")), col("order_count")),
        ),
    ]
    chart_specs = [
        (
            "orders_over_time",
            daily_sales.filter(col("order_date").isNotNull()),
            "order_date",
            "order_count",
        ),
        (
            "top_products",
            get_most_ordered_products(valid_lines),
            "product_id",
            "order_count",
        ),
        (
            "revenue_by_category",
            compute_category_sales(valid_lines, products),
            "category",
            "revenue",
        ),
    ]
    chart_metrics = [
        df.select(_build_metric_struct(visual, col(label), col(metric)))
        for visual, df, label, metric in chart_specs
    ]
    return union_all(
        [totals.select(explode(array(*kpi_metrics)).alias("row")), *chart_metrics]
    ).select("row.*")


def write_dashboard(
    orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    warehouse: TableStore,
) -> None:
    """Atomically overwrite the dashboard table, keeping the previous metrics on failure."""
    warehouse.table(DASHBOARD).replace(
        compute_dashboard_metrics(orders, order_lines, products)
    )


def store_dashboard_of_warehouse(warehouse: TableStore) -> None:
    """Run `write_dashboard` with all inputs read from the star schema."""
    order_facts, order_lines, products, calendar = map(
        warehouse.table, (FACT_ORDERS, FACT_ORDER_LINES, DIM_PRODUCTS, DIM_TIME)
    )
    # Deduplicate: the fact table has one row per order and product, and the dimension one per product and supplier.
    orders = (
        order_facts.read()
        .dropna(subset="order_id")
        .select("order_id", "date_id", "total_amount")
        .distinct()
    )
    dates = calendar.read().select("date_id", col("calendar_date").alias("order_date"))
    categories = products.read().select("product_id", "category").distinct()
    write_dashboard(
        skew_safe_join(orders, dates, "date_id"),
        order_lines.read(),
        categories,
        warehouse,
    )


def _build_metric_struct(visual: str, label: Column, metric: Column) -> Column:
    return struct(
        lit(visual).alias("visual"),
        label.cast("string").alias("item"),
        metric.cast(MONEY_TOTAL).alias("figure"),
    ).alias("row")
