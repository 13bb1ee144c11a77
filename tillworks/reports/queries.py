"""Entry points that run each report against the tables in `data_dir`.

Unless stated otherwise, reports use the current version of each record and include orders of
any status. Amounts that do not fit decimal(10,2) are excluded from sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.reports import (
    cross_selling,
    customers,
    estimates,
    fulfilment,
    kpis,
    promotions,
    sales,
    stock,
    suppliers,
)
from tillworks.schemas import (
    CANCELED,
    CUSTOMERS,
    INVENTORY,
    ORDER_DETAILS,
    ORDERS,
    PRODUCT_SUPPLIERS,
)
from tillworks.session import new_scratch_dir
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.exports import read_export
from tillworks.sources.shop import Shop

DEFAULT_AS_OF = dt.date(2025, 11, 9)


def kpi_headline(
    spark: SparkSession, data_dir: str, excluded_statuses: Sequence[str] = (CANCELED,)
) -> DataFrame:
    """Return total revenue, total orders and average order value, with and without canceled orders."""
    return kpis.compute_headline_kpis(Shop(spark, data_dir).orders, excluded_statuses)


def kpi_orders_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, customer count and revenue by day, week, month, quarter and year."""
    return kpis.summarize_orders_by_period(Shop(spark, data_dir).orders)


def kpi_top10_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by distinct order count."""
    shop = Shop(spark, data_dir)
    return kpis.get_top_products(
        kpis.drop_orphan_lines(shop.order_lines, shop.orders), shop.products, count=10
    )


def kpi_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share per product category, based on line subtotals."""
    shop = Shop(spark, data_dir)
    return kpis.revenue_by_category(
        kpis.drop_orphan_lines(shop.order_lines, shop.orders), shop.products
    )


def report_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with month-over-month, year-over-year and year-to-date figures."""
    return sales.compute_sales_trend(Shop(spark, data_dir).orders)


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with trailing 7-day and 28-day sums and a flag for unusual peaks."""
    return sales.compute_trailing_revenue(Shop(spark, data_dir).orders)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of the dashboard's month, category and status filters."""
    shop = Shop(spark, data_dir)
    return sales.build_sales_cube(shop.orders, shop.order_lines, shop.products)


def top_products_by_category_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue for each category and month."""
    shop = Shop(spark, data_dir)
    return sales.get_monthly_best_sellers(
        shop.orders, shop.order_lines, shop.products, count
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share to set stocking priorities."""
    return sales.assign_abc_classes(Shop(spark, data_dir).order_lines)


def report_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by method and status, with subtotals per method and a grand total."""
    return sales.compute_payment_mix(Shop(spark, data_dir).payments)


def report_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend, first and last order, and longest gap between orders."""
    return customers.summarize_customer_behaviour(Shop(spark, data_dir).orders)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first order month."""
    return customers.compute_cohort_retention(Shop(spark, data_dir).orders)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM) for campaign targeting."""
    return customers.compute_rfm_scores(Shop(spark, data_dir).orders, as_of)


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account in the customers export to a household, so reports can count each household once."""
    return customers.resolve_households(
        read_export(Shop(spark, data_dir).csv_lines(), CUSTOMERS)
    )


def latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock level of each product."""
    return stock.get_current_stock(Shop(spark, data_dir).versions(INVENTORY))


def report_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stock units and value per category and supplier."""
    shop = Shop(spark, data_dir)
    return stock.compute_stock_value(
        shop.versions(INVENTORY), shop.products, shop.versions(PRODUCT_SUPPLIERS)
    )


def report_low_stock(
    spark: SparkSession,
    data_dir: str,
    low_below: int = 20,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return low-stock products with their trailing four-week sales and days of cover."""
    shop = Shop(spark, data_dir)
    return stock.find_low_stock(
        shop.versions(INVENTORY), shop.orders, shop.order_lines, low_below, as_of
    )


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its product's stock level as of the line's arrival to detect overselling."""
    shop = Shop(spark, data_dir)
    return stock.join_stock_as_of(shop.current(ORDER_DETAILS), shop.versions(INVENTORY))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each product was out of stock."""
    return stock.find_stockouts(Shop(spark, data_dir).versions(INVENTORY))


def daily_stock_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day stock per category and day, forward-filling days without a reading."""
    shop = Shop(spark, data_dir)
    return stock.compute_daily_stock(shop.versions(INVENTORY), shop.products)


def report_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product count, sales, out-of-stock count and sole-source revenue per supplier."""
    shop = Shop(spark, data_dir)
    return suppliers.compute_supplier_dependence(
        shop.versions(PRODUCT_SUPPLIERS), shop.order_lines, shop.versions(INVENTORY)
    )


def report_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uses, orders, discounts, revenue and in-window share per campaign type."""
    shop = Shop(spark, data_dir)
    return promotions.summarize_campaigns(
        shop.promotion_uses, shop.promotions, shop.orders
    )


def promo_window_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each applied promotion as inside or outside its campaign dates."""
    shop = Shop(spark, data_dir)
    return promotions.flag_promotion_uses(
        shop.promotion_uses, shop.promotions, shop.orders
    )


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shop-wide sales during each promotion with the preceding period of equal length."""
    shop = Shop(spark, data_dir)
    return promotions.compute_sales_lift(shop.promotions, shop.orders)


def allocate_discounts_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate order discounts to order lines so that net revenue can be summed by product."""
    shop = Shop(spark, data_dir)
    return promotions.allocate_discounts(shop.order_lines, shop.promotion_uses)


def latest_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest status from the status history and whether it matches the order record."""
    shop = Shop(spark, data_dir)
    return fulfilment.get_latest_statuses(shop.status_history, shop.orders)


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between consecutive statuses for each order."""
    return fulfilment.compute_step_durations(Shop(spark, data_dir).status_history)


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly order funnel: placed, paid, shipped and delivered."""
    shop = Shop(spark, data_dir)
    return fulfilment.compute_order_funnel(
        shop.orders, shop.payments, shop.shipments, shop.status_history
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of orders that are placed but not yet shipped, delivered or canceled."""
    shop = Shop(spark, data_dir)
    return fulfilment.compute_order_backlog(shop.orders, shop.status_history)


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and the late delivery rate per carrier and order month."""
    shop = Shop(spark, data_dir)
    return fulfilment.compute_carrier_delivery_times(shop.shipments, shop.orders)


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift, for cross-selling."""
    return cross_selling.find_product_pairs(
        cross_selling.build_baskets(Shop(spark, data_dir).order_lines), min_orders
    )


def frequent_product_bundles(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Return frequent itemsets of three or four products as bundle candidates."""
    return cross_selling.find_frequent_bundles(
        cross_selling.build_baskets(Shop(spark, data_dir).order_lines), min_orders
    )


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Rank products by PageRank on the co-purchase graph, as recommendations for new customers."""
    return cross_selling.compute_product_pagerank(
        cross_selling.build_baskets(Shop(spark, data_dir).order_lines),
        iterations,
        damping,
    )


def approx_orders_and_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per month and overall, across all order versions."""
    return estimates.estimate_distinct_orders_and_customers(
        Shop(spark, data_dir).versions(ORDERS)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers from one stored sketch per day."""
    sketch_table = ParquetStore(spark, new_scratch_dir(spark, "sketches")).table(
        estimates.DAILY_BUYER_SKETCHES
    )
    sketch_table.upsert(
        estimates.build_daily_buyer_sketches(Shop(spark, data_dir).versions(ORDERS))
    )
    return estimates.estimate_active_customers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month."""
    return estimates.estimate_order_value_quantiles(Shop(spark, data_dir).orders)


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate the most frequent products (heavy hitters) in the landed order lines using fixed memory."""
    return estimates.estimate_frequent_products(
        Shop(spark, data_dir).landed(ORDER_DETAILS), min_share
    )
