"""Sales reports by time period, product and dashboard filter dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    countDistinct,
    desc,
    explode,
    grouping,
    lit,
    month,
    trunc,
    unix_date,
    when,
    year,
)

from tillworks.functions.measures import (
    sum_counts,
    first_matching_label,
    money_sum,
    safe_divide,
)
from tillworks.operators.frames import global_aggregate
from tillworks.operators.joins import skew_safe_join
from tillworks.operators.ordered import (
    sum_before,
    sum_over_group,
    with_running_aggregates,
)
from tillworks.operators.ranking import get_top_n_per_group
from tillworks.schemas import MONEY_TOTAL
from tillworks.session import materialize


def compute_daily_sales(orders: DataFrame) -> DataFrame:
    """Compute `order_count` and `revenue` per `order_date`, grouping unparseable dates under null."""
    return orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"), money_sum("total_amount").alias("revenue")
    )


def _with_prior_year_rows(periods: DataFrame, date_column: str) -> DataFrame:
    """Emit each row for its own `year_no` and the next, so a window partitioned by year can look back a year."""
    return periods.withColumn(
        "year_no", explode(array(year(date_column), year(date_column) + 1))
    )


def compute_sales_trend(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue with month-over-month and year-over-year comparisons.

    A comparison is null if the reference month had no orders; it does not fall back to an earlier month.
    """
    monthly_sales = (
        orders.filter(col("order_date").isNotNull())
        .groupBy(trunc("order_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    month_window = Window.partitionBy("year_no").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    in_partition_year = col("year_no") == year("month_start")
    previous_revenue = F.max("revenue").over(month_window.rangeBetween(-1, -1))
    delta = col("revenue") - previous_revenue
    return (
        _with_prior_year_rows(monthly_sales, "month_start")
        .withColumns(
            {
                "previous_revenue": previous_revenue,
                "revenue_delta": delta.cast(MONEY_TOTAL),
                "growth": safe_divide(delta, previous_revenue),
                "year_ago_revenue": F.max("revenue").over(
                    month_window.rangeBetween(-12, -12)
                ),
                "year_to_date": F.sum(when(in_partition_year, col("revenue")))
                .over(month_window)
                .cast(MONEY_TOTAL),
            }
        )
        .filter(in_partition_year)
        .drop("year_no")
    )


def compute_trailing_revenue(orders: DataFrame) -> DataFrame:
    """Compute daily revenue with trailing sums over 7 and 28 calendar days.

    A day is flagged as a peak if its revenue exceeds twice the daily mean of the preceding 28 days.
    """
    day_window = Window.partitionBy("year_no").orderBy(unix_date("order_date"))

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return coalesce(
            F.sum("revenue").over(day_window.rangeBetween(start_offset, end_offset)),
            lit(0),
        ).cast(MONEY_TOTAL)

    baseline_revenue = sum_revenue_between(-28, -1)
    return (
        _with_prior_year_rows(
            compute_daily_sales(orders.filter(col("order_date").isNotNull())),
            "order_date",
        )
        .withColumns(
            {
                "revenue_7d": sum_revenue_between(-6, 0),
                "revenue_28d": sum_revenue_between(-27, 0),
                "is_peak": (baseline_revenue > 0)
                & (28 * col("revenue") > 2 * baseline_revenue),
            }
        )
        .filter(col("year_no") == year("order_date"))
        .drop("year_no")
    )


def build_sales_cube(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a sales cube over month, category and order status, with exact distinct counts.

    `rolled_up` is a bitmask of the rolled-up dimensions: month (4), category (2) and status (1).
    Lines are pre-aggregated per order, with and without category. Since each order has one month and
    one status, a row count gives the order count and only customers need a distinct count.
    """
    per_order = (
        skew_safe_join(lines, products.select("product_id", "category"), "product_id")
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            grouping("category").alias("all_categories"),
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("revenue"),
        )
    )
    orders_with_month = orders.withColumn("month_start", trunc("order_date", "month"))
    measures = ["order_count", "customer_count", "units", "revenue"]
    category_keys = ["all_categories", "category"]
    dimension_subsets = [
        [],
        ["month_start"],
        ["order_status"],
        ["month_start", "order_status"],
    ]
    rolled_up = (
        4 * grouping("month_start")
        + 2 * col("all_categories")
        + grouping("order_status")
    )
    return (
        skew_safe_join(per_order, orders_with_month, "order_id", "inner")
        .groupingSets(
            [category_keys + subset for subset in dimension_subsets],
            *category_keys,
            "month_start",
            "order_status",
        )
        .agg(
            rolled_up.cast("int").alias("rolled_up"),
            F.count("*").alias("order_count"),
            countDistinct("customer_id").alias("customer_count"),
            sum_counts("units").alias("units"),
            money_sum("revenue").alias("revenue"),
        )
        .select("rolled_up", "month_start", "category", "order_status", *measures)
    )


def get_monthly_best_sellers(
    orders: DataFrame, lines: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return the top catalog products by revenue per category and month, breaking ties by ascending product ID."""
    order_months = orders.select(
        "order_id", trunc("order_date", "month").alias("month_start")
    ).dropna()
    product_sales = (
        skew_safe_join(lines, order_months, "order_id", "inner")
        .groupBy("month_start", "product_id")
        .agg(
            money_sum("subtotal").alias("revenue"),
            countDistinct("order_id").alias("order_count"),
        )
        .join(products.select("product_id", "category"), "product_id")
    )
    top_products = get_top_n_per_group(
        product_sales,
        ["month_start", "category"],
        [desc("revenue"), "product_id"],
        count,
    )
    return top_products.select(
        "month_start", "category", "rank_no", "product_id", "revenue", "order_count"
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products.

    The global running total is computed in parallel to avoid a single-partition window.
    """
    revenue = col("revenue")
    product_revenue = (
        lines.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(money_sum("subtotal").alias("revenue"))
    )
    ranked = with_running_aggregates(
        product_revenue.filter(revenue > 0),
        keys=[],
        order=[-revenue, "product_id"],
        products_ahead=sum_before(lit(1)),
        ahead=sum_before(revenue),
        total=sum_over_group(revenue),
    )
    preceding_revenue = col("ahead")
    total_revenue = col("total")
    class_conditions = {
        "A": 100 * preceding_revenue < a_percent * total_revenue,
        "B": 100 * preceding_revenue < b_percent * total_revenue,
    }
    return ranked.select(
        "product_id",
        "revenue",
        (col("products_ahead") + 1).alias("rank_no"),
        safe_divide(preceding_revenue + revenue, total_revenue).alias(
            "cumulative_share"
        ),
        first_matching_label(class_conditions, otherwise="C").alias("abc_class"),
    )


def compute_payment_mix(payments: DataFrame) -> DataFrame:
    """Compute payment count and amount by method and status, with subtotals per method and a grand total."""
    group_keys = ("payment_method", "payment_status")
    details = materialize(
        payments.groupBy(*group_keys).agg(
            F.count("*").alias("count"), F.sum("amount").alias("amount")
        )
    )
    agg_exprs = [
        sum_counts("count").alias("payment_count"),
        money_sum("amount").alias("amount_total"),
    ]
    row_level = when(grouping("payment_status") == 0, "detail").otherwise("method")
    group_totals = details.groupingSets([group_keys, group_keys[:1]], *group_keys).agg(
        row_level.alias("row_level"), *agg_exprs
    )
    # Compute the grand total separately because a rollup would omit it when there are no payments.
    grand_total = details.agg(lit("total").alias("row_level"), *agg_exprs)
    return group_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "row_level",
        *group_keys,
        "payment_count",
        "amount_total",
        safe_divide("payment_count", global_aggregate(details, F.sum("count"))).alias(
            "count_share"
        ),
    )
