"""Reports that query the star schema as a BI tool would."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.functions.measures import sum_counts, money_sum, safe_divide


def compute_quarterly_sales(fact_orders: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute order count, revenue and products per order by calendar quarter (null for undated orders).

    The fact table repeats the order total on every product row, so it is first aggregated to order
    grain to avoid double counting. Rows with a null order ID cannot be grouped by order and are excluded.
    """
    daily_sales = (
        fact_orders.filter(col("order_id").isNotNull())
        .groupBy("order_id", "date_id", "total_amount")
        .agg(count("product_id").alias("products"))
        .groupBy("date_id")
        .agg(
            count("*").alias("orders"),
            F.sum("total_amount").alias("revenue"),
            F.sum("products").alias("products"),
        )
    )
    return (
        daily_sales.join(dim_time, "date_id", "left")
        .groupBy("year_no", "quarter_no")
        .agg(
            sum_counts("orders").alias("order_count"),
            money_sum("revenue").alias("revenue"),
            safe_divide(money_sum("revenue"), F.sum("orders")).alias("avg_order_value"),
            safe_divide(F.sum("products"), F.sum("orders")).alias("products_per_order"),
        )
    )
