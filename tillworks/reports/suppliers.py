"""Metrics for the shop's dependence on each supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillworks.functions.measures import sum_counts, money_sum
from tillworks.operators.joins import skew_safe_join
from tillworks.reports.stock import get_current_stock


def compute_supplier_dependence(
    product_suppliers: DataFrame, lines: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute product count, sales, out-of-stock count and sole-source metrics per supplier.

    A product is counted in full for each of its suppliers, so only the sole-source columns are
    additive across suppliers.
    """
    product_supplier_pairs = (
        product_suppliers.select("product_id", "supplier_id").dropna().distinct()
    )
    product_sales = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("earned")
    )
    product_metrics = (
        product_supplier_pairs.groupBy("product_id")
        .agg((count("*") == 1).alias("is_sole_source"))
        .join(product_sales, "product_id", "left")
        .join(get_current_stock(readings), "product_id", "left")
    )
    return (
        skew_safe_join(product_supplier_pairs, product_metrics, "product_id")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("product_count"),
            count_if(col("stock_level") <= 0).alias("out_of_stock"),
            sum_counts("units").alias("units"),
            money_sum("earned").alias("revenue"),
            count_if("is_sole_source").alias("sole_source_products"),
            money_sum(when(col("is_sole_source"), col("earned"))).alias(
                "sole_source_revenue"
            ),
        )
    )
