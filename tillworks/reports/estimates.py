"""Fast approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
)

from tillworks.functions.measures import count_or_zero, to_cents
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.schemas import CENTS, MONEY, TableSchema

DAILY_BUYER_SKETCHES = TableSchema(
    "daily_buyer_sketches",
    {"order_date": "date", "buyers": "binary"},
    key=("order_date",),
)

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2000
_MERGE_GROUPS = 64


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch of `column`. Values are prefixed because HLL skips empty strings, which are valid ids."""
    return hll_sketch_agg(concat(lit("#"), column), _SKETCH_BITS)


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return count_or_zero(hll_sketch_estimate(hll_union_agg(sketches)))


def estimate_distinct_orders_and_customers(order_versions: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per month and overall. HLL needs no prior deduplication."""
    monthly_sketches = (
        order_versions.filter(col("order_date").isNotNull())
        .groupBy(trunc("order_date", "month").alias("month"))
        .agg(
            _build_hll_sketch("order_id").alias("orders"),
            _build_hll_sketch("customer_id").alias("customers"),
        )
    )
    month_label = col("month").cast("string").substr(1, len("yyyy-MM"))
    period_sketches = monthly_sketches.select(
        explode(array(month_label, lit("all"))).alias("period_name"),
        "orders",
        "customers",
    )
    return (
        union_all(
            [
                period_sketches,
                create_literal_df(
                    order_versions.sparkSession, {"period_name": "string"}, [["all"]]
                ),
            ]
        )
        .groupBy("period_name")
        .agg(
            _estimate_distinct_count("orders").alias("approx_orders"),
            _estimate_distinct_count("customers").alias("approx_customers"),
        )
    )


def build_daily_buyer_sketches(order_versions: DataFrame) -> DataFrame:
    """Build one HLL sketch of buyers per order date. The sketches can be merged to cover any date range."""
    dated_orders = order_versions.select("order_date", "customer_id").dropna()
    return dated_orders.groupBy("order_date").agg(
        _build_hll_sketch("customer_id").alias("buyers")
    )


def estimate_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct buyers in each trailing window, for every date that has a sketch."""
    exploded_sketches = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        _estimate_distinct_count(when(col("age") < days, col("buyers"))).alias(
            f"active_{days}d"
        )
        for days in window_days
    ]
    return (
        exploded_sketches.groupBy(date_add("order_date", "age").alias("order_date"))
        .agg(F.min("age").alias("youngest"), *estimates)
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly order value percentiles. Each is an observed amount with at most 0.05% rank error."""
    cents = to_cents(col("total_amount")).cast("bigint")
    quantiles = percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        orders.dropna(subset=["order_date", "total_amount"])
        .groupBy(trunc("order_date", "month").alias("month_start"))
        .agg(
            count("*").alias("order_count"),
            *[
                (quantiles[i].cast(CENTS) / 100).cast(MONEY).alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def estimate_frequent_products(order_lines: DataFrame, min_share: float) -> DataFrame:
    """Return every product with at least `min_share` of the rows, and none with less than half that share.

    A frequent-items sketch that tracks m items has an error of at most 2.7/m of the rows. It is sized
    to keep that under a quarter of `min_share`, and results are filtered at three quarters of `min_share`.
    Sketches are merged in two stages so that no task receives one from every input file. The final
    stage groups by a constant key because Spark cannot merge an empty set of sketches.
    """
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    merged_sketch = (
        order_lines.filter(col("product_id").isNotNull())
        .select(
            "product_id", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    return (
        merged_sketch.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_rows"
        )
        .toDF("product_id", "approx_rows", "total_rows")
        .filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))
    )
