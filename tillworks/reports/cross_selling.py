"""Market basket analysis of products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, countDistinct, get

from tillworks.functions.measures import safe_divide
from tillworks.operators.baskets import Baskets
from tillworks.operators.frames import global_aggregate
from tillworks.operators.joins import skew_safe_join


def build_baskets(order_lines: DataFrame) -> Baskets:
    """Build one basket of distinct products per order."""
    return Baskets(
        order_lines.select(
            col("order_id").alias("basket"), col("product_id").alias("item")
        )
    )


def find_product_pairs(baskets: Baskets, min_orders: int) -> DataFrame:
    """Find product pairs that occur in at least `min_orders` orders, with confidence in both directions and lift."""
    pairs = baskets.frequent_sets(min_orders, sizes=[2]).selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "support AS pair_orders"
    )
    for suffix in "ab":
        pairs = skew_safe_join(
            pairs,
            baskets.supports.toDF(f"product_{suffix}", f"orders_{suffix}"),
            f"product_{suffix}",
        )
    total_orders = global_aggregate(baskets.members, countDistinct("basket"))
    return pairs.withColumns(
        {
            "confidence_ab": safe_divide("pair_orders", "orders_a"),
            "confidence_ba": safe_divide("pair_orders", "orders_b"),
            "lift": safe_divide(
                col("pair_orders").cast("double") * total_orders,
                col("orders_a").cast("double") * col("orders_b"),
            ),
        }
    )


def find_frequent_bundles(baskets: Baskets, min_orders: int) -> DataFrame:
    """Find itemsets of three or four products in at least `min_orders` orders, with ids in ascending order."""
    return baskets.frequent_sets(min_orders, sizes=[3, 4]).select(
        *[get("items", i).alias(f"product_{i + 1}") for i in range(4)],
        col("support").alias("order_count"),
    )


def compute_product_pagerank(
    baskets: Baskets, iterations: int, damping: float
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    ranks = baskets.page_rank(iterations, damping).join(
        baskets.neighbour_counts(), "item"
    )
    return ranks.select(
        col("item").alias("product_id"), "neighbour_count", "strength", "score"
    )
