"""Recommend products based on the purchases of similar customers.

Customers are clustered by label propagation over the customer-product graph, with the cluster label
stored in `taste`. A product's score is the share of the cluster's customers who bought it, smoothed
toward its share among all customers. Each cluster therefore has a single ranking, and for a customer
who owns n products, the top k unpurchased ones are within its first n + k positions. The cost of the
exact top k is thus proportional to the number of purchases, with no cross join against the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillworks.functions.measures import count_or_zero
from tillworks.operators.frames import union_all
from tillworks.operators.joins import skew_safe_join
from tillworks.operators.ordered import sum_before, with_running_aggregates
from tillworks.operators.ranges import expand_range
from tillworks.operators.ranking import get_top_n_per_group
from tillworks.reports.customers import filter_dated_customer_orders
from tillworks.session import materialize, get_shuffle_partitions

LABEL_PROPAGATION_ITERATIONS = 2

# Down-weight popular products: weight a purchase by the probability that none of this many other customers made it.
_BYSTANDERS = 8
_PRIOR_CUSTOMERS = 5


def count_purchases_before(
    orders: DataFrame, order_lines: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Count purchases per customer and product before the cutoff, in the `times` column."""
    customer_orders = (
        filter_dated_customer_orders(orders)
        .filter(col("order_date") < cutoff)
        .select("order_id", "customer_id")
    )
    purchases = skew_safe_join(
        order_lines.filter(col("product_id").isNotNull()),
        customer_orders,
        "order_id",
        "inner",
    )
    return purchases.groupBy("customer_id", "product_id").agg(count("*").alias("times"))


def recommend(
    purchases: DataFrame, top_k: int, num_iterations: int = LABEL_PROPAGATION_ITERATIONS
) -> DataFrame:
    """Return each customer's `top_k` highest-scoring products among those bought only by other customers."""
    purchases = materialize(purchases)
    owned_counts = purchases.groupBy("customer_id").agg(count("*").alias("owned"))
    popularity = materialize(
        purchases.groupBy("product_id").agg(
            (count("*") / max(owned_counts.count(), 1)).alias("overall_share")
        )
    )
    customers = materialize(
        owned_counts.join(
            _propagate_taste_labels(purchases, popularity, num_iterations),
            "customer_id",
            "left",
        )
    )

    prior = _PRIOR_CUSTOMERS * col("overall_share")
    cluster_votes = (
        skew_safe_join(purchases, customers.dropna(), "customer_id", "inner")
        .groupBy("taste", "product_id")
        .count()
    )
    cluster_votes = skew_safe_join(cluster_votes, popularity, "product_id").withColumn(
        "votes", col("count") + prior
    )
    global_votes = popularity.withColumn("votes", prior)
    votes = union_all([cluster_votes, global_votes]).select(
        array("taste").alias("ranking"), "product_id", "votes"
    )
    rankings = with_running_aggregates(
        votes, ["ranking"], [-col("votes"), "product_id"], place=sum_before(lit(1))
    )

    # Products with no purchases in the customer's cluster can only come from the global ranking.
    ranking_key = explode(array_distinct(array(array("taste"), array(lit(None)))))
    positions = expand_range(
        customers, "place", lit(0).cast("bigint"), col("owned") + top_k - 1
    )
    # The top positions are hot keys, so salt by customer and replicate the ranking rows that each salt needs.
    salt = pmod(xxhash64("customer_id"), get_shuffle_partitions(purchases.sparkSession))
    salted_positions = positions.withColumns({"ranking": ranking_key, "lane": salt})
    join_keys = ["ranking", "place", "lane"]
    # Force a sort-merge join: Spark would broadcast the positions based on their size before expansion.
    salted_rankings = (
        salted_positions.select(*join_keys)
        .distinct()
        .join(rankings.hint("merge"), ["ranking", "place"])
    )
    candidates = (
        salted_positions.join(
            salted_rankings.repartition(*join_keys).hint("merge"), join_keys
        )
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .groupBy("customer_id", "product_id", "taste")
        .agg(F.max("votes").alias("votes"))
    )
    top_products = get_top_n_per_group(
        candidates, ["customer_id"], [desc("votes"), "product_id"], top_k
    )
    cluster_sizes = customers.groupBy("taste").agg(count("*").alias("peers"))
    score = col("votes") / (count_or_zero("peers") + _PRIOR_CUSTOMERS)
    return skew_safe_join(top_products, cluster_sizes, "taste").select(
        "customer_id", "rank_no", "product_id", score.alias("score")
    )


def _propagate_taste_labels(
    purchases: DataFrame, popularity: DataFrame, num_iterations: int
) -> DataFrame:
    """Seed each customer's label with an informative but common product, then alternate product and customer updates."""
    weight = col("times") * F.pow(1 - col("overall_share"), _BYSTANDERS)
    # Integer weights make sums independent of row order, so tie-breaking is deterministic.
    edges = materialize(
        skew_safe_join(purchases, popularity, "product_id").withColumn(
            "weight", floor(weight * 1e6) + 1
        )
    )
    initial_label = F.max(struct(col("weight") * col("overall_share"), "product_id"))[
        "product_id"
    ]
    customer_labels = edges.groupBy("customer_id").agg(initial_label.alias("taste"))
    for _ in range(num_iterations):
        product_labels = _majority_vote(
            skew_safe_join(edges, customer_labels, "customer_id"), "product_id"
        )
        customer_labels = materialize(
            _majority_vote(
                skew_safe_join(edges, product_labels, "product_id"), "customer_id"
            )
        )
    return customer_labels


def _majority_vote(votes: DataFrame, group_key: str) -> DataFrame:
    label_weights = votes.groupBy(group_key, "taste").agg(
        F.sum("weight").alias("weight")
    )
    return label_weights.groupBy(group_key).agg(
        F.max(struct("weight", "taste"))["taste"].alias("taste")
    )
