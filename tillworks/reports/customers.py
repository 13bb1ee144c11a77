"""Customer behaviour reports: spend, order gaps, cohort retention, RFM scores and households."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    lower,
    months_between,
    struct,
    trunc,
    when,
)

from tillworks.functions.measures import sum_counts, money_sum, safe_divide
from tillworks.functions.values import strip_whitespace
from tillworks.operators.components import connected_components
from tillworks.operators.joins import skew_safe_join
from tillworks.operators.ordered import (
    sum_before,
    sum_over_group,
    with_running_aggregates,
)
from tillworks.schemas import CANCELED
from tillworks.session import materialize

_NUM_SCORE_LEVELS = 5


def filter_dated_customer_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that have both a customer id and a valid order date."""
    return orders.dropna(subset=["customer_id", "order_date"])


def summarize_customer_behaviour(orders: DataFrame) -> DataFrame:
    """Summarize each customer's order counts, spend, first and last order dates and longest order gap.

    Orders are pre-aggregated by day, so each window partition has at most one row per calendar day,
    even for a hot key such as a shared guest account.
    """
    daily_totals = (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("*").alias("orders"),
            count_if(col("order_status") == CANCELED).alias("canceled"),
            F.sum("total_amount").alias("spent"),
        )
    )
    previous_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        daily_totals.withColumn("gap", datediff("order_date", previous_order_date))
        .groupBy("customer_id")
        .agg(
            sum_counts("orders").alias("order_count"),
            sum_counts("canceled").alias("canceled_count"),
            money_sum("spent").alias("spend"),
            safe_divide(money_sum("spent"), F.sum("orders")).alias("avg_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-order month and months since then."""
    cohort_activity = (
        filter_dated_customer_orders(orders)
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("spent"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"), money_sum("spent").alias("revenue")
        )
    )
    # All of a cohort's customers are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
    )


def compute_rfm_metrics(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute each customer's `recency_days`, `order_count` and `spend` from orders on or before `as_of`."""
    return (
        filter_dated_customer_orders(orders)
        .filter(col("order_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("spend"),
        )
    )


def compute_rfm_scores(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Score customers 1 to 5 on each RFM metric by the exact fraction of customers ranked strictly lower.

    Ties get the same score, so each metric has at most four score thresholds. These are derived
    from the counts per distinct value, which avoids sorting the customer rows.
    """
    customers = materialize(compute_rfm_metrics(orders, as_of))
    ranking_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend"),
    }
    metric_values = customers.withColumns(ranking_exprs).unpivot(
        [], list(ranking_exprs), "measure", "merit"
    )
    value_counts = metric_values.groupBy("measure", "merit").count()
    count = col("count")
    ranked_values = with_running_aggregates(
        value_counts,
        ["measure"],
        ["merit"],
        worse=sum_before(count),
        everyone=sum_over_group(count),
    )
    score = call_function("div", _NUM_SCORE_LEVELS * col("worse"), col("everyone")) + 1
    thresholds = ranked_values.groupBy("measure", score.alias("score")).agg(
        F.min("merit").alias("least")
    )

    scores = dict.fromkeys(ranking_exprs, lit(1))
    for threshold in thresholds.collect():
        candidate_score = when(
            ranking_exprs[threshold.measure] >= threshold.least, threshold.score
        )
        scores[threshold.measure] = greatest(scores[threshold.measure], candidate_score)
    return customers.withColumns(scores)


def resolve_households(accounts: DataFrame) -> DataFrame:
    """Group customer ids that are transitively linked by a shared email or address into households.

    Matching ignores case and surrounding whitespace. Each id is linked only to the minimum id for
    each of its contacts, so a contact shared by many accounts adds just one edge per account.
    """
    accounts = materialize(
        accounts.select("customer_id", "email", "address").dropna(subset="customer_id")
    )
    contact_structs = [
        struct(lit(column).alias("kind"), lower(strip_whitespace(column)).alias("text"))
        for column in ("email", "address")
    ]
    contacts = accounts.select(
        col("customer_id").alias("node"),
        explode(array(*contact_structs)).alias("contact"),
    )
    contacts = contacts.filter(col("contact.text") != "")
    min_ids = contacts.groupBy("contact").agg(F.min("node").alias("neighbour"))

    components = materialize(
        connected_components(skew_safe_join(contacts, min_ids, "contact", "inner"))
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("least_id"), F.count("*").alias("size")
    )
    members = skew_safe_join(
        components, component_stats, "component"
    ).withColumnRenamed("node", "customer_id")
    return (
        accounts.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("least_id", "customer_id").alias("household_id"),
            coalesce("size", lit(1)).alias("household_size"),
        )
    )
