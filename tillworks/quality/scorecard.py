"""Data quality scorecard that summarizes all business rules, to decide whether the data is fit for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillworks.functions.measures import safe_divide
from tillworks.operators.frames import global_aggregate, union_all
from tillworks.quality import rules
from tillworks.session import materialize
from tillworks.sources.shop import Shop


def build_scorecard(shop: Shop, tolerated_share: float) -> DataFrame:
    """Report the number of current records checked, the violations and a pass/fail result for each rule.

    Each table's files are listed once, so all rules see the same snapshot of the data. Only the three
    order columns that several rules need are materialized.
    """
    orders = materialize(shop.orders.select("order_id", "order_date", "total_amount"))
    order_lines = shop.order_lines
    promotion_uses = shop.promotion_uses
    status_history = shop.status_history
    rule_results = {
        "order_total": rules.check_order_totals(orders, order_lines, promotion_uses),
        "payment_amount": rules.check_payment_amounts(orders, shop.payments),
        "line_subtotal": rules.check_line_subtotals(order_lines, shop.products),
        "delivery_lag": rules.check_delivery_lags(shop.shipments, orders),
        "status_order": rules.check_status_sequences(status_history),
        "promo_window": rules.check_promotion_windows(shop.promotions, promotion_uses),
    }
    # Status rows excluded from the sequence check cannot violate it, but still count as checked.
    checked_counts = dict.fromkeys(rule_results, count("*")) | {
        "status_order": global_aggregate(status_history, count("*"))
    }
    rule_counts = union_all(
        df.agg(
            lit(rule_name).alias("rule_name"),
            checked_counts[rule_name].alias("checked"),
            count("problem").alias("violations"),
        )
        for rule_name, df in rule_results.items()
    )
    passes = col("violations") <= tolerated_share * col("checked")
    return rule_counts.withColumns(
        {"violation_share": safe_divide("violations", "checked"), "passes": passes}
    )
