"""Streaming sales aggregates that count each resent or corrected record once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from tillworks.operators.joins import KeySet, skew_safe_join
from tillworks.operators.ranking import get_top_n_per_group
from tillworks.schemas import (
    CANCELED,
    MONEY,
    MONEY_TOTAL,
    ORDER_DETAILS,
    ORDERS,
    Entity,
    TableSchema,
)
from tillworks.session import materialize
from tillworks.sinks.parquet import ParquetStore, ParquetTable
from tillworks.sources.record_log import read_entity
from tillworks.sources.shop import cast_to_schema
from tillworks.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from tillworks.streaming.state import (
    aggregate_by_key,
    require_same_checkpoint,
    get_week_partitions,
)

ORDERS_BY_DAY = TableSchema(
    "orders_by_day",
    {
        "order_date": "date",
        "order_count": "bigint",
        "canceled_count": "bigint",
        "revenue": MONEY_TOTAL,
    },
)
REVENUE_BY_CATEGORY = TableSchema(
    "revenue_by_category",
    {
        "category": "string",
        "line_count": "bigint",
        "units": "bigint",
        "revenue": MONEY_TOTAL,
    },
)
TRENDING_PRODUCTS = TableSchema(
    "trending_products",
    {
        "window_start": "timestamp",
        "rank_no": "int",
        "product_id": "string",
        "order_count": "bigint",
    },
    key=("window_start",),
)

# The current contribution of each order and order line to the aggregates above.
_COUNTED_ORDERS = TableSchema(
    "counted_orders",
    {
        "order_id": "string",
        "first_seen": "timestamp",
        "order_date": "date",
        "order_count": "int",
        "canceled_count": "int",
        "revenue": MONEY,
    },
    key=("order_id",),
    weekly_by="first_seen",
)
_COUNTED_LINES = TableSchema(
    "counted_lines",
    {
        "order_detail_id": "string",
        "first_seen": "timestamp",
        "category": "string",
        "line_count": "int",
        "units": "int",
        "revenue": MONEY,
    },
    key=("order_detail_id",),
    weekly_by="first_seen",
)
_WINDOW_COUNTS = TableSchema(
    "window_counts",
    {"window_start": "timestamp", "product_id": "string", "order_count": "bigint"},
    key=("product_id", "window_start"),
    weekly_by="window_start",
)


def track_orders_by_day(
    log: DataFrame, store: ParquetStore, checkpoint: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Maintain order count, cancellations and revenue per order date, using each order's latest version."""
    contributions_table = store.table(_COUNTED_ORDERS)
    totals_table = store.table(ORDERS_BY_DAY)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        contributions_df = batch_df.withColumns(
            {
                "order_count": lit(1),
                "canceled_count": (col("order_status") == CANCELED).cast("int"),
                "revenue": col("total_amount"),
            }
        )
        _update_totals(contributions_df, contributions_table, totals_table, batch_label)

    run_stream(
        _get_latest_versions(log, ORDERS),
        process_batch,
        checkpoint,
        pace,
        output_mode="update",
    )


def track_revenue_by_category(
    log: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    *,
    products: DataFrame,
) -> None:
    """Maintain line count, units and revenue per category, using each order line's latest version.

    A line's previous contribution is retracted from the category it was counted under, even if
    the product has since been recategorized.
    """
    contributions_table = store.table(_COUNTED_LINES)
    totals_table = store.table(REVENUE_BY_CATEGORY)
    categories_df = materialize(products.select("product_id", "category"))

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        contributions_df = skew_safe_join(
            batch_df, categories_df, "product_id"
        ).withColumns(
            {"line_count": lit(1), "units": col("quantity"), "revenue": col("subtotal")}
        )
        _update_totals(contributions_df, contributions_table, totals_table, batch_label)

    run_stream(
        _get_latest_versions(log, ORDER_DETAILS),
        process_batch,
        checkpoint,
        pace,
        output_mode="update",
    )


def _get_latest_versions(log: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest version seen so far of each record in a micro-batch, using streaming state."""
    key_col, *value_cols = entity.columns
    versions_df = cast_to_schema(read_entity(log, entity), entity).dropna(
        subset=key_col
    )
    return aggregate_by_key(
        versions_df, [key_col], F.max(struct("seq_no", *value_cols)).alias("latest")
    ).select("*", "latest.*")


def _update_totals(
    contributions_df: DataFrame,
    contributions_table: ParquetTable,
    totals_table: ParquetTable,
    batch_label: str,
) -> None:
    """Add the batch's contributions to the totals and retract the ones they replace.

    Only keys already in the streaming state are looked up, and only in their `first_seen` week partitions.
    `totals_table` has a grouping column, a count and further sums. It must be written before
    `contributions_table`, or a retry between the two writes would see no change and leave the totals stale.
    """
    require_same_checkpoint(totals_table, batch_label)
    (key_col,) = contributions_table.schema.key
    group_col, *measure_cols = totals_table.schema.columns
    additions_df = materialize(
        contributions_df.select(*contributions_table.schema.columns, "is_new")
    )
    updates_df = additions_df.filter(~col("is_new"))
    retractions_df = contributions_table.read(
        KeySet(updates_df.select(key_col)),
        weeks=get_week_partitions(updates_df, "first_seen", "first_seen"),
    )

    def apply_sign(df: DataFrame, sign: int) -> DataFrame:
        amounts: Mapping[str, Column] = {
            name: col(name).cast(totals_table.schema.columns[name])
            for name in measure_cols
        }
        return df.select(
            group_col,
            *[(sign * amount).alias(name) for name, amount in amounts.items()],
        )

    sum_exprs = [
        coalesce(F.sum(name), lit(0))
        .cast(totals_table.schema.columns[name])
        .alias(name)
        for name in measure_cols
    ]
    new_totals_df = (
        totals_table.read()
        .unionByName(apply_sign(additions_df, 1))
        .unionByName(apply_sign(retractions_df, -1))
        .groupBy(group_col)
        .agg(*sum_exprs)
    )
    totals_table.replace(new_totals_df.filter(col(measure_cols[0]) > 0), batch_label)
    contributions_table.upsert(additions_df.drop("is_new"), batch_label)


def track_trending_products(
    log: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    window_hours: int = 24,
    slide_hours: int = 6,
    count: int = 10,
) -> None:
    """Maintain the top products by distinct order count, per sliding window of arrival time.

    Counts never decrease, so a window's new top N can only come from its previous top N and the
    products whose count changed in the batch. Only those rows are read. The streaming state holds
    one entry per window, product and order to deduplicate purchases.
    """
    window = F.window("arrived_at", f"{window_hours} hours", f"{slide_hours} hours")
    purchases_df = (
        read_entity(log, ORDER_DETAILS)
        .dropna(subset=["order_id", "product_id"])
        .select(window["start"].alias("window_start"), "product_id", "order_id")
    )
    trending_table = store.table(TRENDING_PRODUCTS)
    counts_table = store.table(_WINDOW_COUNTS)
    key_cols = _WINDOW_COUNTS.key
    order_count_sum = F.sum("order_count").alias("order_count")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        require_same_checkpoint(trending_table, batch_label)
        increments_df = materialize(
            batch_df.filter("is_new")
            .groupBy(*key_cols)
            .agg(F.count("*").alias("order_count"))
        )
        previous_counts_df = counts_table.read(
            KeySet(increments_df.select(*key_cols)),
            weeks=get_week_partitions(increments_df, "window_start", "window_start"),
        )
        updated_counts_df = materialize(
            increments_df.unionByName(previous_counts_df)
            .groupBy(*key_cols)
            .agg(order_count_sum)
        )
        previous_top_df = trending_table.read(
            KeySet(updated_counts_df.select("window_start"))
        ).drop("rank_no")
        candidates = previous_top_df.unionByName(updated_counts_df).groupBy(
            "window_start", "product_id"
        )
        candidates = candidates.agg(F.max("order_count").alias("order_count"))
        trending_table.upsert(
            get_top_n_per_group(
                candidates, ["window_start"], [desc("order_count"), "product_id"], count
            ),
            batch_label,
        )
        counts_table.upsert(updated_counts_df, batch_label)

    run_stream(
        aggregate_by_key(purchases_df, purchases_df.columns),
        process_batch,
        checkpoint,
        pace,
        output_mode="update",
    )
