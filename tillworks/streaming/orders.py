"""Streaming jobs that track each order's current version, matching payment and completeness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillworks.functions.measures import first_matching_label
from tillworks.functions.values import to_money
from tillworks.operators.frames import union_all
from tillworks.operators.joins import KeySet, skew_safe_join
from tillworks.schemas import (
    MONEY,
    ORDER_DETAILS,
    ORDERS,
    PAID,
    PAYMENTS,
    PENDING,
    SHIPMENTS,
    TableSchema,
)
from tillworks.session import materialize
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.record_log import parse_records, read_entity, sent_value
from tillworks.sources.shop import cast_to_schema
from tillworks.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from tillworks.streaming.state import require_same_checkpoint, get_week_partitions

CURRENT_ORDERS = TableSchema(
    "current_orders",
    {**{field.column: field.type for field in ORDERS.fields}, "log_seq_no": "bigint"},
    key=("order_id",),
)
PAYMENT_MATCHES = TableSchema(
    "payment_matches",
    {
        "order_id": "string",
        "placed_at": "timestamp",
        "is_paid": "boolean",
        "payment_id": "string",
        "paid_at": "timestamp",
        "amount": MONEY,
    },
    key=("order_id",),
)
ORDER_COMPLETENESS = TableSchema(
    "order_completeness",
    {
        "order_id": "string",
        "record_count": "bigint",
        "first_seen": "timestamp",
        "complete_at": "timestamp",
        "missing_entities": "string",
    },
    key=("order_id",),
)
_PAID_PAYMENTS = TableSchema(
    "paid_payments",
    {
        "order_id": "string",
        "paid_at": "timestamp",
        "seq_no": "bigint",
        "payment_id": "string",
        "amount": MONEY,
    },
    looked_up_by="order_id",
    weekly_by="paid_at",
)
_STARTING_ORDERS = TableSchema(
    "starting_orders", {"order_id": "string", "previous_status": "string"}
)

_REQUIRED_FACT_ENTITIES = (ORDER_DETAILS, ORDERS, PAYMENTS, SHIPMENTS)
_MICROSECOND = dt.timedelta(microseconds=1)


def seed_current_orders(orders_df: DataFrame, store: ParquetStore) -> None:
    """Seed the current orders table from landed orders, unless it is already initialized."""
    table = store.table(CURRENT_ORDERS)
    seed_table = store.table(_STARTING_ORDERS)
    if not table.version():
        seed_table.replace(
            orders_df.select("order_id", col("order_status").alias("previous_status"))
        )
        table.replace(orders_df.withColumn("log_seq_no", lit(None).cast("bigint")))


def merge_orders(
    log: DataFrame, store: ParquetStore, checkpoint: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Upsert order records into the current orders table, fully replacing any matching seed row.

    The streaming state holds each order's latest record, so the table is never read.
    """
    table = store.table(CURRENT_ORDERS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        require_same_checkpoint(table, label)
        table.upsert(materialize(batch_df), label)

    record = struct(col("seq_no").alias("log_seq_no"), *ORDERS.columns[1:])
    orders_df = cast_to_schema(read_entity(log, ORDERS), ORDERS).dropna(
        subset="order_id"
    )
    latest_df = (
        orders_df.groupBy("order_id")
        .agg(F.max(record).alias("record"))
        .select("order_id", "record.*")
    )
    run_stream(latest_df, process_batch, checkpoint, pace, output_mode="update")


def get_merge_outcomes(store: ParquetStore) -> DataFrame:
    """Return the current orders with their seed row's `previous_status` and the net `outcome` of all merges."""
    seed_df = store.table(_STARTING_ORDERS).read().withColumn("has_start", lit(True))
    outcome = first_matching_label(
        {"retained": col("log_seq_no").isNull(), "replaced": col("has_start")},
        otherwise="inserted",
    )
    joined_df = store.table(CURRENT_ORDERS).read().join(seed_df, "order_id", "left")
    return joined_df.select(
        *ORDERS.columns, "previous_status", outcome.alias("outcome")
    )


def match_payments(
    log: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    early: dt.timedelta = dt.timedelta(minutes=5),
    late: dt.timedelta = dt.timedelta(hours=24),
) -> None:
    """Match each placed order to the first successful payment arriving from `early` before it to `late` after it.

    A late order record can move `placed_at` earlier and shift the match window. The streaming state therefore
    holds `placed_at`, payments are stored in weekly partitions, and every order in a batch is matched again.
    """
    matches_table = store.table(PAYMENT_MATCHES)
    payments_table = store.table(_PAID_PAYMENTS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        require_same_checkpoint(payments_table, label)
        df = materialize(batch_df)
        payments_table.append(df.dropna(subset="paid_at").drop("placed_at"), label)
        orders_df = df.select("order_id", "placed_at").dropna()
        bounds = [
            timestamp_micros(unix_micros("placed_at") + offset // _MICROSECOND)
            for offset in (-early, late)
        ]
        weeks = get_week_partitions(orders_df, *bounds)
        candidate_payments_df = payments_table.read(
            KeySet(orders_df.select("order_id")), weeks=weeks
        )
        matches_table.upsert(
            _match_first_payment(orders_df, candidate_payments_df, early, late), label
        )

    records_df = parse_records(log, [ORDERS, PAYMENTS]).withColumn(
        "order_id", sent_value(ORDERS.id)
    )
    is_placement = (col("record_type") == ORDERS.name) & (
        sent_value(ORDERS.field("order_status")) == PENDING
    )
    placements_df = records_df.groupBy("order_id").agg(
        F.min(when(is_placement, col("arrived_at"))).alias("placed_at")
    )
    paid_df = read_entity(log, PAYMENTS).filter(col("payment_status") == PAID)
    paid_df = paid_df.withColumns(
        {"paid_at": col("arrived_at"), "amount": to_money(col("amount"))}
    )
    combined_df = union_all(
        [placements_df, paid_df.select(*_PAID_PAYMENTS.columns)]
    ).dropna(subset="order_id")
    run_stream(combined_df, process_batch, checkpoint, pace, output_mode="update")


def _match_first_payment(
    orders_df: DataFrame,
    payments_df: DataFrame,
    early: dt.timedelta,
    late: dt.timedelta,
) -> DataFrame:
    delay_micros = unix_micros("paid_at") - unix_micros("placed_at")
    first_payments_df = (
        skew_safe_join(payments_df, orders_df, "order_id", "inner")
        .filter(delay_micros.between(-early // _MICROSECOND, late // _MICROSECOND))
        .groupBy("order_id")
        .agg(
            F.min(struct("paid_at", "seq_no", "payment_id", "amount")).alias("payment")
        )
    )
    return orders_df.join(first_payments_df, "order_id", "left").select(
        "order_id",
        "placed_at",
        col("payment").isNotNull().alias("is_paid"),
        "payment.payment_id",
        "payment.paid_at",
        "payment.amount",
    )


def track_completeness(
    log: DataFrame, store: ParquetStore, checkpoint: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Track which of the entities required for each order's fact rows are still missing."""
    entity_names = [entity.name for entity in _REQUIRED_FACT_ENTITIES]
    records_df = parse_records(log, _REQUIRED_FACT_ENTITIES).withColumn(
        "order_id", sent_value(ORDERS.id)
    )
    first_arrivals = [
        F.min(when(col("record_type") == name, col("arrived_at"))).alias(name)
        for name in entity_names
    ]
    missing_entities = concat_ws(
        ",", *[when(col(name).isNull(), name) for name in entity_names]
    )
    completeness_df = (
        records_df.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(count("*").alias("record_count"), *first_arrivals)
        .select(
            "order_id",
            "record_count",
            least(*entity_names).alias("first_seen"),
            when(missing_entities == "", greatest(*entity_names)).alias("complete_at"),
            missing_entities.alias("missing_entities"),
        )
    )
    run_stream(
        completeness_df,
        store.table(ORDER_COMPLETENESS).upsert,
        checkpoint,
        pace,
        output_mode="update",
    )
