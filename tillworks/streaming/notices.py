"""Write one customer notification to an outbox when an order is first reported shipped, delivered or canceled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillworks.functions.measures import first_matching_label
from tillworks.operators.frames import union_all
from tillworks.operators.joins import KeySet, skew_safe_join
from tillworks.operators.ranking import get_latest_records, get_top_n_per_group
from tillworks.schemas import (
    CANCELED,
    CUSTOMERS,
    DELIVERED,
    ORDER_STATUS_HISTORY,
    ORDERS,
    SHIPPED,
    TableSchema,
)
from tillworks.session import materialize
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.exports import read_export
from tillworks.sources.record_log import (
    select_entity_records,
    parse_records,
    sent_value,
)
from tillworks.sources.shop import Shop, cast_to_schema
from tillworks.streaming.runner import AVAILABLE_NOW, Pace, run_stream

NOTIFIABLE_STATUSES = (SHIPPED, DELIVERED, CANCELED)

_EVENT_KEY = ["order_id", "order_status"]
_STATUS_REPORT_COLUMNS = {
    "order_id": "string",
    "order_status": "string",
    "seq_no": "bigint",
    "status_date": "date",
}

OUTBOX = TableSchema(
    "outbox", {**_STATUS_REPORT_COLUMNS, "customer_id": "string", "email": "string"}
)
NOTICES = TableSchema(
    "notices", {**OUTBOX.columns, "notice_state": "string"}, key=tuple(_EVENT_KEY)
)
# The latest record for each order. `seq_no` is null for orders that predate the stream.
_BUYERS = TableSchema(
    "buyers",
    {"order_id": "string", "seq_no": "bigint", "customer_id": "string"},
    key=("order_id",),
)
_OLD_EVENTS = TableSchema(
    "old_events", dict.fromkeys(_EVENT_KEY, "string"), looked_up_by="order_id"
)


def fill_outbox(
    log: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    *,
    shop: Shop,
) -> None:
    """Track each notification's state and append it to the outbox once it is `ready`. Nothing is sent.

    Events landed before the first run produce no notifications. A notification is `waiting` until its order
    arrives, with no timeout, and `no_email` if the customer has no address. Batches must be in `seq_no` order.
    """
    outbox, notices, buyers, historical_events = map(
        store.table, (OUTBOX, NOTICES, _BUYERS, _OLD_EVENTS)
    )
    if not buyers.version():
        historical_events.replace(
            shop.landed(ORDER_STATUS_HISTORY)
            .filter(_is_notifiable())
            .select(*_EVENT_KEY)
            .distinct()
        )
        buyers.replace(
            shop.orders.select(
                "order_id", lit(None).cast("bigint").alias("seq_no"), "customer_id"
            )
        )
    customers_df = read_export(shop.csv_lines(), CUSTOMERS).dropna(subset="customer_id")
    emails_df = materialize(
        get_latest_records(customers_df, ["customer_id"], by=["line_id"]).select(
            "customer_id", "email"
        )
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = materialize(batch_df)
        order_keys = KeySet(parsed_df.select(sent_value(ORDERS.id).alias("order_id")))
        orders_df = select_entity_records(parsed_df, ORDERS).select(*_BUYERS.columns)
        events_df = cast_to_schema(
            select_entity_records(parsed_df, ORDER_STATUS_HISTORY), ORDER_STATUS_HISTORY
        ).filter(_is_notifiable())

        existing_df = materialize(notices.read(order_keys))
        seen_events_df = existing_df.select(*_EVENT_KEY).union(
            historical_events.read(order_keys)
        )
        new_events_df = get_top_n_per_group(events_df, _EVENT_KEY, ["seq_no"], 1).join(
            seen_events_df, _EVENT_KEY, "left_anti"
        )
        pending_df = materialize(
            union_all(
                [new_events_df, existing_df.filter("notice_state = 'waiting'")]
            ).select(*_STATUS_REPORT_COLUMNS)
        )
        enriched_df = materialize(
            _enrich_with_recipients(
                pending_df, orders_df.union(buyers.read(order_keys)), emails_df
            )
        )

        # Write order matters: each write depends only on tables written after it, so a retry sees unchanged inputs.
        outbox.append(
            enriched_df.filter("notice_state = 'ready'").drop("notice_state"), label
        )
        notices.upsert(enriched_df, label)
        buyers.upsert(get_latest_records(orders_df, ["order_id"]), label)

    records_df = parse_records(log, [ORDERS, ORDER_STATUS_HISTORY]).filter(
        sent_value(ORDERS.id).isNotNull()
    )
    run_stream(records_df.drop("payload"), process_batch, checkpoint, pace)


def _is_notifiable() -> Column:
    return col("order_status").isin(*NOTIFIABLE_STATUSES)


def _enrich_with_recipients(
    events_df: DataFrame, buyers_df: DataFrame, emails_df: DataFrame
) -> DataFrame:
    """Add the customer, email and notification state to each status event.

    The customer comes from the latest order version before the event, falling back to the earliest one after it.
    """
    versions_df = buyers_df.select(
        "order_id", struct("seq_no", "customer_id").alias("version")
    )
    version = col("version")
    is_after_event = (col("version.seq_no") > col("seq_no")).eqNullSafe(True)
    as_of_version = coalesce(
        F.max(when(~is_after_event, version)), F.min(when(is_after_event, version))
    )
    candidates_df = union_all(
        [events_df, skew_safe_join(versions_df, events_df, "order_id", "inner")]
    )
    with_buyer_df = candidates_df.groupBy(*_STATUS_REPORT_COLUMNS).agg(
        as_of_version.alias("buyer")
    )
    state = first_matching_label(
        {"waiting": col("buyer").isNull(), "ready": col("email").contains("@")},
        "no_email",
    )
    with_email_df = skew_safe_join(
        with_buyer_df.withColumn("customer_id", col("buyer.customer_id")),
        emails_df,
        "customer_id",
    )
    return with_email_df.select(*OUTBOX.columns, state.alias("notice_state"))
