"""Build the two fact tables from landed records, in full or incrementally for changed orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillworks.functions.values import convert
from tillworks.operators.frames import union_all
from tillworks.operators.joins import KeySet, SizeStats, join_null_safe, skew_safe_join
from tillworks.plans.calendar import extend_calendar
from tillworks.schemas import (
    DIM_PRODUCTS,
    FACT_INVENTORY,
    FACT_ORDER_LINES,
    FACT_ORDERS,
    INVENTORY,
    ORDER_DETAILS,
    ORDER_PROMOTIONS,
    ORDERS,
    PAYMENTS,
    SHIPMENTS,
    Entity,
)
from tillworks.session import materialize
from tillworks.sinks.base import TableStore
from tillworks.sources.record_log import (
    select_entity_records,
    parse_records,
    sent_value,
)
from tillworks.sources.shop import Shop, current, cast_to_schema

# Landed rows for each source entity of the order fact. The highest `seq_no` is the latest record.
OrderRecords = Mapping[Entity, DataFrame]

ORDER_FACT_ENTITIES = (ORDERS, ORDER_DETAILS, ORDER_PROMOTIONS, PAYMENTS, SHIPMENTS)
_COLUMNS_FROM_LATEST = {
    ORDERS: ("customer_id", "order_date", "total_amount", "order_status"),
    ORDER_PROMOTIONS: ("promo_id", "discount_applied"),
    PAYMENTS: ("payment_method", "payment_status"),
    SHIPMENTS: ("delivery_date",),
}


def read_landed_order_records(shop: Shop) -> OrderRecords:
    """Read the landed records for each source entity of the order fact."""
    return {entity: shop.landed(entity) for entity in ORDER_FACT_ENTITIES}


def build_order_facts(records: OrderRecords, calendar: DataFrame) -> DataFrame:
    """Build one row per order and product, with attributes from the order's latest record of each entity.

    `total_amount` is the order total repeated on each row, so it must not be summed across an order's rows.
    One aggregation computes the order attributes and another the fact grain. Both pre-aggregate skewed
    orders within each task, and they are combined with an inner join, whose skewed partitions Spark can split.
    """
    lines = records[ORDER_DETAILS].filter(col("order_id").isNotNull())
    # Every order gets a placeholder row with a null product, which is kept only if the order has no lines.
    grain = union_all(
        [
            lines.select("order_id", "product_id", lit(True).alias("is_line")),
            records[ORDERS].select("order_id", lit(False).alias("is_line")),
        ]
    ).distinct()

    dates = calendar.select(col("calendar_date").alias("order_date"), "date_id")
    orders = skew_safe_join(
        _get_latest_order_attributes(records, grain),
        dates,
        "order_date",
        size=SizeStats(dates),
    )
    joined = join_null_safe(grain, orders, ["order_id"], "inner")
    return joined.filter(col("is_line") | ~col("has_lines")).select(
        *FACT_ORDERS.columns
    )


def _get_latest_order_attributes(records: OrderRecords, grain: DataFrame) -> DataFrame:
    """Return one row per order with the typed columns of its latest records and a `has_lines` flag."""
    versions = [
        records[entity]
        .filter(col("order_id").isNotNull() | lit(entity == ORDERS))
        .select("order_id", struct("seq_no", *columns).alias(entity.name))
        for entity, columns in _COLUMNS_FROM_LATEST.items()
    ]
    latest_aggs = [
        F.max(entity.name).alias(entity.name) for entity in _COLUMNS_FROM_LATEST
    ]
    typed_columns = [
        convert(col(entity.name)[field.column], field.landed_type, field.type).alias(
            field.column
        )
        for entity, columns in _COLUMNS_FROM_LATEST.items()
        for field in entity.fields
        if field.column in columns
    ]
    return (
        union_all([*versions, grain.drop("product_id")])
        .groupBy("order_id")
        .agg(*latest_aggs, F.max("is_line").alias("has_lines"))
        .filter(col(ORDERS.name).isNotNull())
        .select("order_id", "has_lines", *typed_columns)
    )


def build_inventory_facts(
    readings: DataFrame, product_dimension: DataFrame
) -> DataFrame:
    """Build one row per stock reading and product supplier, with a null supplier if the product has none.

    Rows with the same `seq_no` are duplicates of one reading and are deduplicated.
    """
    suppliers = (
        product_dimension.select("product_id", "supplier_id").dropna().distinct()
    )
    deduplicated = readings.select("seq_no", *INVENTORY.columns).distinct()
    return skew_safe_join(
        cast_to_schema(deduplicated, INVENTORY), suppliers, "product_id"
    ).select(*FACT_INVENTORY.columns)


def rebuild_order_facts(
    records: OrderRecords, warehouse: TableStore, label: str | None = None
) -> bool:
    """Overwrite `fact_orders` with facts built from all records. Skips the write if there are no orders."""
    table = warehouse.table(FACT_ORDERS)
    if records[ORDERS].isEmpty():
        return False
    table.replace(_build_order_facts_with_calendar(records, warehouse), label)
    return True


def bootstrap_order_tables(earlier: OrderRecords, warehouse: TableStore) -> None:
    """Backfill the order fact and order line tables, if empty, with rows that predate the stream."""
    if warehouse.table(FACT_ORDERS).is_empty():
        rebuild_order_facts(earlier, warehouse)
    if (table := warehouse.table(FACT_ORDER_LINES)).is_empty():
        lines = current(
            cast_to_schema(earlier[ORDER_DETAILS], ORDER_DETAILS), ORDER_DETAILS
        )
        table.replace(
            lines.select(
                *ORDER_DETAILS.columns, lit(None).cast("bigint").alias("seq_no")
            )
        )


def revise_order_facts(
    records: OrderRecords, warehouse: TableStore, label: str | None = None
) -> bool:
    """Upsert the fact rows of the orders in `records`, which must contain their full history.

    The rows of other orders are neither read nor written. Returns whether any order was written.
    """
    table = warehouse.table(FACT_ORDERS)
    if records[ORDERS].isEmpty():
        return False
    table.upsert(_build_order_facts_with_calendar(records, warehouse), label)
    return True


def with_historical_records(
    records: OrderRecords, earlier: OrderRecords, affected_orders: KeySet
) -> OrderRecords:
    """Add the `earlier` rows of the affected orders, ranked as older than all `records` regardless of `seq_no`."""
    history = {entity: affected_orders.pick_from(df) for entity, df in earlier.items()}
    history[ORDERS] = materialize(history[ORDERS])
    return {
        entity: union_all(
            source[entity].withColumn(
                "seq_no", struct(lit(priority).alias("source"), "seq_no")
            )
            for priority, source in enumerate([history, records])
        )
        for entity in ORDER_FACT_ENTITIES
    }


def apply_log(log: DataFrame, landed: OrderRecords, warehouse: TableStore) -> DataFrame:
    """Upsert the facts of the orders referenced in a log, treating its records as newer than any landed row.

    Returns the `order_id` of each affected order. Reapplying the same log is idempotent.
    """
    keyed_records = parse_records(log, ORDER_FACT_ENTITIES).filter(
        sent_value(ORDERS.id).isNotNull()
    )
    parsed = materialize(keyed_records.drop("payload"))
    log_records = {
        entity: select_entity_records(parsed, entity) for entity in ORDER_FACT_ENTITIES
    }
    affected_orders = KeySet(parsed.select(sent_value(ORDERS.id).alias("order_id")))
    revise_order_facts(
        with_historical_records(log_records, landed, affected_orders), warehouse
    )
    return affected_orders.keys


def upsert_order_lines(
    new_lines: DataFrame, warehouse: TableStore, label: str | None = None
) -> bool:
    """Upsert the landed lines that are newer than the stored ones. A null stored `seq_no` is treated as oldest."""
    table = warehouse.table(FACT_ORDER_LINES)
    incoming = materialize(
        current(cast_to_schema(new_lines, ORDER_DETAILS), ORDER_DETAILS).select(
            *FACT_ORDER_LINES.columns
        )
    )
    if incoming.isEmpty():
        return False
    existing = table.read().select(
        "order_detail_id", col("seq_no").alias("stored_seq_no")
    )
    joined = incoming.join(
        KeySet(incoming.select("order_detail_id")).pick_from(existing),
        "order_detail_id",
        "left",
    )
    table.upsert(
        joined.filter("stored_seq_no IS NULL OR seq_no > stored_seq_no").drop(
            "stored_seq_no"
        ),
        label,
    )
    return True


def load_inventory_facts(
    readings: DataFrame, warehouse: TableStore, label: str | None = None
) -> bool:
    """Append readings to `fact_inventory`, with suppliers from the stored product dimension.

    With a label, all readings are appended unless that label was already loaded. Without one,
    they are deduplicated against the stored rows. Skips the write if there are no readings.
    """
    table = warehouse.table(FACT_INVENTORY)
    if readings.isEmpty():
        return False
    facts = build_inventory_facts(readings, warehouse.table(DIM_PRODUCTS).read())
    if label is None:
        table.append_missing(facts)
    else:
        table.append(facts, label)
    return True


def rebuild_inventory_facts(
    readings: DataFrame, warehouse: TableStore, label: str | None = None
) -> bool:
    """Overwrite `fact_inventory` using current suppliers for all readings. Skips the write if there are no readings."""
    table = warehouse.table(FACT_INVENTORY)
    if readings.isEmpty():
        return False
    table.replace(
        build_inventory_facts(readings, warehouse.table(DIM_PRODUCTS).read()), label
    )
    return True


def _build_order_facts_with_calendar(
    records: OrderRecords, warehouse: TableStore
) -> DataFrame:
    return build_order_facts(
        records, extend_calendar(warehouse, cast_to_schema(records[ORDERS], ORDERS))
    )
