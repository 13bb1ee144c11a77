"""Data quality queries on the tables in `data_dir`. Checks only report; they never modify or drop data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas
from tillworks.quality import arrivals, files, keys, rules
from tillworks.quality.corrections import find_corrections
from tillworks.quality.scorecard import build_scorecard
from tillworks.schemas import Entity
from tillworks.session import new_scratch_dir
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.exports import read_raw_export
from tillworks.sources.shop import Shop
from tillworks.streaming.landing import DEAD_LETTERS, get_dead_letters


def check_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total does not equal their line subtotals minus their discounts."""
    shop = Shop(spark, data_dir)
    return rules.filter_violations(
        rules.check_order_totals(shop.orders, shop.order_lines, shop.promotion_uses)
    ).drop("problem")


def check_payment_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaid, underpaid and overpaid orders, and payments without an order."""
    shop = Shop(spark, data_dir)
    return rules.filter_violations(
        rules.check_payment_amounts(shop.orders, shop.payments)
    )


def check_line_subtotal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose subtotal does not equal quantity times catalog price."""
    shop = Shop(spark, data_dir)
    return rules.filter_violations(
        rules.check_line_subtotals(shop.order_lines, shop.products)
    )


def check_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments that were not delivered two to seven days after the order date."""
    shop = Shop(spark, data_dir)
    return rules.filter_violations(
        rules.check_delivery_lags(shop.shipments, shop.orders)
    )


def check_status_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status steps that do not advance from Pending to Shipped to Delivered in date order."""
    return rules.filter_violations(
        rules.check_status_sequences(Shop(spark, data_dir).status_history)
    )


def check_promo_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotions that do not last five to thirty days, with their usage counts."""
    shop = Shop(spark, data_dir)
    return rules.filter_violations(
        rules.check_promotion_windows(shop.promotions, shop.promotion_uses)
    )


def quality_scorecard(
    spark: SparkSession, data_dir: str, tolerated_share: float = 0.05
) -> DataFrame:
    """Report the violation rate and pass/fail result of each of the six business rules above."""
    return build_scorecard(Shop(spark, data_dir), tolerated_share)


def check_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts that pass feed validation but are missing, non-finite, too large or negative."""
    return rules.find_invalid_amounts(
        _read_landed_tables(
            Shop(spark, data_dir),
            (entity for entity in schemas.STREAMED_ENTITIES if entity.money),
        )
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with no matching order, product, promotion, customer or supplier."""
    shop = Shop(spark, data_dir)
    tables = _read_landed_tables(
        shop, (*schemas.STREAMED_ENTITIES, *schemas.CATALOG_ENTITIES)
    )
    return keys.count_orphan_keys(
        tables | _read_exports(shop, (schemas.CUSTOMERS, schemas.SUPPLIERS))
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate or null dimension keys that the static load would write."""
    return keys.find_duplicate_dimension_keys(
        _read_exports(Shop(spark, data_dir), schemas.EXPORT_ENTITIES)
    )


def check_varchar_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count text values that exceed the length limit of their warehouse column."""
    shop = Shop(spark, data_dir)
    return keys.check_text_lengths(
        _read_landed_tables(shop, schemas.STREAMED_ENTITIES)
        | _read_exports(shop, keys.DIMENSION_EXPORTS.values())
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each incoming file against its entity's schema."""
    return files.validate_headers(Shop(spark, data_dir).csv_lines())


def static_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cast failures in each non-string export field."""
    return files.count_cast_failures(Shop(spark, data_dir).csv_lines())


def log_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log records that parsing would silently drop or corrupt, and return them with the reason."""
    table = ParquetStore(spark, new_scratch_dir(spark, "dead-letters")).table(
        DEAD_LETTERS
    )
    table.append(get_dead_letters(Shop(spark, data_dir).record_log()))
    return table.read().selectExpr(
        "seq_no",
        "arrived_at",
        "reason",
        "record_type",
        "coalesce(octet_length(payload), 0) AS payload_bytes",
    )


def log_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields that producers send, to find those that the declared schemas drop."""
    return arrivals.profile_field_drift(Shop(spark, data_dir).record_log())


def log_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic and peak minute of each partition key, to size the log and detect hot keys."""
    return arrivals.profile_partition_load(Shop(spark, data_dir).record_log())


def log_newest_records(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the latest records for each partition key as text, to inspect what producers write."""
    return arrivals.get_log_tail(Shop(spark, data_dir).record_log(), count)


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of amounts and statuses, with a row for each resend that changed an order."""
    return find_corrections(
        Shop(spark, data_dir).versions(schemas.ORDERS), schemas.ORDERS
    ).selectExpr(
        "order_id",
        "seq_no",
        "arrived_at",
        "changed_fields",
        "previous.order_status AS previous_status",
        "order_status",
        "previous.total_amount AS previous_amount",
        "total_amount",
    )


def count_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each landed table that come from restarts, producer retries and actual updates."""
    return arrivals.count_duplicates(
        _read_landed_tables(Shop(spark, data_dir), schemas.STREAMED_ENTITIES)
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag between orders and their child records, to show how long facts stay incomplete."""
    shop = Shop(spark, data_dir)
    return arrivals.profile_arrival_lag(
        shop.landed(schemas.ORDERS),
        _read_landed_tables(shop, schemas.ORDER_CHILD_ENTITIES),
    )


def _read_landed_tables(
    shop: Shop, entities: Iterable[Entity]
) -> dict[Entity, DataFrame]:
    return {entity: shop.landed(entity) for entity in entities}


def _read_exports(shop: Shop, entities: Iterable[Entity]) -> dict[Entity, DataFrame]:
    csv_lines = shop.csv_lines()
    return {
        entity: read_raw_export(csv_lines, entity).withColumnRenamed(
            "line_id", "seq_no"
        )
        for entity in entities
    }
