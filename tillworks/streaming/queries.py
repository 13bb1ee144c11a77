"""One-off runs of each streaming job against the record log in `data_dir`.

Each run processes the whole log into a new directory under `spark.checkpoint.dir` and returns the
stored output. Production runs call the same jobs with persistent locations; see `tillworks.cli`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas
from tillworks.functions.measures import safe_divide
from tillworks.operators.overview import build_record_overview
from tillworks.plans.dashboard import DASHBOARD
from tillworks.plans.facts import (
    ORDER_FACT_ENTITIES,
    read_landed_order_records,
    bootstrap_order_tables,
)
from tillworks.schemas import TableSchema
from tillworks.session import new_scratch_dir
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.shop import Shop
from tillworks.streaming import dedup, monitoring, notices, orders, sales, stock
from tillworks.streaming.facts import stream_to_facts
from tillworks.streaming.landing import land_entities


def stream_land_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into seven typed tables and return an overview of all landed records."""
    landing_store, checkpoint = _create_scratch_store(spark)
    land_entities(Shop(spark, data_dir).record_stream(), landing_store, checkpoint)
    entity_dfs = {
        entity: landing_store.table(schemas.stored_schema(entity)).read()
        for entity in schemas.STREAMED_ENTITIES
    }
    overview_df = build_record_overview(entity_dfs)
    return overview_df.select(
        "seq_no", "record_type", *overview_df.drop("seq_no", "record_type").columns
    )


def stream_to_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table built by the main streaming job, which updates orders as records arrive."""
    store, checkpoint = _create_scratch_store(spark)
    log = Shop(spark, data_dir).record_stream()
    stream_to_facts(
        log,
        store,
        store,
        checkpoint,
        facts=[schemas.FACT_ORDERS],
        entities=ORDER_FACT_ENTITIES,
    )
    return store.table(schemas.FACT_ORDERS).read()


def merge_log_into_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's order records into the landed orders and return each order with its merge outcome."""
    shop, (store, checkpoint) = Shop(spark, data_dir), _create_scratch_store(spark)
    orders.seed_current_orders(shop.orders, store)
    orders.merge_orders(shop.record_stream(), store, checkpoint)
    return orders.get_merge_outcomes(store)


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log, dropping resent records and keeping corrections."""
    return _run_streaming_job(
        dedup.keep_distinct_records,
        Shop(spark, data_dir).record_stream(),
        dedup.DISTINCT_RECORDS,
    )


def stream_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, cancellations and revenue per order date, counting corrected orders once."""
    daily_totals_df = _run_streaming_job(
        sales.track_orders_by_day,
        Shop(spark, data_dir).record_stream(),
        sales.ORDERS_BY_DAY,
    )
    return daily_totals_df.withColumn(
        "avg_order_value", safe_divide("revenue", "order_count")
    )


def stream_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, units and revenue per product category, counting corrected order lines once."""
    shop = Shop(spark, data_dir)
    log = shop.record_stream()
    return _run_streaming_job(
        sales.track_revenue_by_category,
        log,
        sales.REVENUE_BY_CATEGORY,
        products=shop.products,
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by order count for 24-hour windows sliding every six hours."""
    return _run_streaming_job(
        sales.track_trending_products,
        Shop(spark, data_dir).record_stream(),
        sales.TRENDING_PRODUCTS,
    )


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each placed order to its first payment within a day, to identify unpaid orders."""
    return _run_streaming_job(
        orders.match_payments,
        Shop(spark, data_dir).record_stream(),
        orders.PAYMENT_MATCHES,
    )


def stream_order_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each order had all the records its facts require, or which are still missing."""
    return _run_streaming_job(
        orders.track_completeness,
        Shop(spark, data_dir).record_stream(),
        orders.ORDER_COMPLETENESS,
    )


def stream_order_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one customer notification each time an order is first reported shipped, delivered or canceled."""
    shop = Shop(spark, data_dir)
    return _run_streaming_job(
        notices.fill_outbox, _read_log_as_single_batch(shop), notices.NOTICES, shop=shop
    )


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, low_below: int = 20
) -> DataFrame:
    """Return an alert each time a product's streamed stock level drops below `low_below` or recovers."""
    log = _read_log_as_single_batch(Shop(spark, data_dir))
    return _run_streaming_job(
        stock.raise_stock_alerts, log, stock.STOCK_ALERTS, low_below=low_below
    )


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read, accepted and invalid record counts per entity and five-minute window, for monitoring."""
    return _run_streaming_job(
        monitoring.track_ingest_metrics,
        Shop(spark, data_dir).record_stream(),
        monitoring.INGEST_METRICS,
    )


def stream_feed_gaps(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Return each entity's activity sessions and the gaps between them, to detect outages."""
    log = Shop(spark, data_dir).record_stream()
    return _run_streaming_job(
        monitoring.track_activity,
        log,
        monitoring.ACTIVITY_STRETCHES,
        gap_minutes=gap_minutes,
    )


def _read_log_as_single_batch(shop: Shop) -> DataFrame:
    """Read the log as one micro-batch for jobs that rely on log order, as files may be written out of order."""
    return shop.record_stream(max_files_per_batch=None)


def _create_scratch_store(spark: SparkSession) -> tuple[ParquetStore, str]:
    scratch_dir = new_scratch_dir(spark, "stream")
    return ParquetStore(spark, f"{scratch_dir}/tables"), f"{scratch_dir}/checkpoint"


def _run_streaming_job(
    job: Callable[..., None],
    log: DataFrame,
    output_schema: TableSchema,
    **options: object,
) -> DataFrame:
    store, checkpoint = _create_scratch_store(log.sparkSession)
    job(log, store, checkpoint, **options)
    return store.table(output_schema).read()
