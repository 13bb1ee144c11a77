"""Entry points for trial runs of each batch job against the tables in `data_dir`.

A trial run writes to a new scratch directory under `spark.checkpoint.dir` and returns its output.
Production runs call the same jobs with persistent locations; see `tillworks.cli`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from tillworks import schemas
from tillworks.functions.measures import case_by_value
from tillworks.operators.joins import skew_safe_join
from tillworks.operators.overview import build_common_columns, build_record_overview
from tillworks.plans import (
    customer_history,
    dashboard,
    facts,
    publishing,
    reconciliation,
    static_load,
)
from tillworks.plans.calendar import extend_calendar
from tillworks.plans.daily import Locations, run_daily
from tillworks.reports.star import compute_quarterly_sales
from tillworks.session import new_scratch_dir
from tillworks.sinks.archive import RECORDS_PER_FILE, Archive
from tillworks.sinks.log import RECORD_LOG_WITH_SOURCE
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.record_log import parse_log, sent_value
from tillworks.sources.shop import Shop
from tillworks.streaming.landing import land_entities


def publish_feeds(
    spark: SparkSession, data_dir: str, max_records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Validate, publish and archive the six feeds, and return one row per envelope written to the log."""
    root = new_scratch_dir(spark, "publish")
    locations = Locations.under(spark, root)
    archive = Archive(spark, f"{root}/archive", max_records_per_file)
    publishing.publish_lines(
        Shop(spark, data_dir).csv_lines(), locations.log, archive, locations.quarantine
    )

    columns_by_feed = {
        feed.name: build_common_columns(feed, sent_value)
        for feed in schemas.FEED_ENTITIES
    }
    output_columns = [
        case_by_value(
            "record_type",
            {feed: columns[name] for feed, columns in columns_by_feed.items()},
        ).alias(name)
        for name in ("record_id", "order_id", "amount", "units", "time_text")
    ]
    published = parse_log(
        locations.log.read(RECORD_LOG_WITH_SOURCE), schemas.FEED_ENTITIES
    )
    return published.select(
        col("source_offset").alias("line_id"),
        "record_type",
        *output_columns,
        "partition_key",
    )


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed lines and return them with their rejection reasons for producers to fix."""
    quarantine = _create_scratch_store(spark, "quarantine")
    publishing.quarantine_lines(Shop(spark, data_dir).csv_lines(), quarantine)
    return (
        quarantine.table(publishing.QUARANTINED_LINES)
        .read()
        .select("line_id", "entity", "reason", "line_text")
    )


def replay_archive(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2025, 12, 16),
    last_day: dt.date = dt.date(2025, 12, 22),
) -> DataFrame:
    """Archive the feeds, replay a range of ingest dates into an empty log, and return the replayed records."""
    locations = Locations.under(spark, new_scratch_dir(spark, "replay"))
    publishing.archive_lines(Shop(spark, data_dir).csv_lines(), locations.archive)
    replayed = build_record_overview(
        publishing.replay(locations.archive, locations.log, first_day, last_day)
    )
    return replayed.select(
        "line_id",
        "record_type",
        "ingest_date",
        "record_id",
        "order_id",
        "amount",
        "units",
    )


def daily_run_feeds_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline end to end, from delivered CSV lines through the log to the order fact."""
    shop = Shop(spark, data_dir)
    locations = Locations.under(spark, new_scratch_dir(spark, "daily"))
    run_daily(shop.csv_lines(), locations, catalog=shop)
    return locations.warehouse.table(schemas.FACT_ORDERS).read()


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feeds to a log seeded by another producer, land it, and return control totals for every stage."""
    shop = Shop(spark, data_dir)
    locations = Locations.under(spark, new_scratch_dir(spark, "reconcile"))
    locations.log.publish(shop.record_log())
    publishing.publish_lines(
        shop.csv_lines(), locations.log, locations.archive, locations.quarantine
    )
    land_entities(locations.log.stream(), locations.landing, locations.checkpoint)
    reconciliation.reconcile(shop.csv_lines(), locations, earlier=shop.record_log())
    return locations.quarantine.table(reconciliation.CONTROL_TOTALS).read()


def load_static_data(
    spark: SparkSession, data_dir: str, run_date: dt.date | None = None
) -> DataFrame:
    """Run the full static load, staging under `run_date` (default: today), and return counts per target."""
    locations = Locations.under(spark, new_scratch_dir(spark, "static"))
    run_date = run_date or dt.datetime.now(dt.UTC).date()
    return static_load.StaticLoad(
        Shop(spark, data_dir).csv_lines(),
        locations.archive,
        locations.warehouse,
        run_date,
    ).run()


def load_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension from the exports, with one row per product record and supplier link."""
    return _load_dimension(spark, data_dir, static_load.PRODUCTS)


def load_dim_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supplier dimension from the exports, keeping only suppliers with a product link."""
    return _load_dimension(spark, data_dir, static_load.SUPPLIERS)


def load_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension from its export, preserving names and addresses verbatim."""
    return _load_dimension(spark, data_dir, static_load.CUSTOMERS)


def load_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version of each customer from the exports, with its validity date range."""
    warehouse = _create_scratch_store(spark, "warehouse")
    customer_history.update_customer_history(
        Shop(spark, data_dir).csv_lines(), warehouse
    )
    return warehouse.table(customer_history.CUSTOMER_HISTORY).read()


def load_dim_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the promotion dimension from its export, with decimal discounts and typed dates."""
    return _load_dimension(spark, data_dir, static_load.PROMOTIONS)


def stage_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the shipments export by ingest date and return each row with its partition path."""
    return _stage_export(spark, data_dir, static_load.SHIPMENTS)


def stage_product_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product-to-supplier links by ingest date and return each row with its partition path."""
    return _stage_export(spark, data_dir, static_load.PRODUCT_SUPPLIERS)


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension, covering every day from the earliest to the latest order date in any version."""
    return extend_calendar(
        _create_scratch_store(spark, "warehouse"),
        Shop(spark, data_dir).versions(schemas.ORDERS),
    )


def build_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact from the five landed order entities and load it into the warehouse."""
    warehouse = _create_scratch_store(spark, "warehouse")
    facts.rebuild_order_facts(
        facts.read_landed_order_records(Shop(spark, data_dir)), warehouse
    )
    return warehouse.table(schemas.FACT_ORDERS).read()


def warehouse_sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly sales from the loaded star schema, counting each order's total once."""
    warehouse = _create_scratch_store(spark, "warehouse")
    facts.rebuild_order_facts(
        facts.read_landed_order_records(Shop(spark, data_dir)), warehouse
    )
    return compute_quarterly_sales(
        warehouse.table(schemas.FACT_ORDERS).read(),
        warehouse.table(schemas.DIM_TIME).read(),
    )


def refresh_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact after an incremental update from the record log, with affected orders flagged `touched`."""
    shop = Shop(spark, data_dir)
    warehouse = _create_scratch_store(spark, "warehouse")
    has_order_id = col("order_id").isNotNull()
    landed = {
        entity: df.filter(has_order_id)
        for entity, df in facts.read_landed_order_records(shop).items()
    }
    facts.rebuild_order_facts(landed, warehouse)
    affected_orders = facts.apply_log(shop.record_log(), landed, warehouse).withColumn(
        "touched", lit(True)
    )
    return skew_safe_join(
        warehouse.table(schemas.FACT_ORDERS).read(), affected_orders, "order_id"
    ).fillna(False, "touched")


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics for all six dashboard visuals from one snapshot and store them in a single write."""
    shop = Shop(spark, data_dir)
    warehouse = _create_scratch_store(spark, "warehouse")
    dashboard.write_dashboard(shop.orders, shop.order_lines, shop.products, warehouse)
    return warehouse.table(dashboard.DASHBOARD).read()


def _create_scratch_store(spark: SparkSession, purpose: str) -> ParquetStore:
    return ParquetStore(spark, new_scratch_dir(spark, purpose))


def _load_dimension(
    spark: SparkSession, data_dir: str, target: static_load.LoadTarget
) -> DataFrame:
    locations = Locations.under(spark, new_scratch_dir(spark, target.name))
    loader = static_load.StaticLoad(
        Shop(spark, data_dir).csv_lines(),
        locations.archive,
        locations.warehouse,
        targets=[target],
    )
    loader.load(target)
    return loader.stored(target)


def _stage_export(
    spark: SparkSession, data_dir: str, target: static_load.LoadTarget
) -> DataFrame:
    locations = Locations.under(spark, new_scratch_dir(spark, target.name))
    static_load.StaticLoad(
        Shop(spark, data_dir).csv_lines(),
        locations.archive,
        locations.warehouse,
        targets=[target],
    ).load(target)
    partition_path = substring_index(
        substring_index("origin.file_path", "/", -5), "/", 4
    )
    return (
        locations.archive.of(target.staged)
        .read_with_origin()
        .select(*target.staged.columns, partition_path.alias("folder"))
    )
