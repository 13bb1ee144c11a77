"""CLI command handlers. Their docstrings are used as help text; options are declared in `tillworks.cli`."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import typing
from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks import schemas
from tillworks.plans import (
    catalog,
    customer_history,
    intake,
    publishing,
    reconciliation,
)
from tillworks.plans.compaction import compact_days
from tillworks.plans.daily import Locations, build_publishing_steps, run_daily
from tillworks.plans.dashboard import write_dashboard
from tillworks.plans.static_load import PRODUCTS, TARGETS, StaticLoad
from tillworks.quality.scorecard import build_scorecard
from tillworks.registry import discover_queries
from tillworks.session import materialize, new_scratch_dir
from tillworks.sinks.archive import Archive
from tillworks.sinks.base import TableStore
from tillworks.sinks.database import Database
from tillworks.sinks.log import BrokerLog, RecordLog, ParquetLog
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.feeds import record_schema
from tillworks.sources.shop import Shop
from tillworks.steps import StepResult, RetryPolicy, run_all
from tillworks.streaming import (
    dedup,
    monitoring,
    notices,
    orders,
    producer,
    sales,
    stock,
)
from tillworks.streaming.facts import rebuild_from_landing, stream_to_facts
from tillworks.streaming.runner import AVAILABLE_NOW, Pace

# Maps each table supported by `track` to the streaming job that maintains it.
STREAMING_TABLE_JOBS = {
    dedup.DISTINCT_RECORDS.name: dedup.keep_distinct_records,
    orders.CURRENT_ORDERS.name: orders.merge_orders,
    orders.PAYMENT_MATCHES.name: orders.match_payments,
    orders.ORDER_COMPLETENESS.name: orders.track_completeness,
    notices.NOTICES.name: notices.fill_outbox,
    sales.ORDERS_BY_DAY.name: sales.track_orders_by_day,
    sales.REVENUE_BY_CATEGORY.name: sales.track_revenue_by_category,
    sales.TRENDING_PRODUCTS.name: sales.track_trending_products,
    stock.STOCK_ALERTS.name: stock.raise_stock_alerts,
    monitoring.INGEST_METRICS.name: monitoring.track_ingest_metrics,
    monitoring.ACTIVITY_STRETCHES.name: monitoring.track_activity,
}


class Invocation:
    """Job dependencies and settings built from a command's parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def at(self) -> Locations:
        options = self.options
        defaults = Locations.under(self.spark, self.options.root)
        return Locations(
            log=self._open_log(options.log or defaults.log.path),
            archive=Archive(
                self.spark,
                options.archive or defaults.archive.path,
                options.records_per_file,
            ),
            quarantine=defaults.quarantine,
            landing=(
                ParquetStore(self.spark, options.tables)
                if options.tables
                else defaults.landing
            ),
            checkpoint=options.checkpoint or defaults.checkpoint,
            warehouse=self._open_warehouse(
                options.warehouse or defaults.warehouse.path, defaults.quarantine
            ),
        )

    @property
    def shop(self) -> Shop:
        return Shop(self.spark, self.at.landing.path)

    @property
    def live(self) -> ParquetStore:
        return ParquetStore(self.spark, f"{self.options.root}/live")

    @property
    def folder_stores(self) -> list[ParquetStore]:
        stores = (self.at.landing, self.at.quarantine, self.live, self.at.warehouse)
        return [store for store in stores if isinstance(store, ParquetStore)]

    @property
    def retry(self) -> RetryPolicy:
        return RetryPolicy(self.options.retries, self.options.retry_seconds)

    @property
    def pace(self) -> Pace:
        options = self.options
        return (
            AVAILABLE_NOW
            if options.catch_up
            else Pace(options.trigger_seconds, options.run_seconds or None)
        )

    def take_delivery(self) -> DataFrame:
        return intake.take_delivery(
            self.options.csv, self.options.date, self.at.landing
        )

    def deliver(self, result_df: DataFrame) -> None:
        if self.options.output:
            result_df.write.parquet(self.options.output)
        else:
            result_df.show(self.options.rows, truncate=False)

    def _open_log(self, log_dir: str) -> RecordLog:
        if self.options.broker:
            return BrokerLog(self.spark, **_read_json(self.options.broker))
        return ParquetLog(self.spark, log_dir, self.options.files_per_batch)

    def _open_warehouse(self, warehouse_uri: str, quarantine: TableStore) -> TableStore:
        options = self.options
        table_names = dict(override.split("=", 1) for override in options.table_name)
        if not warehouse_uri.startswith("jdbc:"):
            return ParquetStore(self.spark, warehouse_uri, table_names=table_names)
        jdbc_properties = _read_json(options.connection) if options.connection else None
        return Database(
            self.spark,
            warehouse_uri,
            quarantine,
            jdbc_properties,
            options.jdbc_class,
            table_names,
            read_partitions=options.readers,
        )


def load_static(run: Invocation) -> None:
    """Stage the six static exports and load the four dimensions and the customer history."""
    locations = run.at
    lines_df = run.take_delivery()
    delivery_date = run.options.date
    # In production, always load the product dimension from the catalog tables, which now include this delivery.
    catalog.load_product_dimension(run.shop, locations.warehouse)
    StaticLoad(
        lines_df,
        locations.archive,
        locations.warehouse,
        delivery_date,
        only_staged=[PRODUCTS],
    ).run(run.retry).show()
    customer_history.update_customer_history(
        run.shop.csv_lines().filter(col("drop_date") >= delivery_date),
        locations.warehouse,
    )


def publish(run: Invocation) -> None:
    """Publish the shipments, publish and archive the valid lines of the six feeds, and quarantine the rest."""
    locations, lines_df = run.at, run.take_delivery()
    print_outcomes(run_all(run.spark, build_publishing_steps(lines_df, locations)))


def daily(run: Invocation) -> None:
    """Publish the feeds, consume the log and load both fact tables."""
    print_outcomes(run_daily(run.take_delivery(), run.at, run.shop, run.retry))


def merge_catalog(run: Invocation) -> None:
    """Upsert the products export into the warehouse's product catalog."""
    catalog_table = run.at.warehouse.table(catalog.PRODUCT_CATALOG)
    catalog.merge_products_export(run.take_delivery(), catalog_table).groupBy(
        "outcome"
    ).count().show()


def import_tables(run: Invocation) -> None:
    """Bootstrap a shop by importing landing and catalog tables from plain Parquet."""
    print_outcomes(
        intake.import_history(Shop(run.spark, run.options.folder), run.at.landing)
    )
    catalog.load_product_dimension(run.shop, run.at.warehouse)


def rebuild_facts(run: Invocation) -> None:
    """Fully rebuild both fact tables from the landing tables."""
    print_outcomes(rebuild_from_landing(run.at.landing, run.at.warehouse))


def dashboard(run: Invocation) -> None:
    """Recompute and overwrite the sales dashboard metrics."""
    write_dashboard(
        run.shop.orders, run.shop.order_lines, run.shop.products, run.at.warehouse
    )


def stream(run: Invocation) -> None:
    """Stream the log's seven entities into the landing tables and keep both fact tables up to date."""
    locations = run.at
    settings = {
        "write_interval_seconds": run.options.write_seconds,
        "with_dashboard": run.options.dashboard,
    }
    print_outcomes(
        stream_to_facts(
            locations.log.stream(),
            locations.landing,
            locations.warehouse,
            locations.checkpoint,
            run.pace,
            **settings,
        )
    )


def ingest(run: Invocation) -> None:
    """Consume an external producer's stream and assign each message a log position."""
    options = run.options
    if options.broker:
        raise SystemExit(
            "positions are given out by a log that is kept in a folder; leave --broker out"
        )
    messages_df = producer.read_messages(run.spark, **_read_json(options.source))
    checkpoint = (
        options.checkpoint or f"{options.root}/producer-checkpoints/{options.name}"
    )
    landing = run.at.landing if options.land else None
    producer.ingest_messages(
        messages_df, run.at.log, landing, checkpoint, run.pace, options.name
    )


def reconcile(run: Invocation) -> bool:
    """Reconcile the source data with each stage's output, and fail if a control total does not match."""
    is_balanced = reconciliation.reconcile(run.shop.csv_lines(), run.at)
    run.at.quarantine.table(reconciliation.CONTROL_TOTALS).read().orderBy(
        "entity"
    ).show()
    return is_balanced


def track(run: Invocation) -> None:
    """Stream from the log to keep one live table up to date."""
    table_name = run.options.table
    checkpoint = (
        run.options.checkpoint or f"{run.options.root}/live-checkpoints/{table_name}"
    )
    job_kwargs = {}
    if table_name == sales.REVENUE_BY_CATEGORY.name:
        job_kwargs["products"] = run.shop.products
    elif table_name == notices.NOTICES.name:
        # Records landed before the first run trigger no notifications, so this job may start before the tables exist.
        for schema in (
            *map(schemas.stored_schema, schemas.STREAMED_ENTITIES),
            schemas.CSV_LINES,
        ):
            run.at.landing.table(schema)
        job_kwargs["shop"] = run.shop
    STREAMING_TABLE_JOBS[table_name](
        run.at.log.stream(), run.live, checkpoint, run.pace, **job_kwargs
    )


def watch(run: Invocation) -> None:
    """Print the latest log records as they arrive."""
    monitoring.show_records(
        run.at.log.stream(),
        new_scratch_dir(run.spark, "watch"),
        run.pace,
        run.options.rows,
    )


def replay(run: Invocation) -> None:
    """Republish archived records for a range of ingest dates."""
    publishing.replay(
        run.at.archive, run.at.log, run.options.first_day, run.options.last_day
    )


def compact(run: Invocation) -> None:
    """Compact the small files in each daily archive partition."""
    archive_schemas = [
        *map(record_schema, schemas.FEED_ENTITIES),
        *[target.staged for target in TARGETS],
    ]
    steps = {
        schema.name: partial(
            compact_days, run.at.archive.of(schema), run.options.file_bytes
        )
        for schema in archive_schemas
    }
    print_outcomes(run_all(run.spark, steps))


def superseded(run: Invocation) -> None:
    """List the table directories that are no longer needed. Nothing is deleted."""
    for store in run.folder_stores:
        for table in store.tables():
            for path in table.superseded_paths():
                print(path)


def check(run: Invocation) -> bool:
    """Check the business rules, and fail if any rule's violation rate exceeds the threshold."""
    scorecard_df = materialize(build_scorecard(run.shop, run.options.tolerated_share))
    scorecard_df.orderBy("rule_name").show()
    return scorecard_df.filter("NOT passes").isEmpty()


def sql(run: Invocation) -> None:
    """Run Spark SQL on the Parquet-backed landing, quarantine, live and warehouse tables."""
    for store in run.folder_stores:
        store.register_views()
    run.deliver(run.spark.sql(run.options.statement))


def query(run: Invocation) -> None:
    """Run a built-in report, check or model on the tables."""
    query_fn = discover_queries()[run.options.name]
    type_hints = typing.get_type_hints(query_fn)
    raw_params = dict(setting.split("=", 1) for setting in run.options.set)
    if unknown := sorted(raw_params.keys() - type_hints.keys()):
        raise SystemExit(f"{run.options.name} has no parameter {', '.join(unknown)}")
    params = {
        name: _parse_parameter(raw_value, type_hints[name])
        for name, raw_value in raw_params.items()
    }
    run.deliver(query_fn(run.spark, run.at.landing.path, **params))


def print_outcomes(results: Iterable[StepResult]) -> None:
    for result in results:
        print(
            f"{result.step:24}{result.status:9}{result.attempts} attempt(s), {result.seconds:.1f} s"
        )


def _parse_parameter(raw_value: str, type_hint: type) -> object:
    """Parse a string into the annotated type. Sequences are comma-separated."""
    if typing.get_origin(type_hint) is Sequence:
        return raw_value.split(",")
    target_type, *_ = typing.get_args(type_hint) or [type_hint]
    return (
        dt.date.fromisoformat(raw_value)
        if target_type is dt.date
        else target_type(raw_value)
    )


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))
