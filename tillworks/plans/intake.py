"""Ingest CSV deliveries and existing tables into a single store for jobs, checks and reports."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillworks.functions.values import convert
from tillworks.schemas import (
    CATALOG_ENTITIES,
    CSV_LINES,
    STREAMED_ENTITIES,
    Entity,
    stored_schema,
)
from tillworks.sinks.base import TableStore
from tillworks.sources.csv_drop import read_csv_drop
from tillworks.sources.exports import read_raw_export
from tillworks.sources.shop import Shop
from tillworks.steps import StepResult, run_all


class DeliveryChangedError(ValueError):
    """Raised when a file differs from the one already ingested with the same name and drop date."""


def take_delivery(folder: str, drop_date: dt.date, store: TableStore) -> DataFrame:
    """Ingest the lines of the CSV files in `folder` and return all stored lines for `drop_date`.

    Catalog exports are also appended to the catalog tables. Ingesting a delivery is idempotent.
    A changed file is rejected, since its lines would be mistaken for a retry.
    """
    table = store.table(CSV_LINES)
    lines = read_csv_drop(store.spark, folder, drop_date)
    date_filter = col("drop_date") == drop_date
    if not table.is_empty():
        _check_delivery_unchanged(lines, table.read().filter(date_filter))
    table.append_new_ids(lines, "line_id")
    stored_lines = table.read().filter(date_filter)

    def append_catalog_versions(entity: Entity) -> None:
        store.table(stored_schema(entity)).append_new_ids(
            parse_catalog_versions(stored_lines, entity), "seq_no"
        )

    run_all(
        store.spark,
        {
            entity.name: partial(append_catalog_versions, entity)
            for entity in CATALOG_ENTITIES
        },
    )
    return stored_lines


def parse_catalog_versions(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse the loadable lines of a catalog export into table rows. Later lines are newer versions."""
    column_types = stored_schema(entity).columns
    typed_columns = [
        convert(col(name), "string", column_types[name]).alias(name)
        for name in entity.columns
    ]
    return read_raw_export(lines, entity).select(
        col("line_id").alias("seq_no"), *typed_columns
    )


def import_history(shop: Shop, store: TableStore) -> list[StepResult]:
    """Deduplicate and copy a shop's landed and catalog tables as the initial load for the stream."""

    def copy_table(entity: Entity) -> None:
        # Range partitioning by `seq_no` also limits each task's rows to a few weeks, and so to a few files.
        deduplicated = shop.landed(entity).repartitionByRange("seq_no").distinct()
        store.table(stored_schema(entity)).append_new_ids(deduplicated, "seq_no")

    return run_all(
        store.spark,
        {
            entity.table: partial(copy_table, entity)
            for entity in (*STREAMED_ENTITIES, *CATALOG_ENTITIES)
        },
    )


def _check_delivery_unchanged(lines: DataFrame, stored_lines: DataFrame) -> None:
    content = struct("header_text", "line_text")
    matched = lines.join(
        stored_lines.select("line_id", content.alias("before")), "line_id"
    )
    if changed := matched.filter(content != col("before")).first():
        raise DeliveryChangedError(
            f"another {changed.entity}.csv was delivered on {changed.drop_date}; use a later day"
        )
