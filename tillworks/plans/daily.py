"""The daily pipeline: publish the feeds, consume the log, and load both fact tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.catalog import load_product_dimension
from tillworks.plans.publishing import publish_lines, publish_shipments
from tillworks.schemas import RECORD_LOG, STAR_SCHEMA
from tillworks.sinks.archive import Archive
from tillworks.sinks.base import TableStore
from tillworks.sinks.log import RecordLog, ParquetLog
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.shop import Shop
from tillworks.steps import (
    StepResult,
    RetryPolicy,
    Step,
    raise_on_failure,
    run_concurrently,
    run_step,
)
from tillworks.streaming.facts import catch_up_inventory_facts, catch_up_order_facts
from tillworks.streaming.landing import land_entities

RETRY_ONCE = RetryPolicy(times=1)


@dataclass(frozen=True)
class Locations:
    """Storage locations that persist between daily runs."""

    log: RecordLog
    archive: Archive
    quarantine: ParquetStore
    landing: ParquetStore
    checkpoint: str
    warehouse: TableStore

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, warehouse: TableStore | None = None
    ) -> Locations:
        """Build the default layout under `root`, including the warehouse unless one is provided.

        The log is stored alongside the landing tables, so `<root>/tables` can be read as a `Shop`.
        """
        return cls(
            log=ParquetLog(spark, f"{root}/tables/{RECORD_LOG.name}"),
            archive=Archive(spark, f"{root}/archive"),
            quarantine=ParquetStore(spark, f"{root}/quarantine"),
            landing=ParquetStore(spark, f"{root}/tables"),
            checkpoint=f"{root}/checkpoint",
            warehouse=warehouse or ParquetStore(spark, f"{root}/warehouse"),
        )


def build_publishing_steps(lines: DataFrame, locations: Locations) -> dict[str, Step]:
    """Build the independent steps that publish a delivery to the log."""
    return {
        "publish feeds": lambda: publish_lines(
            lines, locations.log, locations.archive, locations.quarantine
        ),
        "publish shipments": lambda: publish_shipments(lines, locations.log),
    }


def run_daily(
    lines: DataFrame,
    locations: Locations,
    catalog: Shop | None = None,
    retry_policy: RetryPolicy = RETRY_ONCE,
) -> list[StepResult]:
    """Run the pipeline from delivered CSV lines to the fact tables, and return the result of each step.

    Every step resumes where it stopped, so retries and reruns are idempotent. The two fact tables load
    independently; if a step fails after its retries, `StepsFailed` is raised with all results. If
    `catalog` is provided, the product dimension is updated before stock readings are loaded.
    """

    def create_tables() -> None:
        for schema in STAR_SCHEMA:
            locations.warehouse.table(schema)

    def load_inventory() -> bool:
        if catalog:
            load_product_dimension(catalog, locations.warehouse)
        return catch_up_inventory_facts(locations.landing, locations.warehouse)

    landing_steps = {
        "consume log": lambda: land_entities(
            locations.log.stream(), locations.landing, locations.checkpoint
        )
    }
    fact_steps = {
        "fact_orders": lambda: catch_up_order_facts(
            locations.landing, locations.warehouse
        ),
        "fact_inventory": load_inventory,
    }

    spark, results = lines.sparkSession, []
    for required_steps in (build_publishing_steps(lines, locations), landing_steps):
        results = raise_on_failure(
            results + run_concurrently(spark, required_steps, retry_policy)
        )
    # Failure to create a table must not block fact loads that do not depend on it.
    results.append(run_step("create tables", create_tables, retry_policy))
    return raise_on_failure(results + run_concurrently(spark, fact_steps, retry_policy))
