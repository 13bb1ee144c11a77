"""The static load: type the six exports, stage them as Parquet and load four dimensions."""

from __future__ import annotations

import datetime as dt
import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks import schemas
from tillworks.functions.measures import sum_counts
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.operators.joins import skew_safe_join
from tillworks.quality.files import count_cast_failures
from tillworks.schemas import Entity, TableSchema
from tillworks.session import materialize
from tillworks.sinks.archive import Archive
from tillworks.sinks.base import TableStore
from tillworks.sources.exports import count_export_lines, read_export
from tillworks.steps import NO_RETRY, RetryPolicy, run_all

logger = logging.getLogger(__name__)


def products_with_suppliers(products: DataFrame, links: DataFrame) -> DataFrame:
    """Each product row once per link to a supplier, or once with a null supplier."""
    links = links.select("product_id", "supplier_id")
    # Unlike an outer join, an inner one can be split on whichever side a hot product is.
    linked = skew_safe_join(products, links, "product_id", "inner")
    unlinked = skew_safe_join(
        products, links.select("product_id").distinct(), "product_id", "left_anti"
    )
    return union_all([linked, unlinked])


def active_suppliers(suppliers: DataFrame, links: DataFrame) -> DataFrame:
    """The supplier rows that at least one link names."""
    return skew_safe_join(
        suppliers, links.select("supplier_id").distinct(), "supplier_id", "left_semi"
    )


@dataclass(frozen=True)
class LoadTarget:
    """What the load makes of one export: staged files and, for most, a warehouse dimension.

    A target with `with_links` also needs the product_suppliers export, and is built from both.
    """

    export: Entity
    dimension: TableSchema | None = None
    with_links: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        return self.dimension.name if self.dimension else self.export.name

    @property
    def needs(self) -> list[Entity]:
        return (
            [self.export, schemas.PRODUCT_SUPPLIERS]
            if self.with_links
            else [self.export]
        )

    @property
    def staged(self) -> TableSchema:
        if self.dimension:
            return replace(self.dimension, name=self.export.name)
        return TableSchema(
            self.export.name, {field.column: field.type for field in self.export.fields}
        )

    def build(self, lines: DataFrame) -> DataFrame:
        exports = [read_export(lines, entity) for entity in self.needs]
        # A join reads its sides more than once, and they should be parsed only once.
        rows = (
            self.with_links(*map(materialize, exports))
            if self.with_links
            else exports[0]
        )
        return rows.select(*self.staged.columns, "ingest_date")


SHIPMENTS = LoadTarget(schemas.SHIPMENTS)
PRODUCT_SUPPLIERS = LoadTarget(schemas.PRODUCT_SUPPLIERS)
PRODUCTS = LoadTarget(schemas.PRODUCTS, schemas.DIM_PRODUCTS, products_with_suppliers)
SUPPLIERS = LoadTarget(schemas.SUPPLIERS, schemas.DIM_SUPPLIERS, active_suppliers)
CUSTOMERS = LoadTarget(schemas.CUSTOMERS, schemas.DIM_CUSTOMERS)
PROMOTIONS = LoadTarget(schemas.PROMOTIONS, schemas.DIM_PROMOTIONS)
TARGETS = (SHIPMENTS, PRODUCT_SUPPLIERS, PRODUCTS, SUPPLIERS, CUSTOMERS, PROMOTIONS)


class StaticLoad:
    """One load of the exports among `lines`.

    Rows are staged under `run_date`, or without one under the day their file was delivered.
    Staging a day again replaces that day, and dimensions take only rows they do not hold yet.
    Targets that are `only_staged` leave their dimension to another job.
    """

    def __init__(
        self,
        lines: DataFrame,
        staging: Archive,
        warehouse: TableStore,
        run_date: dt.date | None = None,
        targets: Sequence[LoadTarget] = TARGETS,
        only_staged: Sequence[LoadTarget] = (),
    ):
        self._lines = lines
        self._staging = staging
        self._warehouse = warehouse
        self._run_date = run_date
        self._targets = targets
        self._only_staged = only_staged
        needed = [
            entity
            for entity in schemas.EXPORT_ENTITIES
            if any(entity in target.needs for target in targets)
        ]
        counts = count_export_lines(lines, needed).collect()
        self._loadable = Counter({row.entity: row.source_lines for row in counts})
        self._refused = Counter({row.entity: row.refused_lines for row in counts})

    def run(self, retry: RetryPolicy = NO_RETRY) -> DataFrame:
        """Load all targets and return the `report`. A failure is raised after the others are loaded."""
        for schema in schemas.STAR_SCHEMA:
            self._warehouse.table(schema)
        steps = {target.name: partial(self.load, target) for target in self._targets}
        run_all(
            self._lines.sparkSession,
            {**steps, "check casts": self._log_failed_casts},
            retry,
        )
        return self.report()

    def load(self, target: LoadTarget) -> bool:
        """Stage one target and load its dimension from the staged files; False if it has no input."""
        if refused := self._refused[target.export.name]:
            logger.warning(
                "%s: refused %d lines whose file lacks a declared column",
                target.export.name,
                refused,
            )
        if not self._has_input(target):
            logger.warning(
                "%s is skipped: an export that it needs is missing", target.name
            )
            return False
        rows = target.build(self._lines)
        if self._run_date:
            rows = rows.withColumn("ingest_date", lit(self._run_date))
        folders = self._staging.of(target.staged)
        days = folders.replace_days(rows)
        if target.dimension and target not in self._only_staged:
            self._warehouse.table(target.dimension).append_missing(
                folders.read(days).drop("ingest_date")
            )
        return True

    def stored(self, target: LoadTarget) -> DataFrame:
        """What the target holds now: its dimension, or else its staged rows."""
        if target.dimension:
            return self._warehouse.table(target.dimension).read()
        days = [self._run_date] if self._run_date else None
        return self._staging.of(target.staged).read(days).drop("ingest_date")

    def report(self) -> DataFrame:
        """Per target, the lines that its export offered and the rows and null cells now stored."""
        counts = ("source_lines", "refused_lines", "written_rows", "null_cells")
        offered = create_literal_df(
            self._lines.sparkSession,
            {"target_name": "string", **dict.fromkeys(counts, "bigint")},
            [
                (
                    target.name,
                    self._loadable[target.export.name],
                    self._refused[target.export.name],
                    0,
                    0,
                )
                for target in self._targets
            ],
        )
        written = [
            self.stored(target).select(
                lit(target.name).alias("target_name"),
                lit(1).alias("written_rows"),
                sum(
                    col(name).isNull().cast("int") for name in target.staged.columns
                ).alias("null_cells"),
            )
            for target in self._targets
            if self._has_input(target)
        ]
        sums = [sum_counts(name).alias(name) for name in counts]
        return union_all([offered, *written]).groupBy("target_name").agg(*sums)

    def _has_input(self, target: LoadTarget) -> bool:
        return all(self._loadable[entity.name] for entity in target.needs)

    def _log_failed_casts(self) -> None:
        for row in (
            count_cast_failures(self._lines).filter(col("failed_values") > 0).collect()
        ):
            logger.warning(
                "%s.%s: %d values failed to take their type and are null, the first in line %d",
                row.entity,
                row.field_name,
                row.failed_values,
                row.first_failed_line_id,
            )
