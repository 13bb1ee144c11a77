"""Incrementally load the fact tables from the record log.

An order's records can arrive out of order and weeks apart, so a stream-stream join would have to
keep all of them in state. Instead they are landed first, and each fact table is loaded incrementally
from the landing tables. Each write's label records the table versions read (a high-water mark), so
data and progress commit atomically, and a failed load simply has more to read on the next run.

Landing tables are partitioned by week and sorted by order id, and `order_weeks` indexes the weeks in which
each order has records. Updating an order reads only those partitions and the Parquet pages that contain it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate, repeat

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.functions.values import epoch_week
from tillworks.operators import joins
from tillworks.operators.frames import union_all
from tillworks.operators.joins import KeySet
from tillworks.plans.dashboard import DASHBOARD, store_dashboard_of_warehouse
from tillworks.plans.facts import (
    ORDER_FACT_ENTITIES,
    OrderRecords,
    load_inventory_facts,
    rebuild_inventory_facts,
    rebuild_order_facts,
    revise_order_facts,
    upsert_order_lines,
    with_historical_records,
)
from tillworks.schemas import (
    FACT_INVENTORY,
    FACT_ORDER_LINES,
    FACT_ORDERS,
    INVENTORY,
    ORDER_DETAILS,
    ORDERS,
    STREAMED_ENTITIES,
    Entity,
    TableSchema,
    stored_schema,
)
from tillworks.session import materialize
from tillworks.sinks.base import TableStore, Table
from tillworks.sinks.parquet import ParquetStore
from tillworks.steps import (
    StepResult,
    raise_on_failure,
    run_all,
    run_concurrently,
    run_step,
)
from tillworks.streaming.landing import land_batch
from tillworks.streaming.runner import AVAILABLE_NOW, PeriodicTask, Pace, run_stream

WRITE_INTERVAL_SECONDS = 300

ORDER_WEEKS = TableSchema(
    "order_weeks",
    {"order_id": "string", "arrival_week": "int"},
    looked_up_by="order_id",
)

_WATERMARK_LABEL_PREFIX = "landed_"


class _LandingSnapshot:
    """A snapshot of the given entities' landing tables, pinned to their current versions."""

    def __init__(self, landing: ParquetStore, entities: Sequence[Entity]):
        self._tables = {
            entity: landing.table(stored_schema(entity)) for entity in entities
        }
        self._newest = {
            entity: table.version() for entity, table in self._tables.items()
        }
        # The random component lets a rebuild write at a watermark that has already been committed.
        self.label = "-".join(
            [
                _WATERMARK_LABEL_PREFIX + uuid.uuid4().hex[:8],
                *map(str, self._newest.values()),
            ]
        )

    def records(
        self, keys: KeySet | None = None, weeks: Sequence[int] | None = None
    ) -> dict[Entity, DataFrame]:
        return {
            entity: table.read(keys, self._newest[entity], weeks)
            for entity, table in self._tables.items()
        }

    def unread_by(self, target: Table) -> dict[Entity, DataFrame]:
        """Return the records landed since the target's watermark, omitting entities with no new records."""
        watermark = target.last_label(_WATERMARK_LABEL_PREFIX)
        loaded_versions = dict(
            zip(
                self._tables,
                map(int, watermark.split("-")[1:]) if watermark else repeat(0),
            )
        )
        if any(
            loaded_versions[entity] > self._newest[entity] for entity in loaded_versions
        ):
            raise ValueError(
                f"{target.schema.name} was loaded from other landed tables; rebuild it"
            )
        return {
            entity: table.read_appended(loaded_versions[entity], self._newest[entity])
            for entity, table in self._tables.items()
            if loaded_versions[entity] < self._newest[entity]
        }


def catch_up_order_facts(
    landing: ParquetStore, warehouse: TableStore, earlier: OrderRecords | None = None
) -> bool:
    """Update the facts for orders affected by newly landed records. Returns whether anything was written.

    Args:
        earlier: historical rows that predate the stream and are in the fact table but not the landing tables.
    """
    snapshot = _LandingSnapshot(landing, ORDER_FACT_ENTITIES)
    fact_table = warehouse.table(FACT_ORDERS)
    if not (new_records := snapshot.unread_by(fact_table)):
        return False
    week_index = landing.table(ORDER_WEEKS)

    def update_week_index() -> None:
        if unindexed_records := snapshot.unread_by(week_index):
            week_index.append(_mentions(unindexed_records).distinct(), snapshot.label)

    if earlier is None and fact_table.last_label(_WATERMARK_LABEL_PREFIX) is None:
        full_load = partial(
            revise_order_facts, snapshot.records(), warehouse, snapshot.label
        )
        return (
            run_all(
                landing.spark,
                {"first load": full_load, ORDER_WEEKS.name: update_week_index},
            )[0].status
            == "done"
        )

    update_week_index()
    affected_keys = KeySet(_mentions(new_records).select("order_id"))
    records = _read_order_histories(
        snapshot, affected_keys, materialize(week_index.read(affected_keys).distinct())
    )
    return revise_order_facts(
        (
            with_historical_records(records, earlier, affected_keys)
            if earlier
            else records
        ),
        warehouse,
        snapshot.label,
    )


def _mentions(records: Mapping[Entity, DataFrame]) -> DataFrame:
    week = epoch_week("arrived_at").alias("arrival_week")
    return union_all(df.select("order_id", week) for df in records.values())


def _read_order_histories(
    snapshot: _LandingSnapshot, affected_keys: KeySet, order_weeks_df: DataFrame
) -> OrderRecords:
    """Read all landed records for the affected orders from the partitions listed in `order_weeks_df`.

    Partitions with few affected orders are filtered on just those ids, so predicate pushdown
    still applies even if the batch as a whole exceeds the key limit.
    """
    week_counts = sorted(
        order_weeks_df.groupBy("arrival_week").count().collect(),
        key=lambda row: row["count"],
    )
    weeks = [week for week, _ in week_counts]
    num_sparse = sum(
        total <= joins.MAX_PUSHED_KEYS
        for total in accumulate(count for _, count in week_counts)
    )
    scans = [snapshot.records(affected_keys, weeks)]
    if 0 < num_sparse < len(weeks):
        sparse_keys = KeySet(
            order_weeks_df.filter(col("arrival_week").isin(weeks[:num_sparse])).select(
                "order_id"
            )
        )
        scans = [
            snapshot.records(sparse_keys, weeks[:num_sparse]),
            snapshot.records(affected_keys, weeks[num_sparse:]),
        ]
    records = {
        entity: union_all(scan[entity] for scan in scans)
        for entity in ORDER_FACT_ENTITIES
    }
    return records | {ORDERS: materialize(records[ORDERS])}


def catch_up_order_lines(landing: ParquetStore, warehouse: TableStore) -> bool:
    """Upsert the newly landed order lines. Returns whether anything was written."""
    snapshot = _LandingSnapshot(landing, [ORDER_DETAILS])
    new_records = snapshot.unread_by(warehouse.table(FACT_ORDER_LINES))
    return bool(new_records) and upsert_order_lines(
        new_records[ORDER_DETAILS], warehouse, snapshot.label
    )


def catch_up_inventory_facts(landing: ParquetStore, warehouse: TableStore) -> bool:
    """Append the newly landed inventory records. Returns whether anything was written."""
    snapshot = _LandingSnapshot(landing, [INVENTORY])
    new_records = snapshot.unread_by(warehouse.table(FACT_INVENTORY))
    return bool(new_records) and load_inventory_facts(
        new_records[INVENTORY], warehouse, snapshot.label
    )


def rebuild_from_landing(
    landing: ParquetStore, warehouse: TableStore
) -> list[StepResult]:
    """Rebuild the order and inventory facts from all landed records. Incremental loads resume from there."""

    def rebuild_orders() -> bool:
        snapshot = _LandingSnapshot(landing, ORDER_FACT_ENTITIES)
        return rebuild_order_facts(snapshot.records(), warehouse, snapshot.label)

    def rebuild_inventory() -> bool:
        snapshot = _LandingSnapshot(landing, [INVENTORY])
        return rebuild_inventory_facts(
            snapshot.records()[INVENTORY], warehouse, snapshot.label
        )

    return run_all(
        landing.spark,
        {FACT_ORDERS.name: rebuild_orders, FACT_INVENTORY.name: rebuild_inventory},
    )


def stream_to_facts(
    log: DataFrame,
    landing: ParquetStore,
    warehouse: TableStore,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    facts: Sequence[TableSchema] = (FACT_ORDERS, FACT_INVENTORY),
    entities: Sequence[Entity] = STREAMED_ENTITIES,
    write_interval_seconds: float = WRITE_INTERVAL_SECONDS,
    earlier: OrderRecords | None = None,
    with_dashboard: bool = False,
) -> list[StepResult]:
    """Land `entities` from a streaming log and incrementally load the tables in `facts`.

    Fact tables are loaded once per write interval while landing continues, and again when the stream ends.
    A failed load stops neither the stream nor the other loads. It is retried at the next interval, and only
    failures in the final load are raised.

    Args:
        earlier: historical rows loaded by `plans.facts.bootstrap_order_tables`. Streamed records take precedence.
        with_dashboard: also load the order lines, and refresh the dashboard whenever both order fact loads succeed.
    """
    loaders = {
        FACT_ORDERS.name: partial(catch_up_order_facts, earlier=earlier),
        FACT_ORDER_LINES.name: catch_up_order_lines,
        FACT_INVENTORY.name: catch_up_inventory_facts,
    }
    dashboard_tables = (
        [FACT_ORDERS.name, FACT_ORDER_LINES.name] if with_dashboard else []
    )
    written_tables = set()

    def load_fact(name: str) -> bool:
        if loaders[name](landing, warehouse):
            written_tables.add(name)
        return name in written_tables

    def refresh_warehouse() -> list[StepResult]:
        table_names = [*[fact.name for fact in facts], *dashboard_tables]
        results = run_concurrently(
            landing.spark, {name: partial(load_fact, name) for name in table_names}
        )
        if with_dashboard and not any(
            result.error for result in results if result.step in dashboard_tables
        ):
            results.append(
                run_step(
                    DASHBOARD.name, partial(store_dashboard_of_warehouse, warehouse)
                )
            )
        return results

    for entity in entities:
        landing.table(stored_schema(entity))
    refresh_task = PeriodicTask(refresh_warehouse, write_interval_seconds)
    run_stream(
        log,
        partial(land_batch, landing, entities=entities),
        checkpoint,
        pace,
        chore=refresh_task,
    )
    return raise_on_failure(refresh_warehouse())
