"""Low-stock and recovery alerts per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillworks.operators.joins import KeySet
from tillworks.operators.ordered import max_before, with_running_aggregates
from tillworks.operators.ranking import get_latest_records
from tillworks.schemas import INVENTORY, TableSchema
from tillworks.session import materialize
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.record_log import read_entity
from tillworks.sources.shop import cast_to_schema
from tillworks.streaming.runner import AVAILABLE_NOW, Pace, run_stream

STOCK_ALERTS = TableSchema(
    "stock_alerts",
    {
        "seq_no": "bigint",
        "product_id": "string",
        "alert": "string",
        "stock_level": "int",
        "last_updated": "timestamp",
    },
)
_LAST_READINGS = TableSchema(
    "last_readings",
    {
        "seq_no": "bigint",
        "product_id": "string",
        "is_low": "boolean",
        "stock_level": "int",
        "last_updated": "timestamp",
    },
    key=("product_id",),
)


def raise_stock_alerts(
    log: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    low_below: int = 20,
) -> None:
    """Append an alert for each inventory reading that changes a product's low-stock status.

    Readings are processed in log order, so batches must arrive in `seq_no` order. A reading older
    than one already seen is ignored as stale. A product's initial status is not low.
    """
    alerts_table = store.table(STOCK_ALERTS)
    last_readings_table = store.table(_LAST_READINGS)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        readings_df = materialize(
            batch_df.dropna().withColumn("is_low", col("stock_level") < low_below)
        )
        previous_df = last_readings_table.read(KeySet(readings_df.select("product_id")))
        combined_df = previous_df.withColumn("is_new", lit(False)).unionByName(
            readings_df.withColumn("is_new", lit(True))
        )
        alerts_table.append(_detect_stock_transitions(combined_df), batch_label)
        latest_df = get_latest_records(
            combined_df, ["product_id"], by=["last_updated", "is_new", "seq_no"]
        )
        last_readings_table.upsert(latest_df.drop("is_new"), batch_label)

    stream_df = cast_to_schema(read_entity(log, INVENTORY), INVENTORY).drop(
        "inventory_id", "arrived_at"
    )
    run_stream(stream_df, process_batch, checkpoint, pace)


def _detect_stock_transitions(readings_df: DataFrame) -> DataFrame:
    """Detect status changes by comparing each reading with its newest predecessor, the last non-stale reading."""
    reading_struct = struct("last_updated", "is_new", "seq_no", "is_low")
    with_previous_df = with_running_aggregates(
        readings_df,
        ["product_id"],
        ["is_new", "seq_no"],
        newest=max_before(reading_struct),
    )
    is_fresh = col("newest").isNull() | (
        col("last_updated") >= col("newest.last_updated")
    )
    status_changed = col("is_low") != coalesce("newest.is_low", lit(False))
    return (
        with_previous_df.filter(col("is_new") & is_fresh & status_changed)
        .withColumn("alert", when(col("is_low"), "low").otherwise("recovered"))
        .select(*STOCK_ALERTS.columns)
    )
