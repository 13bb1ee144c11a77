"""Monitor the record log for ingest volume, invalid records and producer inactivity."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lit,
    make_dt_interval,
    octet_length,
    timestamp_seconds,
    when,
)

from tillworks.functions.measures import sum_counts
from tillworks.functions.values import time_bucket
from tillworks.operators.joins import KeySet
from tillworks.quality.arrivals import get_log_tail
from tillworks.schemas import STREAMED_ENTITIES, TableSchema
from tillworks.session import materialize
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.record_log import (
    get_dead_letter_reason,
    is_entity_record,
    parse_log,
)
from tillworks.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_METRIC_COLUMNS = (
    "records_read",
    "records_accepted",
    "records_faulty",
    "payload_bytes",
)
INGEST_METRICS = TableSchema(
    "ingest_metrics",
    {
        "window_start": "timestamp",
        "entity": "string",
        **dict.fromkeys(_METRIC_COLUMNS, "bigint"),
    },
    key=("window_start", "entity"),
)
INGEST_BATCHES = TableSchema(
    "ingest_batches",
    {
        "batch": "string",
        "finished_at": "timestamp",
        "rows_read": "bigint",
        "duration_seconds": "double",
    },
)
ACTIVITY_STRETCHES = TableSchema(
    "activity_stretches",
    {
        "record_type": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "record_count": "bigint",
        "silent_since": "timestamp",
    },
)


def compute_ingest_metrics(log: DataFrame, window_minutes: int) -> DataFrame:
    """Count read, accepted and invalid rows per arrival window and entity. Unknown types count as "other"."""
    window_seconds = window_minutes * 60
    validated_df = parse_log(log).select(
        timestamp_seconds(
            time_bucket("arrived_at", window_seconds) * window_seconds
        ).alias("window_start"),
        when(is_entity_record(STREAMED_ENTITIES), col("record_type"))
        .otherwise("other")
        .alias("entity"),
        get_dead_letter_reason().alias("reason"),
        octet_length("payload").alias("bytes"),
    )
    return validated_df.groupBy("window_start", "entity").agg(
        count("*").alias("records_read"),
        (count("*") - count("reason")).alias("records_accepted"),
        count("reason").alias("records_faulty"),
        sum_counts("bytes").alias("payload_bytes"),
    )


def track_ingest_metrics(
    log: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    window_minutes: int = 5,
) -> None:
    """Add each batch's counts to the window totals, with no late-data cutoff, and record per-batch statistics."""
    metrics_table = store.table(INGEST_METRICS)
    batches_table = store.table(INGEST_BATCHES)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        start_time = time.monotonic()
        batch_metrics_df = materialize(compute_ingest_metrics(batch_df, window_minutes))
        existing_df = metrics_table.read(
            KeySet(batch_metrics_df.select(*INGEST_METRICS.key))
        )
        grouped = batch_metrics_df.unionByName(existing_df).groupBy(*INGEST_METRICS.key)
        metrics_table.upsert(
            grouped.agg(*[F.sum(name).alias(name) for name in _METRIC_COLUMNS]), label
        )
        batch_stats_df = batch_metrics_df.agg(
            lit(label).alias("batch"),
            timestamp_seconds(lit(time.time())).alias("finished_at"),
            sum_counts("records_read").alias("rows_read"),
            lit(time.monotonic() - start_time).alias("duration_seconds"),
        )
        batches_table.append(batch_stats_df, label)

    run_stream(log, process_batch, checkpoint, pace)


def track_activity(
    log: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 30,
) -> None:
    """Sessionize each entity's arrivals, starting a new session after more than `gap_minutes` of inactivity.

    A gap that long cannot fall within a time bucket of `gap_minutes`, so the state only needs the first
    and last arrival per bucket. State grows with elapsed time rather than record volume, and a late record
    can still merge two sessions.
    """
    slots_df = (
        parse_log(log, entities=[])
        .filter(is_entity_record(STREAMED_ENTITIES))
        .groupBy(
            "record_type", time_bucket("arrived_at", gap_minutes * 60).alias("slot")
        )
        .agg(
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
            count("*").alias("records"),
        )
    )
    table = store.table(ACTIVITY_STRETCHES)

    def process_batch(all_slots_df: DataFrame, label: str) -> None:
        table.replace(
            _sessionize_slots(all_slots_df, make_dt_interval(mins=lit(gap_minutes))),
            label,
        )

    run_stream(slots_df, process_batch, checkpoint, pace, output_mode="complete")


def _sessionize_slots(slots_df: DataFrame, gap: Column) -> DataFrame:
    window_spec = Window.partitionBy("record_type").orderBy("slot")
    prev_arrival = lag("last").over(window_spec)
    with_gaps_df = slots_df.withColumn(
        "silence_from", when(col("first") > prev_arrival + gap, prev_arrival)
    )
    return (
        with_gaps_df.withColumn("silent_since", F.max("silence_from").over(window_spec))
        .groupBy("record_type", "silent_since")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("records").alias("record_count"),
        )
    )


def show_records(
    log: DataFrame,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    rows_per_batch: int = 20,
) -> None:
    """Print the latest records of each batch to inspect a live log."""

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        latest_df = get_log_tail(batch_df, rows_per_batch).drop("rank_no")
        latest_df.orderBy(desc("seq_no")).show(rows_per_batch, truncate=False)

    run_stream(log, process_batch, checkpoint, pace)
