"""Ingest a producer stream whose messages are ordered only within a shard and have no log sequence number."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tillworks.operators.joins import (
    IdConflictError,
    filter_new_rows,
    check_id_conflicts,
)
from tillworks.operators.ordered import max_before, sum_before, with_running_aggregates
from tillworks.session import materialize
from tillworks.sinks.log import RECORD_LOG_WITH_SOURCE, ParquetLog
from tillworks.sinks.parquet import ParquetStore
from tillworks.streaming.landing import land_entities
from tillworks.streaming.runner import AVAILABLE_NOW, PeriodicTask, Pace, run_stream

MESSAGE_COLUMNS = {
    "partition_key": "string",
    "shard_offset": "bigint",
    "arrived_at": "timestamp",
    "payload": "binary",
}

_SHARD_KEY = ["source", "partition_key"]


def read_messages(
    spark: SparkSession,
    connector: str,
    options: Mapping[str, str],
    from_message: Mapping[str, str],
) -> DataFrame:
    """Read a message stream from any connector.

    `from_message` maps each of the `MESSAGE_COLUMNS` to a SQL expression over the source columns.
    """
    messages_df = spark.readStream.format(connector).options(**options).load()
    columns = [
        expr(from_message[name]).cast(data_type).alias(name)
        for name, data_type in MESSAGE_COLUMNS.items()
    ]
    return messages_df.select(*columns)


def ingest_messages(
    messages_df: DataFrame,
    log: ParquetLog,
    landing: ParquetStore | None,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    producer: str = "producer",
) -> None:
    """Append each streamed message to the log exactly once, and land the log's records.

    Pass `landing=None` if another job lands the records.
    """

    def land_records() -> None:
        if landing:
            land_entities(log.stream(), landing, f"{checkpoint}/landing")

    with_source_df = messages_df.withColumnRenamed(
        "shard_offset", "source_offset"
    ).withColumn("source", lit(producer))
    landing_task = (
        PeriodicTask(land_records, pace.trigger_seconds)
        if pace.trigger_seconds
        else None
    )
    run_stream(
        with_source_df,
        partial(_append_batch_to_log, log),
        f"{checkpoint}/messages",
        pace,
        chore=landing_task,
    )
    land_records()


def _append_batch_to_log(log: ParquetLog, batch: DataFrame, _label: str) -> None:
    """Append the batch's new messages to the log.

    Deduplicating by shard and offset makes retries and replays idempotent without the label.
    New messages get the next sequence numbers, ordered by the running maximum of `arrived_at` in their
    shard. This preserves the order within a shard even if its clock moved backwards.
    """
    message_key = [*_SHARD_KEY, "source_offset"]
    existing_df = log.read(RECORD_LOG_WITH_SOURCE)
    messages_df = materialize(
        batch.groupBy(*message_key, "payload").agg(
            F.min("arrived_at").alias("arrived_at")
        )
    )
    if (
        conflict := messages_df.groupBy(*message_key)
        .count()
        .filter("count > 1")
        .select(*message_key)
        .first()
    ):
        raise IdConflictError(f"{conflict.asDict()} came again with other content")
    check_id_conflicts(
        messages_df, existing_df, "source_offset", ["payload"], within=_SHARD_KEY
    )
    new_df = materialize(
        filter_new_rows(messages_df, existing_df, "source_offset", within=_SHARD_KEY)
    )
    if new_count := new_df.count():
        running_max_df = with_running_aggregates(
            new_df, _SHARD_KEY, ["source_offset"], latest=max_before(col("arrived_at"))
        )
        sort_keys = [greatest("arrived_at", "latest"), "source_offset", "partition_key"]
        ranked_df = with_running_aggregates(
            running_max_df, [], sort_keys, place=sum_before(lit(1))
        )
        sequenced_df = ranked_df.withColumn(
            "seq_no", col("place") + log.reserve(new_count)
        ).select(*RECORD_LOG_WITH_SOURCE.columns)
        log.append(sequenced_df.orderBy("seq_no"))
