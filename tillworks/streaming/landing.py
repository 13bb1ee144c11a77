"""Split the record log into one table per entity and route invalid records to a dead-letter table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from tillworks.operators.frames import coalesce_for_write, with_column_evaluated_once
from tillworks.operators.joins import IdConflictError, check_id_conflicts
from tillworks.schemas import (
    RECORD_LOG,
    STREAMED_ENTITIES,
    Entity,
    TableSchema,
    stored_schema,
)
from tillworks.session import cached
from tillworks.sinks.base import Table
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.record_log import (
    select_entity_records,
    get_dead_letter_reason,
    is_entity_record,
    parse_log,
    parse_records,
)
from tillworks.steps import run_all
from tillworks.streaming.runner import AVAILABLE_NOW, Pace, run_stream

logger = logging.getLogger(__name__)

DEAD_LETTERS = TableSchema(
    "dead_letters", {**RECORD_LOG.columns, "reason": "string", "record_type": "string"}
)

_WATERMARK_LABEL_PREFIX = "up_to_"


def get_dead_letters(log: DataFrame) -> DataFrame:
    """Return the log rows that cannot be parsed without data loss, with their raw payload and the reason."""
    return _select_dead_letters(_validate_log(log, STREAMED_ENTITIES))


def land_entities(
    log: DataFrame, landing: ParquetStore, checkpoint: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Stream the log into the landing tables. The log is read once for all seven entities."""
    for entity in STREAMED_ENTITIES:
        landing.table(stored_schema(entity))
    run_stream(log, partial(land_batch, landing), checkpoint, pace)


def land_batch(
    landing: ParquetStore,
    batch: DataFrame,
    label: str,
    entities: Sequence[Entity] = STREAMED_ENTITIES,
) -> None:
    """Append one micro-batch to the entities' landing tables and the dead-letter table.

    A record with an invalid numeric field goes to both: it lands with a null in that field, and its
    raw payload is kept for repair. Sequence numbers that have already landed are skipped, so neither
    a lost checkpoint nor a replay from the archive creates duplicates. A different record with the same
    sequence number raises an error, because skipping it would lose data.
    """
    with cached(_validate_log(batch, entities)) as validated_df:
        stats = _collect_batch_stats(validated_df)
        if not stats:
            return
        logger.info(
            "batch %s: %s",
            label,
            {(row.entity, row.reason): row.records for row in stats},
        )
        min_seq_no = min(row.first for row in stats)
        max_seq_no = max(row.last for row in stats)
        coalesced_df = coalesce_for_write(
            validated_df, sum(row.records for row in stats)
        )

        batch_entities = {row.entity for row in stats}
        targets = [
            (stored_schema(entity), select_entity_records(coalesced_df, entity))
            for entity in entities
            if entity.name in batch_entities
        ]
        if any(row.reason for row in stats):
            targets.append((DEAD_LETTERS, _select_dead_letters(coalesced_df)))
        steps = {
            schema.name: partial(
                _append_idempotently,
                landing.table(schema),
                df,
                label,
                min_seq_no,
                max_seq_no,
            )
            for schema, df in targets
        }
        run_all(
            batch.sparkSession,
            steps
            | {"check positions": partial(_check_position_conflicts, coalesced_df)},
        )


def _validate_log(log: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Parse the log and add a dead-letter `reason` column. Only dead letters keep their payload.

    Payloads that match no entity are left to the job that lands all entities.
    """
    parsed_df = (
        parse_log(log)
        if set(entities) == set(STREAMED_ENTITIES)
        else parse_records(log, entities)
    )
    validated_df = with_column_evaluated_once(
        parsed_df, "reason", get_dead_letter_reason(entities)
    ).withColumn("digest", xxhash64("payload"))
    return validated_df.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def _select_dead_letters(judged: DataFrame) -> DataFrame:
    return judged.filter(col("reason").isNotNull()).select(*DEAD_LETTERS.columns)


def _collect_batch_stats(judged: DataFrame) -> list[Row]:
    """Collect the record count and `seq_no` range per entity and dead-letter reason.

    Unknown record types are grouped together, so at most 32 rows are collected.
    """
    entity = when(is_entity_record(STREAMED_ENTITIES), col("record_type")).alias(
        "entity"
    )
    aggregates = [
        count("*").alias("records"),
        F.min("seq_no").alias("first"),
        F.max("seq_no").alias("last"),
    ]
    return judged.groupBy(entity, "reason").agg(*aggregates).collect()


def _check_position_conflicts(judged: DataFrame) -> None:
    positions_df = judged.groupBy("seq_no").agg(
        (F.min("digest") != F.max("digest")).alias("is_shared")
    )
    if conflict := positions_df.filter("is_shared").first():
        raise IdConflictError(
            f"position {conflict.seq_no} came again with other content"
        )


def _append_idempotently(
    table: Table, rows: DataFrame, batch_label: str, first: int, last: int
) -> None:
    """Append the rows whose `seq_no` has not already landed.

    Labels record the `seq_no` high-water mark, so the table is only read for batches that start at or below it.
    """
    watermark = _get_max_seq_no(table)
    if watermark is None or first > watermark:
        table.append(rows, f"{_WATERMARK_LABEL_PREFIX}{last}_{batch_label}")
    else:
        check_id_conflicts(
            rows,
            table.read(),
            "seq_no",
            rows.drop("arrived_at", "partition_key").columns,
        )
        table.append_new_ids(
            rows,
            "seq_no",
            f"{_WATERMARK_LABEL_PREFIX}{max(watermark, last)}_{batch_label}",
        )


def _get_max_seq_no(table: Table) -> int | None:
    if label := table.last_label(_WATERMARK_LABEL_PREFIX):
        return int(label.removeprefix(_WATERMARK_LABEL_PREFIX).partition("_")[0])
    return None if table.is_empty() else table.read().agg(F.max("seq_no")).first()[0]
