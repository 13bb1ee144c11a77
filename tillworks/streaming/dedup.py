"""Deduplicate records from a log with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, unhex

from tillworks.operators.frames import union_all
from tillworks.schemas import TableSchema
from tillworks.session import materialize
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.record_log import get_record_id, parse_records
from tillworks.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from tillworks.streaming.state import aggregate_by_key, require_same_checkpoint

DISTINCT_RECORDS = TableSchema(
    "distinct_records",
    {
        "payload_text": "string",
        "record_type": "string",
        "record_id": "string",
        "kept_seq_no": "bigint",
    },
)


def keep_distinct_records(
    log: DataFrame, store: ParquetStore, checkpoint: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Append each distinct payload of the seven entities once.

    Only byte-identical payloads are duplicates, so a correction under the same id is kept. The state holds
    one SHA-256 digest per payload. Payloads bypass the state store and are deduplicated before parsing.
    """
    table = store.table(DISTINCT_RECORDS)
    dedup_keys = ["digest", "seq_no"]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        require_same_checkpoint(table, label)
        df = materialize(batch_df)
        new_keys_df = df.filter("is_new").select(*dedup_keys)
        deduped_df = (
            df.dropna(subset="payload")
            .join(new_keys_df, dedup_keys, "left_semi")
            .dropDuplicates(dedup_keys)
        )
        output_df = parse_records(materialize(deduped_df)).select(
            col("payload").cast("string").alias("payload_text"),
            "record_type",
            get_record_id().alias("record_id"),
            col("seq_no").alias("kept_seq_no"),
        )
        table.append(output_df, label)

    hashed_df = (
        log.select("seq_no", "payload")
        .dropna()
        .withColumn("digest", unhex(sha2("payload", 256)))
    )
    digest_state_df = aggregate_by_key(
        hashed_df, ["digest"], F.min("seq_no").alias("seq_no")
    ).drop("first_seen")
    run_stream(
        union_all([digest_state_df, hashed_df]),
        process_batch,
        checkpoint,
        pace,
        output_mode="update",
    )
