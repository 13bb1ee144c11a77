"""Compact small files in the archive's date partitions."""

from __future__ import annotations

import datetime as dt
import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillworks.operators.frames import create_literal_df
from tillworks.sinks.archive import DatePartitionedDataset

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when the compacted files and the original files have different record counts."""


def get_daily_statistics(folders: DatePartitionedDataset) -> DataFrame:
    """Return the number of `records`, `files` and `bytes` per `ingest_date` without reading any data columns."""
    file_stats = (
        folders.read_with_origin()
        .groupBy("ingest_date", "origin.file_path", "origin.file_size")
        .count()
    )
    return file_stats.groupBy("ingest_date").agg(
        F.sum("count").alias("records"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact_days(
    folders: DatePartitionedDataset, target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[dt.date, int]:
    """Rewrite the date partitions that have more files than their size requires, all in one Spark job.

    A partition's files are replaced only after the new files' record count is verified, and an interrupted
    run is completed by the next one. Returns each partition's file count before compaction.
    """
    folders.finish_interrupted()
    stats_before = {
        row.ingest_date: row for row in get_daily_statistics(folders).collect()
    }
    target_file_counts = {
        day: math.ceil(row.bytes / target_file_bytes)
        for day, row in stats_before.items()
    }
    target_file_counts = {
        day: count
        for day, count in target_file_counts.items()
        if count < stats_before[day].files
    }

    def verify_record_counts(compacted: DatePartitionedDataset) -> None:
        record_counts = dict(compacted.read().groupBy("ingest_date").count().collect())
        if mismatched_days := [
            day
            for day in target_file_counts
            if record_counts.get(day) != stats_before[day].records
        ]:
            raise CompactionError(
                f"{folders.schema.name}: record counts differ on {sorted(mismatched_days)}"
            )

    if target_file_counts:
        folders.swap_in(
            _repartition_by_target_files(folders, target_file_counts),
            verify_record_counts,
        )
    return {day: row.files for day, row in stats_before.items()}


def _repartition_by_target_files(
    folders: DatePartitionedDataset, target_file_counts: dict[dt.date, int]
) -> DataFrame:
    """Hash-partition each day's rows into its target number of files. The broadcast layout has one row per day."""
    df = folders.read_with_origin(list(target_file_counts))
    layout = create_literal_df(
        df.sparkSession,
        {"ingest_date": "date", "files": "int", "first_file": "int"},
        zip(
            target_file_counts,
            target_file_counts.values(),
            accumulate(target_file_counts.values(), initial=0),
        ),
    )
    partition_id = (col("first_file") + pmod(xxhash64("origin"), "files")).cast("int")
    repartitioned = df.join(broadcast(layout), "ingest_date").repartitionById(
        sum(target_file_counts.values()), partition_id
    )
    return repartitioned.select(*folders.schema.columns, "ingest_date")


def compact_log_archive(
    folders: DatePartitionedDataset, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact an archive of raw log records and return statistics for each resulting date partition."""
    files_before = compact_days(folders, target_file_bytes)
    file_stats = (
        folders.read_with_origin()
        .groupBy("ingest_date", "origin.file_path")
        .agg(
            F.count("*").alias("records"),
            F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
            F.min("seq_no").alias("first_seq_no"),
            F.max("seq_no").alias("last_seq_no"),
        )
    )
    files_before_df = create_literal_df(
        file_stats.sparkSession,
        {"ingest_date": "date", "files_before": "bigint"},
        files_before.items(),
    )
    return (
        file_stats.join(files_before_df, "ingest_date", "left")
        .groupBy("ingest_date")
        .agg(
            F.sum("records").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.min("first_seq_no").alias("first_seq_no"),
            F.max("last_seq_no").alias("last_seq_no"),
            F.max("files_before").alias("files_before"),
            F.count("*").alias("files_after"),
        )
    )
