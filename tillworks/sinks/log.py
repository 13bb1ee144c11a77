"""Publish records as JSON envelopes to a record log that multiple producers can share."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    current_timestamp,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tillworks.folders import HadoopPath, CommitLog
from tillworks.functions.json_text import to_json_object
from tillworks.operators.frames import (
    conform,
    create_literal_df,
    create_empty_df,
    union_all,
)
from tillworks.operators.joins import filter_new_rows, check_id_conflicts
from tillworks.schemas import RECORD_LOG, Entity, TableSchema
from tillworks.sources.record_log import FILES_PER_BATCH, as_record_log, read_log_stream

NUM_PARTITION_KEYS = 10

# A persisted log also stores each record's source and its offset within that source.
RECORD_LOG_WITH_SOURCE = TableSchema(
    RECORD_LOG.name,
    {**RECORD_LOG.columns, "source": "string", "source_offset": "bigint"},
)


class LineRange(NamedTuple):
    """An inclusive range of line IDs in a source file. A line's sequence number is its ID plus `shift`."""

    source: str
    first: int
    last: int
    shift: int = 0


def build_envelope(
    entity: Entity, values: Sequence[Column | str], extra_fields: Column | None = None
) -> Column:
    """Serialize a record to JSON from the `values` of its declared fields, omitting nulls."""
    columns = {
        field: col(value) if isinstance(value, str) else value
        for field, value in zip(entity.fields, values)
    }
    string_fields = {
        field.name: value for field, value in columns.items() if not field.is_number
    }
    numeric_fields = {
        field.name: value for field, value in columns.items() if field.is_number
    }
    return to_json_object(
        {**string_fields, "record_type": lit(entity.name)}, numeric_fields, extra_fields
    )


class RecordLog(ABC):
    """A log that producers publish envelopes to and streaming jobs consume."""

    @abstractmethod
    def place(self, file_ranges: Sequence[LineRange]) -> Sequence[LineRange]:
        """Return ranges that assign each line a sequence number. Assignments are stable across calls."""

    @abstractmethod
    def publish(self, envelopes: DataFrame) -> None:
        """Publish rows with the `RECORD_LOG` or `RECORD_LOG_WITH_SOURCE` schema."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read the log as a stream, starting from the earliest record."""

    def publish_lines(self, lines: DataFrame) -> None:
        """Publish rows with `line_id`, `entity`, `ingest_date` and `payload`, sequenced by line ID.

        The partition key is a hash of the line ID, so a single large order cannot cause key skew.
        """
        lines = lines.withColumn("source", concat_ws("/", "entity", "ingest_date"))
        file_ranges = [
            LineRange(*row)
            for row in lines.groupBy("source")
            .agg(F.min("line_id"), F.max("line_id"))
            .collect()
        ]
        range_schema = {
            "file": "string",
            **dict.fromkeys(LineRange._fields[1:], "bigint"),
        }
        ranges_df = broadcast(
            create_literal_df(lines.sparkSession, range_schema, self.place(file_ranges))
        )
        joined_df = lines.join(
            ranges_df, expr("source = file AND line_id BETWEEN first AND last")
        )
        self.publish(
            joined_df.select(
                (col("line_id") + col("shift")).alias("seq_no"),
                (pmod(xxhash64("line_id"), NUM_PARTITION_KEYS) + 1)
                .cast("string")
                .alias("partition_key"),
                current_timestamp().alias("arrived_at"),
                col("payload").cast("binary"),
                "source",
                col("line_id").alias("source_offset"),
            )
        )


class ParquetLog(RecordLog):
    """A record log stored as Parquet files in one directory.

    Each sequence number is written only once, and a conflicting payload is rejected. Allocated sequence
    numbers are tracked in `_positions` and `_lines`, which must be retained when old files expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_files_per_batch: int | None = FILES_PER_BATCH,
    ):
        self.path = str(path)
        self._spark = spark
        self._folder = HadoopPath(spark, path)
        self._max_files_per_batch = max_files_per_batch
        self._reserved, self._placed = CommitLog(
            self._folder / "_positions"
        ), CommitLog(self._folder / "_lines")

    def reserve(self, count: int) -> int:
        """Reserve `count` sequence numbers above all those written or reserved, and return the first."""
        while True:
            latest_version = self._reserved.newest()
            max_seq_no = self._reserved.read(latest_version) if latest_version else 0
            if self._has_files():
                max_seq_no = (
                    self.read()
                    .filter(col("seq_no") > max_seq_no)
                    .agg(F.max("seq_no"))
                    .first()[0]
                    or max_seq_no
                )
            if self._reserved.claim(latest_version + 1, max_seq_no + count):
                return max_seq_no + 1

    def place(self, file_ranges: Sequence[LineRange]) -> Sequence[LineRange]:
        sources = {file_range.source for file_range in file_ranges}
        while True:
            latest_version = self._placed.newest()
            all_ranges = [
                LineRange(*entry)
                for i in range(latest_version)
                for entry in self._placed.read(i + 1)
            ]
            assigned_ranges = sorted(
                line_range for line_range in all_ranges if line_range.source in sources
            )
            new_ranges = list(
                _compact_ranges(
                    gap
                    for r in file_ranges
                    for gap in _find_unassigned_ranges(r, assigned_ranges)
                )
            )
            if not new_ranges:
                return assigned_ranges
            first_seq_no = self.reserve(
                max(line_range.last + line_range.shift for line_range in new_ranges) + 1
            )
            new_ranges = [
                line_range._replace(shift=line_range.shift + first_seq_no)
                for line_range in new_ranges
            ]
            if self._placed.claim(latest_version + 1, new_ranges):
                return assigned_ranges + new_ranges

    def publish(self, envelopes: DataFrame) -> None:
        envelopes = conform(
            union_all(
                [
                    envelopes,
                    create_empty_df(
                        envelopes.sparkSession, RECORD_LOG_WITH_SOURCE.columns
                    ),
                ]
            ),
            RECORD_LOG_WITH_SOURCE,
        )
        if self._has_files():
            existing_df = self.read()
            check_id_conflicts(envelopes, existing_df, "seq_no", ["payload"])
            envelopes = filter_new_rows(envelopes, existing_df, "seq_no")
        self.append(envelopes)

    def append(self, records: DataFrame) -> None:
        """Append `RECORD_LOG_WITH_SOURCE` rows with newly reserved sequence numbers.

        Partitions become visible in order.
        """
        with self._folder.draft_area() as staging_dir:
            conform(records, RECORD_LOG_WITH_SOURCE).write.parquet(
                staging_dir.path, compression="snappy"
            )
            staging_dir.merge_into(self._folder)

    def read(self, schema: TableSchema = RECORD_LOG) -> DataFrame:
        """Read the current log contents with the `RECORD_LOG` or `RECORD_LOG_WITH_SOURCE` schema."""
        if not self._folder.exists():
            return create_empty_df(self._spark, schema.columns)
        return self._spark.read.schema(schema.ddl).parquet(self.path)

    def stream(self) -> DataFrame:
        return read_log_stream(self._spark, self.path, self._max_files_per_batch)

    def _has_files(self) -> bool:
        return bool(self._folder.find("[^_.]*"))


@dataclass(frozen=True)
class BrokerLog(RecordLog):
    """A record log backed by any Spark connector, where each message carries its sequence number.

    A line's ID is its sequence number. Retries may publish duplicates, which consumers detect by
    sequence number. If producers cannot coordinate these numbers, `streaming.producer` assigns them instead.

    Attributes:
        options: connector options, including the starting offset and batch size limits.
        to_message: maps each column the connector writes to a SQL expression over the log columns.
        from_message: maps each log column to a SQL expression over the columns the connector reads.
    """

    spark: SparkSession
    connector: str
    options: Mapping[str, str]
    to_message: Mapping[str, str]
    from_message: Mapping[str, str]

    def place(self, file_ranges: Sequence[LineRange]) -> Sequence[LineRange]:
        return file_ranges

    def publish(self, envelopes: DataFrame) -> None:
        messages = envelopes.select(
            *[expr(sql).alias(name) for name, sql in self.to_message.items()]
        )
        messages.write.format(self.connector).options(**self.options).mode(
            "append"
        ).save()

    def stream(self) -> DataFrame:
        messages = (
            self.spark.readStream.format(self.connector).options(**self.options).load()
        )
        return as_record_log(
            messages, **{name: expr(sql) for name, sql in self.from_message.items()}
        )


def _find_unassigned_ranges(
    file_range: LineRange, assigned_ranges: Sequence[LineRange]
) -> Iterator[LineRange]:
    """Yield the parts of `file_range` not covered by `assigned_ranges`, which must be sorted."""
    next_id = file_range.first
    for assigned in assigned_ranges:
        if (
            assigned.source == file_range.source
            and next_id <= assigned.last
            and assigned.first <= file_range.last
        ):
            if next_id < assigned.first:
                yield LineRange(file_range.source, next_id, assigned.first - 1)
            next_id = assigned.last + 1
    if next_id <= file_range.last:
        yield LineRange(file_range.source, next_id, file_range.last)


def _compact_ranges(ranges: Iterable[LineRange]) -> Iterator[LineRange]:
    """Shift ranges to contiguous sequence numbers starting at 0, preserving line ID order."""
    next_seq_no, shift = 0, None
    for line_range in sorted(ranges, key=lambda r: r.first):
        if shift is None or line_range.first + shift > next_seq_no:
            shift = next_seq_no - line_range.first
        next_seq_no = max(next_seq_no, line_range.last + shift + 1)
        yield line_range._replace(shift=shift)
