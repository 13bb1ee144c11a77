"""Publish the daily feeds: valid lines go to the log and the archive, invalid lines to quarantine."""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tillworks.functions.measures import case_by_value
from tillworks.operators.frames import coalesce_for_write, union_all
from tillworks.operators.joins import filter_new_rows
from tillworks.schemas import CSV_LINES, FEED_ENTITIES, SHIPMENTS, Entity, TableSchema
from tillworks.session import cached
from tillworks.sinks.archive import Archive
from tillworks.sinks.log import RecordLog, build_envelope
from tillworks.sinks.parquet import ParquetStore
from tillworks.sources.exports import read_raw_export
from tillworks.sources.feeds import (
    get_valid_records,
    validate_feed_lines,
    get_validated_value,
    record_schema,
)
from tillworks.steps import Step, run_all

logger = logging.getLogger(__name__)

QUARANTINED_LINES = TableSchema(
    "quarantined_lines", {**CSV_LINES.columns, "reason": "string"}
)
FEED_LINE_COUNTS = TableSchema(
    "feed_line_counts",
    {
        "entity": "string",
        "drop_date": "date",
        "reason": "string",
        "lines_read": "bigint",
        "lines_accepted": "bigint",
        "lines_rejected": "bigint",
    },
    key=("entity", "drop_date"),
)


def publish_lines(
    lines: DataFrame, log: RecordLog, archive: Archive, quarantine: ParquetStore
) -> bool:
    """Validate the feed lines once and write the results to the log, archive and quarantine.

    Each sink skips line ids it already contains, so the job is safe to retry after a
    failure at any point. Returns whether any feed was delivered.
    """
    with cached(validate_feed_lines(lines)) as validated:
        publisher = _DeliveryPublisher(validated)
        steps = (
            publisher.log_steps(log)
            | publisher.archive_steps(archive)
            | publisher.quarantine_steps(quarantine)
        )
        run_all(lines.sparkSession, steps)
    return bool(publisher.days)


def quarantine_lines(lines: DataFrame, quarantine: ParquetStore) -> None:
    """Validate a delivery without publishing it, writing only the rejected lines and line counts."""
    with cached(
        validate_feed_lines(lines).select(*QUARANTINED_LINES.columns)
    ) as validated:
        run_all(
            lines.sparkSession,
            _DeliveryPublisher(validated).quarantine_steps(quarantine),
        )


def archive_lines(lines: DataFrame, archive: Archive) -> None:
    """Write the valid lines to the archive only, to backfill it from previously published deliveries."""
    with cached(
        validate_feed_lines(lines).drop("header_text", "line_text")
    ) as validated:
        run_all(
            lines.sparkSession, _DeliveryPublisher(validated).archive_steps(archive)
        )


def publish_shipments(lines: DataFrame, log: RecordLog) -> None:
    """Publish the shipments export, which is not a feed but provides the delivery date for orders."""
    log.publish_lines(_wrap_in_envelope(read_raw_export(lines, SHIPMENTS), SHIPMENTS))


def replay(
    archive: Archive, log: RecordLog, first_day: dt.date, last_day: dt.date
) -> dict[Entity, DataFrame]:
    """Republish the archived records for a range of ingest dates and return them per feed.

    Previously published records keep their original log position, so those still in the log are not
    duplicated, and a replayed record never supersedes a later correction.
    """
    records = {}
    for entity in FEED_ENTITIES:
        feed_archive = archive.of(record_schema(entity))
        feed_archive.finish_interrupted()
        records[entity] = feed_archive.read(
            [day for day in feed_archive.days() if first_day <= day <= last_day]
        )
    log.publish_lines(
        union_all(
            _wrap_in_envelope(df, entity, col("extra_fields"))
            for entity, df in records.items()
        )
    )
    return records


def count_feed_lines(validated: DataFrame) -> DataFrame:
    """Count lines per feed, drop date and rejection reason; the reason is null for accepted lines."""
    return validated.groupBy("entity", "drop_date", "reason").agg(
        count("*").alias("lines_read"),
        count_if(col("reason").isNull()).alias("lines_accepted"),
        count("reason").alias("lines_rejected"),
    )


def _wrap_in_envelope(
    records: DataFrame, entity: Entity, extra_fields: Column | None = None
) -> DataFrame:
    payload = build_envelope(entity, entity.columns, extra_fields)
    return records.select(
        "line_id",
        lit(entity.name).alias("entity"),
        "ingest_date",
        payload.alias("payload"),
    )


class _DeliveryPublisher:
    """Builds the independent steps that write validated feed lines to each sink."""

    def __init__(self, validated: DataFrame):
        file_counts = (
            validated.groupBy("entity", "drop_date")
            .agg(count("*").alias("lines"))
            .collect()
        )
        self._checked = coalesce_for_write(
            validated, sum(row.lines for row in file_counts)
        )
        self.days: dict[Entity, list[dt.date]] = {}
        for entity in FEED_ENTITIES:
            if drop_dates := [
                row.drop_date for row in file_counts if row.entity == entity.name
            ]:
                self.days[entity] = drop_dates
            else:
                logger.warning("the %s feed is missing and is skipped", entity.name)

    def log_steps(self, log: RecordLog) -> dict[str, Step]:
        def publish() -> None:
            envelopes = {
                feed.name: build_envelope(
                    feed,
                    [get_validated_value(feed, field) for field in feed.fields],
                    col("extra_fields"),
                )
                for feed in FEED_ENTITIES
            }
            valid_lines = self._checked.filter(
                col("reason").isNull()
            ).withColumnRenamed("drop_date", "ingest_date")
            log.publish_lines(
                valid_lines.withColumn("payload", case_by_value("entity", envelopes))
            )

        return {"publish": publish}

    def archive_steps(self, archive: Archive) -> dict[str, Step]:
        def archive_feed(entity: Entity) -> None:
            feed_archive = archive.of(record_schema(entity))
            records = get_valid_records(self._checked, entity)
            feed_archive.finish_interrupted()
            if set(feed_archive.days()).intersection(self.days[entity]):
                records = filter_new_rows(
                    records, feed_archive.read(self.days[entity]), "line_id"
                )
            feed_archive.append(records)

        return {
            f"archive {entity.name}": partial(archive_feed, entity)
            for entity in self.days
        }

    def quarantine_steps(self, quarantine: ParquetStore) -> dict[str, Step]:
        rejected_lines = self._checked.filter(col("reason").isNotNull()).select(
            *QUARANTINED_LINES.columns
        )
        return {
            "quarantine": lambda: quarantine.table(QUARANTINED_LINES).append_new_ids(
                rejected_lines, "line_id"
            ),
            "count lines": lambda: quarantine.table(FEED_LINE_COUNTS).upsert(
                count_feed_lines(self._checked)
            ),
        }
