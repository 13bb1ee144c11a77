"""Read and parse the record log, a single stream of JSON payloads multiplexing seven entities.

A log is any batch or streaming DataFrame with `seq_no`, `partition_key`, `arrived_at` and
`payload` columns. Each payload's `record_type` field identifies its entity.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_keys, map_values

from tillworks.folders import escape_glob
from tillworks.functions.json_text import (
    try_parse_object,
    get_numeric_field,
    get_string_field,
    extract_valid_object,
)
from tillworks.functions.maps import map_from_arrays_keep_last
from tillworks.functions.measures import any_of, case_by_value, first_matching_label
from tillworks.operators.frames import ensure_parallelism, with_column_evaluated_once
from tillworks.schemas import RECORD_LOG, STREAMED_ENTITIES, Entity, Field

FILES_PER_BATCH = 1000

# By default, Spark ignores files over a week older than the latest one, such as restored files.
_MAX_FILE_AGE = "36500d"
_RECORD_TYPE_FIELD = "record_type"


def read_log_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet log as a stream, oldest file first. `path` can be a directory or a single file."""
    reader = spark.readStream.schema(RECORD_LOG.ddl).option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source accepts a single file only when the path is a glob pattern.
    parent, name = posixpath.split(escape_glob(str(path).rstrip("/")))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


def as_record_log(
    source: DataFrame,
    seq_no: Column,
    partition_key: Column,
    arrived_at: Column,
    payload: Column,
) -> DataFrame:
    """Project `source` onto the record log schema using the given column expressions."""
    columns = {
        "seq_no": seq_no,
        "partition_key": partition_key,
        "arrived_at": arrived_at,
        "payload": payload,
    }
    return source.select(
        *[
            columns[name].cast(data_type).alias(name)
            for name, data_type in RECORD_LOG.columns.items()
        ]
    )


def parse_log(
    log_df: DataFrame, entities: Sequence[Entity] = STREAMED_ENTITIES
) -> DataFrame:
    """Parse each payload once, adding `record_type` and a `sent` struct of the entities' fields.

    `sent` is null if the payload is not a single UTF-8 JSON object. No rows are dropped.
    """
    field_names = dict.fromkeys(
        [
            _RECORD_TYPE_FIELD,
            *[name for entity in entities for name in entity.field_names],
        ]
    )
    fields_ddl = ", ".join(f"{name}: string" for name in field_names)
    return _parse_payloads(log_df, f"struct<{fields_ddl}>").withColumn(
        "record_type", get_string_field("sent.record_type")
    )


def parse_log_without_schema(log_df: DataFrame) -> DataFrame:
    """Like `parse_log`, but `sent` is a map of all top-level fields, including undeclared ones.

    Read its values with `get_string_field`.
    """
    deduplicated_fields = map_from_arrays_keep_last(
        map_keys("sent"), map_values("sent")
    )
    parsed_df = with_column_evaluated_once(
        _parse_payloads(log_df, "map<string, string>"), "sent", deduplicated_fields
    )
    return parsed_df.withColumn("record_type", get_string_field("sent.record_type"))


def _parse_payloads(log_df: DataFrame, payload_schema: str) -> DataFrame:
    parse_result = try_parse_object(
        col("payload").cast("string"), payload_schema, _RECORD_TYPE_FIELD
    )
    parsed_df = ensure_parallelism(log_df, "seq_no").withColumn("sent", parse_result)
    return with_column_evaluated_once(
        parsed_df, "sent", extract_valid_object(col("sent"), _RECORD_TYPE_FIELD)
    )


def parse_records(
    log_df: DataFrame, entities: Sequence[Entity] = STREAMED_ENTITIES
) -> DataFrame:
    """Like `parse_log`, but keep only records of the given entities.

    Payloads that contain neither an entity name nor a Unicode escape that could encode one are
    filtered out first, so single-entity jobs avoid most of the parsing cost.
    """
    payload = col("payload").cast("string")
    candidates_df = log_df.filter(
        any_of(payload.contains(f'"{entity.name}"') for entity in entities)
        | payload.contains("\\u")
    )
    return parse_log(candidates_df, entities).filter(is_entity_record(entities))


def is_entity_record(entities: Sequence[Entity]) -> Column:
    """Return whether `record_type` matches one of the entities. The result is never null."""
    return coalesce(
        col("record_type").isin([entity.name for entity in entities]), lit(False)
    )


def sent_value(field: Field) -> Column:
    """Return a parsed payload field as its landing table type, or null if it is missing or has the wrong type."""
    field_path = f"sent.{field.name}"
    return (
        get_numeric_field(field_path, field.landed_type)
        if field.is_number
        else get_string_field(field_path)
    )


def get_record_id() -> Column:
    """Return the ID of a parsed record of any streamed entity, or null for other payloads."""
    return case_by_value(
        "record_type",
        {entity.name: sent_value(entity.id) for entity in STREAMED_ENTITIES},
    )


def get_dead_letter_reason(entities: Sequence[Entity] = STREAMED_ENTITIES) -> Column:
    """Return the dead-letter reason for a payload parsed for `entities`, or null if it can be loaded intact."""
    invalid_number_by_entity = {
        entity.name: any_of(
            col(f"sent.{field.name}").isNotNull() & sent_value(field).isNull()
            for field in entity.fields
            if field.is_number
        )
        for entity in entities
    }
    return first_matching_label(
        {
            "corrupt": col("sent").isNull(),
            "unknown_type": ~is_entity_record(STREAMED_ENTITIES),
            "bad_number": case_by_value("record_type", invalid_number_by_entity),
        }
    )


def select_entity_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Select one entity's records from a parsed log, using its landing table schema."""
    columns = [sent_value(field).alias(field.column) for field in entity.fields]
    return parsed_df.filter(col("record_type") == entity.name).select(
        "seq_no", *columns, "arrived_at"
    )


def read_entity(log_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse one entity's records from a raw log, using its landing table schema."""
    return select_entity_records(parse_records(log_df, [entity]), entity)
