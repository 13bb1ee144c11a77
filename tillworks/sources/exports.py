"""Parse the six static exports (quoted CSV), mapping columns to the declared schema by header name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, least, when

from tillworks.functions.csv_text import header_position, split_quoted_line, unquote
from tillworks.functions.measures import case_by_value
from tillworks.functions.values import is_blank
from tillworks.operators.frames import with_column_evaluated_once
from tillworks.schemas import Entity
from tillworks.sources.shop import cast_to_schema


def read_raw_export(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse one export's valid lines into `line_id`, `ingest_date` and a string column per field.

    Blank lines are skipped, as are entire files whose header is missing a declared field.
    Values are not trimmed, and empty values become null.
    """
    valid_lines = _filter_non_blank_lines(lines, [entity]).filter(
        _has_complete_header(entity)
    )
    split_df = with_column_evaluated_once(
        valid_lines, "cells", split_quoted_line("line_text")
    )
    columns = {
        field.column: get("cells", header_position(field.name, "header_text") - 1)
        for field in entity.fields
    }
    return split_df.withColumns(columns).select(
        "line_id",
        col("drop_date").alias("ingest_date"),
        *[unquote(name).alias(name) for name in columns],
    )


def read_export(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse one export's valid lines and cast them to the declared types. Failed casts become null."""
    return cast_to_schema(read_raw_export(lines, entity), entity)


def count_export_lines(lines: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Count valid (`source_lines`) and rejected (`refused_lines`) lines for each delivered `entity`."""
    is_header_valid = case_by_value(
        "entity", {entity.name: _has_complete_header(entity) for entity in entities}
    )
    counts_by_header = (
        _filter_non_blank_lines(lines, entities)
        .groupBy("entity", "header_text")
        .count()
    )
    return counts_by_header.groupBy("entity").agg(
        F.sum(when(is_header_valid, col("count")).otherwise(0)).alias("source_lines"),
        F.sum(when(is_header_valid, 0).otherwise(col("count"))).alias("refused_lines"),
    )


def _filter_non_blank_lines(lines: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    entity_filter = col("entity").isin([entity.name for entity in entities])
    return lines.filter(entity_filter & ~is_blank(col("line_text")))


def _has_complete_header(entity: Entity) -> Column:
    return (
        least(*[header_position(name, "header_text") for name in entity.field_names])
        > 0
    )
