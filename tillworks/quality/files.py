"""Validation checks to run on incoming CSV files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    size,
    struct,
    when,
)

from tillworks.functions.csv_text import parse_header, string_array_literal
from tillworks.functions.measures import case_by_value, first_matching_label
from tillworks.functions.values import convert
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.schemas import EXPORT_ENTITIES, FEED_ENTITIES
from tillworks.sources.exports import read_raw_export


def validate_headers(csv_lines: DataFrame) -> DataFrame:
    """Compare each file's header with its entity's schema and report the differences."""
    schema_fields = case_by_value(
        "entity",
        {
            entity.name: string_array_literal(entity.field_names)
            for entity in (*FEED_ENTITIES, *EXPORT_ENTITIES)
        },
    )
    expected_fields = coalesce(schema_fields, array().cast("array<string>"))
    header_fields = parse_header("header_text")
    missing_fields = array_except(expected_fields, header_fields)
    extra_fields = F.filter(
        header_fields, lambda name: ~array_contains(expected_fields, name)
    )
    verdict_conditions = {
        "unknown_entity": schema_fields.isNull(),
        "missing": size(missing_fields) > 0,
        "extra": size(extra_fields) > 0,
        "reordered": header_fields != expected_fields,
    }
    files = csv_lines.groupBy("entity", "drop_date", "header_text").agg(
        count("*").alias("line_count")
    )
    return files.withColumns(
        {
            "missing_fields": array_join(missing_fields, ","),
            "extra_fields": array_join(extra_fields, ","),
            "verdict": first_matching_label(verdict_conditions, otherwise="ok"),
        }
    )


def count_cast_failures(csv_lines: DataFrame) -> DataFrame:
    """Count empty values and cast failures per non-string export field, and report the first failure."""
    group_schema = {"entity": "string", "field_name": "string"}
    typed_fields = [
        (entity, field)
        for entity in EXPORT_ENTITIES
        for field in entity.fields
        if field.type != "string"
    ]
    cast_results = []
    for entity in dict.fromkeys(entity for entity, _ in typed_fields):
        field_structs = [
            struct(
                lit(entity.name).alias("entity"),
                lit(field.name).alias("field_name"),
                col(field.column).alias("text"),
                convert(col(field.column), "string", field.type)
                .isNull()
                .alias("is_null"),
            )
            for field_entity, field in typed_fields
            if field_entity == entity
        ]
        cast_results.append(
            read_raw_export(csv_lines, entity).select(
                "line_id", inline(array(*field_structs))
            )
        )

    all_fields = [(entity.name, field.name) for entity, field in typed_fields]
    failed_line_id = when(col("text").isNotNull() & col("is_null"), col("line_id"))
    return (
        union_all(
            [
                *cast_results,
                create_literal_df(csv_lines.sparkSession, group_schema, all_fields),
            ]
        )
        .groupBy(*group_schema)
        .agg(
            count("line_id").alias("lines_read"),
            (count("line_id") - count("text")).alias("empty_values"),
            count(failed_line_id).alias("failed_values"),
            F.min(failed_line_id).alias("first_failed_line_id"),
            min_by("text", failed_line_id).alias("first_failed_value"),
        )
    )
