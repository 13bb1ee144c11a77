"""Parse the six daily feeds (unquoted CSV) and validate each line before publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    get,
    lit,
    map_filter,
    size,
    substring_index,
    transform,
    when,
)

from tillworks import schemas
from tillworks.functions.csv_text import parse_header, split_unquoted_line
from tillworks.functions.maps import map_from_arrays_keep_last
from tillworks.functions.measures import any_of, case_by_value, first_matching_label
from tillworks.functions.values import parse_bare_date, parse_integer, parse_number
from tillworks.operators.frames import ensure_parallelism, with_column_evaluated_once
from tillworks.schemas import FEED_ENTITIES, Entity, Field, TableSchema

# Fields that must be present and non-empty.
REQUIRED_FIELDS = {
    schemas.ORDERS: ("OrderID", "CustomerID"),
    schemas.ORDER_DETAILS: ("OrderDetailID", "OrderID"),
    schemas.ORDER_PROMOTIONS: ("OrderPromotionID", "PromotionID"),
    schemas.PAYMENTS: ("PaymentID", "OrderID"),
    schemas.ORDER_STATUS_HISTORY: ("OrderStatusID", "OrderID", "StatusDate"),
}
# Numeric fields that default to 0 when missing. An empty value is still an error.
ZERO_DEFAULT_FIELDS = (
    "TotalAmount",
    "Quantity",
    "Subtotal",
    "DiscountApplied",
    "Amount",
)


def record_schema(entity: Entity) -> TableSchema:
    """Return the schema of a valid record: its line ID, declared fields and a map of any extra fields."""
    columns = {
        "line_id": "bigint",
        **entity.landed_types,
        "extra_fields": "map<string,string>",
    }
    return TableSchema(entity.name, columns)


def validate_feed_lines(lines: DataFrame) -> DataFrame:
    """Filter to feed lines, adding their parsed values and a rejection `reason` (null if valid).

    All six feeds are validated in one pass. Use `get_validated_value` to access individual fields.
    """
    feed_lines = ensure_parallelism(
        lines.filter(col("entity").isin([entity.name for entity in FEED_ENTITIES])),
        "line_id",
    )
    raw_numbers = {
        "amount": _get_numeric_text("double"),
        "units": _get_numeric_text("int"),
    }
    parsed_numbers = {
        "amount": parse_number(col("amount")),
        "units": parse_integer(col("units")),
    }
    parsed_df = (
        _align_fields_to_schema(feed_lines)
        .withColumns(raw_numbers)
        .withColumns(parsed_numbers)
    )
    return with_column_evaluated_once(parsed_df, "reason", _get_rejection_reason())


def get_validated_value(entity: Entity, field: Field) -> Column:
    """Return a validated field for publishing, with numbers typed and timestamps truncated to seconds."""
    if field.is_number:
        return col("amount" if field.is_money else "units")
    raw_value = _get_field_text(entity, field.name)
    return (
        substring_index(raw_value, ".", 1) if field.type == "timestamp" else raw_value
    )


def get_valid_records(validated_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one feed's valid records with the `record_schema` columns plus `ingest_date`."""
    return validated_df.filter(_is_entity_line(entity) & col("reason").isNull()).select(
        "line_id",
        *[
            get_validated_value(entity, field).alias(field.column)
            for field in entity.fields
        ],
        "extra_fields",
        col("drop_date").alias("ingest_date"),
    )


def _align_fields_to_schema(lines: DataFrame) -> DataFrame:
    """Add `texts` (raw values in schema order, null for missing fields) and `extra_fields`.

    Header names are matched to values by position, keeping the last value for a duplicate name.
    Lookup by name is only needed when the header differs from the expected one.
    """
    expected_header = case_by_value(
        "entity",
        {entity.name: lit(",".join(entity.field_names)) for entity in FEED_ENTITIES},
    )
    header_names, values, expected_names = map(col, ("names", "values", "declared"))
    has_header_mismatch = col("header_text") != expected_header
    mapped_df = (
        lines.withColumn("values", split_unquoted_line("line_text"))
        .withColumn(
            "declared", when(has_header_mismatch, parse_header(expected_header))
        )
        .withColumn(
            "names",
            when(
                has_header_mismatch,
                F.slice(parse_header("header_text"), 1, size(values)),
            ),
        )
        .withColumn(
            "fields",
            map_from_arrays_keep_last(
                header_names, F.slice(values, 1, array_size(header_names))
            ),
        )
    )
    aligned_values = coalesce(
        transform(expected_names, lambda name: col("fields")[name]), values
    )
    extra_fields = map_filter(
        "fields",
        lambda name, _: ~array_contains(expected_names, name) & (name != "record_type"),
    )
    return mapped_df.select(
        *lines.columns,
        aligned_values.alias("texts"),
        when(size(extra_fields) > 0, extra_fields).alias("extra_fields"),
    )


def _get_numeric_text(numeric_type: str) -> Column:
    """Return the raw value of the feed's only field of `numeric_type`, or "0" if the feed has none."""
    values_by_entity = {
        entity.name: coalesce(
            _get_field_text(entity, field.name),
            lit("0" if field.name in ZERO_DEFAULT_FIELDS else ""),
        )
        for entity in FEED_ENTITIES
        for field in entity.fields
        if field.landed_type == numeric_type
    }
    return coalesce(case_by_value("entity", values_by_entity), lit("0"))


def _get_rejection_reason() -> Column:
    missing_required_by_entity = {
        entity.name: any_of(
            coalesce(_get_field_text(entity, name), lit("")) == ""
            for name in field_names
        )
        for entity, field_names in REQUIRED_FIELDS.items()
    }
    history = schemas.ORDER_STATUS_HISTORY
    inventory = schemas.INVENTORY
    return first_matching_label(
        {
            "bad_number": col("amount").isNull() | col("units").isNull(),
            "missing_id": case_by_value("entity", missing_required_by_entity),
            "bad_date": _is_entity_line(history)
            & parse_bare_date(_get_field_text(history, "StatusDate")).isNull(),
            "missing_field": _is_entity_line(inventory)
            & _get_field_text(inventory, "LastUpdated").isNull(),
        }
    )


def _is_entity_line(entity: Entity) -> Column:
    return col("entity") == entity.name


def _get_field_text(entity: Entity, field_name: str) -> Column:
    return get("texts", entity.field_names.index(field_name))
