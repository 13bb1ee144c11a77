"""Combine records of different entities under a common schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillworks.operators.frames import union_all
from tillworks.schemas import Entity, Field

# Maps each common column to its data type and candidate source columns.
_COMMON_COLUMN_SPECS = {
    "order_id": ("string", ["order_id"]),
    "other_id": ("string", ["customer_id", "product_id", "promo_id"]),
    "amount": ("double", ["total_amount", "subtotal", "discount_applied", "amount"]),
    "units": ("int", ["quantity", "stock_level"]),
    "status_text": ("string", ["order_status", "payment_status", "shipment_status"]),
    "time_text": (
        "string",
        ["order_date", "status_date", "delivery_date", "last_updated"],
    ),
}


def build_common_columns(
    entity: Entity, get_column: Callable[[Field], Column]
) -> dict[str, Column]:
    """Build expressions for `record_id` and the common columns, using null where the entity has no matching field."""
    columns = {"record_id": get_column(entity.id)}
    for name, (dtype, candidates) in _COMMON_COLUMN_SPECS.items():
        source_field = next(
            (field for field in entity.fields if field.column in candidates), None
        )
        columns[name] = (
            get_column(source_field) if source_field else lit(None).cast(dtype)
        )
    return columns


def build_record_overview(records_by_entity: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union all records, replacing entity-specific columns with `record_type` and the common columns."""
    return union_all(
        df.select(
            *[name for name in df.columns if name not in entity.columns],
            lit(entity.name).alias("record_type"),
            *[
                column.alias(name)
                for name, column in build_common_columns(
                    entity, lambda field: col(field.column)
                ).items()
            ],
        )
        for entity, df in records_by_entity.items()
    )
