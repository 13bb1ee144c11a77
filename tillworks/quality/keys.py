"""Checks for key and length constraints that the warehouse declares but does not enforce before a load."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from tillworks import schemas
from tillworks.functions.csv_text import string_array_literal
from tillworks.functions.measures import case_by_value, sum_counts
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.operators.joins import skew_safe_join
from tillworks.schemas import Entity, TableSchema

# Maps each entity to all of its rows. Rows with the same `seq_no` are duplicates and count once.
EntityFrames = Mapping[Entity, DataFrame]


class ForeignKey(NamedTuple):
    """A reference from `child` to `parent` through a column named after the parent's id column."""

    child: Entity
    parent: Entity


class TextColumnMapping(NamedTuple):
    """Text columns of `source` that are loaded into the columns of the same name in `target`."""

    source: Entity
    target: TableSchema
    columns: tuple[str, ...]


FOREIGN_KEYS = (
    *[ForeignKey(child, schemas.ORDERS) for child in schemas.ORDER_CHILD_ENTITIES],
    ForeignKey(schemas.ORDER_DETAILS, schemas.PRODUCTS),
    ForeignKey(schemas.INVENTORY, schemas.PRODUCTS),
    ForeignKey(schemas.PRODUCT_SUPPLIERS, schemas.PRODUCTS),
    ForeignKey(schemas.ORDER_PROMOTIONS, schemas.PROMOTIONS),
    ForeignKey(schemas.ORDERS, schemas.CUSTOMERS),
    ForeignKey(schemas.PRODUCT_SUPPLIERS, schemas.SUPPLIERS),
)
DIMENSION_EXPORTS = {
    schemas.DIM_CUSTOMERS.name: schemas.CUSTOMERS,
    schemas.DIM_PRODUCTS.name: schemas.PRODUCTS,
    schemas.DIM_SUPPLIERS.name: schemas.SUPPLIERS,
    schemas.DIM_PROMOTIONS.name: schemas.PROMOTIONS,
}
TEXT_COLUMN_MAPPINGS = (
    TextColumnMapping(
        schemas.ORDERS, schemas.FACT_ORDERS, ("order_id", "customer_id", "order_status")
    ),
    TextColumnMapping(schemas.ORDER_DETAILS, schemas.FACT_ORDERS, ("product_id",)),
    TextColumnMapping(schemas.ORDER_PROMOTIONS, schemas.FACT_ORDERS, ("promo_id",)),
    TextColumnMapping(
        schemas.PAYMENTS, schemas.FACT_ORDERS, ("payment_method", "payment_status")
    ),
    TextColumnMapping(
        schemas.INVENTORY, schemas.FACT_INVENTORY, ("inventory_id", "product_id")
    ),
    TextColumnMapping(
        schemas.CUSTOMERS,
        schemas.DIM_CUSTOMERS,
        ("customer_id", "customer_name", "email", "address"),
    ),
    TextColumnMapping(
        schemas.SUPPLIERS,
        schemas.DIM_SUPPLIERS,
        ("supplier_id", "supplier_name", "contact_info"),
    ),
    TextColumnMapping(
        schemas.PRODUCTS,
        schemas.DIM_PRODUCTS,
        ("product_id", "product_name", "category"),
    ),
    TextColumnMapping(
        schemas.PROMOTIONS, schemas.DIM_PROMOTIONS, ("promo_id", "campaign_type")
    ),
)


def count_orphan_keys(tables: EntityFrames) -> DataFrame:
    """Count the checked, null and orphan rows and the distinct orphan ids for each foreign key."""
    group_schema = {"table_name": "string", "column_name": "string"}
    orphan_counts = (
        union_all(
            _find_orphan_rows(tables, parent)
            for parent in dict.fromkeys(fk.parent for fk in FOREIGN_KEYS)
        )
        .groupBy(*group_schema, "id")
        .agg(countDistinct("seq_no").alias("rows"))
    )
    all_foreign_keys = [(fk.child.table, fk.parent.id.column) for fk in FOREIGN_KEYS]
    return (
        union_all(
            [
                orphan_counts,
                _checked(tables),
                create_literal_df(
                    orphan_counts.sparkSession, group_schema, all_foreign_keys
                ),
            ]
        )
        .groupBy(*group_schema)
        .agg(
            sum_counts("checked_rows").alias("checked_rows"),
            sum_counts(when(col("id").isNull(), col("rows"))).alias("null_rows"),
            sum_counts(when(col("id").isNotNull(), col("rows"))).alias("orphan_rows"),
            count("id").alias("orphan_keys"),
        )
    )


def _find_orphan_rows(tables: EntityFrames, parent: Entity) -> DataFrame:
    """Return the rows of all child tables of `parent` whose foreign key (`id`) is null or unmatched."""
    parent_id = col(parent.id.column).alias("id")
    child_keys = union_all(
        tables[fk.child].select(
            lit(fk.child.table).alias("table_name"), parent_id, "seq_no"
        )
        for fk in FOREIGN_KEYS
        if fk.parent == parent
    )
    parent_keys = tables[parent].select(parent_id).distinct()
    return skew_safe_join(child_keys, parent_keys, "id", "left_anti").withColumn(
        "column_name", lit(parent.id.column)
    )


def _checked(tables: EntityFrames) -> DataFrame:
    """Return `checked_rows` for each foreign key, counting each table once even if it has several keys."""
    fk_columns = defaultdict(list)
    for child, parent in FOREIGN_KEYS:
        fk_columns[child].append(parent.id.column)
    column_names = case_by_value(
        "table_name",
        {
            child.table: string_array_literal(columns)
            for child, columns in fk_columns.items()
        },
    )
    return (
        union_all(
            tables[child].select(lit(child.table).alias("table_name"), "seq_no")
            for child in fk_columns
        )
        .groupBy("table_name")
        .agg(countDistinct("seq_no").alias("checked_rows"))
        .withColumn("column_name", explode(column_names))
    )


def find_duplicate_dimension_keys(exports: EntityFrames) -> DataFrame:
    """Find the duplicate or null dimension keys that the static load would write.

    `row_count` is derived from line counts, without building the dimensions. Where it exceeds
    `source_lines`, the cause is a product with several suppliers rather than a duplicate line.
    """
    key_occurrences = [
        df.select(
            lit(table_name).alias("table_name"),
            col(entity.id.column).alias("key_value"),
            lit(1).alias(count_column),
        )
        for table_name, entity in DIMENSION_EXPORTS.items()
        for count_column, df in {
            "source_lines": exports[entity],
            "links": exports[schemas.PRODUCT_SUPPLIERS],
        }.items()
        if entity.id.column in df.columns
    ]
    match_count = when(col("key_value").isNotNull(), col("links")).otherwise(0)
    rows_per_line = {
        schemas.DIM_PRODUCTS.name: greatest(match_count, lit(1)),
        schemas.DIM_SUPPLIERS.name: least(match_count, lit(1)),
    }
    row_count = col("source_lines") * coalesce(
        case_by_value("table_name", rows_per_line), lit(1)
    )
    return (
        union_all(key_occurrences)
        .groupBy("table_name", "key_value")
        .agg(count("source_lines").alias("source_lines"), count("links").alias("links"))
        .select("table_name", "key_value", row_count.alias("row_count"), "source_lines")
        .filter(col("row_count") > when(col("key_value").isNull(), 0).otherwise(1))
    )


def check_text_lengths(tables: EntityFrames) -> DataFrame:
    """Count the values that exceed each loaded text column's limit, in characters and in UTF-8 bytes.

    Export columns are reported by header name, and landed table columns by column name.
    """
    group_schema = {
        "source_name": "string",
        "column_name": "string",
        "max_length": "int",
    }
    column_limits, length_dfs = [], []
    for source, target, columns in TEXT_COLUMN_MAPPINGS:
        field_structs = []
        for field in (field for field in source.fields if field.column in columns):
            column_name = (
                field.column if source in schemas.STREAMED_ENTITIES else field.name
            )
            column_limits.append(
                (source.table, column_name, target.max_lengths[field.column])
            )
            field_structs.append(
                struct(
                    *map(lit, column_limits[-1]),
                    length(field.column),
                    octet_length(field.column),
                )
            )
        length_dfs.append(
            tables[source].select(
                "seq_no",
                inline(array(*field_structs)).alias(*group_schema, "chars", "bytes"),
            )
        )

    # Group by `seq_no` only for values over the limit, so only those are shuffled for deduplication.
    lengths = (
        union_all(
            [
                *length_dfs,
                create_literal_df(
                    length_dfs[0].sparkSession, group_schema, column_limits
                ),
            ]
        )
        .groupBy(*group_schema, when(col("bytes") > col("max_length"), col("seq_no")))
        .agg(F.max("chars").alias("chars"), F.max("bytes").alias("bytes"))
    )
    return lengths.groupBy(*group_schema).agg(
        count_if(col("chars") > col("max_length")).alias("over_chars"),
        count_if(col("bytes") > col("max_length")).alias("over_bytes"),
        F.max("bytes").alias("longest_bytes"),
    )
