"""Helpers for building and validating DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit

from tillworks.schemas import TableSchema

_ROWS_PER_WRITER = 100_000


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or stored table does not match the declared schema."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(
            *[
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in column_types.items()
            ]
        )
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession,
    column_types: Mapping[str, str],
    rows: Iterable[Sequence[object]],
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as labels a report lists even when they have no data.

    Unlike `createDataFrame`, this needs no Python worker on the executors.
    """
    rows_json = json.dumps(
        [dict(zip(column_types, row, strict=True)) for row in rows], default=str
    )
    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in column_types.items())
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{fields_ddl}>>"))
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Predicate pushdown inlines a projected expression into a filter once per reference. The optimizer
    cannot push a filter below the generator that produces its input, so the value is wrapped in `explode`.
    """
    return df.withColumn(name, explode(array(expression)))


def ensure_parallelism(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a batch scan across all cores if it has so few splits that expensive parsing would leave most idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, unique_column)


def coalesce_for_write(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce partitions without a shuffle to avoid writing small files."""
    return df.coalesce(row_count // _ROWS_PER_WRITER + 1)


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery usable in any DataFrame."""
    return df.agg(aggregate).scalar()


def conform(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select columns in schema order, raising `SchemaMismatchError` on missing, extra or mistyped columns."""
    actual = set(df.dtypes)
    expected = set(schema.spark_types.items())
    if actual != expected:
        raise SchemaMismatchError(
            f"{schema.name}: rows lack {sorted(expected - actual)} and have undeclared {sorted(actual - expected)}"
        )
    return df.select(*schema.columns)
