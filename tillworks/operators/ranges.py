"""Explode integer and date ranges into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    least,
    lit,
    sequence,
    unix_date,
)

from tillworks.session import get_shuffle_partitions

_BLOCK_SIZE = 1024


def expand_range(df: DataFrame, name: str, start: Column, end: Column) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive, dropping rows with an empty range.

    Ranges are split into blocks and repartitioned, so a very long range does not produce one huge
    array or run in a single task.
    """
    blocks = (
        df.withColumns({"_first": start, "_last": end})
        .filter(col("_first") <= col("_last"))
        .withColumn("_start", explode(sequence("_first", "_last", lit(_BLOCK_SIZE))))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_start")
    )
    block_values = sequence("_start", least(col("_start") + (_BLOCK_SIZE - 1), "_last"))
    return blocks.select(*df.columns, explode(block_values).alias(name))


def expand_days(df: DataFrame, name: str, start: Column, end: Column) -> DataFrame:
    """Repeat each row for every calendar day from `start` to `end` inclusive."""
    expanded = expand_range(df, name, unix_date(start), unix_date(end))
    return expanded.withColumn(name, date_from_unix_date(name))
