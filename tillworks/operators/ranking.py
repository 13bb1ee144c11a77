"""Latest-record deduplication and top-N ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ("seq_no",)
) -> DataFrame:
    """Return the latest record per key, ordering the `by` columns descending with nulls last.

    Rows that tie on `by` must be exact duplicates. Each task reduces a hot key to one row before the
    shuffle, and the result is partitioned and sorted by `keys`, ready for a join on them.
    """
    return get_top_n_per_group(df, keys, [desc(name) for name in by], count=1).drop(
        "rank_no"
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key, with their rank in `rank_no`.

    Spark applies the group limit in each task before the shuffle, so large groups are never shuffled in full.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= count)


def get_top_n(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first `count` rows in ascending `order`, with their rank in `rank_no`."""
    ordered = df.select(
        struct(*order).alias("position"), struct("*").alias("row")
    ).orderBy("position")
    collected = ordered.limit(count).agg(
        sort_array(collect_list(struct("position", "row"))).alias("rows")
    )
    ranked = collected.select(posexplode("rows.row").alias("index", "row"))
    return ranked.select((col("index") + 1).alias("rank_no"), "row.*")
