"""Skew-tolerant joins that base broadcast decisions on measured sizes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    min_by,
    octet_length,
    struct,
)

from tillworks.operators.frames import global_aggregate
from tillworks.session import materialize

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_PUSHED_KEYS = 2_000
_BYTES_PER_BROADCAST_ROW = 64


class IdConflictError(ValueError):
    """An id that should name one record came again with other content."""


class SizeStats:
    """The measured size of a materialized DataFrame, used to decide if it or a similar, smaller one can be broadcast."""

    def __init__(self, rows: DataFrame):
        row_text = concat_ws("", *[col(name).cast("string") for name in rows.columns])
        self.rows, text_bytes = rows.agg(
            count("*"), F.sum(octet_length(row_text))
        ).first()
        self.is_small = (
            text_bytes or 0
        ) + self.rows * _BYTES_PER_BROADCAST_ROW <= MAX_BROADCAST_BYTES


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    size: SizeStats | None = None,
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed on `key`, to `lookup`. Null keys never match.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides of the join come
    directly from a shuffle. `lookup` is usually aggregated by the same key, so a plain join would
    reuse its partitioning and silently disable skew handling. A null-safe join hashes the key
    differently, so both sides get their own shuffle unless `lookup` is small enough for Spark to
    broadcast. Spark can only estimate a checkpoint's size; pass `size` to use a measurement instead.
    """
    if size and size.is_small:
        return rows.join(broadcast(lookup), key, how)
    has_key = col(key).isNotNull()
    if how in ("inner", "left_semi"):
        rows = rows.filter(has_key)
    return join_null_safe(rows, lookup.filter(has_key), [key], how)


def filter_new_rows(
    rows: DataFrame, existing: DataFrame, id_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ID is not in `existing`. IDs increase monotonically and are unique per `within` group."""
    join_keys = [*within, id_column]
    return rows.join(
        _prune_to_id_range(rows, existing, id_column).select(*join_keys),
        join_keys,
        "left_anti",
    )


def check_id_conflicts(
    rows: DataFrame,
    existing: DataFrame,
    id_column: str,
    content: Sequence[str],
    within: Sequence[str] = (),
) -> None:
    """Raise `IdConflictError` if `filter_new_rows` would drop a row whose `content` differs from what is stored."""
    join_keys = [*within, id_column]
    existing_content = _prune_to_id_range(rows, existing, id_column).select(
        *join_keys, struct(*content).alias("before")
    )
    joined = rows.select(*join_keys, struct(*content).alias("now")).join(
        existing_content, join_keys
    )
    duplicate_flags = joined.groupBy(*join_keys, "now").agg(
        bool_or(col("now") == col("before")).alias("is_copy")
    )
    if conflict := duplicate_flags.filter(~col("is_copy")).select(*join_keys).first():
        raise IdConflictError(f"{conflict.asDict()} came again with other content")


def _prune_to_id_range(
    rows: DataFrame, existing: DataFrame, id_column: str
) -> DataFrame:
    """Filter `existing` to the ID range of `rows`, so the scan can skip the rest using Parquet statistics."""
    min_id = global_aggregate(rows, F.min(id_column))
    max_id = global_aggregate(rows, F.max(id_column))
    return existing.filter(col(id_column).between(min_id, max_id))


class KeySet:
    """The distinct keys affected by a change, used to filter large tables.

    Keys are materialized and measured lazily. A predicate on the first key column is pushed down to the
    scan: an IN list for up to `MAX_PUSHED_KEYS` keys, otherwise a min/max range. The remaining rows are
    semi-joined to the keys, which are broadcast if small enough.
    """

    def __init__(self, keys_df: DataFrame):
        self._mentions = keys_df

    @cached_property
    def keys(self) -> DataFrame:
        return broadcast(self._stored) if self.size.is_small else self._stored

    @cached_property
    def size(self) -> SizeStats:
        return SizeStats(self._stored)

    def pick_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys, using null-safe equality."""
        return join_null_safe(
            rows.filter(self._scan_filter), self.keys, self.keys.columns, "left_semi"
        )

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(self._mentions.distinct())

    @cached_property
    def _scan_filter(self) -> Column:
        column = col(self._stored.columns[0])
        use_in_list = self.size.rows <= MAX_PUSHED_KEYS
        bounds = array(min_by(column, column.isNotNull()), F.min(column), F.max(column))
        collected = self._stored.select(
            column if use_in_list else explode(bounds)
        ).toArrow()[0]
        values = sorted(collected.drop_null().unique().to_pylist())
        predicate = (
            column.isin(values)
            if use_in_list or not values
            else column.between(values[0], values[-1])
        )
        return predicate | column.isNull() if collected.null_count else predicate
