"""Skew-tolerant running aggregates per key.

A window over `partitionBy(key)` sorts all rows of a key in a single task. This module samples the data
to detect hot keys and range-partitions each one into consecutive slices. The window runs per slice,
and a small broadcast table supplies the partial aggregates of the other slices. Results are exact
regardless of the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    last,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillworks.operators.joins import join_null_safe
from tillworks.session import materialize, get_shuffle_partitions

# Up to this total row count, the overhead of slicing outweighs the benefit.
UNSLICED_ROWS = 20_000

_BOUNDARIES_PER_PARTITION = 16
_MAX_BOUNDARIES = 100_000
# A key with this many sampled boundaries fills about a quarter of a shuffle partition.
_HOT_KEY_BOUNDARY_THRESHOLD = 4


@dataclass(frozen=True)
class RunningAggregate:
    """A per-key aggregate that can be computed from partial results per slice.

    Attributes:
        value: the input expression for each row.
        of_slice: the partial aggregate for a whole slice.
        over: aggregates row values or partial aggregates over a window.
        combine: merges the result within a row's slice with the result across slices.
    """

    value: Column
    of_slice: Column
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        of_slice=F.sum(value),
        over=lambda column, window: F.sum(column).over(_earlier(window)),
        combine=lambda local, carried: coalesce(
            local + carried, local, carried, lit(0)
        ),
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows."""
    return RunningAggregate(
        value,
        of_slice=F.max(value),
        over=lambda column, window: F.max(column).over(_earlier(window)),
        combine=greatest,
    )


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        of_slice=max_by(value, when(value.isNotNull(), col("_position"))),
        over=lambda column, window: last(column, ignorenulls=True).over(
            _earlier(window)
        ),
        combine=coalesce,
    )


def sum_over_group(value: Column) -> RunningAggregate:
    """Build a sum over all rows of the key, which is null if every value is null."""
    return RunningAggregate(
        value,
        of_slice=F.sum(value),
        over=lambda column, window: F.sum(column).over(_with_unbounded_frame(window)),
        combine=lambda local, carried: coalesce(carried, local),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of the named `aggregates`.

    Args:
        keys: grouping columns; if empty, all rows form a single group.
        order: ascending sort expressions, which must uniquely order the rows of a group.
    """
    group_keys = list(keys) or ["_all"]
    materialized = materialize(rows if keys else rows.withColumn("_all", lit(True)))
    sliced = _slice_hot_groups(
        materialized.withColumn("_position", struct(*order)), group_keys, aggregates
    )

    slice_window = Window.partitionBy(*group_keys, "_slice").orderBy(*order)
    result_columns = [
        aggregate.combine(
            aggregate.over(aggregate.value, slice_window), col(f"_carried_{name}")
        ).alias(name)
        for name, aggregate in aggregates.items()
    ]
    return sliced.select(*rows.columns, *result_columns)


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _slice_hot_groups(
    rows: DataFrame, group_keys: list[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Add the `_slice` index and, per aggregate, a `_carried_<name>` column with its result across slices."""
    boundaries, max_boundary_count = _cuts(rows, group_keys)
    if not max_boundary_count:
        return rows.withColumns(
            {"_slice": lit(0), **{f"_carried_{name}": lit(None) for name in aggregates}}
        )

    # Both broadcasts are bounded by a small multiple of _MAX_BOUNDARIES entries, regardless of input size.
    sliced = _count_boundaries_before(
        join_null_safe(rows, broadcast(boundaries), group_keys, "left"),
        max_boundary_count,
    )
    slice_aggregates = (
        sliced.filter(col("_cuts").isNotNull())
        .groupBy(*group_keys, "_slice")
        .agg(
            *[aggregate.of_slice.alias(name) for name, aggregate in aggregates.items()]
        )
    )
    group_window = Window.partitionBy(*group_keys).orderBy("_slice")
    carried = [
        aggregate.over(col(name), group_window).alias(f"_carried_{name}")
        for name, aggregate in aggregates.items()
    ]
    return join_null_safe(
        sliced,
        broadcast(slice_aggregates.select(*group_keys, "_slice", *carried)),
        [*group_keys, "_slice"],
        "left",
    )


def _cuts(rows: DataFrame, group_keys: list[str]) -> tuple[DataFrame | None, int]:
    """Return each hot group's sorted slice boundaries from a uniform sample, and the largest boundary count."""
    row_count = rows.count()
    if row_count <= UNSLICED_ROWS:
        return None, 0
    sample_size = min(
        _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
        _MAX_BOUNDARIES,
        row_count,
    )
    sample = rows.filter(
        pmod(xxhash64(*group_keys, "_position"), row_count // sample_size) == 0
    )
    boundaries = materialize(
        sample.select(*group_keys, "_position")
        .limit(2 * _MAX_BOUNDARIES)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
        .filter(size("_cuts") >= _HOT_KEY_BOUNDARY_THRESHOLD)
    )
    return boundaries, boundaries.agg(F.max(size("_cuts"))).first()[0] or 0


def _count_boundaries_before(rows: DataFrame, max_boundary_count: int) -> DataFrame:
    """Assign `_slice` by binary search in `_cuts`, unrolled into projections so that it stays in generated code."""
    rows = rows.withColumn("_slice", lit(0))
    for bit in reversed(range(max_boundary_count.bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        reached_boundary = try_element_at("_cuts", candidate_slice) <= col("_position")
        rows = rows.withColumn(
            "_slice", when(reached_boundary, candidate_slice).otherwise(col("_slice"))
        )
    return rows
