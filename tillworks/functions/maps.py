"""Build map columns from input that may contain duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    element_at,
    map_from_arrays,
    reverse,
    size,
    transform,
    when,
)


def map_from_arrays_keep_last(keys: Column, values: Column) -> Column:
    """Build a map from two equal-length arrays, keeping the last value for each duplicate key."""
    distinct_keys = array_distinct(keys)
    last_values = transform(
        distinct_keys,
        lambda key: element_at(values, -array_position(reverse(keys), key).cast("int")),
    )
    has_duplicates = size(distinct_keys) < size(keys)
    return when(has_duplicates, map_from_arrays(distinct_keys, last_values)).otherwise(
        map_from_arrays(keys, values)
    )
