"""Find hash key collisions in large datasets where most keys are unique."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.ragged import is_run_start
from tillworks.llm.tasks import Columns, map_groups, map_partitions
from tillworks.session import get_shuffle_partitions

_ENTRIES_PER_BUCKET = 500_000
_BUCKETS_PER_TASK = 4
_SPARK_TYPES = {"int32": "int", "int64": "long"}


def find_key_collisions(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Columns],
    entry_dtype: np.dtype,
    expected: int,
) -> DataFrame:
    """Return the entries whose `key` occurs more than once.

    Entries are packed into one row per hash bucket for the shuffle. A task sends a duplicate key to
    its bucket only once and distributes the remaining entries evenly, since they are already known
    to collide. This prevents a hot key from skewing bucket sizes.

    Args:
        extract_entries: returns the entries of a record batch as columns matching `entry_dtype`.
        entry_dtype: structured dtype of integer fields, including `key` and `doc_id`.
        expected: estimated entry count, used to choose the number of buckets.
    """

    def to_columns(entries: np.ndarray) -> Columns:
        return [entries[name] for name in entry_dtype.names]

    schema = ", ".join(
        f"{name} {_SPARK_TYPES[entry_dtype[name].name]}" for name in entry_dtype.names
    )
    return map_collisions(
        df,
        extract_entries,
        entry_dtype,
        compute_num_buckets(df.sparkSession, expected),
        to_columns,
        schema,
    )


def compute_num_buckets(spark: SparkSession, expected: int) -> int:
    """Return the number of buckets to use for the `expected` entry count."""
    return max(
        expected // _ENTRIES_PER_BUCKET,
        _BUCKETS_PER_TASK * get_shuffle_partitions(spark),
    )


def map_collisions(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Columns],
    entry_dtype: np.dtype,
    num_buckets: int,
    map_fn: Callable[[np.ndarray], Columns],
    schema: str,
    max_entries_per_key: int = 1,
) -> DataFrame:
    """Apply `map_fn` to each bucket's colliding entries (see `find_key_collisions`), sorted by key.

    Each batch sends up to `max_entries_per_key` entries of a key to that key's bucket. If some of a key's entries
    went to other buckets, at least one of those in the current bucket has the additional `spread` field set.
    """
    flagged_dtype = np.dtype([*entry_dtype.descr, ("spread", "?")])

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hot_keys = np.empty(0, np.int64)
        for batch in batches:
            columns = extract_entries(batch)
            order = np.argsort(columns[entry_dtype.names.index("key")])
            entries = np.empty(len(order), flagged_dtype)
            for name, column in zip(entry_dtype.names, columns, strict=True):
                entries[name] = column[order]
            keys = entries["key"].copy()
            exceeds_limit = np.zeros(len(keys), bool)
            exceeds_limit[max_entries_per_key:] = (
                keys[max_entries_per_key:] == keys[:-max_entries_per_key]
            )
            should_redistribute = exceeds_limit | (
                np.searchsorted(hot_keys, keys, "right")
                > np.searchsorted(hot_keys, keys)
            )
            entries["spread"] = should_redistribute | np.roll(exceeds_limit, -1)
            hot_keys = np.unique(keys[should_redistribute])
            yield pack_buckets(
                entries,
                np.where(
                    should_redistribute,
                    entries["doc_id"] + np.arange(len(keys)),
                    keys >> 16,
                )
                % num_buckets,
            )

    def process_bucket(bucket: pa.Table) -> Columns:
        entries = np.frombuffer(b"".join(bucket["entries"].to_pylist()), flagged_dtype)
        order = np.argsort(entries["key"])
        return map_fn(
            entries.take(
                order[
                    entries["spread"][order]
                    | _duplicate_key_mask(entries["key"][order])
                ]
            )
        )

    # Bucket assignment depends on row order, so sort to keep task retries deterministic.
    sorted_df = df.sortWithinPartitions(*df.columns)
    return map_groups(
        map_partitions(sorted_df, assign_buckets, "bucket long, entries binary"),
        "bucket",
        process_bucket,
        schema,
    )


def _duplicate_key_mask(sorted_keys: np.ndarray) -> np.ndarray:
    equals_previous = ~is_run_start(sorted_keys)
    return equals_previous | np.roll(equals_previous, -1)


def pack_buckets(entries: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Return each distinct bucket id with its entries serialized into a single binary value."""
    order = np.argsort(bucket_ids)
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    return [
        bucket_ids[order[starts]],
        [
            bucket_entries.tobytes()
            for bucket_entries in np.split(entries.take(order), starts)[1:]
        ],
    ]
