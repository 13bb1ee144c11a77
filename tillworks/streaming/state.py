"""Per-key aggregation in Spark's state store, where each micro-batch reads and writes only its own keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, explode, sequence

from tillworks.functions.values import epoch_week
from tillworks.sinks.base import Table


class CheckpointMismatchError(RuntimeError):
    """A table was written under another checkpoint; without that state, records would be double-counted."""


def aggregate_by_key(
    stream_df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute `agg_exprs` per key over all batches so far. Update mode emits only the current batch's keys.

    `is_new` is true if no earlier batch contained the key, and `first_seen` is the timestamp of its first batch.
    The state has one entry per key, and partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    first_batch_time = F.min("batch_time")
    last_batch_time = F.max("batch_time")
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(*key_cols)
    return grouped.agg(
        first_batch_time.alias("first_seen"),
        (first_batch_time == last_batch_time).alias("is_new"),
        *agg_exprs,
    )


def get_week_partitions(
    df: DataFrame, start_col: Column | str, end_col: Column | str
) -> list[int]:
    """Return the distinct epoch weeks spanned by any row's time range, for partition pruning."""
    weeks_df = df.select(explode(sequence(epoch_week(start_col), epoch_week(end_col))))
    return [week for (week,) in weeks_df.distinct().collect()]


def require_same_checkpoint(table: Table, batch_label: str) -> None:
    """Raise `CheckpointMismatchError` if the table was last written under a different checkpoint."""
    last_label = table.last_label()
    if last_label and last_label.rpartition("-")[0] != batch_label.rpartition("-")[0]:
        raise CheckpointMismatchError(
            f"{table.schema.name} belongs to another checkpoint; restore that, or start on new tables"
        )
