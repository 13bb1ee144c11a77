"""Helpers for running numpy code inside Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.folders import HadoopPath
from tillworks.session import get_shared_dir, get_shuffle_partitions

SLICE_BYTES = 2 << 20

Columns = Sequence[pa.Array | np.ndarray | Sequence]

_PACKAGE = Path(__file__).parent.parent
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of batch slices. It must yield columns in `schema` order."""
    _ship_package(df.sparkSession)
    arrow_schema = _resolve_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice
            for batch in batches
            for batch_slice in _split_batch(batch, slice_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each batch slice to output columns with `func`."""
    return map_partitions(df, lambda batches: map(func, batches), schema, slice_bytes)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each group to output columns with `func`. The caller must keep group sizes bounded."""
    _ship_package(df.sparkSession)
    arrow_schema = _resolve_arrow_schema(schema)
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    grouped = df.repartition(get_shuffle_partitions(df.sparkSession), key).groupBy(key)
    return grouped.applyInArrow(
        lambda group: pa.Table.from_batches(
            [_to_record_batch(func(group), arrow_schema)]
        ),
        schema,
    )


def map_sorted_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like `map_slices`, but slices are sorted by a non-null integer key and split only at key boundaries.

    Prefer this for many small groups, where `map_groups` would call `func` once per group.
    """

    def process_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(keys.searchsorted(keys[-1]))
            if last_group_start or (
                pending and pending[-1][key][-1].as_py() != keys[0]
            ):
                yield func(
                    _concat_batches([*pending, batch.slice(0, last_group_start)])
                )
                pending = []
            pending.append(batch.slice(last_group_start))
        if pending:
            yield func(_concat_batches(pending))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_complete_groups, schema
    )


def add_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Columns],
    added_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns in `added_ddl`, computed from `input_cols`, replacing existing columns of the same name."""
    added_schema = StructType.fromDDL(added_ddl)
    replaced_names = {name.lower() for name in added_schema.names}
    retained_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in replaced_names
    ]
    input_indices = [df.columns.index(name) for name in input_cols]
    # Temporarily rename columns by position to handle special characters and duplicate names.
    positional_df = df.toDF(*[f"_{i}" for i in range(len(df.columns))])

    def append_columns(batch: pa.RecordBatch) -> Columns:
        return [
            *batch.select(retained_indices).columns,
            *func(*batch.select(input_indices).columns),
        ]

    schema = StructType(
        [*[positional_df.schema[i] for i in retained_indices], *added_schema]
    )
    return map_slices(positional_df, append_columns, schema, slice_bytes).toDF(
        *[df.columns[i] for i in retained_indices], *added_schema.names
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id."""
    return documents.select(col("doc_id").cast("long"), "text").where(
        col("doc_id").isNotNull()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back. The files last until the application ends.

    Like a checkpoint, the result survives executor loss, but it is compressed and supports column pruning.
    Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = (_get_session_folder(spark, "table") / "rows").path
    cleanup_was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    if not cleanup_was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        if not cleanup_was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    return spark.read.schema(df.schema).parquet(path)


def _get_session_folder(spark: SparkSession, purpose: str) -> HadoopPath:
    return HadoopPath(spark, get_shared_dir(spark)).session_area(purpose)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most `max_bytes`. A single row over the limit is yielded intact."""
    num_slices = min(batch.num_rows, batch.nbytes // max_bytes + 1)
    if num_slices == 1:
        yield batch
    elif num_slices:
        for start, end in pairwise(
            batch.num_rows * i // num_slices for i in range(num_slices + 1)
        ):
            yield from _split_batch(batch.slice(start, end - start), max_bytes)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    (combined,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return combined


def _resolve_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema. An empty `columns` produces an empty batch."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(
            columns or [[]] * len(arrow_schema), arrow_schema.types, strict=True
        )
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _ship_package(spark: SparkSession) -> None:
    """Send this library's sources to the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    staging_dir = _get_session_folder(spark, _PACKAGE.name)
    zip_path = staging_dir / f"{staging_dir.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.path)
    _contexts_with_package.add(sc)
