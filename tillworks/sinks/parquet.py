"""Plain Parquet tables for deployments without a transactional table format.

Spark's `overwrite` mode deletes before writing, and its `append` mode duplicates rows on retry. Here
each write is one Spark job into a new subdirectory, which is committed once the next numbered file in
`_commits` lists it. Nothing is overwritten or deleted, so an interrupted job leaves the table unchanged
and readers get snapshot isolation.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.folders import HadoopPath, CommitLog
from tillworks.functions.values import epoch_week
from tillworks.operators.frames import SchemaMismatchError, conform, create_empty_df
from tillworks.operators.joins import KeySet, join_null_safe
from tillworks.schemas import TableSchema
from tillworks.sinks.base import TableStore, Table, validate_table_names

MAX_SMALL_COMMITS = 32
LARGE_FOLDER_BYTES = 8 * 1024**3
MAX_RETAINED_LABELS = 100
ROWS_PER_GROUP = 100_000
ROWS_PER_PAGE = 2_000

_METADATA_FILE = "_table.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs write to a table concurrently. The write that finishes second is not committed."""


@dataclass(frozen=True)
class TableVersion:
    """Snapshot metadata for one committed version of a table.

    Attributes:
        number: the version number, or 0 before the first commit.
        folders: the size in bytes of each active data directory, oldest first.
        added: the directory this commit added, or None if the commit replaced existing ones.
        labels: the most recent idempotency labels.
    """

    number: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    added: str | None = None
    labels: list[str] = field(default_factory=list)


class ParquetTable(Table):
    """A merge-on-read table: upserts write only the changed keys, and reads use the latest commit per key.

    A write that leaves more than `max_folders` small directories triggers compaction. A retry is detected
    by its label until `MAX_RETAINED_LABELS` newer labels have been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        max_folders: int = MAX_SMALL_COMMITS,
    ):
        self.schema = schema
        self._spark = spark
        self._folder = HadoopPath(spark, path)
        self._commits = CommitLog(self._folder / "_commits")
        self._max_folders = max_folders

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ParquetTable:
        """Open an existing table using the schema stored in its metadata."""
        metadata = json.loads((HadoopPath(spark, path) / _METADATA_FILE).read_text())
        return cls(
            spark, path, TableSchema(**metadata | {"key": tuple(metadata["key"])})
        )

    def exists(self) -> bool:
        return (self._folder / _METADATA_FILE).exists()

    def create(self) -> None:
        expected_schema = json.dumps(asdict(self.schema))
        metadata_file = self._folder / _METADATA_FILE
        if metadata_file.exists() or not metadata_file.claim(expected_schema):
            if (stored_schema := metadata_file.read_text()) != expected_schema:
                raise SchemaMismatchError(
                    f"{self._folder} is {stored_schema}, not {expected_schema}"
                )

    def version(self) -> int:
        """Return the latest version number, or 0 before the first commit."""
        return self._commits.newest()

    def last_label(self, prefix: str = "") -> str | None:
        return next(
            (
                label
                for label in reversed(self._at().labels)
                if label.startswith(prefix)
            ),
            None,
        )

    def is_empty(self) -> bool:
        data_dirs = self._at().folders
        return not data_dirs or self._scan(data_dirs).isEmpty()

    def read(
        self,
        key_filter: KeySet | None = None,
        version: int | None = None,
        weeks: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest or a given version, optionally filtered by key and week."""
        return self._combine(list(self._at(version).folders), key_filter, weeks)

    def read_appended(self, after_version: int, up_to_version: int) -> DataFrame:
        """Read the rows appended between `after_version` (exclusive) and `up_to_version` (inclusive)."""
        added_dirs = [
            self._at(number + 1).added for number in range(after_version, up_to_version)
        ]
        return self._scan([name for name in added_dirs if name]).drop("commit")

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        if self.schema.key:
            raise ValueError(f"{self.schema.name} has a key; upsert instead")
        self._merge_small_folders(self._write(self._at(), rows, label))

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        if not self.schema.key:
            raise ValueError(f"{self.schema.name} has no key; append instead")
        self._merge_small_folders(self._write(self._at(), rows, label))

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        snapshot = self._at()
        self._write(snapshot, rows, label, replaced=snapshot.folders)

    def superseded_paths(self) -> list[str]:
        """List directories the current version does not reference. They can be expired once no lagging job needs them."""
        snapshot = self._at()
        candidates = [
            name
            for name in self._folder.find("commit=*")
            if name < _format_commit_prefix(snapshot.number + 1)
        ]
        return [
            (self._folder / name).path
            for name in candidates
            if name not in snapshot.folders
        ]

    def _at(self, number: int | None = None) -> TableVersion:
        number = self.version() if number is None else number
        return TableVersion(**self._commits.read(number)) if number else TableVersion()

    def _combine(
        self,
        data_dirs: Sequence[str],
        key_filter: KeySet | None = None,
        weeks: Collection[int] | None = None,
    ) -> DataFrame:
        if not self.schema.key or len(data_dirs) < 2:
            return self._scan(data_dirs, key_filter, weeks).drop("commit")
        key_cols = list(self.schema.key)
        base_df = self._scan(data_dirs[:1], key_filter, weeks)
        changes_df = self._scan(data_dirs[1:], key_filter, weeks)
        latest_commits = changes_df.groupBy(*key_cols).agg(
            F.max("commit").alias("commit")
        )
        if len(data_dirs) > 2:
            changes_df = join_null_safe(
                changes_df, latest_commits, [*key_cols, "commit"], "left_semi"
            )
        return (
            join_null_safe(
                base_df, latest_commits.select(*key_cols), key_cols, "left_anti"
            )
            .unionByName(changes_df)
            .drop("commit")
        )

    def _merge_small_folders(self, snapshot: TableVersion) -> None:
        """Compact data directories once there are more than `max_folders` candidates.

        Skip the oldest candidate while it is larger than all newer ones combined. Large directories
        in unkeyed tables are never compacted.
        """
        sizes = snapshot.folders
        candidates = [
            name
            for name in sizes
            if self.schema.key or sizes[name] < LARGE_FOLDER_BYTES
        ]
        if len(candidates) > self._max_folders:
            while len(candidates) > 2 and sizes[candidates[0]] > sum(
                sizes[name] for name in candidates[1:]
            ):
                del candidates[0]
            self._write(
                snapshot, self._combine(candidates), label=None, replaced=candidates
            )

    def _scan(
        self,
        data_dirs: Collection[str],
        key_filter: KeySet | None = None,
        weeks: Collection[int] | None = None,
    ) -> DataFrame:
        if not data_dirs:
            return create_empty_df(self._spark, self.schema.spark_types)
        reader = self._spark.read.schema(f"{self.schema.ddl}, commit string, week int")
        df = reader.option("basePath", self._folder.path).parquet(
            *[(self._folder / name).path for name in data_dirs]
        )
        df = (df if weeks is None else df.filter(col("week").isin(*weeks))).drop("week")
        return key_filter.pick_from(df) if key_filter else df

    def _write(
        self,
        before: TableVersion,
        rows: DataFrame,
        label: str | None,
        replaced: Collection[str] = (),
    ) -> TableVersion:
        if label in before.labels:
            return before
        target_dir = (
            self._folder
            / f"{_format_commit_prefix(before.number + 1)}-{uuid.uuid4().hex[:8]}"
        )
        _build_writer(conform(rows, self.schema), self.schema).parquet(
            target_dir.path, compression="snappy"
        )
        retained_dirs = {
            name: size for name, size in before.folders.items() if name not in replaced
        }
        new_snapshot = TableVersion(
            before.number + 1,
            retained_dirs | {target_dir.name: target_dir.size()},
            None if replaced else target_dir.name,
            (
                before.labels
                if label is None
                else [*before.labels, label][-MAX_RETAINED_LABELS:]
            ),
        )
        if not self._commits.claim(new_snapshot.number, asdict(new_snapshot)):
            raise ConcurrentWriteError(
                f"another job wrote to {self._folder} in the meantime"
            )
        return new_snapshot


def _format_commit_prefix(number: int) -> str:
    return f"commit={number:010d}"


def _build_writer(rows: DataFrame, schema: TableSchema) -> DataFrameWriter:
    """Build a writer whose layout enables partition pruning by week, and row group and page skipping by key."""
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    partition_cols = {"week": epoch_week(schema.weekly_by)} if schema.weekly_by else {}
    sort_cols = [*partition_cols]
    if lookup_col := schema.looked_up_by or next(iter(schema.key), None):
        sort_cols.append(lookup_col)
        options |= {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.enabled#{lookup_col}": True,
            f"parquet.bloom.filter.candidates.number#{lookup_col}": 8,
            f"parquet.bloom.filter.fpp#{lookup_col}": 1e-5,
        }
    output_df = (
        rows.withColumns(partition_cols).sortWithinPartitions(*sort_cols)
        if sort_cols
        else rows
    )
    return output_df.write.options(**options).partitionBy(*partition_cols)


class ParquetStore(TableStore):
    """A table store with one `ParquetTable` per subdirectory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_folders: int = MAX_SMALL_COMMITS,
        table_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.table_names = validate_table_names(table_names)
        self.path = str(path)
        self._max_folders = max_folders

    def table(self, schema: TableSchema) -> ParquetTable:
        table = ParquetTable(
            self.spark, f"{self.path}/{self.name_of(schema)}", schema, self._max_folders
        )
        table.create()
        return table

    def tables(self) -> list[ParquetTable]:
        """List all tables in the store."""
        names = [
            metadata_path.split("/")[0]
            for metadata_path in HadoopPath(self.spark, self.path).find(
                f"*/{_METADATA_FILE}"
            )
        ]
        return [ParquetTable.open(self.spark, f"{self.path}/{name}") for name in names]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view under its logical name."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.schema.name)
