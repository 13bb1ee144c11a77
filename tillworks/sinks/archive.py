"""Snappy Parquet archive partitioned by ingest date: `<root>/<name>/year=YYYY/month=MM/day=DD`."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_date, split, struct

from tillworks.folders import HadoopPath
from tillworks.operators.frames import conform, create_empty_df
from tillworks.schemas import TableSchema

RECORDS_PER_FILE = 5_000_000

_DATE_PARTITION_GLOB = "year=*/month=*/day=*"
_DATE_PARTITION_COLUMNS = ("year", "month", "day")


def format_partition_path(day: dt.date) -> str:
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def _parse_partition_date(folder: str) -> dt.date:
    return dt.date(*map(int, re.findall(r"=(\d+)", folder)))


def _build_partition_columns(date_column: str) -> dict[str, Column]:
    date_parts = split(col(date_column).cast("string"), "-")
    return {name: date_parts[i] for i, name in enumerate(_DATE_PARTITION_COLUMNS)}


class DatePartitionedDataset:
    """Archive dataset for one record type. Both input and output rows have an `ingest_date` column.

    Files are staged and then moved into place, so readers never see a partial file. Replaced files
    are retained under `_replaced`, which readers ignore.
    """

    def __init__(
        self,
        folder: HadoopPath,
        schema: TableSchema,
        max_records_per_file: int = RECORDS_PER_FILE,
    ):
        self.schema = schema
        self._folder = folder
        self._max_records_per_file = max_records_per_file
        self._dated = TableSchema(
            schema.name, {**schema.columns, "ingest_date": "date"}
        )

    def days(self) -> list[dt.date]:
        """List the ingest dates that have a partition."""
        return [
            _parse_partition_date(partition)
            for partition in self._folder.find(_DATE_PARTITION_GLOB)
        ]

    def read(self, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Read the given date partitions, or all by default. Files in other partitions are not listed."""
        return self.read_with_origin(days).drop("origin")

    def read_with_origin(self, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Like `read`, but add an `origin` struct with `file_path`, `file_size` and `row_index`."""
        existing_days = self.days()
        selected_days = (
            existing_days
            if days is None
            else sorted(set(days).intersection(existing_days))
        )
        spark = self._folder.spark
        if not selected_days:
            origin_type = (
                "struct<file_path: string, file_size: bigint, row_index: bigint>"
            )
            return create_empty_df(
                spark, {**self._dated.spark_types, "origin": origin_type}
            )
        reader = spark.read.schema(f"{self.schema.ddl}, year int, month int, day int")
        df = reader.option("basePath", self._folder.path).parquet(
            *[(self._folder / format_partition_path(day)).path for day in selected_days]
        )
        return df.select(
            *self.schema.columns,
            make_date(*_DATE_PARTITION_COLUMNS).alias("ingest_date"),
            struct(
                "_metadata.file_path", "_metadata.file_size", "_metadata.row_index"
            ).alias("origin"),
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to their date partitions."""
        self.finish_interrupted()
        with self._folder.draft_area() as staging_dir:
            self._write(rows.hint("rebalance", "ingest_date"), staging_dir)
            staging_dir.merge_into(self._folder)

    def replace_days(self, rows: DataFrame) -> list[dt.date]:
        """Overwrite only the date partitions present in `rows` and return their dates."""
        return self.swap_in(rows.hint("rebalance", "ingest_date"))

    def swap_in(
        self,
        rows: DataFrame,
        verify: Callable[[DatePartitionedDataset], None] | None = None,
    ) -> list[dt.date]:
        """Like `replace_days`, but without rebalancing: write one file per date and Spark partition.

        `verify` is called on the staged data before existing files are touched, and can raise to abort.
        """
        self.finish_interrupted()
        swap_dir = self._folder / f"_replaced/{uuid.uuid4().hex}"
        with self._folder.draft_area() as staging_dir:
            self._write(rows, staging_dir)
            staged_dataset = DatePartitionedDataset(staging_dir, self.schema)
            if verify:
                verify(staged_dataset)
            staged_days = staged_dataset.days()
            existing_days = set(self.days())
            if existing_days.isdisjoint(staged_days):
                staging_dir.merge_into(self._folder)
                return staged_days
            staging_dir.move_to(swap_dir / "new")

        for day in staged_days:
            partition_dir = self._folder / format_partition_path(day)
            if day in existing_days:
                partition_dir.move_to(swap_dir / "old" / format_partition_path(day))
            (swap_dir / "new" / format_partition_path(day)).move_to(partition_dir)
        return staged_days

    def finish_interrupted(self) -> None:
        """Complete any partition swap that was interrupted after the old files were moved out."""
        for pending_path in self._folder.find(
            f"_replaced/*/new/{_DATE_PARTITION_GLOB}"
        ):
            swap_dir, partition = pending_path.split("/new/")
            if (self._folder / swap_dir / "old" / partition).exists():
                (self._folder / pending_path).merge_into(self._folder / partition)

    def _write(self, rows: DataFrame, target_dir: HadoopPath) -> None:
        output_df = (
            conform(rows, self._dated)
            .withColumns(_build_partition_columns("ingest_date"))
            .drop("ingest_date")
        )
        writer = output_df.write.option("maxRecordsPerFile", self._max_records_per_file)
        writer.parquet(
            target_dir.path,
            partitionBy=list(_DATE_PARTITION_COLUMNS),
            compression="snappy",
        )


class Archive:
    """A root directory with one `DatePartitionedDataset` per record type."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_records_per_file: int = RECORDS_PER_FILE,
    ):
        self.path = str(path)
        self._root = HadoopPath(spark, path)
        self._max_records_per_file = max_records_per_file

    def of(self, schema: TableSchema) -> DatePartitionedDataset:
        return DatePartitionedDataset(
            self._root / schema.name, schema, self._max_records_per_file
        )
