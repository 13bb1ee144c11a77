"""Read the shop's stored tables as raw landed rows or as the latest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks import schemas
from tillworks.folders import HadoopPath
from tillworks.functions.values import convert
from tillworks.operators.ranking import get_latest_records
from tillworks.schemas import Entity, TableSchema
from tillworks.sinks.parquet import ParquetTable
from tillworks.sources.record_log import FILES_PER_BATCH, read_log_stream


def cast_to_schema(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast the entity's columns to their declared types. Values that do not parse or fit become null."""
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            field.column: convert(
                col(field.column), source_types[field.column], field.type
            )
            for field in entity.fields
            if source_types[field.column] != field.type
        }
    )


def current(versions_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest version of each record, dropping rows with a null id."""
    return get_latest_records(
        versions_df.filter(col(entity.id.column).isNotNull()), [entity.id.column]
    )


class Shop:
    """A folder with one Parquet table per entity, named `<table>.parquet` or `<table>`.

    Supports both plain Parquet and the streaming job's landing folder.
    The tables are append-only: producers resend records and correct them under the same id, and restarts
    can add duplicates. Most jobs therefore start from the properties, which return the latest row per id.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = HadoopPath(spark, folder)

    def landed(self, entity: Entity) -> DataFrame:
        """Return all raw rows, with dates as strings and monetary amounts unrounded."""
        return self._read(schemas.stored_schema(entity))

    def versions(self, entity: Entity) -> DataFrame:
        """Return all stored rows, cast to the declared types."""
        return cast_to_schema(self.landed(entity), entity)

    def current(self, entity: Entity) -> DataFrame:
        """Return the latest row per id, cast to the declared types."""
        return current(self.versions(entity), entity)

    @property
    def orders(self) -> DataFrame:
        return self._current_fields(schemas.ORDERS)

    @property
    def order_lines(self) -> DataFrame:
        return self._current_fields(schemas.ORDER_DETAILS)

    @property
    def promotion_uses(self) -> DataFrame:
        return self._current_fields(schemas.ORDER_PROMOTIONS)

    @property
    def payments(self) -> DataFrame:
        return self._current_fields(schemas.PAYMENTS)

    @property
    def shipments(self) -> DataFrame:
        return self._current_fields(schemas.SHIPMENTS)

    @property
    def status_history(self) -> DataFrame:
        """The latest version of each status change, with `seq_no` to order changes on the same day."""
        return self.current(schemas.ORDER_STATUS_HISTORY).drop("arrived_at")

    @property
    def products(self) -> DataFrame:
        return self._current_fields(schemas.PRODUCTS)

    @property
    def promotions(self) -> DataFrame:
        return self._current_fields(schemas.PROMOTIONS)

    def csv_lines(self) -> DataFrame:
        """Return the lines of all delivered CSV files, each with its file's header."""
        return self._read(schemas.CSV_LINES)

    def record_log(self) -> DataFrame:
        """Read the record log as a batch DataFrame."""
        return self._read(schemas.RECORD_LOG)

    def record_stream(
        self, max_files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the record log as a stream, starting from the oldest file."""
        return read_log_stream(
            self._spark, self._path(schemas.RECORD_LOG), max_files_per_batch
        )

    def _current_fields(self, entity: Entity) -> DataFrame:
        return self.current(entity).select(*entity.columns)

    def _read(self, schema: TableSchema) -> DataFrame:
        path = self._path(schema)
        table = ParquetTable(self._spark, path, schema)
        return (
            table.read()
            if table.exists()
            else self._spark.read.schema(schema.ddl).parquet(path)
        )

    def _path(self, schema: TableSchema) -> str:
        suffixed_path = self._folder / f"{schema.name}.parquet"
        return (
            suffixed_path if suffixed_path.exists() else self._folder / schema.name
        ).path
