"""Common interfaces for file-based and database-backed table stores."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.joins import filter_new_rows
from tillworks.schemas import TableSchema
from tillworks.session import materialize


class Table(ABC):
    """A single-writer table with a declared schema.

    Writes are atomic. An optional label acts as an idempotency key: a write whose label is already
    committed is skipped, which gives at-least-once callers exactly-once semantics.
    """

    schema: TableSchema

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist; raise `SchemaMismatchError` if the existing columns differ."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current rows."""

    @abstractmethod
    def is_empty(self) -> bool:
        """Return whether the table has no rows."""

    @abstractmethod
    def last_label(self, prefix: str = "") -> str | None:
        """Return the latest committed label that starts with `prefix`, if any."""

    @abstractmethod
    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows to a table that has no key."""

    @abstractmethod
    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert `rows`, replacing all existing rows with a matching key."""

    @abstractmethod
    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with `rows`."""

    def append_new_ids(
        self, rows: DataFrame, id_column: str, label: str | None = None
    ) -> None:
        """Append rows whose ID is not yet in the table. IDs must be unique and monotonically increasing."""
        self.append(
            rows if self.is_empty() else filter_new_rows(rows, self.read(), id_column),
            label,
        )

    def append_missing(self, rows: DataFrame) -> None:
        """Idempotently append unkeyed rows, skipping those already in the table.

        Duplicates are preserved: a row that appears three times in the input and twice in the table
        is appended once.
        """
        if not self.is_empty():
            rows = materialize(rows.select(*self.schema.columns).exceptAll(self.read()))
            if rows.isEmpty():
                return
        self.append(rows)


class TableStore(ABC):
    """A collection of tables, such as the warehouse."""

    spark: SparkSession
    table_names: Mapping[str, str]

    def name_of(self, schema: TableSchema) -> str:
        """Return the table's physical name in this store."""
        return self.table_names.get(schema.name, schema.name)

    @abstractmethod
    def table(self, schema: TableSchema) -> Table:
        """Return the table for `schema`, creating it if it does not exist."""


def validate_table_names(table_names: Mapping[str, str] | None) -> dict[str, str]:
    """Return the mapping as a dict, raising `ValueError` for names that are unsafe unquoted in SQL or paths."""
    names = dict(table_names or {})
    if invalid_names := [
        name
        for name in names.values()
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
    ]:
        raise ValueError(
            f"a table name holds only letters, digits and _, unlike {invalid_names}"
        )
    return names
