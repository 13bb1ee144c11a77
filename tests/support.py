"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks import schemas

STORED_TABLE_SCHEMAS = [
    *[
        schemas.stored_schema(entity)
        for entity in (*schemas.STREAMED_ENTITIES, *schemas.CATALOG_ENTITIES)
    ],
    schemas.RECORD_LOG,
    schemas.CSV_LINES,
]
START_TIME = dt.datetime(2025, 11, 10, tzinfo=dt.UTC)
INGEST_DATE = dt.date(2025, 12, 15)


def create_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows))


def write_shop_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every shop table as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for schema in STORED_TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(schema.ddl, tables.get(schema.name, [])),
            data_dir / f"{schema.name}.parquet",
        )
    return str(data_dir)


def create_log_df(
    spark: SparkSession, payloads: Iterable[bytes | str | dict | None]
) -> DataFrame:
    return create_df(spark, schemas.RECORD_LOG.ddl, log_rows(payloads))


def log_rows(
    payloads: Iterable[bytes | str | dict | None], first_seq_no: int = 0
) -> list[tuple]:
    """Build log rows with timestamps one minute apart. Dict payloads are serialized as JSON."""
    serialized = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    return [
        (
            seq_no,
            "1",
            START_TIME + dt.timedelta(minutes=seq_no),
            payload.encode() if isinstance(payload, str) else payload,
        )
        for seq_no, payload in enumerate(serialized, first_seq_no)
    ]


def add_log_file(log_dir: Path, rows: Iterable[Sequence]) -> None:
    """Add a Parquet file to the log directory with a later modification time than the existing files."""
    log_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(log_dir.iterdir()))
    path = log_dir / f"part-{file_index}.parquet"
    pq.write_table(create_arrow_table(schemas.RECORD_LOG.ddl, rows), path)
    os.utime(path, (START_TIME.timestamp() + file_index,) * 2)


def build_csv_line_rows(
    files: Mapping[str, Sequence[str | None]],
    ingest_date: dt.date = INGEST_DATE,
    first_id: int = 1,
) -> list[tuple]:
    """Build `csv_lines` rows from files, each given as a header followed by its data lines."""
    lines = [
        (entity, ingest_date, header, text)
        for entity, (header, *texts) in files.items()
        for text in texts
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, first_id)]


def create_csv_lines_df(
    spark: SparkSession,
    files: Mapping[str, Sequence[str | None]],
    ingest_date: dt.date = INGEST_DATE,
    first_id: int = 1,
) -> DataFrame:
    return create_df(
        spark, schemas.CSV_LINES.ddl, build_csv_line_rows(files, ingest_date, first_id)
    )


def list_data_files(data_dir: Path) -> list[Path]:
    """Recursively list Parquet files, skipping the hidden and metadata paths that Spark ignores."""
    paths = data_dir.rglob("*.parquet")
    return sorted(
        path
        for path in paths
        if not any(part[0] in "_." for part in path.relative_to(data_dir).parts)
    )


class InjectedFailure(RuntimeError):
    """Raised deliberately by a test to simulate a failure."""


def crash(*_arguments: object, **_options: object) -> None:
    raise InjectedFailure("made up for the test")


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, test: Callable, run: Callable
) -> Iterator[Callable]:
    """Call `run` concurrently for the selected cases of a parametrized test, since small tables leave most cores idle.

    Yields a function that takes a case's parameters and blocks until its result is available.
    """
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(5)
    futures = {frozenset(case.items()): pool.submit(run, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for schema in STORED_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {schema.name} AS SELECT * FROM '{data_dir}/{schema.name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
