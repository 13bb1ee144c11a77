"""Parquet and database tables provide the same guarantees."""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, crash, create_df
from tillworks.folders import HadoopPath, CommitLog
from tillworks.operators.joins import KeySet
from tillworks.schemas import TableSchema
from tillworks.sinks import parquet
from tillworks.sinks.parquet import ParquetStore

NOTES_SCHEMA = TableSchema("notes", {"id": "varchar(4)", "amount": "int"})
KEYED_NOTES_SCHEMA = replace(NOTES_SCHEMA, key=("id",))


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, NOTES_SCHEMA.ddl, rows).coalesce(2)


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


def test_reads_are_snapshot_isolated(store, notes):
    table = store.table(NOTES_SCHEMA)
    table.append(notes(("old", 1)))
    snapshot_df = table.read()

    table.replace(notes(("new", 2)))

    assert_rows_equal(snapshot_df, [("old", 1)])
    assert_rows_equal(table.read(version=1), [("old", 1)])


def test_overlapping_writes_reject_later_commit(store, notes, monkeypatch):
    table = store.table(NOTES_SCHEMA)

    def commit_competing_write(df, schema):
        monkeypatch.undo()
        table.append(notes(("fast", 1)))
        return df

    monkeypatch.setattr(parquet, "conform", commit_competing_write)
    with pytest.raises(parquet.ConcurrentWriteError):
        table.append(notes(("slow", 2)))

    assert_rows_equal(table.read(), [("fast", 1)])


def test_only_one_concurrent_commit_succeeds(store, notes, monkeypatch):
    tables = [store.table(NOTES_SCHEMA), store.table(NOTES_SCHEMA)]
    barrier = threading.Barrier(2, timeout=60)
    original_claim = CommitLog.claim
    monkeypatch.setattr(
        CommitLog, "claim", lambda *args: (barrier.wait(), original_claim(*args))[1]
    )

    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(table.append, notes(("a", i))) for i, table in enumerate(tables)
        ]

    (winner_index,) = [i for i, future in enumerate(futures) if not future.exception()]
    assert isinstance(
        futures[1 - winner_index].exception(), parquet.ConcurrentWriteError
    )
    assert_rows_equal(tables[0].read(), [("a", winner_index)])


def test_finds_latest_commit_without_listing_directory(spark, tmp_path, monkeypatch):
    for version in range(1, 3001):
        (tmp_path / str(version)).touch()
    checked_paths = []
    original_exists = HadoopPath.exists
    monkeypatch.setattr(HadoopPath, "find", crash)
    monkeypatch.setattr(
        HadoopPath,
        "exists",
        lambda path: checked_paths.append(path) or original_exists(path),
    )

    assert CommitLog(HadoopPath(spark, tmp_path)).newest() == 3000
    assert len(checked_paths) < 30


def test_compaction_merges_small_directories_around_large_one(
    spark, tmp_path, notes, monkeypatch
):
    monkeypatch.setattr(parquet, "LARGE_FOLDER_BYTES", 20_000)
    table = ParquetStore(spark, tmp_path, max_folders=2).table(NOTES_SCHEMA)

    for row_count in (1, 9000, 1, 1):
        table.append(notes(*[(str(i), i) for i in range(row_count)]))

    assert (table.read().count(), len(table.superseded_paths())) == (9003, 3)


def test_compaction_preserves_appended_rows_and_incremental_reads(
    spark, tmp_path, notes
):
    table = ParquetStore(spark, tmp_path, max_folders=2).table(NOTES_SCHEMA)
    versions = []
    for amount in range(5):
        table.append(notes(("a", amount)), f"batch-{amount}")
        versions.append(table.version())

    assert_rows_equal(table.read(), [("a", amount) for amount in range(5)])
    assert_rows_equal(
        table.read_appended(versions[1], versions[3]), [("a", 2), ("a", 3)]
    )
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_dirs) <= 2
    assert active_dirs.isdisjoint(Path(path).name for path in table.superseded_paths())


def test_append_compaction_skips_large_directories(spark, tmp_path, notes, monkeypatch):
    monkeypatch.setattr(parquet, "LARGE_FOLDER_BYTES", 1)
    table = ParquetStore(spark, tmp_path, max_folders=1).table(NOTES_SCHEMA)

    table.append(notes(("a", 1)))
    table.append(notes(("b", 2)))

    assert table.superseded_paths() == []


def test_upsert_compaction_skips_large_base_directory(spark, tmp_path, notes):
    table = ParquetStore(spark, tmp_path, max_folders=3).table(KEYED_NOTES_SCHEMA)
    table.replace(notes(*[(str(i), i) for i in range(5000)]))
    base_files = set(table.read().inputFiles())

    for rows in ([("1", -1), ("2", -2)], [("1", -10)], [("3", -3)]):
        table.upsert(notes(*rows))

    lookup_keys = KeySet(notes(("1", 0), ("2", 0), ("3", 0), ("4", 0)).select("id"))
    assert_rows_equal(
        table.read(lookup_keys), [("1", -10), ("2", -2), ("3", -3), ("4", 4)]
    )
    assert base_files < set(table.read().inputFiles())
    assert len(table.superseded_paths()) == 3
