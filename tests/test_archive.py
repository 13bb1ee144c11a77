"""Tests that archive partitions are overwritten and compacted without losing or duplicating records."""

from __future__ import annotations

import datetime as dt
from itertools import count

import pytest

from tests.support import (
    INGEST_DATE,
    InjectedFailure,
    assert_rows_equal,
    crash,
    create_df,
)
from tillworks.folders import HadoopPath
from tillworks.plans.compaction import (
    CompactionError,
    compact_days,
    get_daily_statistics,
)
from tillworks.schemas import TableSchema
from tillworks.sinks.archive import Archive, DatePartitionedDataset

RECORDS_SCHEMA = TableSchema("records", {"number": "int"})
OTHER_INGEST_DATE = dt.date(2026, 1, 2)
ROWS = [
    *[(number % 4, INGEST_DATE) for number in range(6)],
    (None, OTHER_INGEST_DATE),
    (7, OTHER_INGEST_DATE),
]


@pytest.fixture
def folders(spark, tmp_path) -> DatePartitionedDataset:
    """Return a date-partitioned archive dataset with one file per record."""
    Archive(spark, tmp_path, max_records_per_file=1).of(RECORDS_SCHEMA).append(
        create_records_df(spark, ROWS)
    )
    return Archive(spark, tmp_path).of(RECORDS_SCHEMA)


def create_records_df(spark, rows):
    return create_df(spark, "number int, ingest_date date", rows)


def count_files_per_day(dataset: DatePartitionedDataset) -> dict[dt.date, int]:
    return dict(get_daily_statistics(dataset).select("ingest_date", "files").collect())


def test_partition_overwrite_preserves_other_partitions(spark, folders):
    folders.replace_days(create_records_df(spark, [(9, INGEST_DATE)]))

    assert_rows_equal(
        folders.read(),
        [(9, INGEST_DATE), (None, OTHER_INGEST_DATE), (7, OTHER_INGEST_DATE)],
    )


def test_compaction_preserves_records_and_is_idempotent(folders):
    assert compact_days(folders) == {INGEST_DATE: 6, OTHER_INGEST_DATE: 2}
    compacted_files = set(folders.read().inputFiles())

    assert compact_days(folders) == {INGEST_DATE: 1, OTHER_INGEST_DATE: 1}
    assert set(folders.read().inputFiles()) == compacted_files
    assert_rows_equal(folders.read(), ROWS)


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    rows = [(number, INGEST_DATE) for number in range(1200)]
    Archive(spark, tmp_path, max_records_per_file=100).of(RECORDS_SCHEMA).append(
        create_records_df(spark, rows)
    )
    dataset = Archive(spark, tmp_path).of(RECORDS_SCHEMA)

    compact_days(
        dataset, target_file_bytes=get_daily_statistics(dataset).first().bytes // 3 + 1
    )

    assert count_files_per_day(dataset) == {INGEST_DATE: 3}
    assert_rows_equal(dataset.read(), rows)


def test_compaction_keeps_original_files_when_verification_fails(folders, monkeypatch):
    original_swap_in = folders.swap_in
    monkeypatch.setattr(
        folders, "swap_in", lambda df, verify: original_swap_in(df.dropna(), verify)
    )

    with pytest.raises(CompactionError):
        compact_days(folders)

    assert count_files_per_day(folders) == {INGEST_DATE: 6, OTHER_INGEST_DATE: 2}


@pytest.mark.parametrize("moves_done", range(4))
def test_compaction_recovers_from_failure_between_moves(
    folders, monkeypatch, moves_done
):
    move_to = HadoopPath.move_to
    move_counter = count()
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(
            HadoopPath,
            "move_to",
            lambda *args: (crash if next(move_counter) == moves_done else move_to)(
                *args
            ),
        )
        compact_days(folders)

    compact_days(folders)

    assert_rows_equal(folders.read(), ROWS)
    assert count_files_per_day(folders) == {INGEST_DATE: 1, OTHER_INGEST_DATE: 1}
