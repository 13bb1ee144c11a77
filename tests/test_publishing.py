"""Test feed line validation and exactly-once publishing, archiving and replay. Invalid lines are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    INGEST_DATE,
    assert_rows_equal,
    crash,
    list_data_files,
    create_df,
    create_csv_lines_df,
    log_rows,
)
from tillworks import schemas
from tillworks.operators.joins import IdConflictError
from tillworks.plans import publishing, queries
from tillworks.sinks.archive import Archive
from tillworks.sinks.log import ParquetLog
from tillworks.sources.feeds import validate_feed_lines, record_schema
from tillworks.steps import StepsFailed
from tillworks.streaming.facts import stream_to_facts

ORDERS_HEADER = "OrderID,CustomerID,OrderDate,TotalAmount,Status"
ORDERS = {
    "orders": [ORDERS_HEADER, "1,3,2025-12-15,9.5,Pending", "2,3", "3,4,,1,", ",4,,1,"]
}
NEXT_DAY = INGEST_DATE + dt.timedelta(days=1)


def publish(lines_df, env) -> bool:
    return publishing.publish_lines(lines_df, env.log, env.archive, env.quarantine)


def read_envelopes(log: ParquetLog) -> list[dict]:
    return [json.loads(row.payload) for row in log.read().orderBy("seq_no").collect()]


def test_validation_reports_first_matching_rejection_reason(spark):
    history_header = "OrderStatusID,OrderID,Status,StatusDate"
    inventory_header = "InventoryID,ProductID,StockLevel,LastUpdated"
    cases = [
        ("orders", ORDERS_HEADER, "\u00a01 , 3,whenever, nan ,\r", None),
        ("orders", ORDERS_HEADER, "1,3", None),
        ("orders", ORDERS_HEADER, "1,3,,", "bad_number"),
        ("orders", ORDERS_HEADER, ",3,,tbd", "bad_number"),
        ("orders", ORDERS_HEADER, "1,\u2003,,5", "missing_id"),
        ("orders", ORDERS_HEADER, None, "missing_id"),
        ("orders", ORDERS_HEADER, ORDERS_HEADER, "bad_number"),
        ("orders", "OrderID, CustomerID", "1,3", "missing_id"),
        ("orders", "CustomerID,OrderID,OrderID", "3,1", None),
        ("orders", "CustomerID,OrderID,OrderID", "3,1,", "missing_id"),
        ("order_details", "OrderDetailID,OrderID,Quantity", "1,1,3.0", "bad_number"),
        (
            "order_promotions",
            "OrderPromotionID,PromotionID,Quantity",
            "1,1,undeclared here",
            None,
        ),
        ("order_status_history", history_header, "1,1,,2025-1-2", None),
        (
            "order_status_history",
            history_header,
            "1,1,,2025-01-02 10:00:00",
            "bad_date",
        ),
        ("order_status_history", history_header, "1,1,,", "missing_id"),
        ("inventory", inventory_header, ",,-4,", None),
        ("inventory", inventory_header, "1,1", "bad_number"),
        ("inventory", inventory_header, "1,1,4", "missing_field"),
    ]
    rows = [
        (line_id, entity, INGEST_DATE, header, text)
        for line_id, (entity, header, text, _) in enumerate(cases)
    ]
    rows.append((-1, "customers", INGEST_DATE, "CustomerID", "not a feed"))

    validated_df = validate_feed_lines(create_df(spark, schemas.CSV_LINES.ddl, rows))

    assert_rows_equal(
        validated_df.select("entity", "header_text", "line_text", "reason"), cases
    )


def test_envelopes_include_all_named_fields_and_cast_numeric_values(spark, at):
    files = {
        "order_details": [
            "{Gift},OrderID,OrderDetailID,record_type,Subtotal",
            '"yes\\},1,5,forged,-inf,surplus',
        ],
        "inventory": [
            "InventoryID,ProductID,StockLevel,LastUpdated",
            "ü,,+7,2025-12-15 10:00:00.25",
        ],
        "payments": ["PaymentID,OrderID,Amount", "1,1,NaN"],
    }

    publish(create_csv_lines_df(spark, files), at)

    order_line, inventory_reading, payment = read_envelopes(at.log)
    assert order_line == {
        "record_type": "order_details",
        "OrderDetailID": "5",
        "OrderID": "1",
        "Quantity": 0,
        "Subtotal": -math.inf,
        "{Gift}": '"yes\\}',
    }
    assert inventory_reading == {
        "record_type": "inventory",
        "InventoryID": "ü",
        "ProductID": "",
        "StockLevel": 7,
        "LastUpdated": "2025-12-15 10:00:00",
    }
    assert math.isnan(payment["Amount"])


def test_archive_writes_date_partitioned_snappy_parquet_with_max_records_per_file(
    spark, at
):
    archive = Archive(spark, at.archive.path, max_records_per_file=2)

    publishing.archive_lines(
        create_csv_lines_df(spark, ORDERS, dt.date(2026, 1, 2)), archive
    )

    files = list_data_files(Path(archive.path))
    assert {str(file.parent.relative_to(archive.path)) for file in files} == {
        "orders/year=2026/month=01/day=02"
    }
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [1, 2]
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "SNAPPY"


def test_retry_completes_failed_publish_and_is_idempotent(spark, at, monkeypatch):
    lines_df = create_csv_lines_df(spark, ORDERS)
    with monkeypatch.context() as patch, pytest.raises(
        StepsFailed, match="publish failed"
    ):
        patch.setattr(at.log, "publish", crash)
        publish(lines_df, at)

    publish(lines_df, at)
    publish(lines_df, at)

    assert_rows_equal(at.log.read().select("seq_no"), [(1,), (2,), (3,)])
    assert_rows_equal(
        at.archive.of(record_schema(schemas.ORDERS)).read().select("line_id"),
        [(1,), (2,), (3,)],
    )
    assert_rows_equal(
        at.quarantine.table(publishing.QUARANTINED_LINES).read(),
        [(4, "orders", INGEST_DATE, ORDERS_HEADER, ",4,,1,", "missing_id")],
    )
    assert_rows_equal(
        at.quarantine.table(publishing.FEED_LINE_COUNTS).read(),
        [
            ("orders", INGEST_DATE, None, 3, 3, 0),
            ("orders", INGEST_DATE, "missing_id", 1, 0, 1),
        ],
    )


def test_lines_are_appended_after_other_producer_records_regardless_of_line_id(
    spark, at
):
    at.log.publish(
        create_df(spark, schemas.RECORD_LOG.ddl, log_rows([{}] * 3, first_seq_no=1))
    )

    publish(create_csv_lines_df(spark, ORDERS), at)
    publish(
        create_csv_lines_df(spark, ORDERS).union(
            create_csv_lines_df(spark, ORDERS, NEXT_DAY, first_id=4 * 10**17)
        ),
        at,
    )

    assert_rows_equal(at.log.read().select("seq_no"), zip(range(1, 10)))
    assert [envelope.get("OrderID") for envelope in read_envelopes(at.log)] == [
        None
    ] * 3 + ["1", "2", "3"] * 2


def test_replayed_line_does_not_overwrite_live_correction(spark, at, tmp_path):
    publish(create_csv_lines_df(spark, ORDERS, first_id=4 * 10**17), at)
    # Copy the log without its data files to simulate retention expiry.
    shutil.copytree(
        at.log.path,
        tmp_path / "later",
        ignore=shutil.ignore_patterns("*.parquet", "*.crc"),
    )
    log = ParquetLog(spark, tmp_path / "later")
    correction = {"record_type": "orders", "OrderID": "1", "Status": "Canceled"}
    log.publish(
        create_df(
            spark,
            schemas.RECORD_LOG.ddl,
            log_rows([correction], first_seq_no=log.reserve(1)),
        )
    )

    publishing.replay(at.archive, log, INGEST_DATE, INGEST_DATE)
    stream_to_facts(log.stream(), at.landing, at.warehouse, at.checkpoint)

    assert_rows_equal(log.read().select("seq_no"), zip(range(1, 5)))
    facts_df = at.warehouse.table(schemas.FACT_ORDERS).read()
    assert_rows_equal(
        facts_df.filter("order_id = '1'").select("order_status"), [("Canceled",)]
    )


def test_publish_rejects_conflicting_payload_for_existing_seq_no(spark, at):
    at.log.publish(create_df(spark, schemas.RECORD_LOG.ddl, log_rows(["first", None])))

    with pytest.raises(IdConflictError, match="'seq_no': 1"):
        at.log.publish(
            create_df(spark, schemas.RECORD_LOG.ddl, log_rows(["first", "other"]))
        )


def test_replay_reads_only_requested_partitions_and_restores_envelopes(
    spark, at, tmp_path
):
    payments = {"payments": ["Note,PaymentID,OrderID", "kept,1,1"]}
    publish(
        create_csv_lines_df(spark, ORDERS).union(
            create_csv_lines_df(spark, ORDERS | payments, NEXT_DAY, first_id=10)
        ),
        at,
    )
    for file in list_data_files(Path(at.archive.path)):
        if file.parent.name == f"day={INGEST_DATE.day}":
            file.write_bytes(b"unreadable")
    replay_log = ParquetLog(spark, tmp_path / "fresh")

    publishing.replay(at.archive, replay_log, NEXT_DAY, NEXT_DAY)

    assert read_envelopes(replay_log) == read_envelopes(at.log)[3:]
    assert len(read_envelopes(replay_log)) == 4


def test_envelopes_are_evenly_distributed_across_ten_partition_keys(spark, sample_shop):
    counts = dict(
        queries.publish_feeds(spark, sample_shop)
        .groupBy("partition_key")
        .count()
        .collect()
    )

    assert set(counts) == {str(key) for key in range(1, 11)}
    assert max(counts.values()) < 1.5 * min(counts.values())
