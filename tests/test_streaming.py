"""Test streaming query startup, shutdown and recovery."""

from __future__ import annotations

import json
import os
import threading
import time
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    START_TIME,
    add_log_file,
    assert_rows_equal,
    create_log_df,
    log_rows,
)
from tillworks.schemas import (
    FACT_INVENTORY,
    FACT_ORDERS,
    INVENTORY,
    TableSchema,
    stored_schema,
)
from tillworks.sinks.log import RECORD_LOG_WITH_SOURCE, BrokerLog
from tillworks.sources.record_log import read_log_stream
from tillworks.steps import StepsFailed
from tillworks.streaming import monitoring
from tillworks.streaming.dedup import DISTINCT_RECORDS, keep_distinct_records
from tillworks.streaming.facts import rebuild_from_landing, stream_to_facts
from tillworks.streaming.landing import DEAD_LETTERS
from tillworks.streaming.producer import ingest_messages, read_messages
from tillworks.streaming.runner import PeriodicTask, Pace, run_stream

ORDER = {
    "record_type": "orders",
    "OrderID": "1",
    "OrderDate": "2025-11-10",
    "TotalAmount": 9.5,
}
ORDER_LINE = {"record_type": "order_details", "OrderID": "1", "ProductID": "7"}
INVENTORY_READING = {"record_type": "inventory", "ProductID": "7", "StockLevel": 4}


@pytest.fixture
def log(tmp_path):
    return tmp_path / "log"


@pytest.fixture
def run_to_facts(spark, log, store, tmp_path):
    return lambda checkpoint="state": stream_to_facts(
        read_log_stream(spark, log), store, store, tmp_path / checkpoint
    )


def test_late_arriving_line_updates_only_its_order(log, store, run_to_facts):
    add_log_file(log, log_rows([ORDER, ORDER | {"OrderID": "2"}]))
    run_to_facts()
    fact_table = store.table(FACT_ORDERS)
    initial_version = fact_table.version()

    add_log_file(log, log_rows([ORDER_LINE], first_seq_no=2))
    run_to_facts()

    assert_rows_equal(
        fact_table.read().select("order_id", "product_id"), [("1", "7"), ("2", None)]
    )
    appended_df = fact_table.read_appended(initial_version, fact_table.version())
    assert_rows_equal(
        appended_df.select("order_id", "date_id", "total_amount"),
        [("1", 20251110, Decimal("9.50"))],
    )


def test_checkpoint_loss_and_rebuild_do_not_duplicate_records(log, store, run_to_facts):
    add_log_file(log, log_rows([INVENTORY_READING, "made-up damage"]))
    results = run_to_facts()
    assert [(result.step, result.status) for result in results] == [
        ("fact_orders", "skipped"),
        ("fact_inventory", "done"),
    ]

    rebuild_from_landing(store, store)
    add_log_file(log, log_rows([INVENTORY_READING | {"StockLevel": 5}], first_seq_no=2))
    run_to_facts("new state")

    assert_rows_equal(
        store.table(FACT_INVENTORY).read().select("stock_level"), [(4,), (5,)]
    )
    assert_rows_equal(
        store.table(DEAD_LETTERS).read().select("seq_no", "reason"), [(1, "corrupt")]
    )
    assert store.table(FACT_ORDERS).version() == 0


def test_restored_file_is_ingested_regardless_of_modification_time(
    log, store, run_to_facts
):
    add_log_file(log, log_rows([INVENTORY_READING]))
    run_to_facts()

    add_log_file(log, log_rows([INVENTORY_READING | {"StockLevel": 5}], first_seq_no=1))
    os.utime(log / "part-1.parquet", (START_TIME.timestamp() - 8 * 86_400,) * 2)
    run_to_facts()

    assert_rows_equal(
        store.table(FACT_INVENTORY).read().select("stock_level"), [(4,), (5,)]
    )


@pytest.mark.parametrize("in_a_later_batch", [True, False])
def test_stream_fails_on_conflicting_records_with_same_seq_no(
    log, run_to_facts, in_a_later_batch
):
    add_log_file(log, log_rows([INVENTORY_READING]))
    if in_a_later_batch:
        run_to_facts()
    add_log_file(log, log_rows([INVENTORY_READING | {"StockLevel": 5}]))

    with pytest.raises(StreamingQueryException, match="came again with other content"):
        run_to_facts()


def test_dedup_keeps_one_state_entry_per_distinct_record_and_rejects_new_checkpoint(
    spark, log, store, tmp_path
):
    add_log_file(log, log_rows([ORDER] * 300 + [ORDER_LINE]))
    add_log_file(log, log_rows([ORDER, INVENTORY_READING], first_seq_no=400))

    keep_distinct_records(
        read_log_stream(spark, log, max_files_per_batch=1), store, tmp_path / "state"
    )

    assert spark.read.format("statestore").load(str(tmp_path / "state")).count() == 3
    assert_rows_equal(
        store.table(DISTINCT_RECORDS).read().select("kept_seq_no"),
        [(0,), (300,), (401,)],
    )
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        keep_distinct_records(
            read_log_stream(spark, log), store, tmp_path / "new state"
        )


def test_producer_messages_are_logged_once_in_timestamp_and_offset_order(
    spark, log, at
):
    def send_messages(file_name: str, *messages: str) -> None:
        (log / file_name).write_text("\n".join(messages))
        fields = ("partition_key", "shard_offset", "arrived_at", "payload")
        exprs = {
            field: f"split_part(value, '|', {position})"
            for position, field in enumerate(fields, 1)
        }
        ingest_messages(
            read_messages(spark, "text", {"path": str(log)}, exprs),
            at.log,
            at.landing,
            at.checkpoint,
        )

    log.mkdir()
    at.log.publish(create_log_df(spark, ["made up"] * 3))
    send_messages(
        "first",
        "a|1|2025-01-03|x",
        "a|2|2025-01-01|x",
        f"b|1|2025-01-02|{json.dumps(INVENTORY_READING)}",
        "b|2|2025-01-04|y",
    )
    send_messages("second", "a|2|2025-01-01|x", "a|3|2025-01-05|z", "a|3|2025-01-05|z")

    log_df = (
        at.log.read(RECORD_LOG_WITH_SOURCE)
        .dropna(subset="source")
        .select("seq_no", "partition_key", "source_offset")
    )
    assert_rows_equal(
        log_df, [(3, "b", 1), (4, "a", 1), (5, "a", 2), (6, "b", 2), (7, "a", 3)]
    )
    assert_rows_equal(
        at.landing.table(stored_schema(INVENTORY))
        .read()
        .select("seq_no", "stock_level"),
        [(3, 4)],
    )
    with pytest.raises(StreamingQueryException, match="came again with other content"):
        send_messages("third", "b|2|2025-01-04|changed")


def test_inventory_facts_load_when_order_facts_fail(log, store, run_to_facts):
    store.table(TableSchema(FACT_ORDERS.name, {"wrong": "int"}))
    add_log_file(log, log_rows([ORDER, INVENTORY_READING]))

    with pytest.raises(StepsFailed, match="fact_orders failed"):
        run_to_facts()

    assert_rows_equal(store.table(FACT_INVENTORY).read().select("stock_level"), [(4,)])


def test_time_limited_run_finishes_current_batch_and_next_run_resumes(
    spark, log, tmp_path
):
    add_log_file(log, log_rows([ORDER]))
    add_log_file(log, log_rows([ORDER], first_seq_no=1))
    stream_df = read_log_stream(spark, log, max_files_per_batch=1)
    run_seconds = 5
    processed = {}

    def record_batch(batch_df, batch_label):
        processed[batch_label] = batch_df.first().seq_no

    def record_slow_batch(batch_df, batch_label):
        time.sleep(run_seconds)
        record_batch(batch_df, batch_label)

    run_stream(
        stream_df,
        record_slow_batch,
        tmp_path / "state",
        Pace(trigger_seconds=0.1, max_run_seconds=run_seconds),
    )
    assert list(processed.values()) == [0]
    assert not spark.streams.active

    run_stream(stream_df, record_batch, tmp_path / "state")
    assert list(processed.values()) == [0, 1]


def test_periodic_task_runs_while_batch_is_in_progress(spark, log, tmp_path):
    add_log_file(log, log_rows([ORDER]))
    task_done = threading.Event()
    ran_during_batch = []

    def wait_for_task(_batch_df, _batch_label):
        task_done.clear()
        ran_during_batch.append(task_done.wait(timeout=30))

    run_stream(
        read_log_stream(spark, log),
        wait_for_task,
        tmp_path / "state",
        chore=PeriodicTask(task_done.set, 0.1),
    )

    assert ran_during_batch == [True]


def test_ingest_metrics_record_row_count_and_duration_per_batch(
    spark, log, store, tmp_path
):
    add_log_file(log, log_rows([ORDER, None]))
    add_log_file(log, log_rows([ORDER_LINE], first_seq_no=2))

    monitoring.track_ingest_metrics(
        read_log_stream(spark, log, max_files_per_batch=1), store, tmp_path / "state"
    )

    batches_df = store.table(monitoring.INGEST_BATCHES).read()
    assert_rows_equal(
        batches_df.selectExpr("rows_read", "duration_seconds > 0"),
        [(2, True), (1, True)],
    )


def test_broker_log_supports_any_connector_and_republished_records_are_deduplicated(
    spark, log, store, tmp_path
):
    broker = BrokerLog(
        spark,
        connector="text",
        options={"path": str(log)},
        to_message={"value": "concat(seq_no, '|', string(payload))"},
        from_message={
            "seq_no": "split_part(value, '|', 1)",
            "partition_key": "1",
            "arrived_at": "current_timestamp()",
            "payload": "split_part(value, '|', 2)",
        },
    )
    broker.publish(create_log_df(spark, [INVENTORY_READING]))
    broker.publish(
        create_log_df(spark, [INVENTORY_READING, INVENTORY_READING | {"StockLevel": 5}])
    )

    stream_to_facts(broker.stream(), store, store, tmp_path / "state")

    assert_rows_equal(
        store.table(FACT_INVENTORY).read().select("stock_level"), [(4,), (5,)]
    )
