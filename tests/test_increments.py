"""Tests that incremental batches scan only the affected data, regardless of history size."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import col

from tests.support import START_TIME, assert_rows_equal, create_df
from tillworks.operators import joins
from tillworks.operators.joins import KeySet
from tillworks.schemas import FACT_ORDERS, ORDER_DETAILS, ORDERS, stored_schema
from tillworks.sinks.parquet import ParquetStore, ParquetTable
from tillworks.streaming.facts import catch_up_order_facts

ORDERS_PER_WEEK = 3000


def write_order_history(store: ParquetStore, weeks: int) -> None:
    """Write single-line orders with IDs descending from 900000, so older orders have lower IDs."""
    offset_sql = f"make_dt_interval(-7 * int(id DIV {ORDERS_PER_WEEK}))"
    common_exprs = [
        "-id AS seq_no",
        "string(900000 - id) AS order_id",
        f"TIMESTAMP '{START_TIME}' + {offset_sql} AS arrived_at",
    ]
    history_df = store.spark.range(weeks * ORDERS_PER_WEEK, numPartitions=1).selectExpr(
        *common_exprs, "'old' AS product_id"
    )
    for entity in (ORDERS, ORDER_DETAILS):
        store.table(stored_schema(entity)).append(
            history_df.to(create_df(store.spark, stored_schema(entity).ddl, []).schema)
        )


def scanned_rows(rows) -> int:
    """Execute the query and return the total number of rows output by its Parquet scans."""
    execution = rows._jdf.queryExecution()
    execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.fixture
def measured(spark):
    """Return a session with AQE disabled so that physical plans expose their scan nodes."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.mark.parametrize("most_pushed_keys", [joins.MAX_PUSHED_KEYS, 2])
def test_incremental_scan_size_does_not_scale_with_history(
    measured, tmp_path, monkeypatch, most_pushed_keys
):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", most_pushed_keys)
    updated_ids = ["900000", "899999", "896990"]
    original_read = ParquetTable.read
    scans = []
    late_rows = [
        (seq_no, "late", order_id, "new", 1, 1.0, START_TIME + dt.timedelta(days=7))
        for seq_no, order_id in enumerate(updated_ids, 1)
    ]
    monkeypatch.setattr(
        ParquetTable,
        "read",
        lambda *args: scans.append(original_read(*args)) or scans[-1],
    )

    def measure_rows_scanned(weeks: int) -> int:
        store = ParquetStore(measured, tmp_path / str(weeks))
        write_order_history(store, weeks)
        catch_up_order_facts(store, store)
        store.table(stored_schema(ORDER_DETAILS)).append(
            create_df(measured, stored_schema(ORDER_DETAILS).ddl, late_rows)
        )
        scans.clear()

        catch_up_order_facts(store, store)

        row_count = sum(map(scanned_rows, scans))
        updated_df = (
            store.table(FACT_ORDERS)
            .read()
            .filter(col("order_id").isin(updated_ids))
            .select("product_id")
        )
        assert_rows_equal(updated_df, [("old",), ("new",)] * 3)
        return row_count

    assert 0 < measure_rows_scanned(weeks=30) < 1.5 * measure_rows_scanned(weeks=3)


def test_partition_and_key_filters_are_pushed_down(measured, tmp_path, capsys):
    store = ParquetStore(measured, tmp_path)
    write_order_history(store, weeks=1)
    keys = KeySet(create_df(measured, "order_id string", [("7",), ("8",), (None,)]))

    store.table(stored_schema(ORDERS)).read(keys, weeks=[1, 2]).explain("formatted")

    plan = capsys.readouterr().out
    assert (
        "PartitionFilters: [week" in plan
        and "Or(In(order_id, [7,8]),IsNull(order_id))" in plan
    )


@pytest.mark.parametrize("wanted", [[], [None], ["a", "c"], ["c", None]])
def test_key_set_filters_exactly_above_pushdown_limit(spark, monkeypatch, wanted):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 0)
    keys = KeySet(create_df(spark, "key string", zip(wanted)))

    assert_rows_equal(
        keys.pick_from(create_df(spark, "key string", zip([*"abcd", None]))),
        zip(wanted),
    )
