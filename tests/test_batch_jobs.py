"""Tests that batch jobs are idempotent, skip missing inputs and isolate failures. All personal data is fictional."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    assert_tables_equal,
    crash,
    list_data_files,
    create_df,
    create_csv_lines_df,
    collect_sorted_rows,
    run_sql,
)
from tillworks import schemas
from tillworks.crosscheck import prepend_views
from tillworks.folders import HadoopPath
from tillworks.plans import customer_history, daily, facts, reconciliation
from tillworks.plans.calendar import extend_calendar
from tillworks.plans.dashboard import DASHBOARD, write_dashboard
from tillworks.plans.static_load import StaticLoad
from tillworks.sinks.archive import DatePartitionedDataset
from tillworks.sources.shop import Shop
from tillworks.steps import StepsFailed

RUN_DATE = dt.date(2026, 2, 3)
PRODUCTS_HEADER = "ProductID,Name,Category,Price"
EXPORTS = {
    "customers": [
        "CustomerID,Name,Email,Address,SignupDate",
        "1,Kim Example,,,soon",
        "1,Kim Example,,,soon",
    ],
    "products": [PRODUCTS_HEADER, "7,Kettle,Home,19.995"],
    "product_suppliers": ["ProductSupplierID,ProductID,SupplierID", "1,7,a", "2,7,b"],
    "suppliers": ["SupplierID,Name", "a,lacks the contact"],
}
FEEDS = {
    "orders": [
        "OrderID,CustomerID,OrderDate,TotalAmount,Status",
        "1,3,2025-12-15,9.5,Pending",
    ],
    "inventory": ["InventoryID,ProductID,StockLevel,LastUpdated", "1,7,4,2025-12-15"],
}


def test_static_load_reports_each_target_and_is_idempotent(spark, at, caplog):
    lines_df = create_csv_lines_df(spark, EXPORTS)
    StaticLoad(lines_df, at.archive, at.warehouse, RUN_DATE).run()

    report = StaticLoad(lines_df, at.archive, at.warehouse, RUN_DATE).run()

    assert_rows_equal(
        report,
        [
            ("dim_customers", 2, 0, 2, 6),
            ("dim_products", 1, 0, 2, 0),
            ("product_suppliers", 2, 0, 2, 0),
            ("dim_suppliers", 0, 1, 0, 0),
            ("dim_promotions", 0, 0, 0, 0),
            ("shipments", 0, 0, 0, 0),
        ],
    )
    assert {
        str(file.parent.relative_to(at.archive.path))
        for file in list_data_files(Path(at.archive.path))
    } == {
        f"{name}/year=2026/month=02/day=03"
        for name in ("customers", "products", "product_suppliers")
    }
    assert {table.schema.name for table in at.warehouse.tables()} == {
        schema.name for schema in schemas.STAR_SCHEMA
    }
    assert "customers.SignupDate: 2 values failed" in caplog.text


def test_staging_failure_skips_target_without_blocking_others(spark, at, monkeypatch):
    original_replace_days = DatePartitionedDataset.replace_days
    monkeypatch.setattr(
        DatePartitionedDataset,
        "replace_days",
        lambda dataset, df: (
            crash if dataset.schema.name == "customers" else original_replace_days
        )(dataset, df),
    )

    with pytest.raises(StepsFailed, match="dim_customers failed"):
        StaticLoad(
            create_csv_lines_df(spark, EXPORTS), at.archive, at.warehouse, RUN_DATE
        ).run()

    assert at.warehouse.table(schemas.DIM_CUSTOMERS).is_empty()
    assert at.warehouse.table(schemas.DIM_PRODUCTS).read().count() == 2


def test_extend_calendar_adds_only_missing_dates(spark, store):
    def extend(*dates):
        return extend_calendar(store, create_df(spark, "order_date date", zip(dates)))

    extend(dt.date(2024, 12, 30), None)
    extend(dt.date(2024, 12, 29), dt.date(2025, 1, 1))
    calendar_df = extend(dt.date(2024, 12, 31))

    assert store.table(schemas.DIM_TIME).version() == 2
    assert_rows_equal(
        calendar_df.select("date_id", "week_no", "quarter_no", "year_no"),
        [
            (20241229, 52, 4, 2024),
            (20241230, 1, 4, 2024),
            (20241231, 1, 4, 2024),
            (20250101, 1, 1, 2025),
        ],
    )


def test_rebuild_order_facts_is_idempotent(spark, store, dirty_shop):
    records = facts.read_landed_order_records(Shop(spark, dirty_shop))
    table = store.table(schemas.FACT_ORDERS)
    facts.rebuild_order_facts(records, store)
    initial_rows = collect_sorted_rows(table.read())

    facts.rebuild_order_facts(records, store)

    assert_rows_equal(table.read(), initial_rows)


def test_apply_log_is_idempotent_after_failure_or_success(
    spark, store, dirty_shop, monkeypatch
):
    shop = Shop(spark, dirty_shop)
    landed_records = facts.read_landed_order_records(shop)
    facts.rebuild_order_facts(landed_records, store)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(HadoopPath, "claim", crash)
        facts.apply_log(shop.record_log(), landed_records, store)

    facts.apply_log(shop.record_log(), landed_records, store)
    facts.apply_log(shop.record_log(), landed_records, store)

    expected = run_sql(
        dirty_shop,
        prepend_views("SELECT * FROM refreshed_order_facts WHERE order_id IS NOT NULL"),
    )
    assert_tables_equal(
        store.table(schemas.FACT_ORDERS).read().dropna(subset="order_id"), expected
    )


def test_empty_input_creates_fact_tables_without_writing(spark, store, empty_shop):
    shop = Shop(spark, empty_shop)

    assert not facts.rebuild_order_facts(facts.read_landed_order_records(shop), store)
    assert not facts.load_inventory_facts(shop.landed(schemas.INVENTORY), store)

    assert {table.schema.name: table.version() for table in store.tables()} == {
        "fact_orders": 0,
        "fact_inventory": 0,
    }


def test_failed_dashboard_refresh_preserves_previous_metrics(spark, store, dirty_shop):
    shop = Shop(spark, dirty_shop)
    write_dashboard(shop.orders, shop.order_lines, shop.products, store)
    previous_rows = collect_sorted_rows(store.table(DASHBOARD).read())
    failing_df = shop.products.withColumn(
        "category", raise_error(lit("made up for the test")).cast("string")
    )

    with pytest.raises(Exception, match="made up for the test"):
        write_dashboard(
            shop.orders.filter("total_amount > 10"), shop.order_lines, failing_df, store
        )

    assert_rows_equal(store.table(DASHBOARD).read(), previous_rows)


def test_daily_run_retries_steps_and_isolates_fact_load_failures(
    spark, at, monkeypatch
):
    publish_lines = daily.publish_lines
    side_effects = iter([crash, bool])
    monkeypatch.setattr(
        daily, "publish_lines", lambda *args: next(side_effects)(publish_lines(*args))
    )
    monkeypatch.setattr(daily, "catch_up_order_facts", crash)
    lines_df = create_csv_lines_df(spark, FEEDS)

    with pytest.raises(StepsFailed) as exc_info:
        daily.run_daily(lines_df, at)

    outcomes = {
        outcome.step: (outcome.status, outcome.attempts)
        for outcome in exc_info.value.outcomes
    }
    assert outcomes["publish feeds"] == ("done", 2)
    assert outcomes["fact_orders"] == ("failed", 2)
    assert outcomes["fact_inventory"] == ("done", 1)

    monkeypatch.undo()
    outcomes = {
        outcome.step: outcome.status for outcome in daily.run_daily(lines_df, at)
    }

    assert (outcomes["fact_orders"], outcomes["fact_inventory"]) == ("done", "skipped")
    assert at.log.read().count() == 2
    assert at.warehouse.table(schemas.FACT_ORDERS).read().count() == 1
    assert at.warehouse.table(schemas.FACT_INVENTORY).read().count() == 1


def test_schema_mismatch_fails_only_affected_fact_table(spark, at):
    at.warehouse.table(schemas.TableSchema(schemas.FACT_ORDERS.name, {"wrong": "int"}))

    with pytest.raises(StepsFailed, match="fact_orders failed"):
        daily.run_daily(create_csv_lines_df(spark, FEEDS), at)

    assert at.warehouse.table(schemas.FACT_INVENTORY).read().count() == 1


def test_customer_history_closes_superseded_versions_without_duplicates(spark, store):
    dates = [dt.date(2026, 1, day) for day in (1, 2, 3, 4)]
    exports = [
        ["1,Kim,,,", "2,Sam,,,"],
        ["1,Kim,,,soon"],
        ["1,Kim,,,", "1,Kim ,,,"],
        ["1,Kim,,,", ",Nobody,,,"],
    ]
    batches = [
        create_csv_lines_df(
            spark,
            {"customers": [EXPORTS["customers"][0], *csv_lines]},
            date,
            first_id=10 * date.day,
        )
        for date, csv_lines in zip(dates, exports)
    ]

    written = [
        customer_history.update_customer_history(lines_df, store)
        for lines_df in [*batches, batches[2]]
    ]

    assert written == [True, False, True, True, False]
    assert_rows_equal(
        store.table(customer_history.CUSTOMER_HISTORY)
        .read()
        .drop("email", "address", "signup_date"),
        [
            ("1", 1, "Kim", dates[0], dates[2]),
            ("1", 2, "Kim ", dates[2], dates[3]),
            ("1", 3, "Kim", dates[3], None),
            ("2", 1, "Sam", dates[0], None),
        ],
    )


def test_control_totals_detect_duplicate_landed_record(spark, at):
    lines_df = create_csv_lines_df(spark, FEEDS)
    daily.run_daily(lines_df, at)
    orders_table = at.landing.table(schemas.stored_schema(schemas.ORDERS))
    orders_table.append(orders_table.read())

    assert not reconciliation.reconcile(lines_df, at)

    unbalanced_df = (
        at.quarantine.table(reconciliation.CONTROL_TOTALS).read().filter("NOT balanced")
    )
    assert_rows_equal(
        unbalanced_df,
        [("orders", 1, 0, 0, 1, 1, 2, Decimal("9.5"), Decimal(19), False)],
    )
