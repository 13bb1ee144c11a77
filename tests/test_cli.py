"""End-to-end CLI tests, from CSV ingestion to reports. All personal data and credentials are fictional."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, assert_tables_equal, run_sql
from tillworks import crosscheck, schemas
from tillworks.cli import main
from tillworks.registry import discover_queries
from tillworks.sinks.parquet import ParquetTable

FILES = {
    "customers": 'CustomerID,Name,Email,Address,SignupDate\n3,Kim Example,kim@example.test,"1 Road, Town",2025-01-02',
    "suppliers": "SupplierID,Name,ContactInfo\na,Example Works,works@example.test",
    "products": "ProductID,Name,Category,Price\n7,Kettle,Home,10",
    "product_suppliers": "ProductSupplierID,ProductID,SupplierID\n1,7,a",
    "shipments": "ShipmentID,OrderID,Carrier,TrackingNumber,Status,DeliveryDate\n1,1,Swift,001,Shipped,2025-12-30",
    "orders": "OrderID,CustomerID,OrderDate,TotalAmount,Status\n1,3,2025-12-15,20,Pending\n2,3,2025-12-15,tbd,Pending",
    "order_details": "OrderDetailID,OrderID,ProductID,Quantity,Subtotal\n1,1,7,2,20",
    "payments": "PaymentID,OrderID,PaymentMethod,PaymentStatus,Amount\n1,1,Card,Paid,20",
    "inventory": "InventoryID,ProductID,StockLevel,LastUpdated\n1,7,25,2025-12-15 10:00:00.5",
}
ORDER_FACT = (
    "1",
    "3",
    "7",
    None,
    20251215,
    Decimal(20),
    None,
    "Card",
    "Paid",
    dt.date(2025, 12, 30),
    "Pending",
)
INVENTORY_FACT = ("1", "7", "a", 25, dt.datetime(2025, 12, 15, 10, tzinfo=dt.UTC))


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> list[str]:
    csv_dir = tmp_path_factory.mktemp("delivery")
    for name, text in FILES.items():
        (csv_dir / f"{name}.csv").write_text(text)
    return ["--csv", str(csv_dir), "--date", "2025-12-15"]


@pytest.fixture(scope="module")
def run(spark, delivery, tmp_path_factory):
    """Return a CLI runner for a shop initialized with the static load and one daily run."""
    root = tmp_path_factory.mktemp("shop")

    def run_command(*args) -> int:
        return main([*map(str, args), "--root", str(root)], spark)

    assert run_command("load-static", *delivery, "--retries", 0) == 0
    assert run_command("daily", *delivery, "--retries", 0) == 0
    return run_command


@pytest.fixture
def result_of(run, tmp_path):
    def run_and_read(*args):
        output_path = tmp_path / uuid.uuid4().hex
        assert run(*args, "--output", output_path) == 0
        return pq.read_table(output_path)

    return run_and_read


def test_list_prints_all_queries(capsys):
    assert main(["list"]) == 0

    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_maintenance_commands_preserve_loaded_facts(run, delivery, result_of):
    assert run("publish", *delivery) == 0
    assert run("compact") == 0
    assert run("replay", "--first-day", "2025-12-01", "--last-day", "2025-12-31") == 0
    assert run("rebuild-facts") == 0
    assert run("stream", "--catch-up") == 0
    assert run("reconcile") == 0

    assert_rows_equal(result_of("sql", "TABLE fact_orders"), [ORDER_FACT])
    assert_rows_equal(result_of("sql", "TABLE fact_inventory"), [INVENTORY_FACT])
    assert_rows_equal(
        result_of("sql", "SELECT reason FROM quarantined_lines"), [("bad_number",)]
    )


@pytest.mark.parametrize(
    "route", [["daily"], ["load-static", "publish", "stream"]], ids=" ".join
)
def test_batch_and_streaming_build_same_facts_from_empty_root(
    spark, delivery, at, tmp_path, route
):
    for command in route:
        options = ["--catch-up"] if command == "stream" else delivery
        retry_options = (
            ["--retries", "0"] if command in ("daily", "load-static") else []
        )
        assert (
            main([command, *options, *retry_options, "--root", str(tmp_path)], spark)
            == 0
        )

    assert_rows_equal(at.warehouse.table(schemas.FACT_ORDERS).read(), [ORDER_FACT])
    assert_rows_equal(
        at.warehouse.table(schemas.FACT_INVENTORY).read(), [INVENTORY_FACT]
    )


def test_external_stream_updates_renamed_dashboard_and_outbox(
    spark, delivery, tmp_path
):
    records = [
        {"record_type": "order_status_history", "OrderID": "9", "Status": "Shipped"},
        {"record_type": "orders", "OrderID": "9", "CustomerID": "3", "TotalAmount": 5},
    ]
    (tmp_path / "messages").mkdir()
    (tmp_path / "messages/first").write_text(
        "".join(
            f"{offset}{json.dumps(record)}\n" for offset, record in enumerate(records)
        )
    )
    field_exprs = dict(
        partition_key="1",
        shard_offset="left(value, 1)",
        arrived_at="now()",
        payload="substr(value, 2)",
    )
    source_config = {
        "connector": "text",
        "options": {"path": f"{tmp_path}/messages"},
        "from_message": field_exprs,
    }
    (tmp_path / "source.json").write_text(json.dumps(source_config))

    for command in (
        ["merge-catalog", *delivery],
        ["ingest", "--source", f"{tmp_path}/source.json", "--catch-up"],
        ["track", "notices", "--catch-up"],
        ["stream", "--dashboard", "--table-name", "dashboard=board", "--catch-up"],
    ):
        assert main([*command, "--root", str(tmp_path)], spark) == 0

    dashboard, outbox = (
        ParquetTable.open(spark, f"{tmp_path}/{name}")
        for name in ("warehouse/board", "live/outbox")
    )
    assert_rows_equal(
        dashboard.read().filter("visual = 'total_revenue'"),
        [("total_revenue", None, Decimal(5))],
    )
    assert_rows_equal(
        outbox.read(), [("9", "Shipped", 1, None, "3", "kim@example.test")]
    )


def test_facts_can_be_rebuilt_from_imported_tables(spark, dirty_shop, at, tmp_path):
    assert main(["import-tables", dirty_shop, "--root", str(tmp_path)], spark) == 0
    assert main(["rebuild-facts", "--root", str(tmp_path)], spark) == 0

    for fact_schema in (schemas.FACT_ORDERS, schemas.FACT_INVENTORY):
        expected = run_sql(
            dirty_shop, crosscheck.statement(f"build_{fact_schema.name}")
        )
        assert_tables_equal(at.warehouse.table(fact_schema).read(), expected)


def test_queries_read_landed_tables_and_accept_typed_parameters(result_of):
    low_stock = result_of(
        "query",
        "report_low_stock",
        "--set",
        "low_below=30",
        "--set",
        "as_of=2025-12-20",
    )
    headline_kpis = result_of(
        "query", "kpi_headline", "--set", "excluded_statuses=Pending,Canceled"
    )

    assert_rows_equal(low_stock, [("7", 25, 2, 350.0)])
    assert_rows_equal(
        headline_kpis.select(["order_scope", "total_orders"]),
        [("all", 1), ("not_canceled", 0)],
    )
    with pytest.raises(SystemExit, match="no parameter colour"):
        result_of("query", "kpi_headline", "--set", "colour=red")


def test_dashboard_catalog_and_live_tables_are_populated(run, delivery, result_of):
    assert run("dashboard") == 0
    assert run("merge-catalog", *delivery) == 0
    assert run("track", "revenue_by_category", "--catch-up") == 0

    join_sql = """SELECT product_id, figure, revenue FROM product_catalog
        JOIN revenue_by_category USING (category) JOIN dashboard ON item = category"""
    assert_rows_equal(result_of("sql", join_sql), [("7", Decimal(20), Decimal(20))])


def test_check_fails_on_late_shipment(run, capsys):
    assert run("check") == 1

    assert [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if "false" in line
    ] == ["delivery_lag"]


def test_watch_prints_latest_records(run, capsys):
    assert run("watch", "--catch-up", "--rows", 5) == 0

    assert '"TrackingNumber":"001"' in capsys.readouterr().out
