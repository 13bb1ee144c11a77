"""Tests for ingesting CSV files as numbered lines and parsing exports by header."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import INGEST_DATE, assert_rows_equal, create_csv_lines_df
from tillworks.plans.intake import DeliveryChangedError, take_delivery
from tillworks.schemas import PRODUCTS, SUPPLIERS, stored_schema
from tillworks.sources.csv_drop import read_csv_drop
from tillworks.sources.exports import read_export


def collect_ordered_lines(lines_df) -> list[tuple]:
    return [
        tuple(row)
        for row in lines_df.orderBy("line_id")
        .select("entity", "header_text", "line_text")
        .collect()
    ]


def test_read_csv_drop_attaches_headers_and_skips_missing_or_unknown_files(
    spark, tmp_path
):
    (tmp_path / "orders.csv").write_bytes(
        "\ufeffOrderID,Status\r\n1,Pending\r\n\r\n2,Zürich".encode()
    )
    (tmp_path / "payments.csv").write_text("PaymentID\n")
    (tmp_path / "suppliers.csv").write_text("SupplierID\n9\n")
    (tmp_path / "notes.csv").write_text("Text\nignored\n")

    assert collect_ordered_lines(read_csv_drop(spark, str(tmp_path), INGEST_DATE)) == [
        ("orders", "OrderID,Status", "1,Pending"),
        ("orders", "OrderID,Status", ""),
        ("orders", "OrderID,Status", "2,Zürich"),
        ("suppliers", "SupplierID", "9"),
    ]


def test_missing_directory_returns_no_lines(spark, tmp_path):
    assert read_csv_drop(spark, str(tmp_path / "absent"), INGEST_DATE).isEmpty()


def test_line_ids_preserve_file_order_across_splits_and_increase_by_date(
    spark, tmp_path
):
    csv_lines = [f"{number},{'x' * (number % 17)}" for number in range(500)]
    (tmp_path / "orders.csv").write_text("\n".join(["OrderID,Status", *csv_lines]))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 700)

    unsplit_rows = (
        read_csv_drop(spark, str(tmp_path), INGEST_DATE).orderBy("line_id").collect()
    )
    split_rows = (
        read_csv_drop(small_split_session, str(tmp_path), INGEST_DATE)
        .orderBy("line_id")
        .collect()
    )
    next_day_row = (
        read_csv_drop(spark, str(tmp_path), INGEST_DATE + dt.timedelta(days=1))
        .orderBy("line_id")
        .first()
    )

    assert [row.line_text for row in unsplit_rows] == csv_lines
    assert split_rows == unsplit_rows
    assert next_day_row.line_id > unsplit_rows[-1].line_id


def test_reingestion_appends_only_new_lines_and_rejects_modified_lines(store, tmp_path):
    csv_path = tmp_path / "products.csv"
    csv_path.write_text("ProductID,Name,Category,Price\n7,Kettle,Home,19.995\n")
    take_delivery(str(tmp_path), INGEST_DATE, store)

    csv_path.write_text(csv_path.read_text() + "8,Mug,,tbd\n")
    assert take_delivery(str(tmp_path), INGEST_DATE, store).count() == 2
    assert_rows_equal(
        store.table(stored_schema(PRODUCTS)).read().select("product_id", "price"),
        [("7", 19.995), ("8", None)],
    )

    csv_path.write_text(csv_path.read_text().replace("tbd", "4"))
    with pytest.raises(DeliveryChangedError, match="products.csv"):
        take_delivery(str(tmp_path), INGEST_DATE, store)


def test_read_export_handles_quotes_and_resolves_columns_by_name(spark):
    csv_lines = [
        '"a, ""b""",x,1,c:\\',
        ' padded ,x,"2",""',
        "short",
        '"""",x,3,d,surplus',
        "",
        " \t",
        None,
    ]
    lines_df = create_csv_lines_df(
        spark, {"suppliers": ["Name,Spare,SupplierID,ContactInfo", *csv_lines]}
    )
    missing_column_df = create_csv_lines_df(
        spark, {"suppliers": ["SupplierID,Name", "4,refused"]}, first_id=100
    )

    assert_rows_equal(
        read_export(lines_df.union(missing_column_df), SUPPLIERS).select(
            *SUPPLIERS.columns
        ),
        [
            ("1", 'a, "b"', "c:\\"),
            ("2", " padded ", None),
            (None, "short", None),
            ("3", '"', "d"),
        ],
    )
