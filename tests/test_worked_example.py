"""Test queries against hand-computed results on a three-order dataset with no data quality violations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.support import START_TIME, assert_rows_equal, run_ahead, write_shop_tables
from tillworks.registry import discover_queries

SEPTEMBER = dt.date(2025, 9, 1)
OCTOBER = dt.date(2025, 10, 1)

# Order 1 has two kettles and a mug, a discount and two payments. Order 2 was corrected, and order 3 was canceled.
LANDING_ROWS = {
    "shop_orders": [
        ("1", "a", "2025-09-30", 49.0, "Delivered"),
        ("2", "a", "2025-10-10", 999.0, "Pending"),
        ("2", "a", "2025-10-10", 10.0, "Pending"),
        ("3", "b", "2025-10-11", 0.0, "Canceled"),
    ],
    "order_details": [
        ("1", "1", "kettle", 2, 40.0),
        ("2", "1", "mug", 1, 10.0),
        ("3", "2", "mug", 1, 10.0),
    ],
    "order_promotions": [("1", "1", "autumn", 1.0)],
    "payments": [
        ("1", "1", "Voucher", "Paid", 9.0),
        ("2", "1", "Card", "Paid", 40.0),
        ("3", "2", "Card", "Pending", 10.0),
        ("4", "3", "Card", "Refunded", 0.0),
    ],
    "shipments": [("1", "1", "Swift", "001", "Delivered", "2025-10-03")],
    "order_status_history": [
        ("1", "1", "Pending", "2025-09-30"),
        ("2", "1", "Delivered", "2025-10-03"),
    ],
    "inventory": [
        ("1", "mug", 0, "2025-10-10 12:00:00"),
        ("1", "mug", 5, "2025-10-01 12:00:00"),
    ],
}
CATALOG = {
    "products": [("kettle", "Kettle", "Home", 20.0), ("mug", "Mug", "Table", 10.0)],
    "product_suppliers": [
        ("1", "kettle", "north"),
        ("2", "mug", "north"),
        ("3", "mug", "south"),
    ],
    "promotions": [
        ("autumn", 1.0, dt.date(2025, 9, 20), dt.date(2025, 9, 30), "Seasonal")
    ],
}

FIRST_ORDER = (
    "autumn",
    20250930,
    Decimal(49),
    Decimal(1),
    "Card",
    "Paid",
    dt.date(2025, 10, 3),
    "Delivered",
)
EXPECTED = {
    "build_fact_orders": [
        ("1", "a", "kettle", *FIRST_ORDER),
        ("1", "a", "mug", *FIRST_ORDER),
        (
            "2",
            "a",
            "mug",
            None,
            20251010,
            Decimal(10),
            None,
            "Card",
            "Pending",
            None,
            "Pending",
        ),
        (
            "3",
            "b",
            None,
            None,
            20251011,
            Decimal(0),
            None,
            "Card",
            "Refunded",
            None,
            "Canceled",
        ),
    ],
    "warehouse_sales_by_quarter": [
        (2025, 3, 1, Decimal(49), 49.0, 2.0),
        (2025, 4, 2, Decimal(10), 5.0, 0.5),
    ],
    "kpi_headline": [
        ("all", Decimal(59), 3, 59 / 3),
        ("not_canceled", Decimal(59), 2, 29.5),
    ],
    "kpi_top10_products": [
        (1, "mug", "Mug", "Table", 2),
        (2, "kettle", "Kettle", "Home", 1),
    ],
    "kpi_revenue_by_category": [
        ("Home", 1, 2, Decimal(40), 2 / 3),
        ("Table", 2, 2, Decimal(20), 1 / 3),
    ],
    "report_sales_trend": [
        (SEPTEMBER, 1, Decimal(49), None, None, None, None, Decimal(49)),
        (
            OCTOBER,
            2,
            Decimal(10),
            Decimal(49),
            Decimal(-39),
            -39 / 49,
            None,
            Decimal(59),
        ),
    ],
    "allocate_discounts_to_lines": [
        ("1", "1", "kettle", Decimal(40), Decimal("0.80"), Decimal("39.20")),
        ("2", "1", "mug", Decimal(10), Decimal("0.20"), Decimal("9.80")),
        ("3", "2", "mug", Decimal(10), Decimal(0), Decimal(10)),
    ],
    "report_promotions": [("Seasonal", 1, 1, Decimal(1), Decimal(49), 1.0)],
    "report_suppliers": [
        ("north", 2, 1, 4, Decimal(60), 1, Decimal(40)),
        ("south", 1, 1, 2, Decimal(20), 0, Decimal(0)),
    ],
    "fulfilment_funnel": [(SEPTEMBER, 1, 1, 1, 1, 1.0), (OCTOBER, 2, 0, 0, 0, 0.0)],
    "quality_scorecard": [
        ("order_total", 3, 0, 0.0, True),
        ("payment_amount", 3, 0, 0.0, True),
        ("line_subtotal", 3, 0, 0.0, True),
        ("delivery_lag", 1, 0, 0.0, True),
        ("status_order", 2, 0, 0.0, True),
        ("promo_window", 1, 0, 0.0, True),
    ],
}


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    landing = {
        name: [(seq_no, *row, START_TIME) for seq_no, row in enumerate(rows)]
        for name, rows in LANDING_ROWS.items()
    }
    catalog = {
        name: [(seq_no, *row) for seq_no, row in enumerate(rows)]
        for name, rows in CATALOG.items()
    }
    shop = write_shop_tables(tmp_path_factory.mktemp("example"), landing | catalog)

    with run_ahead(
        request,
        test_query,
        lambda name: discover_queries()[name](spark, shop).toArrow(),
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("name", EXPECTED)
def test_query(result_of, name):
    assert_rows_equal(result_of(name=name), EXPECTED[name])
