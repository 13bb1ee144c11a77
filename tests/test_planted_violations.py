"""Test each data quality check against hand-computed results, with one injected violation of each type.

All customer data and violations are synthetic.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from tests.support import (
    INGEST_DATE,
    START_TIME,
    assert_rows_equal,
    build_csv_line_rows,
    run_ahead,
    write_shop_tables,
)
from tillworks.registry import discover_queries


def october_date(day: int) -> dt.date:
    return dt.date(2025, 10, day)


def money(*amounts: float | None) -> list[Decimal | None]:
    return [None if amount is None else Decimal(str(amount)) for amount in amounts]


LANDING_ROWS = {
    "shop_orders": [
        ("sound", "kim", "2025-10-10", 99.0, "Pending"),
        ("sound", "kim", "2025-10-10", 19.0, "Pending"),
        ("cent", "kim", "2025-10-10", 10.01, "Pending"),
        ("nan", "ghost", "someday", math.nan, "é" * 26),
        ("bare", None, "2025-10-10", -1.0, "x" * 51),
        ("rich", "kim", "2025-10-10", 5.0, "Pending"),
    ],
    "order_details": [
        ("1", "sound", "mug", 2, 20.0),
        ("2", "cent", "mug", 3, 10.0),
        ("3", "rich", "vase", 1, 5.0),
        ("4", "lost", "mug", 1, 1e8),
    ],
    "order_promotions": [
        ("1", "sound", "flash", 1.0),
        ("2", "bare", "flash", 1.0),
        ("3", "rich", "gone", None),
    ],
    "payments": [
        ("1", "sound", "Card", "Paid", 9.0),
        ("2", "sound", "Card", "Refunded", 10.0),
        ("3", "cent", "Card", "Paid", 10.0),
        ("4", "nan", "Card", "Paid", 1.0),
        ("5", "rich", "Card", "Paid", 5.005),
        ("6", "lost", "Card", "Paid", 2.0),
    ],
    "shipments": [
        (shipment_id, order_id, "Swift", None, None, delivery_date)
        for shipment_id, order_id, delivery_date in [
            ("first", "sound", "2025-10-12"),
            ("last", "sound", "2025-10-17"),
            ("before", "sound", "2025-10-09"),
            ("early", "sound", "2025-10-11"),
            ("late", "sound", "2025-10-18"),
            ("undated", "nan", "2025-10-12"),
            ("stray", None, "2025-10-12"),
        ]
    ],
    "order_status_history": [
        ("1", "sound", "Pending", "2025-10-10"),
        ("2", "sound", "Delivered", "2025-10-10"),
        ("3", "cent", "Pending", "2025-10-10"),
        ("4", "cent", "Pending", "2025-10-12"),
        ("5", "cent", "Shipped", "2025-10-11"),
        ("6", "cent", "Canceled", "2025-10-01"),
    ],
    "inventory": [
        ("1", "mug", 1, "2025-10-10"),
        ("2", "mug ", 1, "2025-10-10"),
        ("2", "mug ", 0, "2025-10-11"),
    ],
}
CATALOG = {
    "products": [("mug", "Mug", "Table", 10.0)],
    "product_suppliers": [("1", "mug", "north"), ("2", None, "west")],
    "promotions": [
        (promo_id, 1.0, october_date(1), end_date, "Seasonal")
        for promo_id, end_date in [
            ("shortest", october_date(6)),
            ("longest", october_date(31)),
            ("flash", october_date(5)),
            ("endless", dt.date(2025, 11, 1)),
            ("empty", october_date(1)),
            ("open", None),
        ]
    ],
}
FILES = {
    "customers": [
        "CustomerID,Name,Email,Address,SignupDate",
        "kim,Kim",
        f"kim,{'K' * 256}",
        ",Nobody",
    ],
    "suppliers": [
        "Name,SupplierID,ContactInfo",
        "North,north",
        "Idle,idle",
        "Idle,idle",
    ],
    "products": ["ProductID,Name,Category,Price,Colour", "mug,Mug", "vase,Vase"],
    "product_suppliers": [
        "ProductSupplierID,ProductID,SupplierID",
        "1,mug,north",
        "2,mug,south",
    ],
    "promotions": ["PromoID,StartDate,EndDate,Note", "twice", "twice"],
    "gifts": ["GiftID", ""],
}

# Check name -> (filter condition that selects violations, expected rows).
EXPECTED = {
    "check_order_total": (
        "true",
        [("cent", *money(10.01, 10, 0, 0.01)), ("nan", *money(None, 0, 0, None))],
    ),
    "check_payment_amount": (
        "true",
        [
            ("cent", "underpaid", *money(10.01), 1, *money(10, -0.01)),
            ("rich", "overpaid", *money(5), 1, *money(5.01, 0.01)),
            ("nan", "no_total", None, 1, *money(1, None)),
            ("bare", "no_payment", *money(-1), 0, *money(0, 1)),
            ("lost", "no_order", None, 1, *money(2, None)),
        ],
    ),
    "check_line_subtotal": (
        "true",
        [
            ("2", "cent", "mug", 3, *money(10, 10, 30), "mismatch"),
            ("3", "rich", "vase", 1, *money(None, 5, None), "uncheckable"),
            ("4", "lost", "mug", 1, *money(10, None, 10), "uncheckable"),
        ],
    ),
    "check_delivery_lag": (
        "true",
        [
            ("before", "sound", -1, "before_order"),
            ("early", "sound", 1, "too_early"),
            ("late", "sound", 8, "too_late"),
            ("undated", "nan", None, "no_date"),
            ("stray", None, None, "no_order"),
        ],
    ),
    "check_status_order": (
        "true",
        [
            (
                "4",
                "cent",
                "Pending",
                october_date(12),
                "Pending",
                october_date(10),
                "repeated_status",
            ),
            (
                "5",
                "cent",
                "Shipped",
                october_date(11),
                "Pending",
                october_date(12),
                "date_goes_back",
            ),
        ],
    ),
    "check_promo_window": (
        "true",
        [
            ("flash", 4, "too_short", 2, *money(2)),
            ("endless", 31, "too_long", 0, *money(0)),
            ("empty", 0, "not_after_start", 0, *money(0)),
            ("open", None, "no_date", 0, *money(0)),
        ],
    ),
    "check_money_values": (
        "true",
        [
            ("shop_orders", 3, "nan", "nan", "not_finite", None),
            ("shop_orders", 4, "bare", "bare", "negative", *money(-1)),
            ("order_details", 3, "4", "lost", "overflow", None),
            ("order_promotions", 2, "3", "rich", "missing", None),
        ],
    ),
    "check_foreign_keys": (
        "null_rows + orphan_rows > 0",
        [
            ("order_details", "order_id", 4, 0, 1, 1),
            ("order_details", "product_id", 4, 0, 1, 1),
            ("order_promotions", "promo_id", 3, 0, 1, 1),
            ("payments", "order_id", 6, 0, 1, 1),
            ("shipments", "order_id", 7, 1, 0, 0),
            ("inventory", "product_id", 3, 0, 2, 1),
            ("shop_orders", "customer_id", 6, 1, 1, 1),
            ("product_suppliers", "product_id", 2, 1, 0, 0),
            ("product_suppliers", "supplier_id", 2, 0, 1, 1),
        ],
    ),
    "check_primary_keys": (
        "true",
        [
            ("dim_customers", "kim", 2, 2),
            ("dim_customers", None, 1, 1),
            ("dim_products", "mug", 2, 1),
        ],
    ),
    "check_varchar_limits": (
        "over_chars + over_bytes > 0",
        [
            ("shop_orders", "order_status", 50, 1, 2, 52),
            ("customers", "Name", 255, 1, 1, 256),
        ],
    ),
    "check_file_headers": (
        "verdict <> 'ok'",
        [
            ("suppliers", INGEST_DATE, FILES["suppliers"][0], 3, "", "", "reordered"),
            ("products", INGEST_DATE, FILES["products"][0], 2, "", "Colour", "extra"),
            (
                "promotions",
                INGEST_DATE,
                FILES["promotions"][0],
                2,
                "Discount,CampaignType",
                "Note",
                "missing",
            ),
            ("gifts", INGEST_DATE, "GiftID", 1, "", "GiftID", "unknown_entity"),
        ],
    ),
}


@pytest.fixture(scope="module")
def findings_of(request, spark, tmp_path_factory):
    """Run each check with every landing row duplicated to simulate a replay after a restart."""
    landing = {
        name: [(seq_no, *row, START_TIME) for seq_no, row in enumerate(rows)] * 2
        for name, rows in LANDING_ROWS.items()
    }
    catalog = {
        name: [(seq_no, *row) for seq_no, row in enumerate(rows)]
        for name, rows in CATALOG.items()
    }
    shop = write_shop_tables(
        tmp_path_factory.mktemp("planted"),
        landing | catalog | {"csv_lines": build_csv_line_rows(FILES)},
    )

    def run_check(name: str):
        return discover_queries()[name](spark, shop).filter(EXPECTED[name][0]).toArrow()

    with run_ahead(request, test_check, run_check) as get_result:
        yield get_result


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name.startswith("check_")]
)
def test_check(findings_of, name):
    assert_rows_equal(findings_of(name=name), EXPECTED[name][1])
