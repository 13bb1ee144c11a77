"""DuckDB SQL reference implementations of the queries, used to cross-check results.

Each statement is a file in the `sql` directory next to its query. It reads the stored tables and the
shared views below, and `statement` prepends the views it depends on as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_NUMBER_PATTERN = (
    r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)"
)
_UNICODE_SPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def _trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def _parse_date_sql(expr: str) -> str:
    date_text = f"regexp_extract({_trim_sql(expr)}, '^({_DATE_PATTERN})([ T]|$)', 1)"
    return (
        f"CASE WHEN {date_text} NOT LIKE '0000%' THEN TRY_CAST({date_text} AS DATE) END"
    )


def _cast_if_matches_sql(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({_trim_sql(expr)}, '{pattern}') THEN TRY_CAST({_trim_sql(expr)} AS {sql_type}) END"


def _parse_timestamp_sql(expr: str) -> str:
    return f"CASE WHEN {_parse_date_sql(expr)} IS NOT NULL THEN {_cast_if_matches_sql(expr, f'{_DATE_PATTERN}([ T]{_TIME_PATTERN})?', 'TIMESTAMP')} END"


def _number(expr: str) -> str:
    return _cast_if_matches_sql(expr, _NUMBER_PATTERN, "DOUBLE")


def _parse_integer_sql(expr: str) -> str:
    return _cast_if_matches_sql(expr, "[+-]?[0-9]+", "INTEGER")


def _to_money_sql(expr: str, precision: int = 10) -> str:
    shortest_decimal = f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20))"
    return f"TRY_CAST(round({shortest_decimal}, 2) AS DECIMAL({precision}, 2))"


def _newest(relation: str, key: str, recency: str = "seq_no") -> str:
    return f"""SELECT * FROM {relation} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {recency} DESC) = 1"""


def _first_csv_field_sql(name: str) -> str:
    return f"cells[list_position(names, '{name}')]"


def _last_csv_field_sql(name: str) -> str:
    return f"list_reverse(cells)[list_position(list_reverse(names), '{name}')]"


def _json_number_sql(name: str) -> str:
    is_number = f"json_type(body, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN CAST(body ->> '{name}' AS DOUBLE) END"


def _json_integer_sql(name: str) -> str:
    is_integer = f"json_type(body, '{name}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(body ->> '{name}' AS INTEGER) END"


def _type_mismatch_sql(name: str, parsed_value: str) -> str:
    return f"(json_type(body, '{name}') <> 'NULL' AND {parsed_value} IS NULL)"


def _order_facts_sql(
    orders: str,
    lines: str,
    order_promotions: str,
    payments: str,
    shipments: str,
    recency: str = "seq_no",
) -> str:
    def latest_per_order_sql(relation: str) -> str:
        return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {recency} DESC) = 1)"

    return f"""SELECT DISTINCT o.order_id, o.customer_id, l.product_id, u.promo_id,
            CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_id, o.total_amount, u.discount_applied,
            p.payment_method, p.payment_status, s.delivery_date, o.order_status
        FROM {latest_per_order_sql(orders)} o
        LEFT JOIN {lines} l ON l.order_id = o.order_id
        LEFT JOIN {latest_per_order_sql(order_promotions)} u ON u.order_id = o.order_id
        LEFT JOIN {latest_per_order_sql(payments)} p ON p.order_id = o.order_id
        LEFT JOIN {latest_per_order_sql(shipments)} s ON s.order_id = o.order_id"""


def _union_landing_and_log_sql(kind: str) -> str:
    return f"(SELECT 0 AS age, * FROM all_{kind} UNION ALL BY NAME SELECT 1 AS age, * FROM logged_{kind})"


_ORDER_FACT_INPUTS = ("orders", "lines", "uses", "payments", "shipments")

# Listed in dependency order: a view may only reference views defined above it.
SHARED_VIEWS = {
    "all_orders": f"""SELECT * REPLACE ({_parse_date_sql("order_date")} AS order_date, {_to_money_sql("total_amount")} AS total_amount)
        FROM shop_orders""",
    "all_lines": f"SELECT * REPLACE ({_to_money_sql('subtotal')} AS subtotal) FROM order_details",
    "all_uses": f"SELECT * REPLACE ({_to_money_sql('discount_applied')} AS discount_applied) FROM order_promotions",
    "all_payments": f"SELECT * REPLACE ({_to_money_sql('amount')} AS amount) FROM payments",
    "all_shipments": f"SELECT * REPLACE ({_parse_date_sql('delivery_date')} AS delivery_date) FROM shipments",
    "all_steps": f"SELECT * REPLACE ({_parse_date_sql('status_date')} AS status_date) FROM order_status_history",
    "all_readings": f"SELECT * REPLACE ({_parse_timestamp_sql('last_updated')} AS last_updated) FROM inventory",
    "all_products": f"SELECT * REPLACE ({_to_money_sql('price')} AS price) FROM products",
    "current_orders": _newest("all_orders", "order_id"),
    "current_lines": _newest("all_lines", "order_detail_id"),
    "current_uses": _newest("all_uses", "order_promotion_id"),
    "current_payments": _newest("all_payments", "payment_id"),
    "current_shipments": _newest("all_shipments", "shipment_id"),
    "current_steps": _newest("all_steps", "order_status_id"),
    "current_products": _newest("all_products", "product_id"),
    "current_promotions": _newest("promotions", "promo_id"),
    "current_stock": """SELECT * FROM all_readings WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC NULLS LAST, seq_no DESC) = 1""",
    "stock_timeline": """SELECT * FROM all_readings
        WHERE product_id IS NOT NULL AND stock_level IS NOT NULL AND last_updated IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, last_updated ORDER BY seq_no DESC) = 1""",
    "catalog_suppliers": """SELECT DISTINCT product_id, supplier_id FROM product_suppliers
        WHERE supplier_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)""",
    "basket_items": """SELECT DISTINCT order_id, product_id FROM current_lines
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL""",
    "declared_fields": """SELECT entity, kind, string_split(header, ',') AS declared FROM (VALUES
        ('orders', 'feed', 'OrderID,CustomerID,OrderDate,TotalAmount,Status'),
        ('order_details', 'feed', 'OrderDetailID,OrderID,ProductID,Quantity,Subtotal'),
        ('order_promotions', 'feed', 'OrderPromotionID,OrderID,PromotionID,DiscountApplied'),
        ('payments', 'feed', 'PaymentID,OrderID,PaymentMethod,PaymentStatus,Amount'),
        ('order_status_history', 'feed', 'OrderStatusID,OrderID,Status,StatusDate'),
        ('inventory', 'feed', 'InventoryID,ProductID,StockLevel,LastUpdated'),
        ('customers', 'export', 'CustomerID,Name,Email,Address,SignupDate'),
        ('suppliers', 'export', 'SupplierID,Name,ContactInfo'),
        ('products', 'export', 'ProductID,Name,Category,Price'),
        ('product_suppliers', 'export', 'ProductSupplierID,ProductID,SupplierID'),
        ('promotions', 'export', 'PromoID,Discount,StartDate,EndDate,CampaignType'),
        ('shipments', 'export', 'ShipmentID,OrderID,Carrier,TrackingNumber,Status,DeliveryDate')
        ) AS files(entity, kind, header)""",
    "export_lines": f"""SELECT line_id, entity, drop_date, string_split(header_text, ',') AS names,
            list_has_all(names, declared) AS loadable,
            [nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
                FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
        FROM csv_lines JOIN declared_fields USING (entity) WHERE kind = 'export' AND {_trim_sql("line_text")} <> ''""",
    "exported_customers": f"""SELECT line_id, {_first_csv_field_sql("CustomerID")} AS customer_id, {_first_csv_field_sql("Name")} AS customer_name,
            {_first_csv_field_sql("Email")} AS email, {_first_csv_field_sql("Address")} AS address,
            {_first_csv_field_sql("SignupDate")} AS signup_text, {_parse_date_sql("signup_text")} AS signup_date
        FROM export_lines WHERE entity = 'customers' AND loadable""",
    "exported_suppliers": f"""SELECT line_id, {_first_csv_field_sql("SupplierID")} AS supplier_id, {_first_csv_field_sql("Name")} AS supplier_name,
            {_first_csv_field_sql("ContactInfo")} AS contact_info
        FROM export_lines WHERE entity = 'suppliers' AND loadable""",
    "exported_products": f"""SELECT line_id, {_first_csv_field_sql("ProductID")} AS product_id, {_first_csv_field_sql("Name")} AS product_name,
            {_first_csv_field_sql("Category")} AS category, {_first_csv_field_sql("Price")} AS price_text, {_to_money_sql(_number("price_text"))} AS price
        FROM export_lines WHERE entity = 'products' AND loadable""",
    "exported_links": f"""SELECT line_id, drop_date, {_first_csv_field_sql("ProductSupplierID")} AS product_supplier_id,
            {_first_csv_field_sql("ProductID")} AS product_id, {_first_csv_field_sql("SupplierID")} AS supplier_id
        FROM export_lines WHERE entity = 'product_suppliers' AND loadable""",
    "exported_promotions": f"""SELECT line_id, {_first_csv_field_sql("PromoID")} AS promo_id, {_first_csv_field_sql("CampaignType")} AS campaign_type,
            {_first_csv_field_sql("Discount")} AS discount_text, {_to_money_sql(_number("discount_text"), 5)} AS discount,
            {_first_csv_field_sql("StartDate")} AS start_text, {_parse_date_sql("start_text")} AS start_date,
            {_first_csv_field_sql("EndDate")} AS end_text, {_parse_date_sql("end_text")} AS end_date
        FROM export_lines WHERE entity = 'promotions' AND loadable""",
    "exported_shipments": f"""SELECT line_id, drop_date, {_first_csv_field_sql("ShipmentID")} AS shipment_id,
            {_first_csv_field_sql("OrderID")} AS order_id, {_first_csv_field_sql("Carrier")} AS carrier,
            {_first_csv_field_sql("TrackingNumber")} AS tracking_number, {_first_csv_field_sql("Status")} AS shipment_status,
            {_first_csv_field_sql("DeliveryDate")} AS delivery_text, {_parse_date_sql("delivery_text")} AS delivery_date
        FROM export_lines WHERE entity = 'shipments' AND loadable""",
    "feed_cells": f"""SELECT line_id, entity, drop_date, line_text, string_split(coalesce(line_text, ''), ',') AS parts,
            string_split(header_text, ',')[1:len(parts)] AS names,
            [regexp_replace(part, '^{_UNICODE_SPACE_PATTERN}+|{_UNICODE_SPACE_PATTERN}+$', '', 'g')
                FOR part IN parts[1:len(names)]] AS cells
        FROM csv_lines JOIN declared_fields USING (entity) WHERE kind = 'feed'""",
    "feed_texts": f"""SELECT line_id, entity, drop_date, line_text,
            CASE entity WHEN 'orders' THEN {_last_csv_field_sql("OrderID")} WHEN 'order_details' THEN {_last_csv_field_sql("OrderDetailID")}
                WHEN 'order_promotions' THEN {_last_csv_field_sql("OrderPromotionID")} WHEN 'payments' THEN {_last_csv_field_sql("PaymentID")}
                WHEN 'order_status_history' THEN {_last_csv_field_sql("OrderStatusID")}
                ELSE {_last_csv_field_sql("InventoryID")} END AS record_id,
            CASE WHEN entity <> 'inventory' THEN {_last_csv_field_sql("OrderID")} END AS order_id,
            CASE entity WHEN 'orders' THEN coalesce({_last_csv_field_sql("TotalAmount")}, '0')
                WHEN 'order_details' THEN coalesce({_last_csv_field_sql("Subtotal")}, '0')
                WHEN 'order_promotions' THEN coalesce({_last_csv_field_sql("DiscountApplied")}, '0')
                WHEN 'payments' THEN coalesce({_last_csv_field_sql("Amount")}, '0') END AS amount_text,
            CASE entity WHEN 'order_details' THEN coalesce({_last_csv_field_sql("Quantity")}, '0')
                WHEN 'inventory' THEN coalesce({_last_csv_field_sql("StockLevel")}, '') END AS units_text,
            CASE entity WHEN 'orders' THEN {_last_csv_field_sql("OrderDate")} WHEN 'order_status_history' THEN {_last_csv_field_sql("StatusDate")}
                WHEN 'inventory' THEN string_split({_last_csv_field_sql("LastUpdated")}, '.')[1] END AS time_text,
            {_last_csv_field_sql("CustomerID")} AS customer_id, {_last_csv_field_sql("ProductID")} AS product_id,
            {_last_csv_field_sql("PromotionID")} AS promo_id, {_last_csv_field_sql("Status")} AS order_status,
            {_last_csv_field_sql("PaymentMethod")} AS payment_method, {_last_csv_field_sql("PaymentStatus")} AS payment_status
        FROM feed_cells""",
    "feed_lines": f"""SELECT *, {_number("amount_text")} AS amount, {_parse_integer_sql("units_text")} AS units,
            CASE WHEN (amount_text IS NOT NULL AND amount IS NULL) OR (units_text IS NOT NULL AND units IS NULL)
                    THEN 'bad_number'
                WHEN (entity <> 'inventory' AND coalesce(record_id, '') = '')
                    OR (entity NOT IN ('inventory', 'order_promotions') AND coalesce(order_id, '') = '')
                    OR (entity = 'orders' AND coalesce(customer_id, '') = '')
                    OR (entity = 'order_promotions' AND coalesce(promo_id, '') = '')
                    OR (entity = 'order_status_history' AND coalesce(time_text, '') = '') THEN 'missing_id'
                WHEN entity = 'order_status_history'
                    AND (NOT regexp_full_match(time_text, '{_DATE_PATTERN}') OR {_parse_date_sql("time_text")} IS NULL) THEN 'bad_date'
                WHEN entity = 'inventory' AND time_text IS NULL THEN 'missing_field' END AS reason
        FROM feed_texts""",
    "feed_records": f"""SELECT *, {_parse_date_sql("time_text")} AS order_date, {_to_money_sql("amount")} AS total_amount,
            total_amount AS discount_applied
        FROM feed_lines WHERE reason IS NULL""",
    "log_bodies": """SELECT seq_no, timezone('UTC', arrived_at) AS arrived_at, payload, TRY(decode(payload)) AS text,
            CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
        FROM record_log""",
    "log_rows": f"""SELECT *, body ->> 'record_type' AS record_type, body ->> 'OrderID' AS order_id,
            coalesce(record_type IN ('orders', 'order_details', 'order_promotions', 'payments', 'shipments',
                'order_status_history', 'inventory'), false) AS is_record,
            CASE record_type WHEN 'orders' THEN {_json_number_sql("TotalAmount")}
                WHEN 'order_details' THEN {_json_number_sql("Subtotal")}
                WHEN 'order_promotions' THEN {_json_number_sql("DiscountApplied")}
                WHEN 'payments' THEN {_json_number_sql("Amount")} END AS amount,
            CASE record_type WHEN 'order_details' THEN {_json_integer_sql("Quantity")}
                WHEN 'inventory' THEN {_json_integer_sql("StockLevel")} END AS units,
            CASE WHEN body IS NULL THEN 'corrupt' WHEN NOT is_record THEN 'unknown_type'
                WHEN CASE record_type WHEN 'orders' THEN {_type_mismatch_sql("TotalAmount", "amount")}
                    WHEN 'order_details' THEN {_type_mismatch_sql("Subtotal", "amount")} OR {_type_mismatch_sql("Quantity", "units")}
                    WHEN 'order_promotions' THEN {_type_mismatch_sql("DiscountApplied", "amount")}
                    WHEN 'payments' THEN {_type_mismatch_sql("Amount", "amount")}
                    WHEN 'inventory' THEN {_type_mismatch_sql("StockLevel", "units")} END THEN 'bad_number' END AS reason
        FROM log_bodies""",
    "log_records": """SELECT log_rows.*, declared, body ->> declared[1] AS record_id
        FROM log_rows JOIN declared_fields ON entity = record_type WHERE is_record""",
    "logged_orders": f"""SELECT seq_no, arrived_at, order_id, body ->> 'CustomerID' AS customer_id,
            {_parse_date_sql("(body ->> 'OrderDate')")} AS order_date, {_to_money_sql("amount")} AS total_amount,
            body ->> 'Status' AS order_status
        FROM log_records WHERE record_type = 'orders'""",
    "logged_lines": f"""SELECT seq_no, arrived_at, record_id AS order_detail_id, order_id,
            body ->> 'ProductID' AS product_id, units AS quantity, {_to_money_sql("amount")} AS subtotal
        FROM log_records WHERE record_type = 'order_details'""",
    "logged_uses": f"""SELECT seq_no, order_id, body ->> 'PromotionID' AS promo_id,
            {_to_money_sql("amount")} AS discount_applied
        FROM log_records WHERE record_type = 'order_promotions'""",
    "logged_payments": f"""SELECT seq_no, arrived_at, record_id AS payment_id, order_id,
            body ->> 'PaymentMethod' AS payment_method, body ->> 'PaymentStatus' AS payment_status,
            {_to_money_sql("amount")} AS amount
        FROM log_records WHERE record_type = 'payments'""",
    "logged_shipments": f"""SELECT seq_no, order_id, {_parse_date_sql("(body ->> 'DeliveryDate')")} AS delivery_date
        FROM log_records WHERE record_type = 'shipments'""",
    "logged_steps": f"""SELECT seq_no, order_id, body ->> 'Status' AS order_status,
            {_parse_date_sql("(body ->> 'StatusDate')")} AS status_date
        FROM log_records WHERE record_type = 'order_status_history'""",
    "logged_readings": f"""SELECT seq_no, record_id AS inventory_id, body ->> 'ProductID' AS product_id,
            units AS stock_level, {_parse_timestamp_sql("(body ->> 'LastUpdated')")} AS last_updated
        FROM log_records WHERE record_type = 'inventory'""",
    "merged_orders": _newest(
        _union_landing_and_log_sql("orders"), "order_id", recency="(age, seq_no)"
    ),
    "merged_lines": _newest(
        _union_landing_and_log_sql("lines"), "order_detail_id", recency="(age, seq_no)"
    ),
    "landed_order_facts": _order_facts_sql(
        *[f"all_{kind}" for kind in _ORDER_FACT_INPUTS]
    ),
    "logged_order_facts": _order_facts_sql(
        *[f"logged_{kind}" for kind in _ORDER_FACT_INPUTS]
    ),
    "refreshed_order_facts": _order_facts_sql(
        *map(_union_landing_and_log_sql, _ORDER_FACT_INPUTS), recency="(age, seq_no)"
    ),
    "delivered_order_facts": _order_facts_sql(
        *[
            f"(SELECT * FROM feed_records WHERE entity = '{entity}')"
            for entity in ("orders", "order_details", "order_promotions", "payments")
        ],
        "exported_shipments",
        recency="line_id",
    ),
}


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_ROOT.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    return sorted(_load_statements())


def statement(name: str) -> str:
    """Return the named SQL statement, ready to run against the stored tables."""
    return prepend_views(_load_statements()[name])


def prepend_views(sql: str) -> str:
    """Prepend CTEs for the shared views and statements that `sql` references, directly or transitively."""
    tokens, ctes = set(re.findall(r"\w+", sql)), []
    for name, view in reversed((SHARED_VIEWS | _load_statements()).items()):
        if name in tokens:
            ctes.insert(0, f"{name} AS MATERIALIZED ({view})")
            tokens.update(re.findall(r"\w+", view))
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)" if ctes else sql
