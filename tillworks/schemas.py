"""Schema definitions for the source entities and warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(18,2)"
CENTS = "decimal(18,0)"

# Order and payment status values, as they appear in the source data.
PENDING = "Pending"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
CANCELED = "Canceled"
PAID = "Paid"


@dataclass(frozen=True)
class Field:
    """A mapping from a source field name to its target column and logical type."""

    name: str
    column: str
    type: str = "string"

    @property
    def is_money(self) -> bool:
        return self.type.startswith("decimal")

    @property
    def is_number(self) -> bool:
        return self.is_money or self.type == "int"

    @property
    def landed_type(self) -> str:
        """The column type in landed tables, which keep dates as strings and amounts unrounded to avoid data loss."""
        if self.is_money:
            return "double"
        return "int" if self.type == "int" else "string"


@dataclass(frozen=True)
class Entity:
    """A source record type. The first field is the entity's ID."""

    name: str
    fields: tuple[Field, ...]
    stored_as: str | None = None

    @property
    def table(self) -> str:
        return self.stored_as or self.name

    @property
    def id(self) -> Field:
        return self.fields[0]

    @property
    def money(self) -> Field | None:
        return next((field for field in self.fields if field.is_money), None)

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def landed_types(self) -> dict[str, str]:
        return {field.column: field.landed_type for field in self.fields}

    def field(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]


@dataclass(frozen=True)
class TableSchema:
    """A table's ordered columns and their SQL types. An upsert replaces all rows with a matching `key`.

    In file-based storage, rows are sorted by the lookup column `looked_up_by` (default: the first key column)
    and partitioned by the week of the `weekly_by` timestamp, which must never change for a given key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    looked_up_by: str | None = None
    weekly_by: str | None = None

    @property
    def max_lengths(self) -> dict[str, int]:
        """The declared length of each varchar column."""
        matches = {
            name: re.fullmatch(r"varchar\((\d+)\)", sql_type)
            for name, sql_type in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def spark_types(self) -> dict[str, str]:
        return {**self.columns, **dict.fromkeys(self.max_lengths, "string")}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.spark_types.items()
        )


# The twelve source entities. Field names and order match the source data.
ORDERS = Entity(
    "orders",
    (
        Field("OrderID", "order_id"),
        Field("CustomerID", "customer_id"),
        Field("OrderDate", "order_date", "date"),
        Field("TotalAmount", "total_amount", MONEY),
        Field("Status", "order_status"),
    ),
    stored_as="shop_orders",
)
ORDER_DETAILS = Entity(
    "order_details",
    (
        Field("OrderDetailID", "order_detail_id"),
        Field("OrderID", "order_id"),
        Field("ProductID", "product_id"),
        Field("Quantity", "quantity", "int"),
        Field("Subtotal", "subtotal", MONEY),
    ),
)
ORDER_PROMOTIONS = Entity(
    "order_promotions",
    (
        Field("OrderPromotionID", "order_promotion_id"),
        Field("OrderID", "order_id"),
        Field("PromotionID", "promo_id"),
        Field("DiscountApplied", "discount_applied", MONEY),
    ),
)
PAYMENTS = Entity(
    "payments",
    (
        Field("PaymentID", "payment_id"),
        Field("OrderID", "order_id"),
        Field("PaymentMethod", "payment_method"),
        Field("PaymentStatus", "payment_status"),
        Field("Amount", "amount", MONEY),
    ),
)
SHIPMENTS = Entity(
    "shipments",
    (
        Field("ShipmentID", "shipment_id"),
        Field("OrderID", "order_id"),
        Field("Carrier", "carrier"),
        Field("TrackingNumber", "tracking_number"),
        Field("Status", "shipment_status"),
        Field("DeliveryDate", "delivery_date", "date"),
    ),
)
ORDER_STATUS_HISTORY = Entity(
    "order_status_history",
    (
        Field("OrderStatusID", "order_status_id"),
        Field("OrderID", "order_id"),
        Field("Status", "order_status"),
        Field("StatusDate", "status_date", "date"),
    ),
)
INVENTORY = Entity(
    "inventory",
    (
        Field("InventoryID", "inventory_id"),
        Field("ProductID", "product_id"),
        Field("StockLevel", "stock_level", "int"),
        Field("LastUpdated", "last_updated", "timestamp"),
    ),
)
CUSTOMERS = Entity(
    "customers",
    (
        Field("CustomerID", "customer_id"),
        Field("Name", "customer_name"),
        Field("Email", "email"),
        Field("Address", "address"),
        Field("SignupDate", "signup_date", "date"),
    ),
)
SUPPLIERS = Entity(
    "suppliers",
    (
        Field("SupplierID", "supplier_id"),
        Field("Name", "supplier_name"),
        Field("ContactInfo", "contact_info"),
    ),
)
PRODUCTS = Entity(
    "products",
    (
        Field("ProductID", "product_id"),
        Field("Name", "product_name"),
        Field("Category", "category"),
        Field("Price", "price", MONEY),
    ),
)
PRODUCT_SUPPLIERS = Entity(
    "product_suppliers",
    (
        Field("ProductSupplierID", "product_supplier_id"),
        Field("ProductID", "product_id"),
        Field("SupplierID", "supplier_id"),
    ),
)
PROMOTIONS = Entity(
    "promotions",
    (
        Field("PromoID", "promo_id"),
        Field("Discount", "discount", "decimal(5,2)"),
        Field("StartDate", "start_date", "date"),
        Field("EndDate", "end_date", "date"),
        Field("CampaignType", "campaign_type"),
    ),
)

# Entities by ingestion source: the record log, daily feeds or static exports.
STREAMED_ENTITIES = (
    ORDERS,
    ORDER_DETAILS,
    ORDER_PROMOTIONS,
    PAYMENTS,
    SHIPMENTS,
    ORDER_STATUS_HISTORY,
    INVENTORY,
)
FEED_ENTITIES = (
    ORDERS,
    ORDER_DETAILS,
    ORDER_PROMOTIONS,
    PAYMENTS,
    ORDER_STATUS_HISTORY,
    INVENTORY,
)
EXPORT_ENTITIES = (
    CUSTOMERS,
    SUPPLIERS,
    PRODUCTS,
    PRODUCT_SUPPLIERS,
    PROMOTIONS,
    SHIPMENTS,
)
CATALOG_ENTITIES = (PRODUCTS, PRODUCT_SUPPLIERS, PROMOTIONS)
ORDER_CHILD_ENTITIES = (
    ORDER_DETAILS,
    ORDER_PROMOTIONS,
    PAYMENTS,
    SHIPMENTS,
    ORDER_STATUS_HISTORY,
)

RECORD_LOG = TableSchema(
    "record_log",
    {
        "seq_no": "bigint",
        "partition_key": "string",
        "arrived_at": "timestamp",
        "payload": "binary",
    },
)
CSV_LINES = TableSchema(
    "csv_lines",
    {
        "line_id": "bigint",
        "entity": "string",
        "drop_date": "date",
        "header_text": "string",
        "line_text": "string",
    },
)


def stored_schema(entity: Entity) -> TableSchema:
    """Return the schema of the append-only table that holds every version of a streamed or catalog entity."""
    if entity in STREAMED_ENTITIES:
        columns = {"seq_no": "bigint", **entity.landed_types, "arrived_at": "timestamp"}
        lookup_column = "order_id" if "order_id" in columns else "product_id"
        return TableSchema(
            entity.table, columns, looked_up_by=lookup_column, weekly_by="arrived_at"
        )
    columns = {
        field.column: "double" if field.is_money else field.type
        for field in entity.fields
    }
    return TableSchema(entity.table, {"seq_no": "bigint", **columns})


# Star schema: two fact tables and five dimension tables. Column sizes match the warehouse.
FACT_ORDERS = TableSchema(
    "fact_orders",
    {
        "order_id": "varchar(50)",
        "customer_id": "varchar(50)",
        "product_id": "varchar(50)",
        "promo_id": "varchar(50)",
        "date_id": "int",
        "total_amount": MONEY,
        "discount_applied": MONEY,
        "payment_method": "varchar(50)",
        "payment_status": "varchar(50)",
        "delivery_date": "date",
        "order_status": "varchar(50)",
    },
    key=("order_id",),
)
FACT_INVENTORY = TableSchema(
    "fact_inventory",
    {
        "inventory_id": "varchar(50)",
        "product_id": "varchar(50)",
        "supplier_id": "varchar(50)",
        "stock_level": "int",
        "last_updated": "timestamp",
    },
)
DIM_CUSTOMERS = TableSchema(
    "dim_customers",
    {
        "customer_id": "varchar(50)",
        "customer_name": "varchar(255)",
        "email": "varchar(255)",
        "address": "varchar(255)",
        "signup_date": "date",
    },
)
DIM_PRODUCTS = TableSchema(
    "dim_products",
    {
        "product_id": "varchar(50)",
        "product_name": "varchar(255)",
        "category": "varchar(100)",
        "price": MONEY,
        "supplier_id": "varchar(50)",
    },
)
DIM_SUPPLIERS = TableSchema(
    "dim_suppliers",
    {
        "supplier_id": "varchar(50)",
        "supplier_name": "varchar(255)",
        "contact_info": "varchar(255)",
    },
)
DIM_PROMOTIONS = TableSchema(
    "dim_promotions",
    {
        "promo_id": "varchar(50)",
        "discount": "decimal(5,2)",
        "start_date": "date",
        "end_date": "date",
        "campaign_type": "varchar(100)",
    },
)
DIM_TIME = TableSchema(
    "dim_time",
    {
        "date_id": "int",
        "calendar_date": "date",
        "week_no": "int",
        "month_no": "int",
        "quarter_no": "int",
        "year_no": "int",
    },
)
# Current order lines. Dashboards need this table because fact_orders has no line subtotals.
FACT_ORDER_LINES = TableSchema(
    "fact_order_lines",
    {
        "order_detail_id": "varchar(50)",
        "order_id": "varchar(50)",
        "product_id": "varchar(50)",
        "quantity": "int",
        "subtotal": MONEY,
        "seq_no": "bigint",
    },
    key=("order_detail_id",),
)
STAR_SCHEMA = (
    FACT_ORDERS,
    FACT_INVENTORY,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_SUPPLIERS,
    DIM_PROMOTIONS,
    DIM_TIME,
)
