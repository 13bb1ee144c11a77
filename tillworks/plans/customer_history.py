"""Maintain customer history as a slowly changing dimension (SCD Type 2) for point-in-time order reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lead, row_number, struct

from tillworks.operators.frames import union_all
from tillworks.operators.joins import KeySet
from tillworks.operators.ranking import get_latest_records
from tillworks.schemas import CUSTOMERS, DIM_CUSTOMERS, TableSchema
from tillworks.session import materialize
from tillworks.sinks.base import TableStore
from tillworks.sources.exports import read_export

CUSTOMER_HISTORY = TableSchema(
    "customer_history",
    {
        "customer_id": "varchar(50)",
        "version_no": "int",
        **DIM_CUSTOMERS.columns,
        "valid_from": "date",
        "valid_to": "date",
    },
    key=("customer_id",),
)


def update_customer_history(lines: DataFrame, warehouse: TableStore) -> bool:
    """Add a new version and close the previous one whenever a customer's exported attributes change.

    The last line per customer and day is used, and absence from an export does not close a version.
    `valid_to` is exclusive, and null for the current version. Only customers whose history changed are
    written, in a single upsert; returns whether there were any. A late-arriving delivery must be
    reprocessed together with all later ones.
    """
    table = warehouse.table(CUSTOMER_HISTORY)
    exported = read_export(lines, CUSTOMERS).dropna(subset="customer_id")
    incoming = materialize(exported.withColumnRenamed("ingest_date", "valid_from"))
    existing = KeySet(incoming.select("customer_id")).pick_from(table.read())

    # Deduplicate to one row per customer and day, however often an export repeats a customer.
    daily = get_latest_records(
        union_all([existing, incoming]), ["customer_id", "valid_from"], by=["line_id"]
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    attributes = struct(*CUSTOMERS.columns)
    versions = materialize(
        daily.withColumn(
            "differs", ~attributes.eqNullSafe(lag(attributes).over(window))
        )
        .filter("differs")
        .withColumns(
            {
                "version_no": row_number().over(window),
                "valid_to": lead("valid_from").over(window),
            }
        )
        .select(*CUSTOMER_HISTORY.columns)
    )
    changed_keys = KeySet(versions.subtract(existing).select("customer_id"))
    if changed_keys.size.rows:
        table.upsert(changed_keys.pick_from(versions))
    return changed_keys.size.rows > 0
