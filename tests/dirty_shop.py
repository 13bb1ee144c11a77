"""Generate a small shop dataset with frequent edge cases and key skew (one ID covers a third of the rows).

All data is synthetic, including the personal details and the malformed text.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from itertools import count

from tests.support import START_TIME
from tillworks import schemas
from tillworks.schemas import Entity, Field

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_IDS = [None, "", "007", "7 ", " 7", "10", "ü", "￮", "😀", "unknown", "9" * 60]
EDGE_CASE_LABELS = [
    None,
    "",
    "pending",
    "Paid ",
    "Zürich",
    'say "hi", then \\',
    "é" * 60,
    "x" * 300,
]
EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-30",
    "12/10/2025",
    "2025",
    "1970-01-01",
    "2052-6-1",
    " 2025-9-3 ",
    "2025-10-04T10:00",
]
EDGE_CASE_TIMESTAMPS = [
    *EDGE_CASE_DATES,
    "2025-11-10 25:61:00",
    "2025-11-10T03:00:00.5",
    "2025-11-10 03:00:00.1234567",
    "2025-11-11",
]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.004,
    -12.5,
    2.675,
    1.005,
    999.995,
    99999999.99,
    99999999.995,
    1e30,
    NAN,
    INFINITY,
]
EDGE_CASE_QUANTITIES = [None, 0, -3, 2**31 - 1, -(2**31)]
EDGE_CASE_NUMERIC_STRINGS = [
    "",
    " ",
    "tbd",
    "$4.50",
    "3.0",
    "1e2",
    "+7",
    "-inf",
    "NaN",
    "1d",
    "0x1F",
    "٣",
    "4000000000",
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"not json",
    b'{"OrderID": "1", "record_',
    b"[1, 2]",
    b"7",
    b"null",
    b"\xff\xfe{}",
    b"{}",
]

LABELS = {
    "order_status": ["Pending", "Pending", "Shipped", "Delivered", "Canceled"],
    "shipment_status": ["Shipped", "Delivered"],
    "payment_status": ["Paid", "Paid", "Pending", "Refunded"],
    "payment_method": ["Card", "Wallet"],
    "carrier": ["Swift", "Slow, Steady & Co"],
    "category": ["Books", "Games", "Garden"],
    "campaign_type": ["Spring", "Welcome"],
}
ID_CARDINALITIES = {
    "order_id": 60,
    "customer_id": 25,
    "product_id": 12,
    "promo_id": 8,
    "supplier_id": 6,
    "inventory_id": 12,
}
EDGE_CASE_RATE = 0.15


class _DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.positions = count(-50, 3)

    def value(self, field: Field) -> object:
        rng = self.random
        is_edge_case = self.random.random() < EDGE_CASE_RATE
        if field.is_money:
            return (
                rng.choice(EDGE_CASE_AMOUNTS)
                if is_edge_case
                else rng.choice([5.0, 10.0, 20.0, rng.randrange(9999) / 100])
            )
        if field.type == "int":
            return (
                rng.choice(EDGE_CASE_QUANTITIES)
                if is_edge_case
                else rng.choice([0, 1, 2, 4, 19, 20, 45])
            )
        if field.type == "date":
            return rng.choice(EDGE_CASE_DATES) if is_edge_case else str(self.day())
        if field.type == "timestamp":
            offset = dt.timedelta(hours=rng.randrange(-48, 96))
            return (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if is_edge_case
                else f"{START_TIME + offset:%Y-%m-%d %H:%M:%S}"
            )
        if field.column.endswith("_id"):
            clean_value = (
                "7"
                if rng.random() < 1 / 3
                else str(rng.randrange(ID_CARDINALITIES.get(field.column, 600)))
            )
            return rng.choice(EDGE_CASE_IDS) if is_edge_case else clean_value
        clean_value = rng.choice(
            LABELS.get(field.column, [f"{field.name} {rng.randrange(150)}"])
        )
        return rng.choice(EDGE_CASE_LABELS) if is_edge_case else clean_value

    def values(self, entity: Entity) -> list:
        return [self.value(field) for field in entity.fields]

    def day(self) -> dt.date:
        return START_TIME.date() - dt.timedelta(
            days=self.random.randrange(self.random.choice([12, 150, 420]))
        )

    def arrival(self) -> dt.datetime:
        return START_TIME + dt.timedelta(
            minutes=5 * self.random.randrange(700),
            microseconds=self.random.choice([0, 0, 1]),
        )

    def landed_rows(self, entity: Entity, num_records: int) -> list[tuple]:
        rows = [
            (next(self.positions), *self.values(entity), self.arrival())
            for _ in range(num_records)
        ]
        return self.random.sample(rows + rows[::9], len(rows + rows[::9]))

    def catalog_rows(self, entity: Entity, num_records: int) -> list[tuple]:
        def generate_catalog_value(field: Field) -> object:
            return (
                self.random.choice([None, *[self.day()] * 6])
                if field.type == "date"
                else self.value(field)
            )

        return [
            (next(self.positions), *map(generate_catalog_value, entity.fields))
            for _ in range(num_records)
        ]

    def payload(self) -> bytes | None:
        rng = self.random
        if rng.random() < 0.04:
            return rng.choice(EDGE_CASE_PAYLOADS)
        entity = rng.choice(schemas.STREAMED_ENTITIES)
        record = dict(
            zip(entity.field_names, self.values(entity)), record_type=entity.name
        )
        if rng.random() < EDGE_CASE_RATE:
            record[rng.choice([*record, "Note", "orderid"])] = rng.choice(
                [7, "12", True, 2.5, 4_000_000_000, None]
            )
        if rng.random() < 0.05:
            record["Extra"] = {
                "OrderID": "nested",
                "record_type": "orders",
                "Amount": "1",
            }
        sampled_fields = rng.sample(
            list(record.items()), len(record) - (rng.random() < 0.1)
        )
        return json.dumps(
            dict(sampled_fields),
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, None, 1]),
        ).encode()

    def log_rows(self, num_records: int) -> list[tuple]:
        payloads = [self.payload() for _ in range(num_records)]
        payloads = self.random.sample(
            payloads + payloads[::7], len(payloads + payloads[::7])
        )
        return [
            (index, str(index % 10 + 1), self.arrival(), payload)
            for index, payload in enumerate(payloads)
        ]

    def file_lines(
        self, entity: Entity, drop_date: dt.date, header: list[str], lines: int
    ) -> list[tuple]:
        raw_lines = [self.line(entity, header) for _ in range(lines)]
        raw_lines += [raw_lines[0], None, "", " \t", ",".join(header)]
        return [
            (next(self.positions), entity.name, drop_date, ",".join(header), line)
            for line in raw_lines
        ]

    def line(self, entity: Entity, header: list[str]) -> str:
        rng, record = self.random, {}
        for field in entity.fields:
            value = (
                rng.choice(EDGE_CASE_NUMERIC_STRINGS)
                if field.is_number and rng.random() < 0.1
                else self.value(field)
            )
            record[field.name] = "" if value is None else str(value)
        cells = [record.get(name, "spare") for name in header]
        cells = rng.choice([*[cells] * 10, cells[:-1], cells[:2], [*cells, "surplus"]])
        if entity in schemas.FEED_ENTITIES:
            return rng.choice([",", ",", " , "]).join(cells) + rng.choice(
                ["", "", "\r"]
            )
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(cells)
        return buffer.getvalue()

    def csv_rows(self) -> list[tuple]:
        rows = [
            (
                next(self.positions),
                "gift_cards",
                dt.date(2025, 12, 15),
                "CardID,Value",
                "1,20",
            )
        ]
        for entity in (*schemas.FEED_ENTITIES, *schemas.EXPORT_ENTITIES):
            names = entity.field_names
            headers_by_day = {
                15: names,
                16: names[::-1],
                22: ["Spare", *names],
                23: names[:-1],
            }
            for day, header in headers_by_day.items():
                rows += self.file_lines(
                    entity, dt.date(2025, 12, day), header, lines=15
                )
        return rows


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every source table, keyed by table name."""
    generator = _DirtyDataGenerator(seed)
    row_counts = {schemas.ORDER_DETAILS: 700, schemas.ORDER_STATUS_HISTORY: 350}
    return {
        **{
            entity.table: generator.landed_rows(entity, row_counts.get(entity, 200))
            for entity in schemas.STREAMED_ENTITIES
        },
        **{
            entity.table: generator.catalog_rows(entity, 40)
            for entity in schemas.CATALOG_ENTITIES
        },
        schemas.RECORD_LOG.name: generator.log_rows(900),
        schemas.CSV_LINES.name: generator.csv_rows(),
    }
