"""Test strict payload parsing and dead-letter reasons for rejected payloads. Malformed payloads are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import length

from tests.support import assert_rows_equal, create_log_df
from tillworks.quality.arrivals import profile_field_drift
from tillworks.schemas import ORDER_DETAILS, ORDERS
from tillworks.sources.record_log import get_dead_letter_reason, parse_log, read_entity
from tillworks.streaming.landing import get_dead_letters

ORDER = '{"record_type": "orders", "OrderID": "1"}'


def line(fields_json: str) -> str:
    return f'{{"record_type": "order_details", {fields_json}}}'


PAYLOADS_BY_ERROR = {
    None: [
        ORDER,
        f" \n{ORDER}\r\n",
        line('"Quantity": null, "Subtotal": NaN'),
        line('"Quantity": -2147483648, "Subtotal": 1e400'),
        line('"Note": "INF", "Amount": "not a field of lines"'),
        line('"Extra": {"Quantity": "nested"}'),
        line('"Quantity": "replaced", "Quantity": 2'),
        line(f'"Extra": {"[" * 1200}{"]" * 1200}'),
        line(f'"Extra": {"7" * 1200}, "Subtotal": 0.{"3" * 1200}'),
    ],
    "corrupt": [
        None,
        "",
        " ",
        "null",
        "7",
        '"orders"',
        ORDER[:-1],
        f"[{ORDER}]",
        f"{ORDER} trailing",
        f"{ORDER}{ORDER}",
        f"{ORDER},{ORDER}",
        f"{ORDER},null]}}",
        ORDER + '],"x":[1',
        ORDER + '],"reached_end":true} junk',
        f'{ORDER},{ORDER}],"x":[1',
        ORDER + "]}",
        line("7: 1"),
        line('"Subtotal": +Infinity'),
        line('"Subtotal": 1.'),
        line('"Subtotal": --1'),
        ORDER.replace('"', "'"),
        line('"Subtotal": INF'),
        line('"Quantity": 007'),
        line('"Quantity": 1,'),
        line('"Note": "raw\nbreak"'),
        ORDER.replace("1", "é").encode("latin-1"),
        ORDER.encode("utf-16"),
    ],
    "unknown_type": [
        "{}",
        '{"record_type": null}',
        '{"record_type": "Orders"}',
        '{"Record_Type": "orders"}',
    ],
    "bad_number": [
        *[
            line(f'"Quantity": {value}')
            for value in ('"2"', "2.0", "1e1", "2147483648", "true", "[2]", "NaN")
        ],
        *[
            line(f'"Subtotal" :\n{value}')
            for value in ('"12.5"', '"NaN"', '""', "false", "{}")
        ],
        line('"Subt\\u006ftal": "12.5"'),
        line('"Subtotal": {"a": 1, "a": 2}'),
    ],
}


def test_parser_reports_first_matching_dead_letter_reason(spark):
    cases = [
        (payload, reason)
        for reason, payloads in PAYLOADS_BY_ERROR.items()
        for payload in payloads
    ]
    log_df = create_log_df(spark, [payload for payload, _ in cases])

    actual = (
        parse_log(log_df).orderBy("seq_no").select(get_dead_letter_reason()).collect()
    )

    assert [
        (payload, reason) for (payload, _), (reason,) in zip(cases, actual, strict=True)
    ] == cases


def test_read_entity_matches_exact_field_names_and_reads_non_strings_as_json_text(
    spark,
):
    payloads = [
        line(
            '"OrderDetailID": 7, "OrderID": true, "ProductID": {"a":[1]}, "Quantity": 2, "Subtotal": 3'
        ),
        line(
            '"OrderDetailID": "old", "OrderDetailID": " n\\u00e9w ", "orderid": "1", "Subtotal": -Infinity'
        ),
        line('"OrderDetailID": NaN, "OrderID": "", "Quantity": "2", "Subtotal": 0.125'),
        line('"Quantity": -0, "Subtotal": 0.30000000000000004'),
        line('"Subtotal": 123456789012345678901234567890123456789012'),
    ]

    assert_rows_equal(
        read_entity(create_log_df(spark, payloads), ORDER_DETAILS).drop("arrived_at"),
        [
            (0, "7", "true", '{"a":[1]}', 2, 3.0),
            (1, " néw ", None, None, None, float("-inf")),
            (2, "NaN", "", None, None, 0.125),
            (3, None, None, None, 0, 0.30000000000000004),
            (4, None, None, None, None, 1.2345678901234568e41),
        ],
    )


def test_number_in_string_field_is_preserved_verbatim(spark):
    unquoted = [
        "7.50",
        "1e2",
        "-0",
        "0.12345678901234567890123",
        "-Infinity",
        '[1.0,{"a":NaN},"2, 3]"]',
    ]
    quoted = {r'"\"NaN\""': '"NaN"', r'"a\\"': "a\\", '"1, 2}"': "1, 2}"}
    log_df = create_log_df(
        spark,
        [line(f'"OrderID": {value}, "Quantity": 1') for value in [*unquoted, *quoted]],
    )

    result_df = read_entity(log_df, ORDER_DETAILS).select("order_id", "quantity")

    assert_rows_equal(result_df, [(text, 1) for text in [*unquoted, *quoted.values()]])


def test_read_entity_matches_escaped_record_type_and_ignores_name_in_other_fields(
    spark,
):
    payloads = [
        '{"record_type": "\\u006frders", "OrderID": "escaped"}',
        line('"OrderID": "orders"'),
    ]

    assert_rows_equal(
        read_entity(create_log_df(spark, payloads), ORDERS).select("order_id"),
        [("escaped",)],
    )


def test_large_payload_is_not_truncated(spark):
    log_df = create_log_df(
        spark,
        [
            {
                "Note": 'INF \\" ' * 100_000,
                "record_type": "orders",
                "OrderID": "x" * 500_000,
            }
        ],
    )

    assert_rows_equal(
        read_entity(log_df, ORDERS).select(length("order_id")), [(500_000,)]
    )


def test_dead_letters_preserve_raw_payload_bytes(spark):
    dead_letters_df = get_dead_letters(
        create_log_df(spark, [b"\xff\x00{", ORDER, None])
    )

    assert_rows_equal(
        dead_letters_df.select("seq_no", "payload"), [(0, b"\xff\x00{"), (2, None)]
    )


def test_field_drift_counts_duplicate_key_once_using_last_value(spark):
    log_df = create_log_df(
        spark, [line('"Gift": 1, "Gift": null'), line('"Quantity": {"Inner": 1}')]
    )

    assert_rows_equal(
        profile_field_drift(log_df).select(
            "field_name", "is_declared", "records", "null_records", "absent_records"
        ),
        [("Gift", False, 1, 1, 1), ("Quantity", True, 1, 0, 1)],
    )
