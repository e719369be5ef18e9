"""Tests for decoding and encoding order payloads. The corrupt payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tests.support import (
    assert_same_rows,
    make_timestamp,
    get_executed_plan,
    create_df,
    make_record,
    tuples,
)
from tiffin.functions.payloads import (
    encode_order,
    with_order_fields,
    with_payload_faults,
)
from tiffin.schema import ORDERS, RECORDS
from tiffin.sources.tables import read_table

# Maps each payload to its expected (non-null order fields, quarantine reason, invalid fields).
CASES = {
    b'{"OrderID": 7, "Extra": {"OrderID": 8}}': ({"order_id": 7}, None, None),
    b' {\n"OrderStatus": " Livr\\u00e9 ",\n"OrderID": -7} ': (
        {"order_id": -7, "order_status": " Livré "},
        None,
        None,
    ),
    b'{"OrderID": 7, "OrderValue": 1.005, "TipAmount": -1.005, "DeliveryFee": 3}': (
        {
            "order_id": 7,
            "order_value": Decimal("1.01"),
            "tip_amount": Decimal("-1.01"),
            "delivery_fee": Decimal(3),
        },
        None,
        None,
    ),
    b'{"OrderID": 7, "OrderDate": "2025-03-09T02:30:00.123456"}': (
        {"order_id": 7, "order_date": datetime(2025, 3, 9, 2, 30, 0, 123456)},
        None,
        None,
    ),
    b'{"OrderID": 7, "OrderDate": "2025-12-02T01:00:00+02:00"}': (
        {"order_id": 7, "order_date": make_timestamp("23:00")},
        None,
        None,
    ),
    b'{"OrderID": 7, "OrderDate": "2025-12-01T23:00:00Z"}': (
        {"order_id": 7, "order_date": make_timestamp("23:00")},
        None,
        None,
    ),
    b'{"OrderID": 7, "OrderDate": "2025-02-30T10:00:00"}': (
        {"order_id": 7},
        "bad_field",
        "OrderDate",
    ),
    b'{"OrderID": 7, "OrderDate": "30/11/2025 14:05"}': (
        {"order_id": 7},
        "bad_field",
        "OrderDate",
    ),
    b'{"TipAmount": 999999.995, "DeliveryTime": 3000000000, "OrderID": "7", "DriverID": 3000000000}': (
        {"driver_id": 3_000_000_000},
        "bad_field",
        "OrderID,DeliveryTime,TipAmount",
    ),
    b'{"OrderID": 7.0, "CustomerID": {"a": 1}, "DriverID": 2}': (
        {"driver_id": 2},
        "bad_field",
        "OrderID,CustomerID",
    ),
    b'{"orderid": 7, "DriverID": 2}': ({"driver_id": 2}, "no_order_id", None),
    b'{"OrderID": null}': ({}, "no_order_id", None),
    b"": ({}, "empty", None),
    b"  ": ({}, "bad_document", None),
    b"null": ({}, "bad_document", None),
    b"ping": ({}, "bad_document", None),
    b'[{"OrderID": 7}]': ({}, "bad_document", None),
    b'{"OrderID": 7, "DriverID": 2': ({}, "bad_document", None),
    b'{"OrderID": "7", "DriverID": 2, "OrderStatus": "Deli': ({}, "bad_document", None),
    b'{"OrderID": 7, "OrderStatus": "\xff"}': ({}, "bad_document", None),
    b'{"OrderID":7,"OrderStatus":"Deliv\n}': ({}, "bad_document", None),
    b'{"OrderID":7,"OrderStatus":"C:\\x}': ({}, "bad_document", None),
    b'{"OrderID":8} garbage': ({}, "bad_document", None),
    b'{"OrderID":8} {"OrderID":9}': ({}, "bad_document", None),
    b" { } ": ({}, "no_order_id", None),
    b'{"OrderID":7,"OrderValue":1e999999999,"DeliveryFee":"1e999999999","TipAmount":1e-999999999}': (
        {"order_id": 7, "tip_amount": Decimal(0)},
        "bad_field",
        "OrderValue,DeliveryFee",
    ),
    b'{"OrderID":7,"OrderValue":1.00499999999999999999999999999999999999999,"TipAmount":100499999999999999999e-20}': (
        {"order_id": 7, "order_value": Decimal(1), "tip_amount": Decimal(1)},
        None,
        None,
    ),
    b'{"OrderID":7,"OrderStatus":": 1.00000000000000000001}"}': (
        {"order_id": 7, "order_status": ": 1.00000000000000000001}"},
        None,
        None,
    ),
    b'{"OrderID":7,"OrderDate":"20251201T120000Z"}': (
        {"order_id": 7, "order_date": make_timestamp("12:00")},
        None,
        None,
    ),
    b'{"OrderID":7,"OrderDate":"20251201T120000.5-0130"}': (
        {"order_id": 7, "order_date": make_timestamp("13:30:00.5")},
        None,
        None,
    ),
    b'{"OrderID":7,"OrderDate":"2025-12-01T12:00:00,5"}': (
        {"order_id": 7, "order_date": make_timestamp("12:00:00.5")},
        None,
        None,
    ),
}


@pytest.fixture(scope="module")
def decoded(spark) -> dict[bytes, dict]:
    records = create_df(
        spark,
        RECORDS,
        [
            make_record(seq_no, make_timestamp("12:00"), raw)
            for seq_no, raw in enumerate(CASES)
        ],
    )
    return {
        row["payload"]: row
        for row in with_payload_faults(with_order_fields(records)).toArrow().to_pylist()
    }


@pytest.mark.parametrize("raw", CASES)
def test_payload_is_decoded_and_validated(decoded, raw):
    row = decoded[raw]
    fields = {name: row[name] for name in ORDERS.columns if row[name] is not None}
    assert (fields, row["reason"], row["bad_fields"]) == CASES[raw]


def test_encoding_includes_all_fields_and_round_trips(spark, awkward_data):
    orders = read_table(spark, awkward_data, ORDERS)
    payloads = orders.select(encode_order().alias("payload"))
    assert {tuple(json.loads(raw)) for (raw,) in tuples(payloads)} == {
        tuple(f.sender_name for f in ORDERS.fields)
    }
    assert_same_rows(with_order_fields(payloads).drop("payload"), orders)


def test_filters_on_decoded_fields_do_not_reparse_json(spark, awkward_data):
    orders = with_order_fields(read_table(spark, awkward_data, RECORDS))
    filtered = orders.filter("order_id > 0 AND order_date IS NOT NULL")
    assert get_executed_plan(filtered).count("from_json(StructField(OrderID") == 1


@pytest.mark.parametrize(
    "columns", [["order_id"], ["order_id", "order_value", "order_status"]]
)
def test_decoding_fuzzed_payloads_matches_stdlib_json(spark, columns):
    rng = Random(1)
    original = b'{"OrderID": 71, "x": [1, {"y": "z\\n"}], "OrderValue": 12.345e1, "OrderStatus": "Livr\\u00e9"}'
    payloads = []
    for _ in range(4000):
        mutated = bytearray(original)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(mutated) + 1)
            mutated[offset : offset + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ \n0159e-.x\xc3', k=rng.randint(0, 2)
            )
        payloads.append(bytes(mutated))

    def parse_with_stdlib(raw: bytes) -> dict:
        try:
            parsed = json.loads(raw.decode(), parse_float=Decimal)
        except ValueError:
            return {}
        order_id = parsed.get("OrderID")
        value = parsed.get("OrderValue")
        is_valid_amount = isinstance(value, int | Decimal) and Decimal(
            value
        ).copy_abs() < Decimal("999999.995")
        return {
            "order_id": order_id if isinstance(order_id, int) else None,
            "order_value": (
                Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if is_valid_amount
                else None
            ),
            "order_status": parsed.get("OrderStatus"),
        }

    records = create_df(
        spark,
        RECORDS,
        [
            make_record(seq_no, make_timestamp("12:00"), raw)
            for seq_no, raw in enumerate(payloads)
        ],
    )
    decoded = {
        raw: list(fields)
        for raw, *fields in tuples(
            with_order_fields(records, columns).select("payload", *columns)
        )
    }
    assert decoded == {
        raw: [parse_with_stdlib(raw).get(name) for name in columns] for raw in payloads
    }
