"""Generators for small random tables with many ties, boundary values, nulls, duplicates and hot keys.

All names, contact details and deliberately corrupted payloads are synthetic test data.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import csv_lines, payload, make_record
from tiffin.schema import DIMENSIONS, Dimension

_STATUSES = ["Delivered"] * 6 + [" delivered ", "Cancelled", "CANCELLED"]
_STATUSES += ["Processing"] * 3 + ["on the way", "Livré", ""]
_TIME_STEP = timedelta(minutes=10)
_EDGE_CASE_IDS = [-70, -65, -64, -1, 0, 63, 64, 5_000_000_000, 2**62]

# The epoch, one microsecond before it, and times in New York's DST gap and overlap.
_EDGE_CASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
]

_EDGE_CASE_PAYLOADS = [
    b"",
    b"  ",
    b"null",
    b"{}",
    b"ping",
    b'[{"OrderID": 7}]',
    b'{"OrderID": 7, "OrderStatus": "Deliv',
    b'{"OrderID": 7, "OrderStatus": "\xff"}',
    b'{"OrderID": "7", "TipAmount": 1000000.0, "OrderStatus": "Processing"}',
    b'{"orderid": 7, "App": {"OrderID": 8}}',
    b'{"OrderID": 9, "OrderDate": "2025-02-30T10:00:00", "DeliveryTime": 3000000000}',
    b'{"OrderID": 10, "OrderDate": "2025-11-30T05:00:00.25+05:30", "OrderValue": 1.005}',
    b'{"OrderID": 9223372036854775808, "CustomerID": 1.5, "DriverID": true, "DeliveryFee": [1]}',
]

_STRING_VALUES = {
    "name": [
        "Ann Lee",
        "ann lee ",
        "Ann Lea",
        "Anne Leigh",
        "Ünal Öz",
        "ünal oz",
        'The "Wok", Ltd',
        "a\\b",
        "𝒳" * 255,
    ],
    "email": [
        "none",
        " ",
        *(f"p{n}@example.org" for n in range(40)),
        " P1@Example.org ",
    ],
    "phone": [
        "0123",
        "000-000-0000",
        "+1 (055) 501-0001x7",
        *(f"055-501-{n:04d}" for n in range(40)),
    ],
    "address": [
        "1 Elm Row, Tay, QB 01234",
        " 1 elm row, tay, qb 01234",
        " 2 Oak Lane,  Ö, ZZ 99999 ",
        " ",
    ],
    "type": ["Bike", "Car", "car", "Crêperie", "Ａ", "\U0001d4b3"],
    "id": ["ABC-0001", "0042"],
}


def awkward_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    records, streamed_orders = _records(rng)
    tables = {"order_records": records, "fact_orders": _fact_rows(rng, streamed_orders)}
    for dimension, size in zip(DIMENSIONS, (45, 12, 7)):
        dim_rows = [
            _generate_dimension_row(rng, dimension, rng.randrange(1, size))
            for _ in range(size * 2)
        ]
        tables[dimension.name] = dim_rows + rng.sample(dim_rows, 3)
        tables[dimension.extract.name] = _generate_csv_extract(
            rng, dimension, dim_rows, size
        )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"restaurant_snapshots": _snapshots(rng, tables["dim_restaurants"])}


def _with_nulls(rng: Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _skewed_id(rng: Random, limit: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(1, limit)


def _generate_order(rng: Random, order_id: int, placed_at: datetime) -> dict:
    def random_amount(*choices: str) -> Decimal:
        return Decimal(rng.choice(choices))

    order = {
        "order_id": rng.choice(_EDGE_CASE_IDS) if rng.random() < 0.03 else order_id,
        "customer_id": _skewed_id(rng, 50),
        "restaurant_id": _skewed_id(rng, 15),
        "driver_id": _skewed_id(rng, 9),
        "order_date": (
            rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.06 else placed_at
        ),
        "delivery_time": rng.choice(
            [15, 20, 30, 30, 40, 60, 60, 61, 0, -5, 1440, 100_000]
        ),
        "order_value": random_amount(
            "10.00",
            "20.00",
            "20.01",
            "21.50",
            "22.00",
            "24.99",
            "100.00",
            "-24.50",
            "999999.99",
        ),
        "delivery_fee": random_amount("2.00", "3.50", "6.25", "10.00", "10.01"),
        "tip_amount": random_amount("0.00", "0.00", "4.00", "20.00", "-1.00"),
        "order_status": rng.choice(_STATUSES),
    }
    return _with_nulls(rng, order)


def _fact_rows(rng: Random, streamed_orders: list[dict]) -> list[dict]:
    days = [
        datetime(2025, 12, 1) - timedelta(days=offset)
        for offset in (0, 1, 7, 8, 14, 15, 28, 29, 35, 57, 63, 70)
    ]
    rows = [
        _generate_order(
            rng,
            rng.randrange(900, 1150),
            rng.choice(days) + _TIME_STEP * rng.randrange(-6, 9),
        )
        for _ in range(500)
    ]
    return [
        *rows,
        *rng.sample(streamed_orders, 60),
        *rng.choices(rows, k=40),
        *[rows[0]] * 150,
        {},
        {},
    ]


def _records(rng: Random) -> tuple[list[dict], list[dict]]:
    """Generate stream records and their orders, arriving in bursts around midnight.

    Arrival times follow a ten-minute grid so that they often fall exactly on time thresholds.
    """
    midnights = [datetime(2025, 12, day) for day in (1, 2, 3, 6)]
    jitters = [timedelta(0)] * 6 + [
        timedelta(microseconds=micros) for micros in (1, -1, 999, 1000)
    ]
    sequence_numbers = rng.sample(range(10_000), 700)
    records, orders = [], []
    for sequence_number in sequence_numbers:
        burst_index = rng.randrange(len(midnights))
        arrived_at = (
            midnights[burst_index]
            + _TIME_STEP * rng.randrange(-12, 12)
            + rng.choice(jitters)
        )
        placed_at = arrived_at - timedelta(
            minutes=rng.choice([0, 0, 10, 120, 250, 1440, 1450, 1460, 43_200])
        )
        order_id = (
            1100 if rng.random() < 0.2 else 1100 + 25 * burst_index + rng.randrange(70)
        )
        orders.append(_generate_order(rng, order_id, placed_at))
        raw_payload = (
            rng.choice([*_EDGE_CASE_PAYLOADS, *[payload(**orders[0])] * 10])
            if rng.random() < 0.2
            else None
        )
        records.append(
            make_record(sequence_number, arrived_at, raw_payload, **orders[-1])
        )
    return records, orders


def _generate_dimension_row(rng: Random, dimension: Dimension, member_id: int) -> dict:
    def random_value(column: str):
        if column.endswith("date"):
            return date(2025, 9, 28) + timedelta(days=rng.randrange(60))
        if column.endswith("rating"):
            return Decimal(rng.choice(["1.0", "3.3", "4.5", "99.9"]))
        return rng.choice(_STRING_VALUES[column.rpartition("_")[2]])

    return _with_nulls(
        rng,
        {
            dimension.key: member_id,
            **{name: random_value(name) for name in dimension.columns[1:]},
        },
    )


def _generate_csv_extract(
    rng: Random, dimension: Dimension, existing_rows: list[dict], size: int
) -> list[dict]:
    def to_csv_line(fields, quoting=csv.QUOTE_MINIMAL) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def generate_rows() -> list[list]:
        new_rows = [
            _generate_dimension_row(rng, dimension, rng.randrange(1, size * 2))
            for _ in range(size // 4)
        ]
        return [
            list(row.values())
            for row in rng.sample(existing_rows, size // 2) + new_rows
        ]

    header = [field.sender_name for field in dimension.fields]
    sample = [77, *generate_rows()[0][1:]]
    malformed_rows = [
        sample[:-1],
        [*sample, None],
        ["N-1", *sample[1:]],
        [2**63, "x" * 256, *sample[2:]],
        [sample[0], "é" * 255 + " ", *sample[2:]],
        [*sample[:-1], "99.95"],
        [*sample[:-1], "2025-02-30"],
        header,
    ]
    return csv_lines(
        {
            "a.csv": [
                to_csv_line(header),
                *map(to_csv_line, generate_rows()),
                "",
                "   ",
            ],
            "B 100%+.csv": [
                to_csv_line(fields, csv.QUOTE_ALL)
                for fields in (header, *generate_rows())
            ],
            "0001": ["", *map(to_csv_line, generate_rows())],
            "_faulty.csv": [
                to_csv_line(header),
                *map(to_csv_line, generate_rows()),
                "",
                *map(to_csv_line, malformed_rows),
                "\t",
                "," * 25_000,
            ],
            "swapped.csv": [
                to_csv_line([second, first, *rest])
                for first, second, *rest in (header, *generate_rows())
            ],
            "only-header.csv": [to_csv_line(dimension.columns)],
        }
    )


def _snapshots(rng: Random, existing_rows: list[dict]) -> list[dict]:
    """Generate snapshots in which restaurants are updated, revert to earlier values or are deleted.

    One snapshot has the same date as the existing dimension data.
    """
    days = [
        date(2025, 9, 28),
        date(2025, 10, 27),
        date(2025, 11, 3),
        date(2025, 11, 17),
        date(2025, 11, 27),
    ]
    rows = [
        row | {"snapshot_date": day}
        for day in days
        for row in rng.choices(existing_rows, k=25)
    ]
    return [*rows, {"restaurant_name": "No id", "snapshot_date": date(2025, 11, 23)}]
