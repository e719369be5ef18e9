"""Tests for the stored output and idempotency of the maintenance jobs."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import (
    assert_same_rows,
    make_timestamp,
    csv_lines,
    create_df,
    make_record,
    count_parquet_rows,
    tuples,
    values,
)
from tiffin.schema import CUSTOMERS, ORDERS, RECORDS, RESTAURANTS
from tiffin.sources.tables import read_dimensions, read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import LoadId
from tiffin.streaming.held_orders import PendingOrderBuffer
from tiffin.warehouse.audits import broken_references
from tiffin.warehouse.compaction import compact
from tiffin.warehouse.erasure import closed_accounts, erase_customers
from tiffin.warehouse.placeholders import add_placeholders
from tiffin.warehouse.reconciliation import backfill, reconcile


@pytest.fixture
def fact(spark, awkward_data):
    return read_table(spark, awkward_data, ORDERS)


def test_backfill_preserves_existing_rows_and_is_idempotent(
    spark, folder, awkward_data, fact
):
    table = AppendTable(folder, ORDERS.schema)
    records = read_table(spark, awkward_data, RECORDS)
    table.append(fact)
    added = backfill(table, records).drop("sequence_number")
    assert not added.isEmpty() and backfill(table, records).isEmpty()
    assert_same_rows(table.read(), fact.unionByName(added))


def test_reconciliation_covers_stored_orders_since_first_arrival(spark):
    dates = [
        (1, make_timestamp("12:00")),
        (1, make_timestamp("08:00")),
        (2, make_timestamp("11:59:59.999999")),
    ]
    stored = create_df(
        spark,
        ORDERS,
        [{"order_id": order_id, "order_date": time} for order_id, time in dates],
    )
    invalid_records = create_df(
        spark, RECORDS, [make_record(1, make_timestamp("12:00"), b"")]
    )
    assert tuples(reconcile(stored, invalid_records)) == [(1, "fact_only", 0, 2, None)]


def test_compaction_preserves_rows_and_writes_one_file_per_day(folder, fact):
    compacted = compact(fact, folder / "orders", folder / "surplus").read()
    files_per_day = Counter(Path(file).parent.name for file in compacted.inputFiles())
    assert "order_day=2025-11-30" in files_per_day and set(files_per_day.values()) == {
        1
    }

    rerun = compact(compacted, folder / "orders", folder / "surplus").read()
    assert set(values(rerun, "source_rows")) == {1}
    assert_same_rows(rerun.drop("source_rows"), compacted.drop("source_rows"))
    assert_same_rows(
        rerun.drop("source_rows").unionByName(
            AppendTable(folder / "surplus", ORDERS.schema).read()
        ),
        fact,
    )


def test_placeholders_resolve_all_foreign_keys_idempotently(
    spark, folder, awkward_data, fact
):
    dimensions = read_dimensions(spark, awkward_data)
    tables = {
        dimension: AppendTable(folder / dimension.name, dimension.schema)
        for dimension in dimensions
    }
    for dimension, table in tables.items():
        table.append(dimensions[dimension])
    added = add_placeholders(tables, fact).filter("member_kind = 'restaurant'")
    assert add_placeholders(tables, fact).isEmpty()
    assert broken_references(
        fact, {dimension: table.read() for dimension, table in tables.items()}
    ).isEmpty()
    placeholders = [
        (member_id, "Unknown", None, None, None)
        for member_id in values(added, "member_id")
    ]
    assert placeholders
    assert_same_rows(
        tables[RESTAURANTS].read(), tuples(dimensions[RESTAURANTS]) + placeholders
    )


def test_interrupted_erasure_resumes_with_same_customer_ids(spark, folder):
    customers = create_df(
        spark, CUSTOMERS, [{"customer_id": key} for key in (1, 2, 3, 4, -5, None)]
    )
    lines = create_df(
        spark,
        CUSTOMERS.extract,
        csv_lines({"a.csv": ["4", '"1",04,4x', "x,C-2,No 3,-5"]}),
    )
    tables = {
        CUSTOMERS: customers,
        ORDERS: create_df(
            spark, ORDERS, [{"order_id": key, "customer_id": key} for key in (1, 4, 9)]
        ),
        RECORDS: create_df(
            spark,
            RECORDS,
            [
                make_record(key, make_timestamp("12:00"), customer_id=key)
                for key in (1, 4, 9)
            ],
        ),
    }
    erase_customers({CUSTOMERS: customers}, closed_accounts(customers, lines), folder)
    no_closed_accounts = closed_accounts(customers, lines.filter("line_no = 1"))
    assert no_closed_accounts.isEmpty()
    remaining = erase_customers(tables, no_closed_accounts, folder)
    assert_same_rows(
        remaining[CUSTOMERS].select("customer_id"), zip([1, 2, 3, -5, None])
    )
    assert_same_rows(
        remaining[ORDERS].select("order_id", "customer_id"), [(1, 1), (4, None), (9, 9)]
    )
    assert [count_parquet_rows(folder / table.name) for table in tables] == [5, 3, 2]


def test_pending_orders_are_written_exactly_once_when_dimension_rows_arrive_before_retry(
    spark, folder
):
    fact = AppendTable(folder / "fact", f"{ORDERS.schema}, outcome string")
    customer_ids = [1]
    failing_sink = Mock(**{"append.side_effect": RuntimeError})

    def make_buffer(sink) -> PendingOrderBuffer:
        return PendingOrderBuffer(
            folder,
            sink,
            lambda: {
                CUSTOMERS: create_df(
                    spark, CUSTOMERS, [{"customer_id": n} for n in customer_ids]
                )
            },
        )

    orders = create_df(
        spark, ORDERS, [{"order_id": key, "customer_id": key} for key in (1, 2, 3, 4)]
    )
    with pytest.raises(RuntimeError):
        make_buffer(failing_sink).admit(orders, LoadId("stream"))
    customer_ids.append(2)
    make_buffer(fact).admit(orders, LoadId("stream"))
    with pytest.raises(RuntimeError):
        make_buffer(failing_sink).release()
    customer_ids.append(3)
    for _ in range(2):
        make_buffer(fact).release()
    assert_same_rows(
        fact.read().select("order_id", "outcome"),
        [(1, "direct"), (2, "released"), (3, "released")],
    )
    assert values(make_buffer(fact).waiting(), "order_id") == {4: 1}
