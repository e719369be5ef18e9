"""Test the contents of live tables and alerts after each micro-batch, using small handwritten inputs."""

from __future__ import annotations

import itertools
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import (
    make_timestamp,
    create_df,
    make_record,
    count_parquet_rows,
    append_records,
    tuples,
)
from tiffin.schema import ORDERS, RESTAURANTS
from tiffin.sources.record_log import RecordLog
from tiffin.storage.append_table import AppendTable
from tiffin.streaming.alerts import (
    BURST_SCHEMA,
    OVERDUE_SCHEMA,
    start_burst_alerts,
    start_overdue_alerts,
)
from tiffin.streaming.cancellation_rate import (
    cancellation_rate_table,
    start_cancellation_rate,
)
from tiffin.streaming.daily_summary import daily_summary_table, start_daily_summary
from tiffin.streaming.dedup import DEBOUNCED_RECORD_SCHEMA, start_bounded_dedup
from tiffin.streaming.hourly_revenue import hourly_revenue_table, start_hourly_revenue
from tiffin.streaming.open_orders import OpenOrderSummary, start_board
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.shifts import shifts_table, start_shifts
from tiffin.streaming.upsert import CurrentOrders, start_upsert


@pytest.fixture
def running(folder):
    """Yield a function that starts a streaming job on a table.

    It returns a callable that processes one micro-batch of (arrived_at, order) pairs and reads the table.
    """
    log = RecordLog.create(folder / "log")
    sequence_numbers = itertools.count()
    queries = []

    def start_job(job, table):
        queries.append(
            job(
                log.stream(),
                table,
                StreamRunConfig(folder / "progress", timedelta(0), state_partitions=2),
            )
        )

        def run_batch(*events) -> list[tuple]:
            append_records(
                log,
                [
                    make_record(next(sequence_numbers), arrived_at, **order)
                    for arrived_at, order in events
                ],
            )
            queries[-1].processAllAvailable()
            return sorted(tuples(table.read()))

        return run_batch

    yield start_job
    for query in queries:
        query.stop()


def test_late_trips_merge_shifts_across_weeks_and_extend_long_shifts(running, folder):
    run_batch = running(start_shifts, shifts_table(folder / "shifts"))
    sunday = make_timestamp("02:00", day=7)

    def process_trips(*hour_offsets: float) -> list[tuple]:
        trips = [
            {
                "driver_id": 1,
                "order_id": 1,
                "order_date": sunday + timedelta(hours=hour),
            }
            for hour in hour_offsets
        ]
        shifts = run_batch(*((make_timestamp("12:00", day=30), trip) for trip in trips))
        return [
            (*((time - sunday) / timedelta(hours=1) for time in times), count)
            for _, *times, count in shifts
        ]

    assert process_trips(-4, *range(0, 26, 2)) == [(-4, -4, 1), (0, 24, 13)]
    assert process_trips(-2, 0) == [(-4, 24, 15)]
    assert process_trips(*range(26, 402, 2), 402.5) == [
        (-4, 400, 203),
        (402.5, 402.5, 1),
    ]
    assert process_trips(-6) == [(-6, 400, 204), (402.5, 402.5, 1)]


def test_open_order_summary_retracts_superseded_records(running, folder):
    run_batch = running(start_board, OpenOrderSummary(folder / "board"))

    def process_update(status: str, restaurant_id: int) -> list[tuple]:
        order = {
            "order_id": 1,
            "order_date": make_timestamp("11:00"),
            "order_value": Decimal(20),
        }
        return run_batch(
            (
                make_timestamp("12:00"),
                order | {"order_status": status, "restaurant_id": restaurant_id},
            )
        )

    assert process_update("On the way", 1) == [
        (1, 0, 1, 0, 0, 20, make_timestamp("11:00"))
    ]
    assert process_update("Processing", 2) == [
        (1, 0, 1, 0, 0, 20, make_timestamp("11:00"))
    ]
    assert process_update("Delivered", 1) == [(1, 0, 0, 1, 0, 0, None)]
    assert process_update("Cancelled", 2) == [(2, 0, 0, 0, 1, 0, None)]
    assert process_update("Delivered", 1) == [(1, 0, 0, 1, 0, 0, None)]


def test_late_order_updates_only_its_hourly_window(running, folder):
    revenue_table = hourly_revenue_table(folder / "totals")
    run_batch = running(start_hourly_revenue, revenue_table)

    def make_event(order_id: int, day: int) -> tuple:
        return make_timestamp("12:00", day=9), {
            "order_id": order_id,
            "restaurant_id": 1,
            "order_date": make_timestamp("11:30", day),
        }

    run_batch(make_event(1, day=1), make_event(2, day=2))
    assert [row[1:3] for row in run_batch(make_event(3, day=1))] == [
        (make_timestamp("11:00", day=1), 2),
        (make_timestamp("11:00", day=2), 1),
    ]
    assert count_parquet_rows(revenue_table.location) == 3


@pytest.mark.parametrize(
    "job", ["hourly_revenue", "daily_summary", "shifts", "board", "upsert"]
)
def test_single_record_batch_has_bounded_write_amplification(
    spark, running, folder, job
):
    def start_summary(records, table, run_config):
        return start_daily_summary(
            records, create_df(spark, ORDERS, []), table, run_config
        )

    start_query, open_table = {
        "hourly_revenue": (start_hourly_revenue, hourly_revenue_table),
        "daily_summary": (start_summary, daily_summary_table),
        "shifts": (start_shifts, shifts_table),
        "board": (start_board, OpenOrderSummary),
        "upsert": (start_upsert, CurrentOrders),
    }[job]
    run_batch = running(start_query, open_table(folder / "table"))

    def make_event(entity_id: int) -> tuple:
        ids = dict.fromkeys(("order_id", "restaurant_id", "driver_id"), entity_id)
        return make_timestamp("12:00"), ids | {
            "order_date": make_timestamp("11:30"),
            "order_status": "Processing",
        }

    assert len(run_batch(*map(make_event, range(300)))) == 300
    initial_row_count = count_parquet_rows(folder)
    assert len(run_batch(make_event(300))) == 301
    # Allow one new row each in the log, the target table and the job's state.
    assert count_parquet_rows(folder) - initial_row_count <= 3


def test_late_records_from_lagging_shard_are_counted_in_their_windows(
    spark, running, folder
):
    def start_query(records, table, run_config):
        return start_cancellation_rate(
            records, create_df(spark, RESTAURANTS, []), table, run_config
        )

    run_batch = running(start_query, cancellation_rate_table(folder / "rates"))
    run_batch(
        (make_timestamp("09:00"), {"order_id": 1}),
        (make_timestamp("12:00"), {"order_id": 2}),
    )
    run_batch((make_timestamp("12:01"), {"order_id": 2}))
    rates = run_batch(
        (make_timestamp("09:01"), {"order_id": 1, "order_status": "Cancelled"}),
        (make_timestamp("09:02"), {"order_id": 3}),
    )
    assert [row[2:] for row in rates] == [(2, 1, 0.5)] * 4 + [(1, 0, 0.0)] * 4


def test_overdue_order_alerts_once_after_stream_time_passes_deadline(running, folder):
    run_batch = running(
        start_overdue_alerts, AppendTable(folder / "alerts", OVERDUE_SCHEMA)
    )

    def make_event(time_of_day: str, order_id: int, order_status: str) -> tuple:
        return make_timestamp(time_of_day), {
            "order_id": order_id,
            "order_status": order_status,
        }

    processing_events = [
        make_event("12:00", order_id, "Processing") for order_id in (1, 2, 3)
    ]
    assert (
        run_batch(
            make_event("11:00", 3, "Cancelled"),
            *processing_events,
            (make_timestamp("13:00"), {}),
        )
        == []
    )
    alert = (1, None, None, make_timestamp("12:00"), make_timestamp("13:00"))
    assert run_batch(
        make_event("13:00", 2, "Delivered"), (make_timestamp("13:00:00.000001"), {})
    ) == [alert]
    assert run_batch(
        make_event("13:05", 1, "Processing"), make_event("15:00", 1, "Delivered")
    ) == [alert]


def test_burst_window_looks_back_exactly_ten_minutes_across_batches(running, folder):
    run_batch = running(
        start_burst_alerts, AppendTable(folder / "alerts", BURST_SCHEMA)
    )

    def make_event(time_of_day: str, order_id: int) -> tuple:
        return make_timestamp(time_of_day), {
            "order_id": order_id,
            "customer_id": 7,
            "order_value": Decimal(order_id),
        }

    assert (
        run_batch(
            make_event("12:00", 1), make_event("12:05", 1), make_event("12:10", 2)
        )
        == []
    )
    assert run_batch(make_event("12:10", 4), make_event("12:20:00.000001", 8)) == [
        (4, 7, make_timestamp("12:10"), 3, 7)
    ]


def test_dropped_duplicates_extend_debounce_window_across_batches(running, folder):
    run_batch = running(
        start_bounded_dedup, AppendTable(folder / "orders", DEBOUNCED_RECORD_SCHEMA)
    )
    run_batch(
        (make_timestamp("12:00"), {"order_id": 1}),
        (make_timestamp("12:10"), {"order_id": 1}),
        (make_timestamp("12:20"), {"order_id": 2}),
    )
    deduplicated = run_batch(
        (make_timestamp("12:20"), {"order_id": 1}),
        (make_timestamp("12:30:00.000001"), {"order_id": 1}),
    )
    assert [row[1:3] for row in deduplicated] == [
        (make_timestamp("12:00"), 1),
        (make_timestamp("12:20"), 2),
        (make_timestamp("12:30:00.000001"), 1),
    ]
