"""Streaming consumers that run alongside ingestion, each with its own output directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.schema import DIMENSIONS, ORDERS, RESTAURANTS, Table
from tiffin.sources.tables import read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.location import Location
from tiffin.streaming import (
    alerts,
    archive,
    cancellation_rate,
    daily_summary,
    dedup,
    hourly_revenue,
    ledger,
    open_orders,
    screening,
    shifts,
    upsert,
)
from tiffin.streaming.run import StreamRunConfig


@dataclass(frozen=True)
class Consumers:
    """Each method starts a streaming query that reads ``records`` and writes its tables under ``target``.

    Jobs that also need static tables read them from ``data_dir``.
    """

    records: DataFrame
    target: Location
    run: StreamRunConfig
    data_dir: str | None = None

    def delivery(self) -> StreamingQuery:
        """Decode and append every record without filtering."""
        return archive.start_delivery(
            self.records, AppendTable(self.target, archive.DELIVERY_SCHEMA), self.run
        )

    def dedup(self) -> StreamingQuery:
        """Deduplicate by order, appending the first record however late it arrives."""
        return dedup.start_dedup(
            self.records, AppendTable(self.target, dedup.FIRST_RECORD_SCHEMA), self.run
        )

    def bounded_dedup(self) -> StreamingQuery:
        """Append records, dropping duplicates of the same order within ten minutes."""
        return dedup.start_bounded_dedup(
            self.records,
            AppendTable(self.target, dedup.DEBOUNCED_RECORD_SCHEMA),
            self.run,
        )

    def quarantine(self) -> StreamingQuery:
        """Route parseable records to ``sound/`` and malformed records to ``quarantine/``."""
        valid_table = AppendTable(self.target / "sound", screening.VALID_RECORD_SCHEMA)
        quarantine_table = AppendTable(
            self.target / "quarantine", screening.QUARANTINE_SCHEMA
        )
        return screening.start_quarantine(
            self.records, valid_table, quarantine_table, self.run
        )

    def validation(self) -> StreamingQuery:
        """Route records to ``accepted/`` or ``rejected/`` based on dimension lookups and range checks."""
        tables = [
            AppendTable(self.target / name, screening.VERDICT_SCHEMA)
            for name in ("accepted", "rejected")
        ]
        dimensions = {dimension: self._stored(dimension) for dimension in DIMENSIONS}
        return screening.start_validation(self.records, dimensions, *tables, self.run)

    def upsert(self) -> StreamingQuery:
        """Upsert order status changes into a copy of the stored fact table."""
        table = upsert.CurrentOrders(self.target)
        table.seed(self._stored(ORDERS))
        return upsert.start_upsert(self.records, table, self.run)

    def daily_summary(self) -> StreamingQuery:
        """Maintain daily totals per restaurant, seeded from the stored fact table."""
        table = daily_summary.daily_summary_table(self.target)
        return daily_summary.start_daily_summary(
            self.records, self._stored(ORDERS), table, self.run
        )

    def hourly_revenue(self) -> StreamingQuery:
        """Maintain hourly totals per restaurant."""
        table = hourly_revenue.hourly_revenue_table(self.target)
        return hourly_revenue.start_hourly_revenue(self.records, table, self.run)

    def cancellation_rate(self) -> StreamingQuery:
        """Maintain sliding-window cancellation rates per cuisine, using the stored restaurant dimension."""
        table = cancellation_rate.cancellation_rate_table(self.target)
        return cancellation_rate.start_cancellation_rate(
            self.records, self._stored(RESTAURANTS), table, self.run
        )

    def shifts(self) -> StreamingQuery:
        """Maintain a table of delivery driver shifts."""
        return shifts.start_shifts(
            self.records, shifts.shifts_table(self.target), self.run
        )

    def open_orders(self) -> StreamingQuery:
        """Maintain a summary of open and finished orders per restaurant."""
        return open_orders.start_board(
            self.records, open_orders.OpenOrderSummary(self.target), self.run
        )

    def ledger(self) -> StreamingQuery:
        """Append bookings and reversals to a revenue ledger."""
        return ledger.start_ledger(
            self.records, AppendTable(self.target, ledger.LEDGER_SCHEMA), self.run
        )

    def overdue_alerts(self) -> StreamingQuery:
        """Append an alert for each order that is still open after an hour."""
        return alerts.start_overdue_alerts(
            self.records, AppendTable(self.target, alerts.OVERDUE_SCHEMA), self.run
        )

    def burst_alerts(self) -> StreamingQuery:
        """Append an alert when a customer places three orders within ten minutes."""
        return alerts.start_burst_alerts(
            self.records, AppendTable(self.target, alerts.BURST_SCHEMA), self.run
        )

    def _stored(self, table: Table) -> DataFrame:
        if self.data_dir is None:
            raise FileNotFoundError(f"this job needs a data folder with {table.name}")
        return read_table(self.target.spark, self.data_dir, table)


CONSUMERS = {
    name: method
    for name, method in vars(Consumers).items()
    if callable(method) and not name.startswith("_")
}
