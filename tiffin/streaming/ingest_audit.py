"""Audited ingestion that tracks dropped records with per-batch metrics and a side table of late records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.records import with_arrival_columns
from tiffin.functions.times import day_of
from tiffin.operators.joins import lookup
from tiffin.schema import ORDERS
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import LoadId, Sink, append_all
from tiffin.streaming.ingest import DEFAULT_LATENESS, OrderSieve, fact_table
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import BatchNotes, decoded_orders

LATE_RECORD_SCHEMA = "sequence_number bigint, order_id bigint, order_date timestamp_ntz, batch_day date, cutoff timestamp_ntz"
METRICS_SCHEMA = (
    "batch_day date, batch_no int, cutoff timestamp_ntz, input_rows bigint, late_rows bigint, "
    "repeated_rows bigint, written_rows bigint, remembered_ids bigint"
)


def start_audited_ingest(
    records: DataFrame,
    fact: Sink,
    run: StreamRunConfig,
    late: Sink | None = None,
    metrics: Sink | None = None,
    allowed_lateness: timedelta = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Start ingestion with optional sinks for late records (``LATE_RECORD_SCHEMA``) and metrics (``METRICS_SCHEMA``)."""
    order_filter = OrderSieve(run.progress, allowed_lateness)
    cumulative_counts = BatchNotes(run.progress / "written_rows")

    def compute_metrics(
        record_counts: DataFrame, written_rows: int, load_id: LoadId
    ) -> DataFrame:
        total_written = (
            cumulative_counts.latest(load_id.number - 1) or 0
        ) + written_rows
        cumulative_counts.save(load_id.number, total_written)
        return record_counts.selectExpr(
            f"{load_id.number} AS batch_no",
            "sum(records) AS input_rows",
            "sum(late_records) AS late_rows",
            f"sum(records - late_records) - {written_rows} AS repeated_rows",
            f"{written_rows}L AS written_rows",
            f"{total_written}L AS remembered_ids",
        )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        batch_day = batch.agg(F.min(day_of("arrival.arrived_at"))).scalar()
        audit_columns = {
            "batch_day": batch_day,
            "cutoff": order_filter.watermark.cutoff(load_id),
        }
        with order_filter.sift(batch, load_id) as result:
            writes = [(fact, result.accepted), *result.state_writes]
            if late:
                late_records = with_arrival_columns(
                    batch.filter(order_filter.watermark.is_late(load_id))
                )
                writes.append((late, late_records.withColumns(audit_columns)))
            if metrics:
                writes.append(
                    (
                        metrics,
                        compute_metrics(
                            result.tallies, result.accepted.count(), load_id
                        ).withColumns(audit_columns),
                    )
                )
            append_all(writes, load_id)

    return run.start(decoded_orders(records), process_batch)


def with_order_lost_flag(late_records: DataFrame, fact: DataFrame) -> DataFrame:
    """Flag late records whose order was never ingested into the fact table through any other record."""
    ingested_ids = fact.select("order_id", lit(False).alias("order_lost"))
    return lookup(late_records, ingested_ids, "order_id").fillna({"order_lost": True})


def capture_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one day per micro-batch and return the records dropped as late, flagging orders that were lost entirely."""
    replay = Replay.of(spark, data_dir, "late-orders")
    fact = fact_table(replay.workspace / ORDERS.name)
    late_table = AppendTable(replay.workspace / "late_records", LATE_RECORD_SCHEMA)
    replay.feed(
        start_audited_ingest(replay.stream(), fact, replay.run, late=late_table),
        days_per_batch=1,
    )
    return with_order_lost_flag(late_table.read(), fact.read())


def ingest_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one day per micro-batch and return each batch's cutoff and counts of rows read, dropped and written."""
    replay = Replay.of(spark, data_dir, "ingest-metrics")
    fact = fact_table(replay.workspace / ORDERS.name)
    metrics_table = AppendTable(replay.workspace / "metrics", METRICS_SCHEMA)
    replay.feed(
        start_audited_ingest(replay.stream(), fact, replay.run, metrics=metrics_table),
        days_per_batch=1,
    )
    return metrics_table.read()
