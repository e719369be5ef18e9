"""Test that streaming jobs recover from a crash after each write, using non-default batch boundaries."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import assert_same_rows, run_sql
from tiffin.plain_sql import load_sql
from tiffin.schema import ORDERS, RECORDS, RESTAURANTS
from tiffin.session import temporary_settings
from tiffin.sources.tables import read_dimensions, read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.location import Location
from tiffin.streaming import (
    cancellation_rate,
    daily_summary,
    screening,
    upsert,
)
from tiffin.streaming.ingest_audit import METRICS_SCHEMA, start_audited_ingest
from tiffin.streaming.replay import Replay


def make_append_job(start_query, schema, **options):
    def job(replay, data_dir):
        table = AppendTable(replay.workspace / "result", schema)
        return start_query(replay.stream(), table, replay.run, **options), table

    return job


def make_update_job(start_query, open_table, **options):
    def job(replay, data_dir):
        table = open_table(replay.workspace / "result")
        return start_query(replay.stream(), table, replay.run, **options), table

    return job


def audited_ingest_job(replay, data_dir):
    fact = AppendTable(replay.workspace / "fact", ORDERS.schema)
    metrics = AppendTable(replay.workspace / "metrics", METRICS_SCHEMA)
    return (
        start_audited_ingest(replay.stream(), fact, replay.run, metrics=metrics),
        metrics,
    )


def upsert_job(replay, data_dir):
    table = upsert.CurrentOrders(replay.workspace / "result")
    table.seed(read_table(replay.workspace.spark, data_dir, ORDERS))
    return upsert.start_upsert(replay.stream(), table, replay.run), table


def daily_summary_job(replay, data_dir):
    table = daily_summary.daily_summary_table(replay.workspace / "result")
    fact = read_table(replay.workspace.spark, data_dir, ORDERS)
    return (
        daily_summary.start_daily_summary(replay.stream(), fact, table, replay.run),
        table,
    )


def cancellation_rate_job_without_broadcast(replay, data_dir):
    spark = replay.workspace.spark
    table = cancellation_rate.cancellation_rate_table(replay.workspace / "result")
    restaurants = read_table(spark, data_dir, RESTAURANTS)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return (
            cancellation_rate.start_cancellation_rate(
                replay.stream(), restaurants, table, replay.run
            ),
            table,
        )


# Workspace paths where a crash is currently injected after every write.
CRASH_TARGETS: set[str] = set()


@pytest.fixture(scope="module")
def crashes_after_writes():
    original_publish = Location.publish_as

    def publish_and_crash(staging: Location, target: Location) -> None:
        original_publish(staging, target)
        if target.path.startswith(tuple(CRASH_TARGETS)):
            raise RuntimeError("crash staged for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_as", publish_and_crash)
        yield


def run_with_crashes(job, replay: Replay, data_dir: str, days_per_batch: int):
    """Process day one, crash and restart after every write until day two completes, then process the rest."""
    query, result = job(replay, data_dir)
    replay.release_days(1)
    query.processAllAvailable()
    query.stop()
    replay.release_days(1)

    crash_count = 0
    CRASH_TARGETS.add(replay.workspace.path)
    while not query.isActive:
        query, result = job(replay, data_dir)
        try:
            query.processAllAvailable()
        except StreamingQueryException as error:
            query.stop()
            crash_count += 1
            assert "crash staged for the test" in str(error) and crash_count < 5
    CRASH_TARGETS.remove(replay.workspace.path)
    assert crash_count
    replay.feed(query, days_per_batch)
    return result


@pytest.fixture
def replay(spark, awkward_data, crashes_after_writes) -> Replay:
    return Replay.of(spark, awkward_data, "recovery")


def test_quarantine_preserves_raw_bytes_and_writes_each_record_exactly_once(
    replay, awkward_data
):
    def job(replay, data_dir):
        valid = AppendTable(replay.workspace / "sound", screening.VALID_RECORD_SCHEMA)
        quarantine = AppendTable(
            replay.workspace / "faulty", screening.QUARANTINE_SCHEMA
        )
        return screening.start_quarantine(
            replay.stream(), valid, quarantine, replay.run
        ), (valid, quarantine)

    valid, quarantine = run_with_crashes(job, replay, awkward_data, 4)
    records = replay.log.read()
    valid_records = (
        valid.read().select("sequence_number").join(records, "sequence_number")
    )
    assert_same_rows(
        valid_records.unionByName(quarantine.read().select(*RECORDS.columns)), records
    )


def test_validation_routes_records_by_verdict(spark, replay, awkward_data):
    def job(replay, data_dir):
        tables = [
            AppendTable(replay.workspace / name, screening.VERDICT_SCHEMA)
            for name in ("accepted", "rejected")
        ]
        dimensions = read_dimensions(spark, data_dir)
        return (
            screening.start_validation(
                replay.stream(), dimensions, *tables, replay.run
            ),
            tables,
        )

    accepted, rejected = (
        table.read() for table in run_with_crashes(job, replay, awkward_data, 4)
    )
    is_accepted = col("verdict") == "accepted"
    assert (
        accepted.filter(~is_accepted).isEmpty()
        and rejected.filter(is_accepted).isEmpty()
    )
    expected = run_sql(awkward_data, load_sql("streaming/validate_orders_stream"))
    assert_same_rows(accepted.union(rejected).select(*expected.schema.names), expected)
