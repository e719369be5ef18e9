from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_record,
    run_sql,
    append_records,
    tuples,
)
from tiffin.cli import main
from tiffin.plain_sql import load_sql
from tiffin.plans.consumers import CONSUMERS
from tiffin.sources.record_log import RecordLog


@pytest.fixture
def tiffin(spark, monkeypatch):
    monkeypatch.setattr("tiffin.cli.build_session", lambda name: spark)
    return lambda command: main(command.split())


@pytest.fixture
def orders(spark, tiffin, folder, small_data):
    """Generate 200 random orders, publish them to the log in ``folder`` and return them."""
    tiffin(f"synthesize --data-dir {small_data} --rows 200 --output {folder}/orders")
    tiffin(f"publish --orders {folder}/orders --log {folder}/log --shards 2")
    return spark.read.parquet(f"{folder}/orders")


def test_published_orders_appear_in_fact_table_archive_and_shard_scan(
    spark, tiffin, folder, orders
):
    tiffin(f"publish --orders {folder}/orders --log {folder}/log --shards 2")
    source_args = f"--log {folder}/log --start oldest --until-drained"
    tiffin(
        f"ingest {source_args} --target {folder}/fact --progress {folder}/progress --audit {folder}/audit"
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/fact").drop("load", "order_day"), orders
    )
    assert tuples(
        spark.read.parquet(f"{folder}/audit/metrics").select(
            "input_rows", "repeated_rows"
        )
    ) == [(400, 200)]

    tiffin(
        f"archive --log {folder}/log --target {folder}/archive --progress {folder}/cursor --max-bytes 1"
    )
    tiffin(f"scan-shard --log {folder}/log --shard 1 --output {folder}/shard")
    archived_df = (
        spark.read.parquet(f"{folder}/archive")
        .filter("shard_no = 1")
        .select("sequence_number")
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/shard").select("sequence_number"), archived_df
    )


@pytest.mark.parametrize("consumer", CONSUMERS)
def test_consumer_reads_log_and_writes_output(tiffin, folder, small_data, consumer):
    order = {
        "customer_id": 1,
        "restaurant_id": 1,
        "driver_id": 1,
        "order_date": make_timestamp("12:00"),
    }
    records = [
        make_record(
            i, make_timestamp("12:00"), order_id=i, order_status="Processing", **order
        )
        for i in range(3)
    ]
    append_records(
        RecordLog.create(folder / "log"),
        [*records, make_record(3, make_timestamp("14:00"), b"")],
    )
    tiffin(
        f"consume {consumer} --log {folder}/log --start oldest --until-drained --state-partitions 1 "
        f"--target {folder}/tables --progress {folder}/progress --data-dir {small_data}"
    )
    assert sum(
        pq.read_metadata(file).num_rows
        for file in Path(f"{folder}/tables").rglob("*.parquet")
    )


def test_missing_log_fails_instead_of_reading_empty_stream(tiffin, folder):
    with pytest.raises(SystemExit, match="no record log"):
        tiffin(
            f"ingest --log {folder}/mistyped --until-drained --target {folder}/fact --progress {folder}/progress"
        )


def test_jobs_are_listed_and_run_by_name(tiffin, small_data, capsys):
    tiffin("jobs")
    assert "shard_traffic: The daily load" in capsys.readouterr().out
    tiffin(f"run shard_traffic --data-dir {small_data}")
    assert "top_key_records" in capsys.readouterr().out


def test_job_options_are_set_by_name(spark, tiffin, folder, small_data):
    tiffin(
        f"run dormant_members --data-dir {small_data} --set report_day=2030-01-01 --output {folder}/dormant"
    )
    members = run_sql(small_data, load_sql("warehouse/member_ids"))
    assert_same_rows(
        spark.read.parquet(f"{folder}/dormant").select(*members.schema.names), members
    )
    with pytest.raises(SystemExit, match="it has: report_day"):
        tiffin(f"run dormant_members --data-dir {small_data} --set day=2030-01-01")
