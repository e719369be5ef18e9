"""Tests for publishing to a record log and reading from logs and brokers."""

from __future__ import annotations

import hashlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow as pa

from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    make_record,
    append_records,
    tuples,
    values,
)
from tiffin.functions.payloads import with_order_fields
from tiffin.schema import ORDERS
from tiffin.sources.record_log import RecordLog
from tiffin.sources.tables import read_table
from tiffin.storage.append_table import AppendTable
from tiffin.streaming.archive import DELIVERY_SCHEMA, drain_to_archive, start_delivery
from tiffin.streaming.publish import order_messages, publish_orders
from tiffin.streaming.run import StreamRunConfig


def test_published_orders_are_sharded_by_partition_key_and_round_trip(
    spark, awkward_data
):
    published = publish_orders(spark, awkward_data).toArrow()
    assert_same_rows(
        published.select(ORDERS.columns), read_table(spark, awkward_data, ORDERS)
    )
    assert (
        len(set(published["sequence_number"].to_pylist()) - {None})
        == published.num_rows
    )
    for key, shard_no, order_id in tuples(
        published.select(["partition_key", "shard_no", "order_id"])
    ):
        assert key == ("null" if order_id is None else str(order_id))
        assert shard_no == int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 16


def test_sequence_numbers_increase_within_and_across_batches(spark, folder):
    log = RecordLog(folder, shard_count=4)
    for order_ids in (range(0, 20), [], range(20, 40)):
        log.publish(
            order_messages(
                create_df(
                    spark, ORDERS, [{"order_id": order_id} for order_id in order_ids]
                )
            )
        )
    sequence_numbers = dict(
        tuples(with_order_fields(log.read()).select("order_id", "sequence_number"))
    )
    assert sorted(sequence_numbers, key=sequence_numbers.get) == list(range(40))


def test_publish_task_writes_records_without_buffering_all_input(spark, folder):
    path = folder.path

    def generate_messages(_):
        """Yield message batches whose payloads contain the number of Parquet files created so far."""
        for _ in range(100):
            payload = str(len(list(Path(path).rglob("*.parquet")))).ljust(1000).encode()
            yield pa.record_batch(
                {
                    "partition_key": list(map(str, range(1000))),
                    "payload": [payload] * 1000,
                }
            )

    log = RecordLog(folder)
    log.publish(
        spark.range(1, numPartitions=1).mapInArrow(
            generate_messages, "partition_key string, payload binary"
        )
    )
    assert tuples(log.read().selectExpr("count(*)", "max(INT(STRING(payload)))")) == [
        (100_000, log.shard_count)
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_read_shard_prunes_other_shards(spark, folder):
    log = RecordLog(folder, shard_count=2)
    log.publish(
        order_messages(
            create_df(spark, ORDERS, [{"order_id": order_id} for order_id in range(20)])
        )
    )
    append_records(
        log,
        [
            make_record(1000 + order_id, make_timestamp("12:00"), order_id=order_id)
            for order_id in range(3)
        ],
    )
    expected = tuples(log.read().filter("shard_no = 1"))
    # Deliberately corrupt shard 0 so the read fails if it opens any of these files.
    for file in Path(folder.path).glob("*/shard=0/*.parquet"):
        file.write_bytes(b"not Parquet")
    assert_same_rows(log.read_shard(1), expected)


def test_subscription_skips_initial_backlog_but_catches_up_after_restart(folder):
    log = RecordLog.create(folder / "log")
    run_config = StreamRunConfig(folder / "progress", interval=None)
    deliveries = AppendTable(folder / "deliveries", DELIVERY_SCHEMA)
    for sequence_numbers in ([50, 51], [7, 60], [61]):
        append_records(
            log,
            [
                make_record(seq_no, make_timestamp("12:00"), b"")
                for seq_no in sequence_numbers
            ],
        )
        start_delivery(
            log.subscribe(run_config.progress), deliveries, run_config
        ).awaitTermination()
    assert values(deliveries.read(), "sequence_number") == Counter([7, 60, 61])


def test_archive_ingests_each_record_exactly_once_in_bounded_batches(folder):
    log = RecordLog.create(folder / "log")
    for seq_no in range(5):
        append_records(
            log,
            [
                make_record(
                    seq_no,
                    make_timestamp("12:00", day=1 + seq_no // 2),
                    b"\xff" * seq_no,
                )
            ],
        )
    for _ in range(2):
        archive = drain_to_archive(
            log, folder / "archive", folder / "progress", max_files=2
        )
        assert_same_rows(archive.read(), log.read())
    partitions_per_load = [
        (archive.location / load).names() for load in archive.location.names()
    ]
    assert partitions_per_load == [[f"arrival_day=2025-12-0{day}"] for day in (1, 2, 3)]
