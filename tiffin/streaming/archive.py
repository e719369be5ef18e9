"""Persist every stream record, either raw in an archive or decoded in a delivery table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, length, raise_error
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.payloads import with_order_fields
from tiffin.functions.records import arrival, sequence_sort_keys
from tiffin.functions.times import day_of
from tiffin.operators.joins import lookup
from tiffin.operators.running import with_row_index
from tiffin.schema import RECORDS
from tiffin.sources.brokers import BROKER_RECORD_SCHEMA, Broker
from tiffin.sources.record_log import RecordLog
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import Sink
from tiffin.storage.location import Location
from tiffin.streaming.replay import DEFAULT_BATCH_COUNT, Replay
from tiffin.streaming.run import StreamRunConfig

DELIVERY_SCHEMA = (
    "sequence_number bigint, shard_no int, arrived_at timestamp_ntz, "
    "order_id bigint, order_date timestamp_ntz, order_status string"
)


def drain_to_archive(
    log: RecordLog,
    target: Location,
    checkpoint: Location,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> AppendTable:
    """Copy unarchived records, byte for byte, into an archive partitioned by arrival day, then stop.

    Either limit caps the micro-batch size, so a large backlog is processed in separately checkpointed batches.
    """
    return _drain(log.stream(max_files, max_bytes), RECORDS.schema, target, checkpoint)


def drain_broker(
    broker: Broker,
    target: Location,
    checkpoint: Location,
    fetch_limit: int | None = None,
    shard_no: int | None = None,
) -> AppendTable:
    """Archive one or all shards of a broker, like ``drain_to_archive``. The full sequence number is kept as text."""
    records = broker.stream(fetch_limit)
    if shard_no is not None:
        missing_shard_error = raise_error(
            "this connector does not say which shard a record is from"
        )
        records = records.filter(coalesce("shard_no", missing_shard_error) == shard_no)
    return _drain(records, BROKER_RECORD_SCHEMA, target, checkpoint)


def list_archived_records(records: DataFrame) -> DataFrame:
    """List archived broker records with their row number per shard, flagging the first record of each order."""
    metadata = (
        with_order_fields(records, ["order_id"])
        .withColumn("payload_bytes", length("payload"))
        .drop("payload")
    )
    indexed = with_row_index(
        metadata.select("*", arrival(records)),
        ["shard_no"],
        sequence_sort_keys(records),
        "position",
    )
    first_arrivals = indexed.groupBy("order_id").agg(
        F.min("arrival").alias("first_arrival")
    )
    return lookup(indexed, first_arrivals, "order_id").selectExpr(
        *(
            "sequence_text",
            "shard_no",
            "partition_key",
            "arrived_at",
            "payload_bytes",
            "order_id",
        ),
        "position + 1 AS record_no",
        "arrival = first_arrival AS is_first",
    )


def summarise_archive(records: DataFrame) -> DataFrame:
    """Return the record count, sequence range, payload bytes and distinct payload count per arrival day and shard."""
    return records.groupBy(day_of("arrived_at").alias("arrival_day"), "shard_no").agg(
        count("*").alias("record_count"),
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
        F.sum(length("payload")).alias("payload_bytes"),
        count_distinct("payload").alias("distinct_payloads"),
    )


def start_delivery(
    records: DataFrame, deliveries: Sink, run: StreamRunConfig
) -> StreamingQuery:
    """Decode every record of a subscription and append it, unfiltered, to a ``DELIVERY_SCHEMA`` table."""
    decoded = with_order_fields(records, ["order_id", "order_date", "order_status"])
    return run.start(
        decoded.drop("partition_key", "payload"), deliveries.append, single_use=True
    )


def replay_stream_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain a log of all stored records into an archive in several micro-batches and return the archive summary."""
    replay = Replay.of(spark, data_dir, "archive")
    replay.release()
    max_files = max(1, replay.log.location.file_count() // DEFAULT_BATCH_COUNT)
    archive = drain_to_archive(
        replay.log, replay.workspace / "archive", replay.run.progress, max_files
    )
    return summarise_archive(archive.read())


def _drain(
    records: DataFrame, schema: str, target: Location, checkpoint: Location
) -> AppendTable:
    archive = AppendTable(target, schema, folders={"arrival_day": day_of("arrived_at")})
    StreamRunConfig(checkpoint, interval=None).start(
        records, archive.append, single_use=True
    ).awaitTermination()
    return archive
