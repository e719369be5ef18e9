"""Validate streaming records and route valid and invalid ones to separate tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, length, when
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.orders import has_status, in_valid_range
from tiffin.functions.payloads import with_order_fields, with_payload_faults
from tiffin.schema import ORDERS, RECORDS, STATUSES, VALID_RANGES, Dimension
from tiffin.sources.tables import read_dimensions
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import LoadId, Sink, append_all
from tiffin.storage.workspace import cached
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.warehouse.audits import member_id_sets, with_unknown_member_flags

VALID_RECORD_SCHEMA = f"sequence_number bigint, {ORDERS.schema}"
QUARANTINE_SCHEMA = f"{RECORDS.schema}, reason string, bad_fields string"
VERDICT_SCHEMA = f"{VALID_RECORD_SCHEMA}, verdict string"


def start_quarantine(
    records: DataFrame, valid: Sink, quarantine: Sink, run: StreamRunConfig
) -> StreamingQuery:
    """Quarantine malformed records with their raw payload and error reason, and append the rest to ``valid``."""
    is_valid = isnull("reason")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            append_all(
                [
                    (valid, batch_df.filter(is_valid)),
                    (quarantine, batch_df.filter(~is_valid)),
                ],
                load_id,
            )

    parsed = with_payload_faults(with_order_fields(records))
    return run.start(
        parsed.withColumn("payload", when(~is_valid, col("payload"))),
        process_batch,
        single_use=True,
    )


def with_verdict(
    orders: DataFrame, id_bitmaps: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add the first matching ``verdict``: incomplete, unknown_<kind>, out_of_range, bad_status or accepted."""
    flags = [f"unknown_{dimension.kind}" for dimension in id_bitmaps]
    verdict = when(expr("order_id IS NULL OR order_date IS NULL"), "incomplete")
    for flag in flags:
        verdict = verdict.when(col(flag), flag)
    verdict = (
        verdict.when(
            reduce(or_, (~in_valid_range(measure) for measure in VALID_RANGES)),
            "out_of_range",
        )
        .when(~has_status(*STATUSES), "bad_status")
        .otherwise("accepted")
    )
    return (
        with_unknown_member_flags(orders, id_bitmaps)
        .withColumn("verdict", verdict)
        .drop(*flags)
    )


def start_validation(
    records: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    accepted: Sink,
    rejected: Sink,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Validate each record against the dimensions and valid ranges, and append it to ``accepted`` or ``rejected``.

    The dimensions are read once at query start, so new members are only picked up after a restart.
    """
    id_bitmaps = member_id_sets(dimensions)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        is_accepted = col("verdict") == "accepted"
        with cached(with_verdict(batch_df, id_bitmaps)) as validated:
            append_all(
                [
                    (accepted, validated.filter(is_accepted)),
                    (rejected, validated.filter(~is_accepted)),
                ],
                load_id,
            )

    return run.start(
        with_order_fields(records).select("sequence_number", *ORDERS.columns),
        process_batch,
        single_use=True,
    )


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream and return the records that cannot be parsed as orders, with the error reason."""
    replay = Replay.of(spark, data_dir, "quarantine")
    valid = AppendTable(replay.workspace / "sound", VALID_RECORD_SCHEMA)
    quarantine = AppendTable(replay.workspace / "quarantine", QUARANTINE_SCHEMA)
    replay.feed(start_quarantine(replay.stream(), valid, quarantine, replay.run))
    return (
        quarantine.read()
        .withColumn("payload_bytes", length("payload"))
        .drop("partition_key", "payload")
    )


def validate_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored stream against the dimensions and valid ranges, and return each record's verdict."""
    replay = Replay.of(spark, data_dir, "validation")
    accepted = AppendTable(replay.workspace / "accepted", VERDICT_SCHEMA)
    rejected = AppendTable(replay.workspace / "rejected", VERDICT_SCHEMA)
    replay.feed(
        start_validation(
            replay.stream(),
            read_dimensions(spark, data_dir),
            accepted,
            rejected,
            replay.run,
        )
    )
    return (
        accepted.read()
        .unionByName(rejected.read())
        .select("sequence_number", "order_id", "verdict")
    )
