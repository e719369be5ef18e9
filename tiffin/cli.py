"""Command-line interface.

Secrets are never accepted as arguments, where other users could read them. Put them in the Spark properties
file: ``spark.tiffin.jdbc.*`` for the database and ``spark.tiffin.broker.*`` for broker options.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs import all_jobs, parse_options, summary
from tiffin.plans.consumers import CONSUMERS, Consumers
from tiffin.plans.refresh import StarSchema, refresh, refresh_and_start_ingest
from tiffin.schema import DIMENSIONS, ORDERS, Dimension
from tiffin.session import build_session
from tiffin.sources.brokers import CONNECTORS, configured_broker
from tiffin.sources.extracts import CsvDialect
from tiffin.sources.record_log import DEFAULT_SHARD_COUNT, RecordLog
from tiffin.sources.tables import read_dimensions
from tiffin.storage.append_table import AppendTable
from tiffin.storage.database import Connection, Database, configured_database
from tiffin.storage.database_table import DatabaseTable
from tiffin.storage.loads import Sink
from tiffin.storage.location import Location
from tiffin.storage.workspace import create_workspace
from tiffin.streaming.archive import drain_broker, drain_to_archive
from tiffin.streaming.ingest import DEFAULT_LATENESS, fact_table, start_ingest
from tiffin.streaming.ingest_audit import (
    LATE_RECORD_SCHEMA,
    METRICS_SCHEMA,
    start_audited_ingest,
)
from tiffin.streaming.publish import DEFAULT_FETCH_SIZE, number_fetches, order_messages
from tiffin.streaming.run import DEFAULT_INTERVAL, StreamRunConfig
from tiffin.streaming.takeover import SET_ASIDE_SCHEMA, start_takeover
from tiffin.warehouse.catalog import Warehouse
from tiffin.warehouse.in_database import DatabaseWarehouse
from tiffin.warehouse.synthesis import DEFAULT_END_TIME, DEFAULT_FIRST_ID, random_orders


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name}: {summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    try:
        args.action(build_session(f"tiffin {args.command}"), args)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from None


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema and load its dimensions from CSV files."""
    refresh(
        _get_warehouse(spark, args), _csv_folders(spark, args), _get_csv_dialect(args)
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream orders into a fact table, dropping late and duplicate records."""
    run_config = StreamRunConfig(
        Location(spark, args.progress), args.interval, args.state_partitions
    )
    records = _open_source(spark, args, run_config.progress)
    fact = _create_fact_sink(spark, args)
    if args.audit:
        late_records = AppendTable(
            Location(spark, args.audit) / "late_records", LATE_RECORD_SCHEMA
        )
        metrics = AppendTable(Location(spark, args.audit) / "metrics", METRICS_SCHEMA)
        query = start_audited_ingest(
            records, fact, run_config, late_records, metrics, args.lateness
        )
    else:
        query = start_ingest(records, fact, run_config, args.lateness, args.forget_ids)
    query.awaitTermination()


def _refresh_then_ingest(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema, then stream orders into its new fact table."""
    refresh_and_start_ingest(
        _get_warehouse(spark, args),
        _csv_folders(spark, args),
        lambda checkpoint: _open_source(spark, args, checkpoint),
        args.interval,
        args.lateness,
        _get_csv_dialect(args),
    ).awaitTermination()


def _ingest_into_existing_table(spark: SparkSession, args: Namespace) -> None:
    """Stream orders into an existing database table, skipping those it already contains."""
    run_config = StreamRunConfig(
        Location(spark, args.progress), args.interval, args.state_partitions
    )
    fact = DatabaseTable(
        Database(spark, _get_connection(spark)), args.database_table, ORDERS
    )
    dead_letter_table = AppendTable(Location(spark, args.set_aside), SET_ASIDE_SCHEMA)
    start_takeover(
        _open_source(spark, args, run_config.progress),
        fact,
        dead_letter_table,
        run_config,
    ).awaitTermination()


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Run one of the other streaming jobs on a log or a broker."""
    run_config = StreamRunConfig(
        Location(spark, args.progress), args.interval, args.state_partitions
    )
    consumers = Consumers(
        _open_source(spark, args, run_config.progress),
        Location(spark, args.target),
        run_config,
        args.data_dir,
    )
    CONSUMERS[args.consumer](consumers).awaitTermination()


def _synthesize(spark: SparkSession, args: Namespace) -> None:
    """Generate random orders using keys from the stored dimension tables."""
    dimensions = read_dimensions(spark, args.data_dir)
    _write_or_show(
        random_orders(
            dimensions, args.rows, args.first_id, args.end_time, seed=args.seed
        ),
        args,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of orders to a record log or a broker."""
    orders = spark.read.schema(ORDERS.schema).parquet(args.orders)
    if args.log:
        RecordLog.create(Location(spark, args.log), args.shards).publish(
            order_messages(orders)
        )
    else:
        configured_broker(spark, args.broker).publish(order_messages(orders))


def _scan_shard(spark: SparkSession, args: Namespace) -> None:
    """Decode one shard of a record log or a broker, from its oldest record."""
    if args.log:
        records = RecordLog(Location(spark, args.log)).read_shard(args.shard)
    else:
        broker = configured_broker(spark, args.broker)
        workspace = create_workspace(spark, "scan-shard")
        records = drain_broker(
            broker,
            workspace / "records",
            workspace / "progress",
            args.fetch_limit,
            args.shard,
        ).read()
    _write_or_show(number_fetches(records, args.fetch_size), args)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Drain a record log or a broker into a raw archive partitioned by arrival date."""
    target = Location(spark, args.target)
    checkpoint = Location(spark, args.progress)
    if args.log:
        drain_to_archive(
            RecordLog(Location(spark, args.log)),
            target,
            checkpoint,
            args.max_files,
            args.max_bytes,
        )
    else:
        drain_broker(
            configured_broker(spark, args.broker),
            target,
            checkpoint,
            args.fetch_limit,
            args.shard,
        )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = all_jobs()[args.job]
    try:
        options = parse_options(job, args.set)
    except ValueError as error:
        raise SystemExit(str(error)) from None
    _write_or_show(job(spark, args.data_dir, **options), args)


def _csv_folders(spark: SparkSession, args: Namespace) -> dict[Dimension, Location]:
    return {
        dimension: Location(spark, getattr(args, f"{dimension.kind}s"))
        for dimension in DIMENSIONS
    }


def _get_csv_dialect(args: Namespace) -> CsvDialect:
    return CsvDialect(args.delimiter, args.multiline)


def _open_source(
    spark: SparkSession, args: Namespace, checkpoint: Location
) -> DataFrame:
    source = (
        RecordLog(Location(spark, args.log))
        if args.log
        else configured_broker(spark, args.broker)
    )
    return source.subscribe(checkpoint) if args.start == "latest" else source.stream()


def _create_fact_sink(spark: SparkSession, args: Namespace) -> Sink:
    if args.target:
        return fact_table(Location(spark, args.target))
    return DatabaseTable.create(
        Database(spark, _get_connection(spark)),
        args.database_table,
        ORDERS,
        null_misfits=True,
    )


def _get_warehouse(spark: SparkSession, args: Namespace) -> StarSchema:
    if args.in_database:
        return DatabaseWarehouse(
            _get_connection(spark), args.namespace, Location(spark, args.root)
        )
    return Warehouse(args.namespace, Location(spark, args.root))


def _get_connection(spark: SparkSession) -> Connection:
    connection = configured_database(spark)
    if connection is None:
        raise SystemExit("a database needs the Spark setting spark.tiffin.jdbc.url")
    return connection


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tiffin", description="A warehouse of restaurant orders on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the ready-made jobs.")

    def add_command(
        name: str, action: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)

    add_command("refresh", _refresh, _warehouse_options)
    add_command(
        "ingest",
        _ingest,
        _stream_options,
        _add_lateness_option,
        _progress_options,
        _ingest_options,
    )
    add_command(
        "refresh-then-ingest",
        _refresh_then_ingest,
        _warehouse_options,
        _stream_options,
        _add_lateness_option,
    )
    add_command(
        "take-over",
        _ingest_into_existing_table,
        _stream_options,
        _progress_options,
        _takeover_options,
    )
    add_command(
        "consume", _consume, _stream_options, _progress_options, _consumer_options
    )
    add_command("synthesize", _synthesize, _synthesis_options, _output_options)
    add_command("publish", _publish, _publish_options)
    add_command("scan-shard", _scan_shard, _shard_options, _output_options)
    add_command("archive", _archive, _archive_options)
    add_command("run", _run, _job_options, _output_options)
    return parser


def _warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", required=True, help="namespace of the four tables"
    )
    parser.add_argument(
        "--root",
        required=True,
        help="folder for the tables' files, load errors and progress",
    )
    parser.add_argument(
        "--in-database",
        action="store_true",
        help="keep the tables in spark.tiffin.jdbc.url",
    )
    for dimension in DIMENSIONS:
        parser.add_argument(
            f"--{dimension.kind}s",
            required=True,
            help=f"folder of CSV files for {dimension.name}",
        )
    parser.add_argument("--delimiter", default=",")
    parser.add_argument(
        "--multiline", action="store_true", help="let quoted fields hold line breaks"
    )


def _address_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--log", help="folder of a record log")
    source_group.add_argument(
        "--broker",
        choices=CONNECTORS,
        help="connector, with options from spark.tiffin.broker.*",
    )


def _stream_options(parser: ArgumentParser) -> None:
    _address_options(parser)
    parser.add_argument(
        "--start",
        choices=("latest", "oldest"),
        default="latest",
        help="where the first start begins",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every-seconds", dest="interval", type=_seconds, default=DEFAULT_INTERVAL
    )
    trigger_group.add_argument(
        "--until-drained", dest="interval", action="store_const", const=None
    )


def _add_lateness_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lateness-minutes", dest="lateness", type=_minutes, default=DEFAULT_LATENESS
    )


def _progress_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--progress",
        required=True,
        help="folder for the position and state; reuse it to resume",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first start; default: one per core",
    )


def _consumer_options(parser: ArgumentParser) -> None:
    help_text = " ".join(
        f"{name}: {summary(start_query)}" for name, start_query in CONSUMERS.items()
    )
    parser.add_argument(
        "consumer", choices=CONSUMERS, metavar="consumer", help=help_text
    )
    parser.add_argument("--target", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--data-dir", help="folder with the stored tables, for the jobs that read one"
    )


def _ingest_options(parser: ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--target", help="folder of a Parquet fact table")
    target_group.add_argument(
        "--database-table", help="table in the database named by spark.tiffin.jdbc.*"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument("--audit", help="folder for late records and batch metrics")
    mode_group.add_argument(
        "--forget-ids",
        action="store_true",
        help="bound the state by forgetting ids of old orders",
    )


def _takeover_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database-table",
        required=True,
        help="table in the database named by spark.tiffin.jdbc.*",
    )
    parser.add_argument(
        "--set-aside",
        required=True,
        help="folder for the records that the table cannot take",
    )


def _synthesis_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="folder with the dimensions as <name>.parquet"
    )
    parser.add_argument("--rows", type=int, help="default: five per customer")
    parser.add_argument("--first-id", type=int, default=DEFAULT_FIRST_ID)
    parser.add_argument(
        "--end-time",
        type=datetime.fromisoformat,
        default=DEFAULT_END_TIME,
        help="in UTC",
    )
    parser.add_argument("--seed", type=int, default=0)


def _publish_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--orders", required=True, help="Parquet file or folder of orders"
    )
    _address_options(parser)
    parser.add_argument(
        "--shards", type=int, default=DEFAULT_SHARD_COUNT, help="of a record log"
    )


def _shard_options(parser: ArgumentParser) -> None:
    _address_options(parser)
    parser.add_argument("--shard", type=int, required=True)
    parser.add_argument("--fetch-size", type=int, default=DEFAULT_FETCH_SIZE)
    parser.add_argument(
        "--fetch-limit", type=int, help="most records per micro-batch from a broker"
    )


def _archive_options(parser: ArgumentParser) -> None:
    _address_options(parser)
    parser.add_argument("--target", required=True, help="folder of the archive")
    parser.add_argument(
        "--progress", required=True, help="folder for the cursor; reuse it to go on"
    )
    limit_group = parser.add_mutually_exclusive_group()
    limit_group.add_argument(
        "--max-files", type=int, help="most files per micro-batch from a log"
    )
    limit_group.add_argument(
        "--max-bytes", type=int, help="most bytes per micro-batch from a log"
    )
    limit_group.add_argument(
        "--fetch-limit", type=int, help="most records per micro-batch from a broker"
    )
    parser.add_argument("--shard", type=int, help="keep only this shard of a broker")


def _job_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the jobs command"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with the tables as <name>.parquet"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, print the first rows",
    )


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
