"""Daily summary per restaurant, seeded from the fact table and updated incrementally from the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.orders import sum_amount
from tiffin.operators.id_sets import ID_BITMAP_SCHEMA, build_id_bitmap, without_ids
from tiffin.operators.joins import prepare_lookup_table
from tiffin.schema import ORDERS
from tiffin.sources.tables import read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.incremental_table import IncrementalTable
from tiffin.storage.loads import LoadId
from tiffin.storage.location import Location
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import decoded_orders, start_on_new_orders


def daily_summary_table(location: Location) -> IncrementalTable:
    """Return the daily summary table, with one row per restaurant and order day."""
    schema = (
        "restaurant_id bigint, order_day date, order_count bigint, "
        "total_value decimal(18,2), total_fees decimal(18,2), total_tips decimal(18,2)"
    )
    return IncrementalTable(location, schema, _aggregate_daily_totals, "order_day")


def start_daily_summary(
    records: DataFrame, fact: DataFrame, summary: IncrementalTable, run: StreamRunConfig
) -> StreamingQuery:
    """Seed the summary from distinct fact rows on the first run, then add streamed orders not in the seed.

    Late orders update past days, and each micro-batch writes only the totals it changes. The seeded
    order ids are saved as a bitmap, so the fact table is never read again and can safely grow.
    """
    seeded_ids_table = AppendTable(run.progress / "counted_ids", ID_BITMAP_SCHEMA)
    seeded_ids_table.append(build_id_bitmap(fact, "order_id"), LoadId("fact-table"))
    summary.seed(_contributions(fact.distinct()))
    seeded_ids = prepare_lookup_table(seeded_ids_table.read())

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        summary.append(
            _contributions(without_ids(batch, "order_id", seeded_ids)), load_id
        )

    columns = [
        "order_id",
        "restaurant_id",
        "order_date",
        "order_value",
        "delivery_fee",
        "tip_amount",
    ]
    return start_on_new_orders(decoded_orders(records, columns), run, process_batch)


def maintain_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the daily summary from the fact table, replay the stored stream into it and return the result."""
    replay = Replay.of(spark, data_dir, "daily-summary")
    summary = daily_summary_table(replay.workspace / "summary")
    replay.feed(
        start_daily_summary(
            replay.stream(), read_table(spark, data_dir, ORDERS), summary, replay.run
        )
    )
    return summary.read()


def _contributions(orders: DataFrame) -> DataFrame:
    return orders.filter("order_date IS NOT NULL").selectExpr(
        "restaurant_id",
        "CAST(order_date AS DATE) AS order_day",
        "1 AS order_count",
        "order_value AS total_value",
        "delivery_fee AS total_fees",
        "tip_amount AS total_tips",
    )


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    amount_sums = [
        sum_amount(name).alias(name)
        for name in ("total_value", "total_fees", "total_tips")
    ]
    return rows.groupBy("restaurant_id", "order_day").agg(
        F.sum("order_count").alias("order_count"), *amount_sums
    )
