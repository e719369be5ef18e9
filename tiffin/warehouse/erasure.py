"""Erase the data of customers who closed their accounts while preserving sales figures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, regexp_extract, when

from tiffin.functions.csv_fields import split_line, unquote
from tiffin.functions.payloads import with_order_fields
from tiffin.operators.groups import union_all
from tiffin.operators.id_sets import (
    ID_BITMAP_SCHEMA,
    build_id_bitmap,
    with_ids,
    with_membership_flag,
    without_ids,
)
from tiffin.operators.joins import prepare_lookup_table
from tiffin.schema import CUSTOMERS, ORDERS, RECORDS, Table
from tiffin.sources.extracts import data_lines
from tiffin.sources.tables import read_records, read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import LoadId, append_all
from tiffin.storage.location import Location
from tiffin.storage.workspace import create_workspace

_ERASURE_LOAD_ID = LoadId("erasure")


def closed_accounts(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return an id bitmap of the stored customers that no longer appear in a full extract.

    Erasure is irreversible, so an account stays open if its id appears in any field of any data line, even an
    invalid one, either alone or after a prefix without digits. An extract with no data lines closes no accounts.
    """
    lines = data_lines(lines)
    fields = lines.select(explode(split_line("line_text")).alias("field"))
    field_text = unquote(col("field"))
    id_exprs = [
        regexp_extract(field_text, rf"^[^0-9]*?({pattern})\z", 1)
        for pattern in ("0|[1-9][0-9]*", "-[1-9][0-9]*")
    ]
    candidate_ids = fields.select(
        explode(array(*(expr.try_cast("bigint") for expr in id_exprs))).alias("id")
    )
    closed_accounts = without_ids(
        customers, CUSTOMERS.key, build_id_bitmap(candidate_ids, "id")
    )
    return build_id_bitmap(
        closed_accounts.limit(0) if lines.isEmpty() else closed_accounts, CUSTOMERS.key
    )


def erase_customers(
    tables: Mapping[Table, DataFrame], closed_ids: DataFrame, target: Location
) -> dict[Table, DataFrame]:
    """Rewrite the customers, fact table and raw records under ``target``, erasing the ids in the ``closed_ids`` bitmap.

    Matching dimension rows and raw records are dropped; matching orders only have customer_id set to null. Erased
    data is never written to ``target``, whose tables are meant to replace the inputs. The ids are saved first
    and each table is committed atomically, so retrying an interrupted run completes the same erasure. The output
    tables are verified before they are returned.
    """
    closed_ids_table = AppendTable(target / "closed_ids", ID_BITMAP_SCHEMA)
    closed_ids_table.append(closed_ids, _ERASURE_LOAD_ID)
    closed_ids = prepare_lookup_table(closed_ids_table.read())
    sinks = {table: AppendTable(target / table.name, table.schema) for table in tables}
    append_all(
        [
            (sinks[table], _apply_erasure(table, df, closed_ids))
            for table, df in tables.items()
        ],
        _ERASURE_LOAD_ID,
    )

    outputs = {table: sink.read() for table, sink in sinks.items()}
    remaining_ids = union_all(
        _with_customer_id(table, df).select(CUSTOMERS.key)
        for table, df in outputs.items()
    )
    if not with_ids(remaining_ids, CUSTOMERS.key, closed_ids).isEmpty():
        raise RuntimeError(f"the tables in {target} still name closed accounts")
    return outputs


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from copies of the customers, orders and raw records, and return the remaining rows."""
    tables = {
        table: read_table(spark, data_dir, table) for table in (CUSTOMERS, ORDERS)
    }
    closed_ids = closed_accounts(
        tables[CUSTOMERS], read_table(spark, data_dir, CUSTOMERS.extract)
    )
    outputs = erase_customers(
        tables | {RECORDS: read_records(spark, data_dir)},
        closed_ids,
        create_workspace(spark, "erasure"),
    )
    with_order_value = {
        CUSTOMERS: outputs[CUSTOMERS].withColumn("order_value", lit(None)),
        ORDERS: outputs[ORDERS],
        RECORDS: with_order_fields(outputs[RECORDS], ["customer_id", "order_value"]),
    }
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_key",
            "customer_id",
            "order_value",
        )
        for table, df in with_order_value.items()
    )


def _with_customer_id(table: Table, df: DataFrame) -> DataFrame:
    return with_order_fields(df, [CUSTOMERS.key]) if table == RECORDS else df


def _apply_erasure(table: Table, df: DataFrame, closed_ids: DataFrame) -> DataFrame:
    flagged = with_membership_flag(
        _with_customer_id(table, df), CUSTOMERS.key, closed_ids, "is_closed"
    )
    if table == ORDERS:
        return flagged.withColumn(
            CUSTOMERS.key, when(~col("is_closed"), col(CUSTOMERS.key))
        )
    return flagged.filter("NOT is_closed")
