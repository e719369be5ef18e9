"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import json
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tiffin.schema import (
    DIMENSIONS,
    ORDERS,
    RECORDS,
    RESTAURANT_SNAPSHOTS,
    STAR_TABLES,
    Table,
)
from tiffin.sources.record_log import RecordLog

TABLES = (
    *STAR_TABLES,
    RECORDS,
    RESTAURANT_SNAPSHOTS,
    *(dimension.extract for dimension in DIMENSIONS),
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,1)": pa.decimal128(3, 1),
    "decimal(8,2)": pa.decimal128(8, 2),
}


def make_timestamp(time_of_day: str, day: int = 1) -> datetime:
    """Return a timestamp for the given time and day in December 2025."""
    return datetime.fromisoformat(f"2025-12-{day:02d}T{time_of_day}")


def payload(**order) -> bytes:
    """Serialize the given order columns as a JSON payload."""

    def serialize_value(value):
        return float(value) if isinstance(value, Decimal) else value.isoformat()

    return json.dumps(
        {ORDERS.field(name).sender_name: value for name, value in order.items()},
        default=serialize_value,
    ).encode()


def make_record(
    sequence_number: int,
    arrived_at: datetime,
    raw_payload: bytes | None = None,
    **order,
) -> dict:
    """Build a stream record from ``raw_payload`` if given, otherwise from the order columns."""
    return {
        "sequence_number": sequence_number,
        "shard_no": (order.get("order_id") or 0) % 3,
        "partition_key": str(order.get("order_id")),
        "arrived_at": arrived_at,
        "payload": payload(**order) if raw_payload is None else raw_payload,
    }


def csv_lines(lines_by_file: Mapping[str, Sequence[str]]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def create_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.spark_type]) for field in table.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Tables not in ``rows`` are empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            create_arrow_table(table, rows.get(table.name, ())),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def append_records(log: RecordLog, records: Iterable[dict]) -> None:
    """Append records to a log as a single segment."""
    staging_dir = log.new_draft()
    staging_dir.create_folder()
    pq.write_table(
        create_arrow_table(RECORDS, records), f"{staging_dir}/records.parquet"
    )
    log.add_segment(staging_dir)


def count_parquet_rows(directory) -> int:
    """Count the rows in all Parquet files under a directory, including stale files."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(str(directory)).rglob("*.parquet")
    )


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        for name, rows in extra_tables.items():
            connection.register(name, rows)
        return connection.sql(query).to_arrow_table()


def tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def values(rows: DataFrame, column: str) -> Counter:
    """Count the occurrences of each value in a column."""
    return Counter(value for (value,) in tuples(rows.select(column)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets. Floats use a relative tolerance; other values must be exact."""
    actual, expected = (
        sorted(tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    approx_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert actual == approx_rows


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan chosen by adaptive query execution."""
    rows.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        rows.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]


def count_shuffles(rows: DataFrame, column: str) -> int:
    """Execute a DataFrame and count the shuffles that output ``column``, including those in cached plans."""
    rows.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        rows.explain("formatted")
    stage_outputs = re.findall(
        r"\) ShuffleQueryStage\nOutput \[\d+\]: \[(.*)\]", explain_output.getvalue()
    )
    return sum(
        any(name.startswith(f"{column}#") for name in columns.split(", "))
        for columns in stage_outputs
    )
