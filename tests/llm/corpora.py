"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiffin.plain_sql import load_sql

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "One",
    "two WORDS",
    "ÉCOLE école İstanbul ΟΔΟΣ 😀😀 日本語のテキスト",
    "no break and\x85other\x1cspaces \x00 é ́",
    "it's <|endoftext|> 12,5% a_b-c",
    "x" * 5000,
)
INSULTS = ("grumbleworm", "snark", "blatherskite", "oaf", "nincompoop")
# Names of the temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "overlap _overlap document row bitmap bitmap_key keep part first_slot count fingerprint leader ruling_key "
    "secrets_key owner repository matches node item bin score toxic savings pieces rank_no domain path labels block"
).split()


def prose(seed: int, words: int, per_line: int = 12) -> str:
    rng = random.Random(seed)
    syllables = "ba ko ri tu men sal or we ni pha dé lö".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(2 + words // 50):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with multiple partitions."""
    return (
        spark.createDataFrame(_table("documents", rows))
        .select("doc_id", "text")
        .repartition(3)
    )


def with_working_names(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in (*INTERNAL_COLUMN_NAMES, "dotted.name")}
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    actual = df.select(*INTERNAL_COLUMN_NAMES, "`dotted.name`").distinct().collect()
    assert [tuple(row) for row in actual] == [
        tuple(f"own {name}" for name in (*INTERNAL_COLUMN_NAMES, "dotted.name"))
    ]


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet and return its path.

    Omitted trailing columns are null, and omitted tables are written empty.
    """
    for name in SCHEMAS:
        pq.write_table(_table(name, tables.get(name, ())), data_dir / f"{name}.parquet")
    return str(data_dir)


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(load_sql(f"llm/{query_name}")).to_arrow_table()


def _table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )
