"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py <data folder> <output folder>

Each stage takes the Spark session, the previous stage's output, and the data directory containing the labels
and benchmark tables. Stage outputs are written as Parquet to the shared checkpoint directory, so executor
loss never recomputes a completed stage. Every stage except the last preserves its input columns. See the
individual operators for how they handle nulls, empty text, ties and duplicate rows.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from tiffin.llm.batches import use_small_batches
from tiffin.llm.decontamination import decontaminate
from tiffin.llm.documents import on_all_cores
from tiffin.llm.jobs import load_default_encoder, read_corpus_table, fit_toxicity_model
from tiffin.llm.line_dedup import drop_repeated_lines
from tiffin.llm.packing import pack_documents
from tiffin.llm.simhash import drop_near_copies
from tiffin.llm.toxicity import drop_toxic
from tiffin.session import build_session
from tiffin.storage.workspace import create_workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_session_setup(function: Stage) -> Stage:
    """Configure the session before the stage runs, since stages can be run independently."""

    @wraps(function)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        use_small_batches(spark)
        return function(spark, docs, sf_dir)

    return wrapper


@_with_session_setup
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. The model is trained on ``sf_dir``, so ``docs`` needs no labels."""
    return drop_toxic(on_all_cores(docs), fit_toxicity_model(spark, sf_dir))


@_with_session_setup
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and update ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    n_chars = coalesce(
        length("text").cast(docs.schema["n_chars"].dataType), col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars)


@_with_session_setup
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_copies(docs)


@_with_session_setup
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@_with_session_setup
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, their checksum and its position in a sequence."""
    return pack_documents(on_all_cores(docs), load_default_encoder()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's checkpointed output."""
    workspace = create_workspace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(str(workspace / name))
        docs = spark.read.parquet(str(workspace / name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
