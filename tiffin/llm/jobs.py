"""Built-in corpus jobs. Each applies one operator to a data directory and returns a row-level report.

Input tables are stored as ``<name>.parquet``: documents (doc_id, text, lang, source, n_chars), labels (doc_id, toxic),
benchmark (item_id, text) and embeddings (vec_id, embedding). Reports contain digests instead of text and token
ids, so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    split,
    transform,
)

from tiffin.llm.decontamination import is_contaminated, with_overlap
from tiffin.llm.documents import on_all_cores
from tiffin.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tiffin.llm.packing import SEQUENCE_TOKENS, pack_pieces, packing_partitions
from tiffin.llm.search import quantize, top_inner_products
from tiffin.llm.secret_scan import PATTERNS, with_secrets
from tiffin.llm.sharding import ShardTree, write_shards
from tiffin.llm.simhash import near_copy_groups
from tiffin.llm.tokens import Encoder, WordEncoder, token_pieces
from tiffin.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, train_toxicity
from tiffin.storage.workspace import create_workspace

# Framing overhead per shard record, in bytes.
RECORD_OVERHEAD = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_default_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the word-level BPE encoder from ``tokenizer_dir`` (default $TOKENIZER_DIR), with end-of-document id 1."""
    return WordEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% of ids held out of training for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(
        documents.filter(~is_held_out()), labels.filter(~is_held_out())
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and contamination flag."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_overlap(documents, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.item_ids").cast("long").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(col("overlap")).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether it is in the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = fit_toxicity_model(spark, data_dir).score(col("text"))
    scored = on_all_cores(documents).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Write documents to shards and return a manifest, including each document's assignment if a shard is added."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded = write_shards(
        documents, ShardTree.uniform(shards), str(create_workspace(spark, "shards"))
    )
    text = coalesce("text", lit(""))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
    ).withColumn(
        "grown_shard",
        ShardTree.uniform(shards + 1).shard_of(col("doc_id").cast("long")),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum doc_id in its near-duplicate group."""
    return near_copy_groups(
        on_all_cores(read_corpus_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, number of duplicate lines dropped and a digest of the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "nvl(text, '') AS text"
    )
    with_line_counts = documents.withColumn(
        "n_lines", size(split("text", "\n")).cast("long")
    )
    deduplicated = apply_bitmaps(
        with_line_counts, keep_bitmaps(documents), count_as="n_dropped"
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Report the packed sequence and offset of each document piece, with a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = token_pieces(on_all_cores(documents), load_default_encoder(), capacity)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, packing_partitions(documents), capacity)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top k other embeddings by quantized inner product for each vec_id divisible by query_every."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k, skip_same_id=True
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts of likely live secrets and widely copied examples.

    ``source`` is used as the owner and ``lang`` as the repository within that owner.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    confident_kinds = [pattern.kind for pattern in PATTERNS if not pattern.tentative]

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return with_secrets(documents, owner=col("source"), repository=col("lang")).select(
        "doc_id",
        *(
            size(filter_by("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in confident_kinds
        ),
        sha2(format_spans(filter_by("kind", *confident_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_by("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


JOBS = (
    benchmark_overlap,
    toxicity_scores,
    shard_manifest,
    simhash_groups,
    deduplicated_lines,
    packed_pieces,
    nearest_embeddings,
    secret_spans,
)
