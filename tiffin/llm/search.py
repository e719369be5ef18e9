"""Exact maximum inner product search.

Queries are partitioned into blocks and the corpus into shards. Each task multiplies one block by one shard (a tile),
so neither side is broadcast. A tile emits only each query's top-k candidates, which a tree reduction then merges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

TILE_ROWS = 16_384
FAN_IN = 32

_MAX_TILE_COMPONENTS = 1 << 23
_MAX_SCORES_PER_BATCH = 1 << 21
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the BIGINT floor(scale * x). Return null if any is null or non-finite."""
    return when(
        _is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_same_id: bool = False,
    tile_rows: int = TILE_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return up to ``k`` top-scoring corpus rows for each query, as (query_id, rank, vec_id, score).

    Both inputs have columns (vec_id, embedding). Ranks start at 1, and ties go to the smaller vec_id. Integer
    vectors give exact BIGINT scores, clamped on overflow; others give doubles. Shorter vectors are zero-padded.
    Rows with a null id, a null vector, or a null or non-finite component are ignored. All other corpus rows are
    candidates, including duplicates; queries are deduplicated by id, keeping the lexicographically smallest
    vector. ``tile_rows`` and ``fan_in`` only affect performance.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    element_type = "long" if is_integral else "double"
    queries, corpus = (
        _filter_valid_vectors(df, element_type) for df in (queries, corpus)
    )
    (query_count, query_dim), (corpus_count, corpus_dim) = _get_count_and_dimension(
        queries
    ), _get_count_and_dimension(corpus)
    dim = max(query_dim, corpus_dim)
    tile_rows = max(1, min(tile_rows, _MAX_TILE_COMPONENTS // dim))
    num_blocks, num_shards = (
        max(1, -(-count // tile_rows)) for count in (query_count, corpus_count)
    )

    unique_queries = queries.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    tiles = _group_by_tile(
        unique_queries, "block", num_blocks, "shard", num_shards
    ).cogroup(_group_by_tile(corpus, "shard", num_shards, "block", num_blocks))
    candidates = tiles.applyInArrow(
        lambda block, shard: _search_tile(k, skip_same_id, dim, block, shard),
        f"query_id long, shard int, vec_id long, score {element_type}",
    )
    while True:
        num_shards = -(-num_shards // fan_in)
        candidates = _merge_top_k(candidates, k, fan_in)
        if num_shards == 1:
            return candidates.select("query_id", "rank", "vec_id", "score")


def _is_finite(vector: Column) -> Column:
    return forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False))
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    valid_vectors = df.filter(col("vec_id").isNotNull() & _is_finite(col("embedding")))
    return valid_vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    return tuple(
        vectors.selectExpr("count(*)", "greatest(max(size(embedding)), 1)").first()
    )


def _group_by_tile(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition the vectors along one axis of the tile grid and replicate them along the other."""
    bucketed = vectors.withColumn(
        bucket_col, pmod(F.hash("vec_id", "embedding"), lit(num_buckets))
    )
    return bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    ).groupBy("block", "shard")


def _merge_top_k(candidates: DataFrame, k: int, fan_in: int) -> DataFrame:
    """Run one level of the tree reduction, merging the top-k lists of every ``fan_in`` adjacent shards."""
    # Bitwise NOT reverses the id order, so a single descending sort breaks ties by ascending vec_id.
    entry = struct("score", bitwise_not("vec_id").alias("flipped_id"))
    top_k = F.slice(sort_array(collect_list(entry), asc=False), 1, k)
    merged = candidates.groupBy(
        "query_id", expr(f"CAST(shard DIV {fan_in} AS INT) AS shard")
    ).agg(top_k.alias("best"))
    return merged.select(
        "query_id", "shard", posexplode("best").alias("place", "entry")
    ).selectExpr(
        "query_id",
        "shard",
        "place + 1 AS rank",
        "~entry.flipped_id AS vec_id",
        "entry.score",
    )


def _search_tile(
    k: int, skip_same_id: bool, dim: int, block: pa.Table, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block, dim)
    vectors = _to_matrix(shard, dim)
    score_dtype = queries.dtype
    compute_dtype = _choose_lossless_dtype(queries, vectors)
    queries = queries.astype(compute_dtype)
    vectors = vectors.astype(compute_dtype)

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_dtype))]
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(1, len(vectors)))
    for start in range(0, len(queries) if len(vectors) else 0, batch_size):
        batch_ids = query_ids[start : start + batch_size]
        scores = queries[start : start + batch_size] @ vectors.T
        scores = (
            scores.clip(_INT64_INFO.min, _INT64_INFO.max)
            if compute_dtype is object
            else scores
        ).astype(score_dtype, copy=False)
        valid_mask = (
            batch_ids[:, None] != vec_ids
            if skip_same_id
            else np.ones(scores.shape, bool)
        )
        rows, columns = _top_k_indices(scores, valid_mask, min(k, len(vectors)))
        results.append((batch_ids[rows], columns, scores[rows, columns]))
    result_query_ids, columns, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": result_query_ids,
            "shard": shard["shard"].take(columns),
            "vec_id": vec_ids[columns],
            "score": scores,
        }
    )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    components = pc.list_flatten(table["embedding"]).to_numpy()
    matrix = np.zeros((len(table), dim), components.dtype)
    matrix[
        np.arange(dim) < pc.list_value_length(table["embedding"]).to_numpy()[:, None]
    ] = components
    return matrix


def _choose_lossless_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that keeps integer inner products exact. Of the options, only float64 uses BLAS."""
    if left.dtype.kind == "f":
        return np.float64
    bound = left.shape[1]
    for matrix in (left, right):
        bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    return (
        np.float64
        if bound <= 2**53
        else np.int64 if bound <= _INT64_INFO.max else object
    )


def _top_k_indices(
    scores: np.ndarray, valid_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` valid scores without sorting. Ties go to the lowest column index."""
    scores[~valid_mask] = _INT64_INFO.min if scores.dtype.kind == "i" else -np.inf
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = (scores == kth_score) & valid_mask
    num_ties_to_keep = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= num_ties_to_keep))
    )
