from __future__ import annotations

import math
import random

import pytest

from tests.llm.corpora import run_reference_sql, with_working_names, write_corpus
from tests.support import assert_same_rows
from tiffin.llm.jobs import nearest_embeddings
from tiffin.llm.search import top_inner_products


def brute_force_top_k(
    queries, corpus, k: int, skip_same_id: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus
            if not (skip_same_id and vec_id == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


def create_vectors_df(spark, rows, element_type: str = "long"):
    return with_working_names(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def test_nearest_embeddings_match_reference_sql(spark, medium_data):
    assert_same_rows(
        nearest_embeddings(spark, medium_data),
        run_reference_sql(medium_data, "nearest_embeddings"),
    )


def test_multi_level_tile_merge_handles_ties_and_duplicates(spark):
    rng = random.Random(1)
    corpus = [
        (n, [2, 2, 2] if n % 3 == 0 else rng.choices(range(-2, 3), k=rng.randint(0, 4)))
        for n in range(-100, 100)
    ]
    queries = corpus[::7]
    corpus = corpus + corpus[:10]
    result_df = top_inner_products(
        create_vectors_df(spark, queries * 2),
        create_vectors_df(spark, corpus),
        5,
        True,
        tile_rows=16,
        fan_in=3,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, corpus, 5))


@pytest.mark.parametrize(
    "usable",
    [[], [(50, [0.5, 0.5])], [(0, [0.5, -0.001]), (-50, [1.0, 1.0]), (7, [0.25, 3.0])]],
)
def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path, usable
):
    invalid = [
        (100, None),
        (150, [1.0, None]),
        (200, [math.nan, 1.0]),
        (201, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    corpus = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in usable
    ]
    result_df = nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=usable and usable + invalid)
    )
    assert_same_rows(
        result_df,
        brute_force_top_k([row for row in corpus if row[0] % 50 == 0], corpus, 5),
    )


@pytest.mark.parametrize("large", [2**30 + 1, 2**31 + 1])
def test_integer_scores_are_exact_beyond_double_precision(spark, large):
    corpus = [(vec_id, [large, vec_id]) for vec_id in range(1, 6)]
    result_df = top_inner_products(
        create_vectors_df(spark, corpus[:1]), create_vectors_df(spark, corpus), 3
    )
    assert_same_rows(
        result_df, brute_force_top_k(corpus[:1], corpus, 3, skip_same_id=False)
    )


def test_overflowing_scores_are_clamped_to_bigint_range(spark):
    corpus_df = create_vectors_df(spark, [(1, [2**40]), (2, [-(2**40)])])
    assert_same_rows(
        top_inner_products(corpus_df.filter("vec_id = 1"), corpus_df, 2),
        [(1, 1, 1, 2**63 - 1), (1, 2, 2, -(2**63))],
    )


def test_float_vectors_produce_float_scores(spark):
    rng = random.Random(2)
    corpus = [(vec_id, [rng.gauss(0, 1) for _ in range(8)]) for vec_id in range(100)]
    result_df = top_inner_products(
        *(create_vectors_df(spark, rows, "double") for rows in (corpus[:5], corpus)),
        4,
        tile_rows=30,
    )
    assert_same_rows(
        result_df, brute_force_top_k(corpus[:5], corpus, 4, skip_same_id=False)
    )
