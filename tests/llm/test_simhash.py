from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    prose,
    stored_rows,
    with_working_names,
    write_corpus,
)
from tests.support import assert_same_rows, tuples
from tiffin.llm.hamming import hamming_links
from tiffin.llm.jobs import simhash_groups
from tiffin.llm.simhash import drop_near_copies

ORIGINAL = prose(1, 400)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"{ORIGINAL} {prose(seed, seed % 9)}" for seed in range(60)),
    ORIGINAL.replace(" ", "\t \r"),
    "la " * 70_000 + prose(2, 20),
]


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "documents",
    [[(50 - n, text) for n, text in enumerate(TEXTS)], []],
    ids=["odd", "empty"],
)
def test_groups_match_brute_force(spark, tmp_path, documents):
    groups_df = simhash_groups(spark, write_corpus(tmp_path, documents=documents))
    assert_same_rows(groups_df, brute_force.simhash_groups(documents))


def test_groups_match_brute_force_on_stored_corpus(spark, small_data):
    documents = stored_rows(small_data, "documents", "doc_id", "text")
    assert_same_rows(
        simhash_groups(spark, small_data), brute_force.simhash_groups(documents)
    )


@pytest.mark.parametrize(
    "max_distance, bucket_limit",
    [(0, 3), (1, 3), (2, 0), (2, 2), (2, 1000), (3, 2), (3, 1000)],
)
def test_connected_components_match_all_pairs_for_any_bucket_limit(
    spark, max_distance, bucket_limit
):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    bits = [0, 1, 2, 17, 30, 31, 32, 33, 50, 61, 62, 63]
    unsigned = {
        c ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
        for c in centres
        for _ in range(9)
    }
    fingerprints = [value - 2**64 if value >= 2**63 else value for value in unsigned]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )

    edges = tuples(hamming_links(fingerprints_df, max_distance, bucket_limit))
    all_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert brute_force.components(fingerprints, edges) == brute_force.components(
        fingerprints, all_edges
    )


def test_skewed_bucket_does_not_generate_all_pairs(spark):
    same_low_segment_df = spark.range(4096).selectExpr(
        "shiftleft(id, 32) AS fingerprint"
    )
    assert hamming_links(same_low_segment_df, 2).count() <= 65 * 4096


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    expected = [
        (3, ORIGINAL),
        (4, None),
        (7, prose(7, 50)),
        (7, prose(8, 50)),
        (None, prose(9, 50)),
    ]
    duplicates = [
        (3, ORIGINAL),
        (5, f" {ORIGINAL}\n"),
        (None, ORIGINAL),
        (6, ""),
        (4, ORIGINAL),
        (None, prose(9, 50)),
    ]
    documents_df = with_working_names(create_documents_df(spark, duplicates + expected))
    deduplicated_df = drop_near_copies(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_colliding_columns_preserved(deduplicated_df)
