from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    prose,
    with_working_names,
    write_corpus,
)
from tests.support import assert_same_rows, tuples
from tiffin.llm.hashing import mix64
from tiffin.llm.jobs import shard_manifest
from tiffin.llm.sharding import ShardTree, assign_shards, write_shards
from tiffin.session import temporary_settings

KEYS = mix64(np.arange(60_000, dtype=np.uint64))
DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((doc_id, prose(doc_id, 5)) for doc_id in range(100, 700)),
    *[
        (None, "no id"),
        (None, None),
        (100, "same id"),
        (100, "same id"),
        (-(2**63), prose(0, 300_000)),
    ],
]


def build_topology(weight_overrides: dict[int, float]) -> dict:
    """Build a topology with two regions, two racks per region and three weighted shards per rack."""

    def build_rack(rack_id: int) -> dict[int, float]:
        return {
            shard: weight_overrides.get(shard, 1 + shard % 3)
            for shard in range(3 * rack_id, 3 * rack_id + 3)
        }

    return {
        "east": {"a": build_rack(0), "b": build_rack(1)},
        "west": {"a": build_rack(2), "b": build_rack(3)},
    }


def assert_gapless(assignments: list[tuple[int, int]]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard():
    before, _ = ShardTree.uniform(1).descend(KEYS)
    for new_shard in range(1, 47):
        after, _ = ShardTree.uniform(new_shard + 1).descend(KEYS)
        assert set(after[after != before]) == {new_shard}
        assert np.bincount(after) == pytest.approx(
            np.full(new_shard + 1, len(KEYS) / (new_shard + 1)), rel=0.12
        )
        before = after


def test_key_distribution_matches_active_shard_weights():
    shards, _ = ShardTree.of(build_topology({4: 0}), vacant={0, 6, 7, 8}).descend(KEYS)
    weights = np.array([0, 2, 3, 1, 0, 3, 0, 0, 0, 1, 2, 3])
    assert np.bincount(shards) == pytest.approx(
        weights / weights.sum() * len(KEYS), rel=0.06
    )


def test_increasing_shard_weight_moves_keys_only_into_its_rack_and_region():
    (before, _), (after, _) = (
        ShardTree.of(build_topology(overrides)).descend(KEYS)
        for overrides in ({}, {4: 5})
    )
    assert set(after[after // 6 != before // 6] // 6) == {4 // 6}
    assert set(
        after[(after // 6 == before // 6) & (after // 3 != before // 3)] // 3
    ) == {4 // 3}
    assert set(after[(after // 3 == before // 3) & (after != before)]) == {4}


@pytest.mark.parametrize(
    "regions",
    [
        {},
        {"r": {"a": {0: 0}}},
        {"r": {"a": {1: 1}, "b": {1: 1}}},
        {"r": {"a": {-1: 1}}},
    ],
)
def test_rejects_invalid_topology(regions):
    with pytest.raises(ValueError):
        ShardTree.of(regions)


@pytest.mark.parametrize("documents", [DOCUMENTS, []], ids=["odd", "empty"])
def test_manifest_lists_every_row_once(spark, tmp_path, documents):
    rows = tuples(shard_manifest(spark, write_corpus(tmp_path, documents=documents)))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    assert_same_rows(
        [row[:4] for row in rows],
        [(key, len(text) + 16, zlib.crc32(text), "key") for key, text in encoded],
    )
    assert all(
        0 <= shard < 40 and rebalanced_shard in (shard, 40)
        for *_, shard, _, rebalanced_shard in rows
    )
    assert_gapless([row[4:6] for row in rows])


def test_slots_are_independent_of_shuffle_partition_count(spark):
    def get_assignments(num_partitions: int) -> list[tuple]:
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return tuples(
                assign_shards(
                    create_documents_df(spark, DOCUMENTS[:-1]), ShardTree.uniform(3)
                )
            )

    assert_same_rows(get_assignments(1), get_assignments(20))


def test_shard_files_preserve_columns_and_are_sorted_by_slot(spark, tmp_path):
    documents_df = with_working_names(
        create_documents_df(spark, DOCUMENTS).selectExpr(
            "*", "'old' AS shard", "'old' AS slot"
        )
    )
    written_df = write_shards(
        documents_df, ShardTree.uniform(3), str(tmp_path / "shards")
    )
    assert_same_rows(written_df.select("doc_id", "text"), DOCUMENTS)
    assert_gapless(tuples(written_df.select("shard", "slot")))
    assert_colliding_columns_preserved(written_df)
    slots_by_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(slots_by_file) > 3 and all(
        slots == sorted(slots) for slots in slots_by_file
    )
