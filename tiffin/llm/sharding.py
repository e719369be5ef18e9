"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential arrival time from a hash of the document id and its own name, divided
by its weight, and the earliest child is selected (CRUSH straw buckets; Weil et al., 2006). Siblings draw
independently, so changing a weight moves documents only into or out of the subtrees whose weight changed.

A tree may contain vacant shards, which are reserved but not yet active. They keep their weight in the draws, and a
subtree that selects a vacant shard is delayed until the arrival time of its next active shard. The exponential
distribution is memoryless, so active shards still get exactly their weighted share, and activating a shard moves
documents only into that shard.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tiffin.llm.documents import shuffle_partitions, unique_column_name
from tiffin.llm.hashing import mix64


@dataclass(frozen=True)
class ShardTree:
    """A node in the shard hierarchy. A leaf has no children, and has a shard id unless it is vacant."""

    name: str
    weight: float
    children: tuple[ShardTree, ...] = ()
    shard: int | None = None

    @classmethod
    def of(
        cls,
        regions: Mapping[str, Mapping[str, Mapping[int, float]]],
        vacant: Collection[int] = (),
    ) -> ShardTree:
        """Build a tree from ``{region: {rack: {shard: weight}}}``. Shard ids must be unique and non-negative."""

        def build(name: str, label: str | int, spec: Mapping | float) -> ShardTree:
            if not isinstance(spec, Mapping):
                return cls(name, spec, shard=None if label in vacant else label)
            children = (
                build(f"{name}/{label}", label, subtree)
                for label, subtree in spec.items()
            )
            weighted_children = tuple(child for child in children if child.weight > 0)
            return cls(
                name,
                sum(child.weight for child in weighted_children),
                weighted_children,
            )

        tree = build("", "", regions)
        shards = tree.shards()
        if not shards or min(shards) < 0 or len(set(shards)) < len(shards):
            raise ValueError(
                "a tree needs shards in use, with positive weights and distinct numbers from 0 up"
            )
        return tree

    @classmethod
    def uniform(
        cls, num_shards: int, racks_per_region: int = 4, shards_per_rack: int = 5
    ) -> ShardTree:
        """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order."""
        shards_per_region = racks_per_region * shards_per_rack
        all_shards = range(-(-num_shards // shards_per_region) * shards_per_region)
        regions: dict[str, dict[str, dict[int, float]]] = {}
        for shard in all_shards:
            racks = regions.setdefault(f"region-{shard // shards_per_region}", {})
            racks.setdefault(f"rack-{shard // shards_per_rack}", {})[shard] = 1.0
        return cls.of(regions, vacant=all_shards[num_shards:])

    def shards(self) -> list[int]:
        """Return the ids of the active shards."""
        return [leaf.shard for leaf in self._leaves() if leaf.shard is not None]

    def shard_of(self, key: Column) -> Column:
        """Return the shard for a key. The result depends only on the key and the tree, and null is a valid key."""

        def assign_shard(hashes: pa.Array) -> pa.Array:
            return pa.array(
                self.descend(hashes.to_numpy().view(np.uint64))[0], pa.int32()
            )

        return arrow_udf(assign_shard, "int")(xxhash64(key))

    def descend(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hashed key's shard in this subtree, and the subtree's delay due to vacant shards."""
        if not self.children:
            shard, delay = (-1, np.inf) if self.shard is None else (self.shard, 0.0)
            return np.full(len(keys), shard), np.full(len(keys), delay)
        arrival_times = np.stack([child._draw(keys) for child in self.children])
        first_arrival = arrival_times.min(axis=0)
        for child, child_times in zip(self.children, arrival_times):
            if any(leaf.shard is None for leaf in child._leaves()):
                child_times += child.descend(keys)[1]
        selected_children = arrival_times.argmin(axis=0)
        shards = np.empty(len(keys), np.int64)
        for index, child in enumerate(self.children):
            is_selected = selected_children == index
            shards[is_selected] = child.descend(keys[is_selected])[0]
        return shards, arrival_times.min(axis=0) - first_arrival

    def _draw(self, keys: np.ndarray) -> np.ndarray:
        bits = mix64(
            keys ^ np.uint64(xxhash.xxh64_intdigest(self.name.encode()))
        ) >> np.uint64(12)
        return -np.log((bits + 0.5) / 2**52) / self.weight

    def _leaves(self) -> list[ShardTree]:
        return [leaf for child in self.children for leaf in child._leaves()] or [self]


def assign_shards(documents: DataFrame, tree: ShardTree) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of doc_id, so each shard is well shuffled for training. Each shard is indexed in
    parallel over ranges of that hash, with about one task per shuffle partition overall. Range offsets come from a
    count that reads only the ids, so ``documents`` is evaluated twice and must return the same ids both times. Every
    row gets a unique slot: rows with the same id, including null, are adjacent in one shard, ordered by text.
    """
    documents = documents.drop("shard", "slot")
    partition_col = unique_column_name(documents, "part")
    offset_col = unique_column_name(documents, "first_slot")
    ranges_per_shard = -(-shuffle_partitions(documents) // len(tree.shards()))
    sort_key = shiftrightunsigned(xxhash64("doc_id", lit("slot")), 32)
    sharded = documents.withColumn("shard", tree.shard_of(col("doc_id").cast("long")))
    sharded = sharded.withColumn(
        partition_col,
        (
            col("shard") * ranges_per_shard
            + shiftright(sort_key * ranges_per_shard, 32)
        ).cast("int"),
    )

    # The offsets table has one row per partition, regardless of the number of documents.
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(partition_col)
    )
    offsets = (
        sharded.groupBy("shard", partition_col)
        .count()
        .select(partition_col, (running_count - col("count")).alias(offset_col))
    )

    row_index = (
        row_number().over(
            Window.partitionBy("shard", partition_col).orderBy(
                sort_key, "doc_id", "text"
            )
        )
        - 1
    )
    return (
        sharded.repartitionById(len(tree.shards()) * ranges_per_shard, partition_col)
        .join(broadcast(offsets), partition_col)
        .withColumn("slot", col(offset_col) + row_index)
        .drop(partition_col, offset_col)
    )


def write_shards(documents: DataFrame, tree: ShardTree, path: str) -> DataFrame:
    """Write Parquet to a new directory, partitioned by ``shard`` with each file in slot order, and read it back."""
    sharded = assign_shards(documents, tree)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)
