"""Pack documents into training sequences, splitting only those that exceed the sequence length (Ding et al., 2024).

Each partition runs best-fit decreasing bin packing on its pieces, and its nearly full bins are final. Underfull
bins are merged in a tree reduction, where each node runs best fit again with its children's bins as items. Token
ids are shuffled once; only lengths propagate up the tree.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tiffin.llm.documents import shuffle_partitions
from tiffin.llm.tokens import Encoder, token_pieces
from tiffin.operators.groups import top_n_per_key
from tiffin.storage.workspace import materialize_as_table

SEQUENCE_TOKENS = 4096
FILL_RATIO_THRESHOLD = 0.998
FAN_IN = 16

# Best fit needs thousands of pieces to pack tightly, but task memory grows by one id per open bin.
_MIN_PARTITION_DOCUMENTS = 8192
_MAX_PARTITION_DOCUMENTS = 1 << 20
_MIN_BINS_HANDED_UP = 4096


def pack_pieces(
    pieces: DataFrame,
    partitions: int,
    capacity: int = SEQUENCE_TOKENS,
    nearly_full: float = FILL_RATIO_THRESHOLD,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign each (doc_id, piece, length) row to a sequence, adding or replacing ``sequence_id`` and ``offset``.

    A sequence holds at most ``capacity`` contiguous tokens. Every row is assigned exactly once, including
    duplicates and null ids, and other columns are preserved. A null length is treated as 0; a length above
    ``capacity`` raises an error. The result depends on ``partitions``, but not on the input's partitioning or order.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    items = pieces.drop("sequence_id", "offset").select(
        pmod(xxhash64("doc_id", "piece", "length"), lit(partitions))
        .cast("int")
        .alias("node"),
        coalesce(col("length").cast("long"), lit(0)).alias("length"),
        struct("*").alias("row"),
    )
    sorted_items = _partition_and_sort_by_length(
        items, partitions, col("row.doc_id"), col("row.piece")
    )
    packed = level = _pack_best_fit(
        sorted_items.withColumn("item", monotonically_increasing_id()), capacity
    )

    num_nodes = partitions
    max_bins = max(_MIN_BINS_HANDED_UP, _useful_bins(partitions, fan_in))
    while num_nodes > 1:
        num_nodes = -(-num_nodes // fan_in)
        bins = level.groupBy("node", col("bin").alias("item")).agg(
            F.sum("length").alias("length")
        )
        underfull_bins = bins.filter(col("length") < nearly_full * capacity)
        emptiest_bins = top_n_per_key(
            underfull_bins, ["node"], ["length", "item"], max_bins
        )
        parent_items = emptiest_bins.selectExpr(
            f"CAST(node DIV {fan_in} AS INT) AS node", "length", "item"
        )
        level = _pack_best_fit(
            _partition_and_sort_by_length(parent_items, num_nodes, col("item")),
            capacity,
        )
        packed = _follow_merges(packed, level)
    return packed.select("row.*", col("bin").alias("sequence_id"), "offset")


def packing_partitions(documents: DataFrame) -> int:
    """Return the session's shuffle partition count, clamped to keep the documents per partition within bounds."""
    count = documents.count()
    min_partitions = -(-count // _MAX_PARTITION_DOCUMENTS)
    max_partitions = -(-count // _MIN_PARTITION_DOCUMENTS)
    return max(1, min_partitions, min(shuffle_partitions(documents), max_partitions))


def pack_documents(
    documents: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents with ``token_pieces`` and assign each piece a sequence and an offset."""
    return pack_pieces(
        token_pieces(documents, encoder, capacity),
        packing_partitions(documents),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length`` and ``pieces`` (boundaries for attention masking)."""
    piece = struct("offset", "length", "doc_id", "piece", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sort_array(collect_list(piece)).alias("pieces")
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), boundaries.alias("pieces")
    )


def _useful_bins(partitions: int, fan_in: int) -> int:
    """Return how many of its emptiest bins a node must propagate to its parent so that no merge is missed.

    Only a bin that is at most half full can be merged into another, and best fit leaves at most one per node.
    Each level therefore merges at most ``fan_in`` bins into as many targets. Propagating one more bin than all
    levels can modify leaves one unchanged, with room for any item that would have fit in an omitted bin.
    """
    max_levels = (partitions - 1).bit_length()
    return 2 * fan_in * max_levels + 1


def _partition_and_sort_by_length(
    items: DataFrame, num_nodes: int, *tiebreakers: Column
) -> DataFrame:
    return items.repartitionById(num_nodes, "node").sortWithinPartitions(
        desc("length"), *tiebreakers
    )


def _pack_best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Add each item's ``bin`` (the id of the bin's first item) and its ``offset`` within that bin."""
    schema = StructType(
        [
            *items.schema,
            StructField("bin", LongType()),
            StructField("offset", LongType()),
        ]
    )
    return materialize_as_table(items.mapInArrow(partial(_fill_bins, capacity), schema))


def _fill_bins(
    capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each item to the fullest open bin that fits it. Items are streamed rather than buffered."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    for batch in batches:
        bin_ids, offsets = [], []
        for item_id, length in zip(
            batch["item"].to_pylist(), batch["length"].to_pylist()
        ):
            if not 0 <= length <= capacity:
                raise ValueError(
                    f"a piece of {length} tokens does not fit a sequence of {capacity}"
                )
            bin_id, free_size = item_id, capacity
            if (best_fit_index := bisect_left(free_sizes, length)) < len(free_sizes):
                free_size = free_sizes[best_fit_index]
                bin_id = bins_by_free_size[free_size].pop()
                if not bins_by_free_size[free_size]:
                    del free_sizes[best_fit_index]
            bin_ids.append(bin_id)
            offsets.append(capacity - free_size)
            if remaining := free_size - length:
                if not bins_by_free_size[remaining]:
                    insort(free_sizes, remaining)
                bins_by_free_size[remaining].append(bin_id)
        packed_batch = batch.append_column("bin", pa.array(bin_ids, pa.int64()))
        yield packed_batch.append_column("offset", pa.array(offsets, pa.int64()))


def _follow_merges(packed: DataFrame, level: DataFrame) -> DataFrame:
    """Update the bin and offset of every piece whose bin was merged into another.

    Only a bin that is at most half full can be merged, so the broadcast has at most one row per partition.
    """
    merges = level.filter("item != bin").selectExpr(
        "item AS bin", "bin AS merged_into", "offset AS shift"
    )
    updates = {
        "bin": coalesce("merged_into", "bin"),
        "offset": col("offset") + coalesce("shift", lit(0)),
    }
    return (
        packed.join(broadcast(merges), "bin", "left")
        .withColumns(updates)
        .drop("merged_into", "shift")
    )
