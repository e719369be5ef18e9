"""Cross-document line deduplication, for removing boilerplate such as menus, footers and licences.

Only 128-bit line hashes are sorted. They are range partitioned and ordered by hash, document and position,
so a single pass over each partition finds the lines that also appear in an earlier document. The result is a
compressed bitmap per document, which can be persisted and applied whenever the text is read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    inline,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tiffin.llm.batches import as_bytes, map_texts, slices
from tiffin.llm.documents import (
    join_lookup_column,
    document_key,
    shuffle_partitions,
    unique_column_name,
)
from tiffin.storage.workspace import materialize_as_table

MIN_KEY_LENGTH = 10

_LINES_SORTED_AT_ONCE = 200_000
_SORT_COLUMNS = ("hash_high", "hash_low", "doc_id", "text_hash", "position")
_OCCURRENCE_SCHEMA = (
    ", ".join(f"{name} long" for name in _SORT_COLUMNS) + ", dropped boolean"
)


def keep_bitmaps(
    documents: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return a (document, keep) row for each document with lines to drop. Other documents keep every line.

    Text is split on line feeds. A line's dedup key is the line trimmed of ASCII whitespace, with A to Z
    lowercased. For keys of at least ``min_key_length`` code points, all occurrences in the lowest doc_id are
    kept and the rest are dropped. Rows that share an id are treated as one document, and null ids sort
    last. Null and empty texts are unaffected.

    ``keep`` is a zlib-compressed bitmap, most significant bit first, with a 1 for each line to keep. Lines
    past the end of the bitmap are kept.
    """
    texts = documents.select(inline(array(document_key())), col("text").cast("binary"))
    # Materialize because a retried task may get different batch boundaries and so partition its lines differently.
    occurrences = materialize_as_table(
        texts.mapInArrow(partial(_hash_lines, min_key_length), _OCCURRENCE_SCHEMA)
    )

    # Hashes are uniform, so equal-width ranges need no sampling and are deterministic across task retries.
    # Lines already marked as duplicates on the map side need no comparison and are partitioned by document instead.
    # This limits skew: however common a line is, its range receives only one document per locally sorted batch.
    n_partitions = shuffle_partitions(documents)
    partition_key = when(col("dropped"), xxhash64("doc_id", "text_hash")).otherwise(
        col("hash_high")
    )
    partition_id = shiftright(
        (shiftright(partition_key, 32) + 2**31) * n_partitions, 32
    ).cast("int")
    sorted_lines = occurrences.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions(*_SORT_COLUMNS)

    duplicates = sorted_lines.mapInArrow(
        _mark_later_documents, _OCCURRENCE_SCHEMA
    ).filter("dropped")
    positions = duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set("position").alias("positions")
    )
    keep_bitmap = arrow_udf(_encode_bitmaps, "binary")("positions")
    return positions.select(
        struct("doc_id", "text_hash").alias("document"), keep_bitmap.alias("keep")
    )


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Remove dropped lines from ``text``. All rows are kept, even if their text becomes empty; nulls stay null.

    If given, ``count_as`` names a column to add or replace with the number of lines removed from each row.
    """
    temp_col = unique_column_name(documents, "bitmap")
    joined = join_lookup_column(
        documents, document_key(), bitmaps.select("document", "keep"), temp_col
    )
    bitmap = col(temp_col)
    filtered = map_texts(
        _keep_lines,
        "struct<text: binary, lost: long>",
        when(bitmap.isNotNull(), col("text")),
        bitmap,
    )
    result = col(temp_col)
    columns = {
        "text": when(result["lost"] > 0, result["text"].cast("string")).otherwise(
            col("text")
        )
    }
    if count_as:
        columns[count_as] = result["lost"]
    return joined.withColumn(temp_col, filtered).withColumns(columns).drop(temp_col)


def drop_repeated_lines(
    documents: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Keep each duplicated line only in the first document that contains it, preserving all rows and columns."""
    return apply_bitmaps(documents, keep_bitmaps(documents, min_key_length))


def _hash_lines(
    min_key_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for rows in slices(batch["text"]):
            buffer.append(_occurrences(batch[rows], min_key_length))
            n_buffered += len(buffer[-1])
            if n_buffered >= _LINES_SORTED_AT_ONCE:
                yield from _mark_local_duplicates(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield from _mark_local_duplicates(buffer)


def _mark_local_duplicates(occurrences: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    distinct = (
        pa.concat_tables(occurrences)
        .group_by(list(_SORT_COLUMNS), use_threads=False)
        .aggregate([])
    )
    return _mark_later_documents(
        distinct.sort_by([(name, "ascending") for name in _SORT_COLUMNS]).to_batches()
    )


def _occurrences(documents: pa.RecordBatch, min_key_length: int) -> pa.Table:
    digests, row_indices, positions = [], [], []
    for row_idx, text in enumerate(as_bytes(documents["text"])):
        for position, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * min_key_length
                or len(key.decode(errors="replace")) >= min_key_length
            ):
                digests.append(xxhash.xxh3_128_digest(key))
                row_indices.append(row_idx)
                positions.append(position)
    hash_high, hash_low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    doc_keys = documents.select(["doc_id", "text_hash"]).take(
        pa.array(row_indices, pa.int64())
    )
    return pa.table(
        [hash_high, hash_low, *doc_keys.columns, pa.array(positions, pa.int64())],
        list(_SORT_COLUMNS),
    )


def _mark_later_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream sorted occurrences, marking those outside the first document for their hash as dropped."""
    # The hash and first doc_id of the previous batch's last group, which may continue into the next batch.
    last_group = None
    for batch in filter(len, batches):
        rows = np.column_stack([batch[name].to_numpy() for name in _SORT_COLUMNS[:3]])
        rows = np.vstack([rows[0] if last_group is None else last_group, rows])
        is_group_start = np.concatenate(
            [[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
        )
        first_in_group = rows[is_group_start][np.cumsum(is_group_start) - 1]
        last_group = first_in_group[-1]
        is_duplicate = (rows[:, 2] != first_in_group[:, 2])[1:]
        if "dropped" in batch.column_names:
            is_duplicate |= batch["dropped"].to_numpy(zero_copy_only=False)
        yield batch.select(list(_SORT_COLUMNS)).append_column(
            "dropped", pa.array(is_duplicate)
        )


def _encode_bitmaps(dropped_positions: pa.Array) -> pa.Array:
    def encode(positions: list[int]) -> bytes:
        keep_mask = np.ones((max(positions) // 8 + 1) * 8, bool)
        keep_mask[positions] = False
        return zlib.compress(np.packbits(keep_mask).tobytes(), 1)

    return pa.array(map(encode, dropped_positions.to_pylist()), pa.binary())


def _keep_lines(texts: list[bytes], bitmaps: list[bytes | None]) -> list[dict]:
    def filter_text(text: bytes, bitmap: bytes) -> dict:
        lines = text.split(b"\n")
        keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        kept_lines = list(compress(lines, chain(keep_mask.tolist(), repeat(1))))
        return {"text": b"\n".join(kept_lines), "lost": len(lines) - len(kept_lines)}

    return [
        filter_text(text, bitmap) if bitmap else {"text": None, "lost": 0}
        for text, bitmap in zip(texts, bitmaps)
    ]
