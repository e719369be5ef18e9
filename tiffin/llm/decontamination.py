"""Benchmark decontamination for training corpora.

The benchmark's word n-grams (windows) are hashed and broadcast as an index. Every document n-gram is looked up
in the index, and each hash match is verified word by word. Documents are only scanned, never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import Literal

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tiffin.llm.batches import broadcast_with_code, map_texts
from tiffin.llm.documents import unique_column_name
from tiffin.llm.hashing import RollingHash
from tiffin.llm.stretches import by_stretches
from tiffin.llm.words import Words, word_stretches
from tiffin.storage.workspace import materialize_as_table

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_INDEXED_BYTES = 16 << 20

_OVERLAP_TYPE = "struct<n_words: long, n_hit: long, item_ids: array<string>, spans: array<struct<start: long, end: long>>>"


class WindowIndex:
    """An index of benchmark n-grams, sorted by hash. Uses about ten times as much memory as the indexed text."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        words = Words([text for _, text in items])
        item_indices = words.text_numbers()
        window_lengths = np.minimum(words.counts, window)[item_indices]
        starts = np.flatnonzero(
            np.arange(len(item_indices)) + window_lengths
            <= words.first[item_indices + 1]
        )
        hashes = RollingHash(words.hashes()).between(
            starts, starts + window_lengths[starts]
        )
        order = np.argsort(hashes)
        starts = starts[order]

        self._item_ids = [item_id for item_id, _ in items]
        self._lengths = np.unique(window_lengths).tolist()
        self._folded = words.folded
        self._hashes = hashes[order]
        byte_ranges = [
            words.starts[starts],
            words.ends[starts + window_lengths[starts] - 1],
        ]
        self._places = np.column_stack([item_indices[starts], *byte_ranges]).astype(
            np.int32
        )
        # Prefilter on the hash prefix to reject most n-grams before the binary search.
        prefix_bits = min(len(starts).bit_length() + 6, 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def overlaps(self, texts: Sequence[bytes]) -> list[dict]:
        """Return an overlap record for each text, built from its verified n-gram matches."""
        chunk_overlap = max(self._lengths, default=1) - 1
        spans = defaultdict(list)
        item_ids = defaultdict(set)
        offsets = [0] * len(texts)
        for text_indices, chunks in by_stretches(
            texts, partial(word_stretches, shared=chunk_overlap)
        ):
            words = Words(chunks)
            for chunk_idx, position, length, matched_ids in self._occurrences(words):
                text_idx = text_indices[chunk_idx]
                start = offsets[text_idx] + position
                spans[text_idx].append((start, start + length))
                item_ids[text_idx] |= matched_ids
            for text_idx, word_count in zip(text_indices, words.counts.tolist()):
                offsets[text_idx] += word_count - chunk_overlap
        return [
            _build_overlap(offset + chunk_overlap, item_ids[i], spans[i])
            for i, offset in enumerate(offsets)
        ]

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Yield (text index, word offset in the text, length, item ids) for each candidate that matches exactly."""
        match_cache = {}
        for text_idx, start, length, entries in self._candidates(words):
            ngram = words.folded[words.starts[start] : words.ends[start + length - 1]]
            if ngram not in match_cache:
                match_cache[ngram] = self._items_with(ngram.split(), entries)
            if match_cache[ngram]:
                yield text_idx, start - int(words.first[text_idx]), length, match_cache[
                    ngram
                ]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, slice]]:
        """Yield (text index, start word, length, index entries) for each n-gram whose hash is in the index."""
        rolling_hash = RollingHash(words.hashes())
        for length in self._lengths:
            hashes = rolling_hash.windows(length)
            starts = np.flatnonzero(self._occupied[hashes >> self._shift])
            text_indices = np.searchsorted(words.first, starts, "right") - 1
            lows, highs = (
                np.searchsorted(self._hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            is_match = (lows < highs) & (
                starts + length <= words.first[text_indices + 1]
            )
            for text_idx, start, low, high in np.column_stack(
                [text_indices, starts, lows, highs]
            )[is_match].tolist():
                yield text_idx, start, length, slice(low, high)

    def _items_with(self, ngram: list[bytes], entries: slice) -> set[str | None]:
        locations = self._places[entries].tolist()
        return {
            self._item_ids[idx]
            for idx, start, end in locations
            if self._folded[start:end].split() == ngram
        }


def with_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    output_col: str = "overlap",
    window: int = WINDOW_WORDS,
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Add or replace a struct column describing each text's overlap with a benchmark of (item_id, text).

    Matching uses n-grams of ``window`` words, or the whole item if it is shorter. The struct contains
    ``n_words``; ``spans``, the matched word ranges (end-exclusive); ``n_hit``, the number of words in those
    spans; and the sorted ``item_ids`` as strings. Null and empty texts have zero words. Item ids are
    deduplicated, and items with a null id count toward matches but are not listed. Rows are processed
    independently, so document ids do not affect the result.

    Each broadcast indexes at most ``max_indexed_bytes`` of benchmark text, or a single oversized item. A larger
    benchmark is split into chunks and needs one pass over the documents per chunk, with the same result.
    """
    for chunk_idx, items in enumerate(_benchmark_parts(benchmark, max_indexed_bytes)):
        scan = partial(
            _scan,
            broadcast_with_code(documents.sparkSession, WindowIndex(items, window)),
        )
        if chunk_idx == 0:
            documents = documents.withColumn(
                output_col, map_texts(scan, _OVERLAP_TYPE, col("text"))
            )
        else:
            overlap = map_texts(scan, _OVERLAP_TYPE, col("text"), col(output_col))
            documents = materialize_as_table(documents).withColumn(output_col, overlap)
    return documents


def is_contaminated(overlap: Column, min_hit_percent: int = MIN_HIT_PERCENT) -> Column:
    """Return whether at least one word, and at least ``min_hit_percent`` of all words, match the benchmark."""
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= min_hit_percent * overlap["n_words"]
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop contaminated documents, or keep all documents and remove every matched span from their text.

    All columns are preserved. Rows without a match are unchanged, including nulls and duplicates.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    temp_col = unique_column_name(documents, "overlap")
    scanned = with_overlap(documents, benchmark, temp_col, window)
    overlap = col(temp_col)
    if remove == "documents":
        return scanned.filter(~is_contaminated(overlap, min_hit_percent)).drop(temp_col)
    has_match = overlap["n_hit"] > 0
    cleaned = map_texts(
        _cut_spans, "binary", when(has_match, col("text")), overlap["spans"]
    )
    return scanned.withColumn(
        "text", when(has_match, cleaned.cast("string")).otherwise(col("text"))
    ).drop(temp_col)


def _benchmark_parts(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Lazily fetch benchmark items in size-bounded chunks. Always yields at least one chunk."""
    items = benchmark.filter("text != ''").select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += len(text)
    yield chunk


def _scan(
    index: Broadcast, texts: list[bytes], earlier: list[dict] | None = None
) -> list[dict]:
    overlaps = index.value.overlaps(texts)
    return (
        overlaps if earlier is None else list(map(_merge_overlaps, earlier, overlaps))
    )


def _merge_overlaps(left: dict, right: dict) -> dict:
    spans = [(span["start"], span["end"]) for span in left["spans"] + right["spans"]]
    return _build_overlap(
        left["n_words"], {*left["item_ids"], *right["item_ids"]}, spans
    )


def _build_overlap(
    n_words: int, item_ids: set[str | None], occurrences: Iterable[tuple[int, int]]
) -> dict:
    spans: list[dict] = []
    for start, end in sorted(occurrences):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        else:
            spans.append({"start": start, "end": end})
    n_hit = sum(span["end"] - span["start"] for span in spans)
    return {
        "n_words": n_words,
        "n_hit": n_hit,
        "item_ids": sorted(item_ids - {None}),
        "spans": spans,
    }


def _cut_spans(texts: list[bytes], spans_of: list[list[dict]]) -> list[bytes]:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        words = Words([text])
        keep_starts = [0, *(words.ends[span["end"] - 1] for span in spans)]
        keep_ends = [*(words.starts[span["start"]] for span in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))

    return [
        strip_spans(text, spans) if spans else text
        for text, spans in zip(texts, spans_of)
    ]
