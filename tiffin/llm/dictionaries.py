"""Compression-based text features: the bytes saved by one class's Zstandard dictionary relative to the other's.

This differs from compression for storage in two ways. First, Zstandard's built-in trainer selects frequent
content, which is the same in both classes, so each dictionary here holds what is frequent in its own class and
rare in the other. Second, texts are encoded as fixed-width word and stem codes, because on raw text the
compressor also matches substrings that a discriminative word shares with benign ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard

from tiffin.llm.hashing import mix64
from tiffin.llm.stretches import by_stretches
from tiffin.llm.words import Words, word_stretches

NUM_FOLDS = 8
WINDOW_WORDS = 12

_STEM_BYTES = 5
_MAX_ENTRIES = 4096
_MIN_LOG_LIKELIHOOD = 10.0
_MIN_RATE_RATIO = 20.0
# Zero padding makes every window compressible. A window stored uncompressed would hide dictionary matches.
_LEAD, _TRAIL = 4, 2
# The fast strategy with a target length disables literal compression, so each matched code saves a similar amount.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 6,
    "hash_log": 17,
    "window_log": 17,
}


@dataclass(frozen=True)
class DictionaryPair:
    """Raw-content Zstandard dictionaries for the ordinary and toxic classes."""

    ordinary: bytes
    toxic: bytes

    def savings(
        self, texts: Sequence[bytes], thresholds: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and, per threshold, the total savings of its windows that meet it.

        A window's savings are its compressed size with the ordinary dictionary minus its size with the toxic one.
        """
        word_counts = np.zeros(len(texts), np.int64)
        totals = np.zeros((len(texts), len(thresholds)))
        for text_indices, chunks in by_stretches(
            texts, partial(word_stretches, step=WINDOW_WORDS)
        ):
            words = Words(chunks)
            windows, chunk_indices = _windows(words)
            savings = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
                windows, self.toxic
            )
            word_counts[text_indices] += words.counts
            for i, threshold in enumerate(thresholds):
                totals[text_indices, i] += np.bincount(
                    chunk_indices, savings * (savings >= threshold), len(chunks)
                )
        return word_counts, totals


class DictionaryTrainer:
    """Counts codes once per class, then builds dictionaries from all folds or with one fold held out."""

    def __init__(self, ordinary: Sequence[bytes], toxic: Sequence[bytes]) -> None:
        samples = [_distinct_uses(texts) for texts in (ordinary, toxic)]
        codes, totals = np.unique(
            np.concatenate([sample_codes for sample_codes, _ in samples]),
            return_counts=True,
        )
        self._codes = codes[totals > 1]
        self._counts = np.stack([self._count_by_fold(*sample) for sample in samples])
        self._sizes = np.stack(
            [np.bincount(folds, minlength=NUM_FOLDS) for _, folds in samples]
        )

    def train(self, without_fold: int | None = None) -> DictionaryPair:
        fold_mask = np.arange(NUM_FOLDS) != without_fold
        ordinary, toxic = self._counts[:, fold_mask].sum(axis=1)
        class_sizes = self._sizes[:, fold_mask].sum(axis=1) + 1
        ordinary_prior, toxic_prior = class_sizes / class_sizes.sum()
        return DictionaryPair(
            self._content(ordinary, toxic, ordinary_prior),
            self._content(toxic, ordinary, toxic_prior),
        )

    def _count_by_fold(self, codes: np.ndarray, folds: np.ndarray) -> np.ndarray:
        fold_codes = (np.sort(codes[folds == fold]) for fold in range(NUM_FOLDS))
        return np.stack(
            [
                arr.searchsorted(self._codes, "right") - arr.searchsorted(self._codes)
                for arr in fold_codes
            ]
        )

    def _content(self, target: np.ndarray, other: np.ndarray, prior: float) -> bytes:
        """Build a dictionary of the codes that are far more frequent in the target class than its ``prior`` implies."""
        total = target + other
        candidates = np.flatnonzero(
            target * (1 - prior) > _MIN_RATE_RATIO * other * prior
        )
        target = target[candidates]
        other = other[candidates]
        total = total[candidates]
        scores = target * np.log(target / (total * prior)) + other * np.log(
            np.maximum(other, 1) / (total * (1 - prior))
        )
        top_indices = np.argsort(scores, kind="stable")[-_MAX_ENTRIES:]
        entries = self._codes[
            candidates[top_indices[scores[top_indices] >= _MIN_LOG_LIKELIHOOD]]
        ]
        return b"\xff" * 8 + entries.astype("<u8").tobytes() + b"\xff" * 16


def assign_fold(text: bytes) -> int:
    """Assign a fold by content hash, so that duplicate texts cannot leak between training and evaluation."""
    return zlib.crc32(text) % NUM_FOLDS


def _codes(words: Words) -> np.ndarray:
    return np.column_stack([mix64(words.beginnings(_STEM_BYTES)), words.hashes()])


def _distinct_uses(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word codes and their folds, deduplicated by surrounding trigram so that a copied passage counts once."""
    words = Words(texts)
    codes = _codes(words)
    hashes = codes[:, -1]
    _, unique_indices = np.unique(
        mix64(mix64(np.roll(hashes, 1)) + hashes) + np.roll(hashes, -1),
        return_index=True,
    )
    folds = np.repeat(
        np.array([assign_fold(text) for text in texts], np.int8), words.counts
    )
    return codes[unique_indices].ravel(), np.repeat(
        folds[unique_indices], codes.shape[1]
    )


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return one zero-padded row of codes per window, and the text index of each row."""
    codes = _codes(words)
    window_counts = -(-words.counts // WINDOW_WORDS)
    offsets = (np.cumsum(window_counts) - window_counts) * WINDOW_WORDS
    padded_codes = np.zeros((window_counts.sum() * WINDOW_WORDS, codes.shape[1]), "<u8")
    padded_codes[
        np.arange(len(codes)) + np.repeat(offsets - words.first[:-1], words.counts)
    ] = codes
    windows = np.pad(
        padded_codes.reshape(-1, WINDOW_WORDS * codes.shape[1]),
        [(0, 0), (_LEAD, _TRAIL)],
    )
    return windows, np.repeat(np.arange(len(window_counts)), window_counts)


def _compressed_sizes(windows: np.ndarray, dict_content: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    rows = windows.view(f"V{windows.shape[1] * windows.itemsize}").ravel().tolist()
    return np.fromiter(map(len, map(compress, rows)), np.int64, len(rows))
