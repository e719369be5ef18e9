"""Vectorised tokenisation and hashing of normalised words, without allocating a Python object per word.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

from tiffin.llm.hashing import mix64
from tiffin.llm.stretches import stretches

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_WORD_SEPARATOR_PATTERN = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words:
    """The words of a batch of UTF-8 texts, indexed consecutively across the batch.

    ``folded`` holds the lowercased texts joined by spaces, with every non-word byte replaced by a space.
    Word ``i`` is ``folded[starts[i]:ends[i]]``, and text ``t`` has the words from ``first[t]`` to ``first[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.folded = b" ".join([*texts, b" " * 8]).translate(_NORMALISATION_TABLE)
        is_word_byte = np.frombuffer(self.folded, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.first)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def beginnings(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Hash each word from its length and its first and last eight bytes."""
        lengths = self.ends - self.starts
        sizes = np.minimum(lengths, 8)
        return mix64(
            mix64(self._load(self.starts, sizes))
            + self._load(self.ends - sizes, sizes)
            + lengths.view(np.uint64)
        )

    def _load(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(
            len(self.folded) - 7, "<u8", self.folded, strides=(1,)
        )
        return uint64_windows[offsets] & _LOW_BYTE_MASKS[sizes]


def word_stretches(text: bytes, step: int = 1, shared: int = 0) -> Iterator[bytes]:
    """Split a text into chunks that start at a multiple of ``step`` words and overlap by ``shared`` words."""
    chunks = stretches(text, _WORD_SEPARATOR_PATTERN)
    pending = next(chunks)
    for chunk in chunks:
        words = pending.translate(_NORMALISATION_TABLE).split()
        if num_consumed := max(len(words) - shared, 0) // step * step:
            yield b" ".join(words[: num_consumed + shared])
        pending = b" ".join([*words[num_consumed:], chunk])
    yield pending
