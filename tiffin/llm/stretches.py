"""Process very long texts in chunks.

A text's words, hashes and windows take roughly ten times as much memory as its raw bytes. Chunking keeps worker
memory close to the size of the text itself, without affecting results.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

STRETCH_BYTES = 1 << 20

_WHITESPACE_PATTERN = re.compile(rb"\s")


def stretches(
    text: bytes, separator: re.Pattern[bytes] = _WHITESPACE_PATTERN
) -> Iterator[bytes]:
    """Split a text at the first separator after every STRETCH_BYTES bytes. Always yields at least one chunk."""
    start = 0
    while match := separator.search(text, start + STRETCH_BYTES):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def by_stretches(
    texts: Sequence[bytes], split_fn: Callable[[bytes], Iterator[bytes]] = stretches
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield (text indices, chunks): one batch with every text's first chunk, then one per remaining chunk."""
    chunk_iters = [split_fn(text) for text in texts]
    yield list(range(len(texts))), [next(chunks) for chunks in chunk_iters]
    for index, chunks in enumerate(chunk_iters):
        for chunk in chunks:
            yield [index], [chunk]
