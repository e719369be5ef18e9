"""Tokenize documents and split them into pieces. Token ids are serialized as little-endian uint32 binary."""

from __future__ import annotations

from functools import partial
from itertools import chain, pairwise
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode
from tokenizers import Tokenizer

from tiffin.llm.batches import broadcast_with_code, map_texts
from tiffin.llm.stretches import by_stretches

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 100
_MAX_TABLE_BYTES = 24 << 20
_WORD_TABLE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})


class Encoder:
    """A tokenizer loaded from a ``tokenizers`` JSON file, which only needs to exist on the driver.

    Appends ``end_id`` to every document and adds no other special tokens.
    """

    def __init__(self, path: str | PathLike[str], end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = _serialize_ids([end_id])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        return [_serialize_ids(encoding.ids) + self._end for encoding in encodings]


class WordEncoder(Encoder):
    """An encoder that gives the same ids several times faster, for tokenizers that split on and discard whitespace.

    Such tokenizers encode each word independently of its context, so ids are looked up in a size-bounded cache.
    When full, the cache evicts its newest entries, since the words seen first tend to be the most frequent.
    """

    def __init__(self, path: str | PathLike[str], end_id: int) -> None:
        super().__init__(path, end_id)
        self._known: list[pa.RecordBatch] = []
        sample = [b" Two  words,\ttwo\nlines. "]
        if self.encode(sample) != super().encode(sample):
            raise ValueError(f"the ids of {path} depend on white space; use Encoder")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        encoded = [[] for _ in texts]
        for indices, chunks in by_stretches(texts):
            for index, ids in zip(indices, self._look_up(chunks)):
                encoded[index].append(ids)
        return [b"".join([*chunks, self._end]) for chunks in encoded]

    def _look_up(self, texts: list[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        cache = pa.Table.from_batches(self._known, _WORD_TABLE_SCHEMA)
        hits = cache.set_column(
            0, "place", pc.index_in(cache["word"], distinct_words)
        ).drop_null()
        miss_indices = np.delete(
            np.arange(len(distinct_words)), hits["place"].to_numpy()
        )
        ids = pa.concat_arrays(
            [*hits["ids"].chunks, self._learn(distinct_words.take(miss_indices))]
        )
        return ids.take(
            np.argsort(np.concatenate([hits["place"].to_numpy(), miss_indices]))
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        word_batches = (
            word_list[start : start + _WORDS_PER_CALL]
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        ids = pa.array(
            list(chain.from_iterable(map(self._tokenize, word_batches))), pa.binary()
        )
        if word_list:
            while sum(batch.nbytes for batch in self._known) > _MAX_TABLE_BYTES:
                self._known.pop()
            self._known.append(pa.record_batch([words, ids], _WORD_TABLE_SCHEMA))
        return ids

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        """Return the token ids of each word, using a single tokenizer call."""
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(" ".join(decoded), add_special_tokens=False)
        ids = _serialize_ids(encoding.ids)
        token_starts = [start for start, _ in encoding.offsets]
        byte_offsets = (
            np.searchsorted(
                token_starts, np.cumsum([0, *(len(word) + 1 for word in decoded)])
            )
            * TOKEN_ID_DTYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]


def token_pieces(documents: DataFrame, encoder: Encoder, max_tokens: int) -> DataFrame:
    """Tokenize documents into (doc_id, piece, start, length, ids) rows, splitting only those over ``max_tokens``.

    ``piece`` is a zero-based index, and ``start`` is the piece's token offset in the document. A null or empty
    text produces one piece containing only the end id. Every row is encoded, regardless of its doc_id.
    """
    encode_fn = partial(
        _encode_and_split,
        broadcast_with_code(documents.sparkSession, encoder),
        max_tokens * TOKEN_ID_DTYPE.itemsize,
    )
    pieces = map_texts(encode_fn, "array<binary>", col("text"))
    encoded = documents.select("doc_id", pieces.alias("pieces"))
    return encoded.select("doc_id", posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        expr(f"octet_length(ids) DIV {TOKEN_ID_DTYPE.itemsize}").alias("length"),
        "ids",
    )


def _serialize_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _encode_and_split(
    encoder: Broadcast, size: int, texts: list[bytes]
) -> list[list[bytes]]:
    return [
        [ids[start : start + size] for start in range(0, len(ids), size)]
        for ids in encoder.value.encode(texts)
    ]
