"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so it scales to any number of exact duplicates.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, to_json, xxhash64

from tiffin.llm.batches import map_texts
from tiffin.llm.documents import document_key
from tiffin.llm.hamming import hamming_links
from tiffin.llm.stretches import stretches
from tiffin.operators.components import connected_components
from tiffin.operators.groups import first_per_key
from tiffin.operators.joins import lookup
from tiffin.storage.workspace import materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a BIGINT fingerprint in which each bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A null text, or one with no words, has fingerprint 0.
    """
    return map_texts(partial(_fingerprints, shingle_words), "long", text)


def near_copy_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``document`` key, ``fingerprint`` and ``leader`` (its group's minimum key).

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Texts with no words are linked like any other. Duplicate rows are preserved.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprinted = materialize_as_table(
        documents.select("doc_id", document_key().alias("document"), fingerprint)
    )
    unique_fingerprints = materialize_as_table(
        fingerprinted.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )

    roots = connected_components(hamming_links(unique_fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    components = lookup(unique_fingerprints, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    leaders = components.groupBy("root").agg(F.min("first").alias("leader"))
    return lookup(
        fingerprinted,
        lookup(components, leaders, "root").select("fingerprint", "leader"),
        "fingerprint",
    )


def drop_near_copies(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest doc_id, nulls last.

    Ties are broken by a hash of the text, then by a hash of the other columns.
    """
    leaders = near_copy_groups(documents, shingle_words, max_distance).select(
        col("leader").alias("document")
    )
    keyed = documents.select(document_key().alias("document"), struct("*").alias("row"))
    deduplicated = first_per_key(
        keyed, ["document"], [xxhash64(to_json(col("row").dropFields("text")))]
    )
    return deduplicated.join(leaders.distinct(), "document").select("row.*")


def _fingerprints(shingle_words: int, texts: list[bytes]) -> list[int]:
    return [_compute_fingerprint(text, shingle_words) for text in texts]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(chunk.lower().split() for chunk in stretches(text))
    first_shingle = list(islice(words, shingle_words))
    word_iters = tee(chain(first_shingle, words), len(first_shingle))
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(word_iter, start, None)
                for start, word_iter in enumerate(word_iters)
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
