"""Test that splitting long texts into chunks does not change results. All texts are synthetic."""

from __future__ import annotations

import os
import tracemalloc

import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, insulting, prose
from tests.support import tuples
from tiffin.llm import stretches
from tiffin.llm.decontamination import WindowIndex
from tiffin.llm.dictionaries import DictionaryPair, DictionaryTrainer
from tiffin.llm.simhash import simhash
from tiffin.llm.tokens import Encoder, WordEncoder

QUESTION = prose(1, 30)
BENCHMARK = [("1", QUESTION), ("2", "Two, words!"), ("3", "école")]
TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    f"{insulting(2, 300)} {QUESTION} two words {prose(3, 50)} école {QUESTION.upper()}",
    ",".join(f"{QUESTION} {insulting(4, 100)}".split()),
    (" " * 200).join(QUESTION.split()),
    f"{'x' * 500} two{' ' * 500}words",
    " " * 500,
]
ENCODED = [text.encode() for text in TEXTS]


@pytest.fixture(params=[1, 17, 150])
def short_stretches(request, monkeypatch) -> None:
    monkeypatch.setattr(stretches, "STRETCH_BYTES", request.param)


@pytest.fixture(scope="module")
def index() -> WindowIndex:
    return WindowIndex([(item_id, text.encode()) for item_id, text in BENCHMARK], 13)


@pytest.fixture(scope="module")
def dictionaries() -> DictionaryPair:
    return DictionaryTrainer(
        *(
            [make_text(seed, 120).encode() for seed in range(60)]
            for make_text in (prose, insulting)
        )
    ).train()


def test_detects_benchmark_overlaps_across_chunk_boundaries(short_stretches, index):
    actual = [
        (overlap["n_words"], overlap["n_hit"], len(overlap["item_ids"]))
        for overlap in index.overlaps(ENCODED)
    ]
    assert actual == [
        row[1:4] for row in brute_force.overlaps(enumerate(TEXTS), BENCHMARK)
    ]


def test_chunking_preserves_toxicity_windows(
    short_stretches, monkeypatch, dictionaries
):
    chunked = dictionaries.savings(ENCODED, [2, 7])
    monkeypatch.undo()
    unchunked = dictionaries.savings(ENCODED, [2, 7])
    assert unchunked[1].any()
    assert [array.tolist() for array in chunked] == [
        array.tolist() for array in unchunked
    ]


def test_chunking_preserves_token_ids(short_stretches):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert WordEncoder(path, 1).encode(ENCODED) == Encoder(path, 1).encode(ENCODED)


def test_shingles_span_chunk_boundaries(short_stretches, spark):
    documents_df = create_documents_df(spark, enumerate(TEXTS))
    fingerprints = tuples(
        documents_df.select("doc_id", simhash(documents_df.text).alias("fingerprint"))
    )
    assert [bits % 2**64 for _, bits in sorted(fingerprints)] == [
        brute_force.fingerprint(text) for text in TEXTS
    ]


def test_peak_memory_stays_below_input_size_for_long_text(
    monkeypatch, index, dictionaries
):
    monkeypatch.setattr(stretches, "STRETCH_BYTES", 1 << 14)
    text = f"{prose(5, 2000)} ".encode() * 100
    tracemalloc.start()
    try:
        index.overlaps([text])
        dictionaries.savings([text], [2])
        assert tracemalloc.get_traced_memory()[1] < len(text)
    finally:
        tracemalloc.stop()
