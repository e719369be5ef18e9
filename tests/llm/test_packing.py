from __future__ import annotations

import os
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    prose,
    stored_rows,
    with_working_names,
    write_corpus,
)
from tests.support import assert_same_rows, tuples
from tiffin.llm import packing, tokens
from tiffin.llm.jobs import load_default_encoder, packed_pieces
from tiffin.llm.packing import assemble_sequences, pack_documents, pack_pieces

DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "a " * 4095),
    (21, "a " * 4096),
    (None, prose(1, 200_000)),
    (4, "One"),
]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_pieces(documents, capacity: int) -> list[tuple]:
    """Tokenize and split the documents, returning rows of (doc_id, piece, start, length, ids)."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = []
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            rows.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(piece),
                    struct.pack(f"<{len(piece)}I", *piece),
                )
            )
    return rows


def count_sound_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        tuples(packed_df.selectExpr("sequence_id", "offset", "nvl(length, 0)"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


def create_pieces_df(spark, lengths):
    return spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        "doc_id long, piece int, length long",
    )


@pytest.mark.parametrize("corpus", ["odd", "empty", "stored"])
def test_pieces_match_tokenizer_and_have_valid_offsets(
    spark, tmp_path, small_data, corpus
):
    documents = {
        "odd": DOCUMENTS,
        "empty": [],
        "stored": stored_rows(small_data, "documents", "doc_id", "text"),
    }[corpus]
    packed_df = packed_pieces(spark, write_corpus(tmp_path, documents=documents))
    expected = [(*row[:4], zlib.crc32(row[4])) for row in plain_pieces(documents, 4096)]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_sound_sequences(packed_df, 4096)
        < sum(row[3] for row in expected) / 4096 + 2
    )


def test_pieces_round_trip_through_assembled_sequences(spark):
    documents = [(doc_id, prose(doc_id, doc_id)) for doc_id in range(60)]
    packed_df = pack_documents(
        with_working_names(create_documents_df(spark, documents)),
        load_default_encoder(),
        capacity=64,
    )
    unpacked = [
        (
            piece["doc_id"],
            piece["piece"],
            ids[4 * piece["offset"] :][: 4 * piece["length"]],
        )
        for ids, pieces in tuples(assemble_sequences(packed_df).select("ids", "pieces"))
        for piece in pieces
    ]
    assert_same_rows(
        unpacked,
        [
            (doc_id, piece, ids)
            for doc_id, piece, *_, ids in plain_pieces(documents, 64)
        ],
    )


def test_single_partition_matches_best_fit_decreasing(spark):
    rng, bins = random.Random(1), []
    lengths = [rng.randint(15, 70) for _ in range(500)]
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in bins if load + length <= 100), default=0)
        if best_fit_load:
            bins.remove(best_fit_load)
        bins.append(best_fit_load + length)
    packed_df = pack_pieces(
        create_pieces_df(spark, lengths), partitions=1, capacity=100
    )
    assert sorted(
        load for _, load in tuples(packed_df.groupBy("sequence_id").sum("length"))
    ) == sorted(bins)


def test_tree_merge_combines_underfilled_bins(spark):
    pieces_df = with_working_names(
        create_pieces_df(spark, [2] * 40 + [0, None]).selectExpr("*", "'old' AS offset")
    )
    packed_df = pack_pieces(pieces_df, partitions=8, capacity=100, fan_in=2)
    assert count_sound_sequences(packed_df, 100) == 1
    assert packed_df.count() == 42
    assert_colliding_columns_preserved(packed_df)


def test_packing_is_efficient_and_independent_of_input_partitioning(spark):
    rng = random.Random(2)
    lengths = [min(512, int(rng.expovariate(1 / 130)) + 1) for _ in range(12_000)]
    first_df, second_df = (
        pack_pieces(
            create_pieces_df(spark, lengths).repartition(n), 6, capacity=512, fan_in=3
        )
        for n in (1, 5)
    )
    assert count_sound_sequences(first_df, 512) < 1.003 * sum(lengths) / 512
    assert_same_rows(first_df, second_df)


def test_merging_only_least_filled_bins_preserves_sequence_count(spark, monkeypatch):
    rng = random.Random(3)
    lengths = [rng.randint(80, 95) for _ in range(400)] + [60, 65, 70] + [40, 35, 30]
    pieces_df = create_pieces_df(spark, lengths)
    unmerged_count = count_sound_sequences(
        pack_pieces(pieces_df, 4, capacity=100, nearly_full=0, fan_in=2), 100
    )
    full_merge_count = count_sound_sequences(
        pack_pieces(pieces_df, 4, capacity=100, fan_in=2), 100
    )
    monkeypatch.setattr(packing, "_MIN_BINS_HANDED_UP", 1)
    assert (
        count_sound_sequences(pack_pieces(pieces_df, 4, capacity=100, fan_in=2), 100)
        == full_merge_count
        < unmerged_count
    )


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(create_pieces_df(spark, [101]), partitions=1, capacity=100)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_TABLE_BYTES", 500)
    word_encoder = tokens.WordEncoder(get_tokenizer_path(), 1)
    base_encoder = tokens.Encoder(get_tokenizer_path(), 1)
    for texts in (
        [prose(seed, 50).encode(), b"broken \xff\xc3 bytes"] for seed in range(5)
    ):
        assert word_encoder.encode(texts) == base_encoder.encode(texts)


def test_word_encoder_matches_base_encoder_when_normalization_changes_length():
    spaces = " \t\n\x0b\x1c\x85\xa0\u2000\u3000"
    marks = "\u0301\u0323\u0344\u0307\u200d\ufeff"
    alphabet = [
        *"ae's1.\x00İẞΣé😀\u1100\u1161\u11a8\u0958\ufb2c\u212b\U0001d160",
        *spaces,
        *marks,
        "<|endoftext|>",
    ]
    word_encoder = tokens.WordEncoder(get_tokenizer_path(), 1)
    base_encoder = tokens.Encoder(get_tokenizer_path(), 1)
    rng = random.Random(4)
    for _ in range(40):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 12))).encode()
            for _ in range(50)
        ]
        assert word_encoder.encode(texts) == base_encoder.encode(texts)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        tokens.WordEncoder(get_tokenizer_path("byte_bpe_50k.json"), 1)
