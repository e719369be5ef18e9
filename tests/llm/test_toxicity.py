from __future__ import annotations

import zlib

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    insulting,
    prose,
    stored_rows,
    with_working_names,
    write_corpus,
)
from tests.support import assert_same_rows, tuples
from tiffin.llm.dictionaries import DictionaryTrainer
from tiffin.llm.jobs import toxicity_scores
from tiffin.llm.toxicity import drop_toxic, train_toxicity
from tiffin.session import temporary_settings

LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
DOCUMENTS = [
    (doc_id, (insulting if toxic else prose)(doc_id, 20 + doc_id))
    for doc_id, toxic in LABELS
]


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def train(spark, labels=LABELS, **train_options):
    return train_toxicity(
        create_documents_df(spark, DOCUMENTS),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        **train_options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_holdout_precision_and_recall_on_stored_corpus(spark, medium_data):
    labels = dict(stored_rows(medium_data, "labels", "doc_id", "toxic"))
    rows = tuples(toxicity_scores(spark, medium_data))
    assert len(rows) == len(stored_rows(medium_data, "documents", "doc_id"))
    assert all(
        is_holdout == held_out(doc_id) and predicted == (score >= 0.3)
        for doc_id, is_holdout, score, predicted in rows
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, is_holdout, _, predicted in rows
        if is_holdout and doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives >= 4 * false_negatives and true_positives >= 4 * false_positives
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped = [
        (doc_id, 1 - toxic if held_out(doc_id) else toxic) for doc_id, toxic in LABELS
    ]
    data_dirs = (
        write_corpus(tmp_path_factory.mktemp("x"), documents=DOCUMENTS, labels=rows)
        for rows in (LABELS, flipped)
    )
    assert_same_rows(*(toxicity_scores(spark, data_dir) for data_dir in data_dirs))


def test_only_toxic_rows_are_dropped(spark, model):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(900, 40)),
        (None, prose(900, 40)),
        (20, prose(901, 300_000)),
    ]
    toxic = [(None, insulting(902, 30)), (20, insulting(903, 5000).upper())]
    filtered_df = drop_toxic(
        with_working_names(create_documents_df(spark, clean + toxic)), model
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), clean)
    assert_colliding_columns_preserved(filtered_df)


def test_detects_toxicity_at_end_of_long_text(model):
    prefix = prose(904, 20_000)
    clean_score, toxic_score = model.score_texts(
        [prefix.encode(), f"{prefix} {insulting(905, 20_000)}".encode()]
    )
    assert clean_score < 0.3 < toxic_score


def test_model_is_unchanged_with_dirty_labels_and_broadcast_joins_disabled(
    spark, model
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            train(
                spark, [*LABELS, *LABELS[:50], (0, 0), (None, 1), (1, None), (10**9, 1)]
            )
            == model
        )


def test_sample_size_limits_dictionary_size(spark, model):
    assert len(train(spark, sample_documents=1).dictionaries.toxic) < len(
        model.dictionaries.toxic
    )


def test_near_duplicate_toxic_texts_do_not_mark_benign_words_as_toxic():
    clean_texts = [prose(seed, 200).encode() for seed in range(100)]
    near_duplicates = [
        f"a rare but harmless opening, number {i}".encode() for i in range(500)
    ]
    _, savings = (
        DictionaryTrainer(clean_texts, near_duplicates)
        .train()
        .savings([b"rare but harmless"], [2])
    )
    assert savings.tolist() == [[0]]


@pytest.mark.parametrize(
    "documents", [[], [*enumerate(EDGE_CASE_TEXTS)]], ids=["empty", "odd"]
)
def test_predicts_non_toxic_without_labels(spark, tmp_path, documents):
    rows = tuples(toxicity_scores(spark, write_corpus(tmp_path, documents=documents)))
    assert len(rows) == len(documents)
    assert all(0 < score < 0.1 and predicted == 0 for *_, score, predicted in rows)
