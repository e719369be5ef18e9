from __future__ import annotations

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    prose,
    stored_rows,
    with_working_names,
    write_corpus,
)
from tests.support import assert_same_rows, get_executed_plan, tuples
from tiffin.llm.decontamination import WindowIndex, decontaminate, with_overlap
from tiffin.llm.jobs import benchmark_overlap

QUESTION = prose(1, 30)
BENCHMARK = [
    (2, QUESTION),
    (10, QUESTION.upper()),
    (10, prose(2, 13)),
    (3, "Two, words!"),
    (4, "école"),
    (None, prose(3, 20)),
    (5, None),
    (6, " ... "),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION.replace(" ", " -- "),
    f"{prose(4, 247)} {prose(2, 13)}",
    f"{prose(4, 248)} {prose(2, 13)}",
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[12:]),
    f"{prose(3, 20)} two words two words",
    f"{prose(5, 250_000)} {QUESTION}",
]
DOCUMENTS = [*enumerate(TEXTS), (None, QUESTION), (10, TEXTS[10])]


@pytest.fixture
def benchmark_items(spark):
    return create_documents_df(spark, BENCHMARK).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "documents, items",
    [(DOCUMENTS, BENCHMARK), (DOCUMENTS[:12], []), ([], BENCHMARK)],
    ids=["odd", "no items", "empty"],
)
def test_report_matches_brute_force(spark, tmp_path, documents, items):
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=items)
    assert_same_rows(
        benchmark_overlap(spark, data_dir), brute_force.overlaps(documents, items)
    )


def test_sample_corpus_matches_brute_force_without_shuffle(spark, medium_data):
    expected = brute_force.overlaps(
        stored_rows(medium_data, "documents", "doc_id", "text"),
        stored_rows(medium_data, "benchmark", "item_id", "text"),
    )
    report_df = benchmark_overlap(spark, medium_data)
    assert any(row[-1] for row in expected)
    assert_same_rows(report_df, expected)
    assert "Exchange" not in get_executed_plan(report_df)


def test_chunked_benchmark_matches_single_broadcast(spark, benchmark_items):
    docs_df = create_documents_df(spark, DOCUMENTS[:16])
    single_df, chunked_df = (
        with_overlap(docs_df, benchmark_items, max_indexed_bytes=size)
        for size in (10**6, 200)
    )
    assert dict(tuples(chunked_df.drop("text"))) == dict(tuples(single_df.drop("text")))


def test_hash_collision_is_not_counted_as_match():
    index = WindowIndex([("1", b"samehead0sametail")], window=13)
    assert [
        overlap["n_hit"]
        for overlap in index.overlaps([b"samehead1sametail", b"SameHead0SameTail"])
    ] == [0, 1]


def test_drops_documents_with_at_least_five_percent_overlap(spark, benchmark_items):
    docs_df = with_working_names(
        create_documents_df(
            spark, [(0, None), (0, None), (11, TEXTS[11]), (12, TEXTS[12])]
        )
    )
    clean_df = decontaminate(docs_df, benchmark_items)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(0, None), (0, None), (12, TEXTS[12])]
    )
    assert_colliding_columns_preserved(clean_df)


def test_span_removal_preserves_surrounding_text(spark, benchmark_items):
    docs_df = create_documents_df(
        spark,
        [
            (1, f"Ünï 😀: «( {QUESTION.upper()}). Then TWO-words; end"),
            (2, None),
            (3, "Clean."),
        ],
    )
    clean_df = decontaminate(docs_df, benchmark_items, remove="spans")
    assert_same_rows(
        clean_df, [(1, "Ünï 😀: «( ). Then ; end"), (2, None), (3, "Clean.")]
    )
