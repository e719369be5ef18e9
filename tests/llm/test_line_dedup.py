from __future__ import annotations

import random
import zlib

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    prose,
    run_reference_sql,
    with_working_names,
    write_corpus,
)
from tests.support import assert_same_rows, tuples
from tiffin.llm.jobs import deduplicated_lines
from tiffin.llm.line_dedup import drop_repeated_lines, keep_bitmaps
from tiffin.session import temporary_settings

FOOTER = "All rights reserved"
LINES = [
    FOOTER,
    f" \t{FOOTER.upper()}\r",
    f"{FOOTER} ",
    "",
    "nine long",
    "ten   long",
    "😀" * 9,
    "É" * 10,
    "é" * 10,
]


def shuffled_corpus() -> list[tuple]:
    rng = random.Random(1)
    lines = LINES + [prose(seed, 6) for seed in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 20))) for _ in range(80)),
    ]
    texts += [prose(1, 200_000), prose(1, 300_000)]
    return list(zip(rng.sample(range(-200, 200), len(texts)), texts))


@pytest.mark.parametrize("documents", [shuffled_corpus(), []], ids=["odd", "empty"])
def test_report_matches_brute_force(spark, tmp_path, documents):
    expected = [
        (
            doc_id,
            len(lines),
            len(lines) - len(kept_lines),
            brute_force.sha256("\n".join(kept_lines)),
        )
        for doc_id, lines, kept_lines in brute_force.without_repeated_lines(documents)
    ]
    assert_same_rows(
        deduplicated_lines(spark, write_corpus(tmp_path, documents=documents)), expected
    )


def test_sample_corpus_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        deduplicated_lines(spark, medium_data),
        run_reference_sql(medium_data, "deduplicated_lines"),
    )


def test_deduplicates_across_arrow_batches_with_duplicate_doc_ids(spark, monkeypatch):
    monkeypatch.setattr("tiffin.llm.line_dedup._LINES_SORTED_AT_ONCE", 20)
    duplicate_id_rows = [
        (-500, f"{FOOTER}\n{FOOTER}"),
        (-500, f"x\n{FOOTER}"),
        (500, f"y\n{FOOTER}"),
        (500, f"{FOOTER}\nz"),
    ] * 2
    rows = [
        *shuffled_corpus()[:-2],
        *duplicate_id_rows,
        (None, f"{FOOTER}\nonly without an id"),
        (None, None),
    ]
    expected = [
        (doc_id, text and "\n".join(kept_lines))
        for (doc_id, text), (*_, kept_lines) in zip(
            rows, brute_force.without_repeated_lines(rows)
        )
    ]
    docs_df = with_working_names(create_documents_df(spark, rows))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        deduped_df = drop_repeated_lines(docs_df)
        assert_same_rows(deduped_df.select("doc_id", "text"), expected)
    assert deduped_df.columns == docs_df.columns
    assert_colliding_columns_preserved(deduped_df)


def test_bitmaps_are_compressed_and_omit_unchanged_documents(spark):
    docs_df = create_documents_df(
        spark, [(1, FOOTER), (2, "short\n" * 80_000 + FOOTER)]
    )
    ((doc_id, bitmap),) = tuples(
        keep_bitmaps(docs_df).select("document.doc_id", "keep")
    )
    assert doc_id == 2 and len(bitmap) < 100
    assert zlib.decompress(bitmap) == b"\xff" * 10_000 + b"\x7f"
