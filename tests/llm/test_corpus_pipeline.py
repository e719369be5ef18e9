from __future__ import annotations

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    insulting,
    prose,
    with_working_names,
    write_corpus,
)
from tests.support import assert_same_rows, tuples
from tiffin.llm.jobs import read_corpus_table

FOOTER = "Subscribe to our newsletter"
QUESTION = prose(5000, 40)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    texts = {
        doc_id: (insulting if toxic else prose)(doc_id, 120) for doc_id, toxic in labels
    }
    texts |= {
        300: insulting(300, 200),
        301: f"{prose(301, 60)}\n{FOOTER}",
        302: f"{FOOTER}\n{prose(302, 60)}",
    }
    texts |= {
        303: prose(1, 120, per_line=7),
        304: f"{prose(304, 60)} {QUESTION}",
        305: f"{prose(305, 2400)} {QUESTION}",
    }
    rows = [
        (doc_id, text, "xx", "somewhere", len(text)) for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, QUESTION)]
    )

    docs_df = input_df = with_working_names(
        read_corpus_table(spark, data_dir, "documents")
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs[name] = dict(
            tuples(pq.read_table(tmp_path / name, columns=["doc_id", "text"]))
        )
    non_toxic, line_deduped, near_deduped, decontaminated = stage_outputs.values()

    assert texts.keys() - non_toxic.keys() == {300, *range(0, 200, 5)}
    assert line_deduped == {
        doc_id: "\n".join(kept_lines)
        for doc_id, _, kept_lines in brute_force.without_repeated_lines(
            non_toxic.items()
        )
    }
    assert FOOTER in line_deduped[301] and FOOTER not in line_deduped[302]
    assert line_deduped.keys() - near_deduped.keys() == {303}
    assert near_deduped.keys() - decontaminated.keys() == {304}
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    assert_colliding_columns_preserved(docs_df)
    assert_same_rows(
        corpus_pipeline.pack(spark, docs_df, data_dir)
        .filter("piece = 0")
        .select("doc_id"),
        zip(decontaminated),
    )


def test_toxicity_filter_classifies_new_batch_by_text_not_existing_labels(
    spark, tmp_path
):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    training_docs = [
        (doc_id, (insulting if toxic else prose)(doc_id, 120))
        for doc_id, toxic in labels
    ]
    data_dir = write_corpus(tmp_path, documents=training_docs, labels=labels)
    batch = [
        (0, prose(900, 200)),
        (1, insulting(300, 200)),
        (1000, prose(901, 200)),
        (1001, insulting(300, 200)),
    ]
    non_toxic_df = corpus_pipeline.remove_toxic(
        spark, spark.createDataFrame(batch, "doc_id long, text string"), data_dir
    )
    assert_same_rows(non_toxic_df.select("doc_id"), zip([0, 1000]))


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1, 100_000)),
        (None, None),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, labels=[(0, 1), (None, None)])
    )
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"), zip([0, 4, 5, 6, 7, 8, 9, None])
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
