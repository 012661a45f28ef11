"""Test that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from greenledger.llm.jobs import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import create_df, collect_rows

CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 150), f"source{doc_id % 4}")
    for doc_id in range(100, 160)
]
LOW_QUALITY_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 80).replace(" ", "$$$ "), "source0")
    for doc_id in range(200, 220)
]
DUPLICATE_DOCUMENTS = [
    (300, CLEAN_DOCUMENTS[0][1], "source1"),
    (301, replace_random_words(CLEAN_DOCUMENTS[1][1], 1, 2), "source2"),
]


def write_corpus(spark, corpus_dir, rows) -> str:
    labels = [
        (row[0], int(row in CLEAN_DOCUMENTS))
        for row in rows
        if row in CLEAN_DOCUMENTS or row in LOW_QUALITY_DOCUMENTS
    ][::2]
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_applies_each_stage_in_order(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCUMENTS
        + LOW_QUALITY_DOCUMENTS
        + DUPLICATE_DOCUMENTS
        + EDGE_CASE_DOCUMENTS,
    )
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(session, docs, sf_dir):
            assert docs.dtypes == read_table(spark, corpus_dir, "documents").dtypes
            stage_inputs.append(
                Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
            )
            return stage(session, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sequences = corpus_pipeline.run(spark, corpus_dir)
    _, filtered, deduplicated, mixed = stage_inputs
    assert filtered == Counter(
        [row[0] for row in CLEAN_DOCUMENTS + DUPLICATE_DOCUMENTS]
        + [5, 10, 10, None, -11]
    )
    assert deduplicated == Counter(
        [row[0] for row in CLEAN_DOCUMENTS] + [5, 10, None, -11]
    )
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 2
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_rows(
                sequences.filter("start = 0").select("doc_id")
            )
        )
        == mixed
    )


def test_downstream_stages_run_when_all_documents_are_filtered_out(spark, tmp_path):
    sequences = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_DOCUMENTS[:4])
    )
    assert sequences.isEmpty() and {"sequence_id", "ids"} <= set(sequences.columns)
