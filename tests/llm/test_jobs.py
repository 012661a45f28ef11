"""Tests for the jobs against reference SQL on sample tables, and on synthetic inputs the samples do not cover."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from greenledger.llm import jobs, sql
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.quality_verdicts, sql.BASE_QUALITY_COUNTS),
        (jobs.document_licenses, sql.VERBATIM_LICENSES),
        (jobs.duplicate_classes, sql.DUPLICATE_CLASSES),
        (jobs.source_mix, sql.SOURCE_TARGETS),
        (jobs.page_texts, sql.ARTICLE_ELEMENT_TEXTS),
        (jobs.top_collocations, sql.TOP_COLLOCATIONS),
        (jobs.infilling_manifest, sql.INFILLING_MANIFEST),
    ],
    ids=[
        "quality",
        "licenses",
        "duplicates",
        "mix",
        "pages",
        "collocations",
        "infilling",
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(
                str(Path(sample_dir, f"{table_name}.parquet"))
            ).create_view(table_name)
        expected = pa.table(connection.sql(statement))
    assert_same_rows(job(spark, sample_dir).select(*expected.column_names), expected)


def test_identical_texts_have_identical_fingerprints(spark, sample_dir):
    texts = dict(
        collect_rows(
            pq.read_table(
                Path(sample_dir, "documents.parquet"), columns=["doc_id", "text"]
            )
        )
    )
    fingerprints = dict(collect_rows(jobs.document_fingerprints(spark, sample_dir)))
    assert fingerprints.keys() == texts.keys()
    assert len({(texts[doc_id], fingerprints[doc_id]) for doc_id in texts}) == len(
        set(texts.values())
    )


def test_counts_tokens_per_document(spark, tmp_path):
    (tmp_path / "tokens").mkdir()
    np.array([7, 8, 9, 2, 2, 5], "<u2").tofile(tmp_path / "tokens/part.bin")
    counts_df = jobs.token_file_counts(spark, str(tmp_path)).select(
        "doc_index", "n_tokens", "terminated"
    )
    assert_same_rows(counts_df, [(0, 3, True), (1, 0, True), (2, 1, False)])


def test_groups_messages_into_threads(spark, tmp_path):
    messages = {
        "message_id": [5, 4],
        "sent_at": [1, 2],
        "role": ["user", "bot"],
        "text": ["Ready?", "> Ready?\nYes."],
    }
    pq.write_table(pa.table(messages), tmp_path / "messages.parquet")
    threads_df = jobs.message_threads(spark, str(tmp_path)).select(
        "conversation_id", "position", "text"
    )
    assert_same_rows(threads_df, [(5, 0, "Ready?"), (5, 1, "Yes.")])
