"""Parser memory usage does not grow with the number of pages in a batch. All pages are synthetic test data."""

import tracemalloc

import pyarrow as pa
import pytest

from greenledger.operators.html_tables import TableSelector, extract_table
from greenledger.plans.trees import audits, jobs
from tests.odd_rows import make_listing_page
from tests.support import create_df, collect_rows

PAGES = pa.record_batch(
    {
        "id": range(300),
        "html": [make_listing_page(*((n, n, "Dub", 1) for n in range(25)))] * 300,
    }
)
MAX_MEMORY_BYTES = 2_000_000


@pytest.fixture
def parsers(spark, monkeypatch) -> list:
    """Capture the functions passed to `mapInArrow` during the test."""
    df_class, captured = type(spark.range(0)), []
    original_map = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, func, schema: captured.append(func)
        or original_map(df, func, schema),
    )
    return captured


def peak_bytes(parse) -> int:
    tracemalloc.start()
    try:
        assert [
            page_id for batch in parse([PAGES]) for page_id in batch["id"].to_pylist()
        ] == list(range(len(PAGES)))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_trees_clean_parses_pages_with_bounded_memory(spark, empty_dir, parsers):
    jobs.trees_clean(spark, empty_dir)
    assert max(map(peak_bytes, parsers)) < MAX_MEMORY_BYTES


def test_missing_pairs_audit_parses_pages_with_bounded_memory(
    spark, empty_dir, parsers
):
    audits.tree_missing_pairs(spark, empty_dir)
    assert max(map(peak_bytes, parsers)) < MAX_MEMORY_BYTES


def test_long_pages_are_parsed_intact_from_small_batches(spark, monkeypatch):
    session = spark.newSession()
    df_class = type(spark.range(0))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    original_map = df_class.mapInArrow

    def check_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 10_000:
            raise ValueError(f"A batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, func, schema: original_map(
            df, lambda batches: func(map(check_size, batches)), schema
        ),
    )
    prefix = '<table class="t"><tr><td>'
    texts = [
        *("x" * (size - len(prefix)) for size in (1023, 1024, 1025, 2048)),
        "ž€🌳" * 20_000,
        "Dub",
    ]
    pages = create_df(
        session,
        "id long, html string",
        list(enumerate([*(prefix + text for text in texts), "", None])),
    )
    actual = dict(
        collect_rows(extract_table(pages.coalesce(1), TableSelector("t", width=1)))
    )
    assert actual == dict(
        enumerate([*([[{"text": text, "href": None}]] for text in texts), [], []])
    )
