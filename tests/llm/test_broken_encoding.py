"""Tests that jobs tolerate invalid UTF-8, which crawled text can contain because Spark does not validate strings."""

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from greenledger.llm.collocations import CollocationConfig, mine_collocations
from greenledger.llm.infilling import fill_in_middle, restore_text
from greenledger.llm.simhash import simhash_fingerprints
from tests.support import assert_same_rows, create_df, collect_rows

# Deliberately malformed: Latin-1, a truncated multibyte sequence, and unexpected continuation bytes.
INVALID_UTF8_TEXTS = [
    b"caf\xe9 noir\nend",
    b"cut\nshort \xf0\x9f\x98",
    b"\x80\x80 stray\n\xff",
]


@pytest.fixture
def docs(spark):
    rows = [
        (doc_id, INVALID_UTF8_TEXTS[doc_id % len(INVALID_UTF8_TEXTS)])
        for doc_id in range(30)
    ]
    return create_df(spark, "doc_id long, text binary", rows).withColumn(
        "text", col("text").cast("string")
    )


def test_infilling_round_trip_preserves_bytes(docs):
    restored_df = fill_in_middle(docs).select(
        "doc_id", "n", restore_text().cast("binary")
    )
    assert_same_rows(
        restored_df, docs.select("doc_id", lit(2), col("text").cast("binary"))
    )


def test_simhash_hashes_raw_bytes(docs):
    expected = {
        xxhash.xxh64_intdigest(b" ".join(text.split()), 42)
        for text in INVALID_UTF8_TEXTS
    }
    assert {
        simhash % 2**64 for _, simhash in collect_rows(simhash_fingerprints(docs))
    } == expected


def test_collocations_use_replacement_characters(docs):
    result_df = mine_collocations(
        docs.withColumn("lang", lit("fr")), CollocationConfig(min_count=10, max_words=2)
    )
    expected = [
        ("caf\ufffd noir", 10),
        ("short \ufffd", 10),
        ("\ufffd\ufffd stray", 10),
    ]
    assert_same_rows(result_df.select("phrase", "a"), expected)
