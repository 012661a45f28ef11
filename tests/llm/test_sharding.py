"""Test shard assignment against a reference extendible hash table that splits buckets recursively."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from greenledger.llm import sharding
from greenledger.llm.jobs import document_shards, read_table
from greenledger.llm.sharding import assign_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, get_physical_plan, collect_rows

LIMIT = 2000
SIZES = random.Random(4).choices([0, 10, 100, 1100], [5, 20, 5, 1], k=900)
ROWS = [(100 + i, "é" * (size // 2)) for i, size in enumerate(SIZES)]


def split_recursively(entries: list[tuple], shard_id: int = 1) -> list[tuple]:
    depth = shard_id.bit_length() - 1
    total_bytes = sum(size for _, size, _ in entries)
    if total_bytes <= LIMIT or len({row_hash for *_, row_hash in entries}) == 1:
        return [
            (
                doc_id,
                size,
                shard_id,
                depth,
                total_bytes,
                len(entries),
                total_bytes > LIMIT,
            )
            for doc_id, size, _ in entries
        ]
    children = (
        [entry for entry in entries if entry[2] >> (63 - depth) & 1 == bit]
        for bit in (0, 1)
    )
    return [
        row
        for bit, child in enumerate(children)
        for row in split_recursively(child, 2 * shard_id + bit)
    ]


@pytest.mark.parametrize(
    "rows",
    [ROWS, [*EDGE_CASE_DOCUMENTS, *[(7, "copy")] * 600, (8, "x" * LIMIT)]],
    ids=["deep", "odd"],
)
def test_only_oversized_buckets_are_split(cluster, monkeypatch, rows):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", 3)
    docs = documents(cluster, rows)
    hashed_rows = collect_rows(
        docs.select("doc_id", "text", xxhash64("doc_id", "text"))
    )
    assigned = assign_shards(docs, LIMIT)
    assert_same_rows(
        assigned.select(
            "doc_id",
            "n_bytes",
            "shard_id",
            "depth",
            "shard_bytes",
            "shard_docs",
            "oversized",
        ),
        split_recursively(
            [
                (doc_id, len((text or "").encode()), row_hash)
                for doc_id, text, row_hash in hashed_rows
            ]
        ),
    )
    assert assigned.columns[: len(docs.columns)] == docs.columns
    assert not re.search("Python|InArrow", get_physical_plan(assigned))


def test_adding_documents_only_moves_rows_to_descendant_shards(spark):
    before, after = (
        dict(
            collect_rows(
                assign_shards(documents(spark, rows), 4 * LIMIT).select(
                    "doc_id", "shard_id"
                )
            )
        )
        for rows in (ROWS[:400], ROWS)
    )
    assert len(set(after.values())) > len(set(before.values())) > 1
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )


def test_written_shards_contain_each_document_once_and_respect_max_bytes(
    spark, sample_dir, tmp_path
):
    manifest = document_shards(spark, sample_dir, str(tmp_path), max_bytes=400_000)
    shards = [
        pq.read_table(file, columns=["doc_id", "text"])
        for file in tmp_path.glob("shards/shard_id=*/*.parquet")
    ]
    assert len(shards) == manifest.select("shard_id").distinct().count() > 4
    assert all(
        sum(len(text.encode()) for _, text in collect_rows(shard)) <= 400_000
        for shard in shards
    )
    written_rows = [row for shard in shards for row in collect_rows(shard)]
    assert_same_rows(
        written_rows,
        read_table(spark, sample_dir, "documents").select("doc_id", "text"),
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, [])).isEmpty()


def test_hot_key_is_split_across_shards_to_respect_max_bytes(spark):
    rows = [(0 if i % 3 == 0 else i, f"text {i:05}") for i in range(900)]
    assigned = collect_rows(
        assign_shards(documents(spark, rows), max_bytes=400).select(
            "shard_bytes", "oversized"
        )
    )
    assert len(assigned) == len(rows)
    assert all(size <= 400 and not oversized for size, oversized in assigned)
