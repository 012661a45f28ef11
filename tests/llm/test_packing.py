"""Test tokenization against the reference tokenizer, and sequence packing with an exact round trip."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from greenledger.llm import tokenizing
from greenledger.llm.jobs import checksummed_pieces
from greenledger.llm.packing import bucket_by_length, split_into_pieces
from greenledger.llm.tokenizing import Vocabulary, tokenize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

FRAGMENTS = [
    *"aZéßÿÀΣİJ.,!'<| \t\n\x0b\x1c\x85\xa0 ̸́̌😀漢7",
    "'s",
    "'LL",
    "<|endoftext|>",
    "Word",
]


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(Vocabulary.word_bpe().path)


@pytest.fixture(scope="module")
def by_word():
    return tokenizing._Encoder(Vocabulary.word_bpe())


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(), st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain, by_word, texts):
    actual = by_word.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(ids_of, actual)) == [
        plain.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_eviction_preserves_encoding(plain, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 40)
    encoder = tokenizing._Encoder(Vocabulary.word_bpe())
    for text in (generate_text(seed, 300) for seed in range(3)):
        assert (
            ids_of(encoder.encode(pa.array([text]))[0].as_py())
            == plain.encode(text).ids
        )
        assert len(encoder._remembered) <= 40


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = Vocabulary.word_bpe().path.replace("word_bpe_49k", "byte_bpe_50k")
    actual = dict(
        collect_rows(
            tokenize(
                documents(spark, [(1, "Two  Words\n"), (2, None)]),
                Vocabulary(path),
                50256,
            )
        )
    )
    assert ids_of(actual[1]) == [
        *Tokenizer.from_file(path).encode("Two  Words\n").ids,
        50256,
    ]
    assert ids_of(actual[2]) == [50256]


def test_pieces_reconstruct_tokenized_documents(spark, plain):
    pieces = (
        bucket_by_length(checksummed_pieces(documents(spark, EDGE_CASE_DOCUMENTS)))
        .toArrow()
        .to_pylist()
    )
    assert sorted(piece["sequence_id"] for piece in pieces) == list(range(len(pieces)))
    tokens_by_doc = defaultdict(Counter)
    for piece in pieces:
        assert piece["length"] == 2 ** piece["bucket"] == len(piece["ids"]) // 4 <= 4096
        assert (piece["offset"], piece["ids_crc32"]) == (0, zlib.crc32(piece["ids"]))
        tokens_by_doc[piece["doc_id"], piece["doc_tokens"]].update(
            enumerate(ids_of(piece["ids"]), piece["start"])
        )

    expected = defaultdict(Counter)
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        ids = [*plain.encode(text or "").ids, 2]
        expected[doc_id, len(ids)].update(enumerate(ids))
    assert tokens_by_doc == expected


def test_splits_documents_into_power_of_two_lengths(spark):
    tokenized = create_df(
        spark,
        "doc_id long, ids binary",
        [(1, bytes(4 * 21)), (2, bytes(4 * 8)), (3, b""), (4, None)],
    )
    pieces = split_into_pieces(tokenized, max_length=8).select(
        "doc_id", "start", "length"
    )
    assert_same_rows(pieces, [(1, 0, 8), (1, 8, 8), (1, 16, 4), (1, 20, 1), (2, 0, 8)])
    with pytest.raises(ValueError, match="power of two"):
        split_into_pieces(tokenized, max_length=12)


def test_buckets_are_contiguous_and_batches_full_regardless_of_partitioning(
    spark, cluster
):
    def collect_sequences(session, num_partitions: int) -> list[tuple]:
        pieces = session.range(0, 300, 1, num_partitions).selectExpr(
            "id doc_id", "0L start", "1L << int(id % 3) length"
        )
        pieces = add_conflicting_columns(
            pieces.selectExpr("*", "length AS doc_tokens", "'old' AS sequence_id")
        )
        return sorted(
            collect_rows(
                bucket_by_length(pieces, 16).select(
                    "sequence_id", "length", "batch", "doc_id"
                )
            )
        )

    rows = collect_sequences(spark, 1)
    assert [row[1:3] for row in rows] == [
        (length, i * length // 16) for length in (1, 2, 4) for i in range(100)
    ]
    assert rows == collect_sequences(cluster, 7)


def test_empty_input_returns_no_rows(spark):
    assert bucket_by_length(checksummed_pieces(documents(spark, []))).isEmpty()
