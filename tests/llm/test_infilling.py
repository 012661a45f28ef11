"""Tests that fill-in-the-middle matches a regex-based reference, is reversible, and scans shared passages once."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from greenledger.llm.chunking import ChunkCache, UnitIndex, content_defined_chunks
from greenledger.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, get_physical_plan

EDGE_CASE_INFILL_TEXTS = [
    "\n",
    "\n\n\n",
    "a\r\nb\rc d\n",
    "<\nP>\n<S\n>\n<",
    "has <M> in\nit",
    "é😀\n" * 900,
    "x" * 5000,
]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (100 + 10 * i + trial, text)
        for i, text in enumerate(EDGE_CASE_INFILL_TEXTS)
        for trial in range(8)
    ),
    *(
        (1000 + i, generate_text(i, i) + "\n" + generate_text("shared", 400))
        for i in range(60)
    ),
]


def brute_force_infill(doc_id, text, config: InfillingConfig) -> tuple:
    text, separator = text or "", re.escape(config.separator)
    units = re.findall(f"[^{separator}]*{separator}|[^{separator}]+", text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:low])
    middle = "".join(units[low:high])
    suffix = "".join(units[high:])
    p, s, m = config.sentinels
    if draws[3] % 100 < config.suffix_first_percent:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            s + suffix + p + prefix + m + middle,
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        p + prefix + s + suffix + m + middle,
    )


@pytest.mark.parametrize(
    "how",
    [InfillingConfig(), InfillingConfig(60, 20, 1, "😀", ("«pre»", "«suf»", "«mid»"))],
)
def test_splits_match_brute_force_and_are_reversible(spark, how):
    result_df = fill_in_middle(documents(spark, ROWS), how).withColumn(
        "restored", restore_text(how)
    )
    assert_same_rows(
        result_df, [(*brute_force_infill(*row[:2], how), row[1] or "") for row in ROWS]
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    assert fill_in_middle(documents(spark, [])).count() == 0
    assert "Exchange" not in get_physical_plan(
        fill_in_middle(spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"))
    )


@pytest.mark.parametrize(
    "settings",
    [{"separator": "\r\n"}, {"sentinels": ("##", "<S>", "<M>")}, {"sentinels": "aab"}],
)
def test_rejects_irreversible_config(settings):
    with pytest.raises(ValueError):
        InfillingConfig(**settings)


@given(
    st.lists(st.text("ab é\n😀", max_size=300), max_size=5),
    st.sampled_from([0, 2000, 10**6]),
)
def test_unit_offsets_are_correct_for_any_cache_size(texts, cache_bytes):
    cache = ChunkCache("\n", cache_bytes)
    for text, chunks in zip(
        texts,
        content_defined_chunks([text.encode() for text in texts], bits=4),
        strict=True,
    ):
        assert [chunks] == content_defined_chunks([text.encode()], bits=4)
        assert "".join(chunk.decode() for chunk in chunks) == text
        lines, units = re.findall(r"[^\n]*\n|[^\n]+", text), UnitIndex(chunks, cache)
        prefixes = ["".join(lines[:n]) for n in range(len(lines) + 1)]
        assert [units.end_of(n) for n in range(units.count + 1)] == [
            (len(p), len(p.encode())) for p in prefixes
        ]


def test_shared_passage_is_scanned_once_regardless_of_offset():
    texts = [
        (generate_text(i, i) + generate_text("shared", 5000)).encode()
        for i in range(40)
    ]
    large_cache = ChunkCache("\n")
    small_cache = ChunkCache("\n", max_bytes=5000)
    for chunks in content_defined_chunks(texts):
        assert (
            UnitIndex(chunks, large_cache).count == UnitIndex(chunks, small_cache).count
        )
    assert (
        large_cache.scanned_bytes
        < 0.1 * sum(map(len, texts))
        < 0.2 * small_cache.scanned_bytes
    )
