"""Test that the separator scan recovers document lengths from token files, regardless of block size."""

import numpy as np
import pytest
from pyspark.sql.functions import substring_index, url_decode

from greenledger.llm import token_counts
from greenledger.llm.token_counts import count_tokens
from tests.support import assert_same_rows

SEPARATOR = 0x0102

# File name -> (document lengths, number of trailing tokens after the last separator).
FILES = {
    "mixed.bin": ([3, 0, 0, 6, 7, 500, 1, 13, 14, 0], 0),
    "copy of it.bin": ([3, 0, 0, 6, 7, 500, 1, 13, 14, 0], 0),
    "nested/cut.bin": ([6, 2], 30),
    "no_separator.bin": ([], 21),
    "only_separators.bin": ([0] * 20, 0),
    "empty.bin": ([], 0),
}


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 7), ("<u4", 1), (">u2", 1000)]
)
def test_round_trip(cluster, tmp_path, monkeypatch, dtype, block_tokens):
    monkeypatch.setattr(token_counts, "BLOCKS_PER_SPAN", 5)
    (tmp_path / "nested").mkdir()
    expected = []
    for name, (lengths, tail_length) in FILES.items():
        ids = []
        for index, length in enumerate(
            [*lengths, tail_length] if tail_length else lengths
        ):
            expected.append(
                (name.rpartition("/")[2], index, len(ids), length, index < len(lengths))
            )
            # Two adjacent copies of this id contain the separator's bytes across the token boundary.
            ids += [0x0201] * length + [SEPARATOR] * (index < len(lengths))
        (tmp_path / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\x02" * bool(tail_length)
        )

    counts = count_tokens(cluster, str(tmp_path), SEPARATOR, dtype, block_tokens)
    assert_same_rows(
        counts.withColumn("file", url_decode(substring_index("file", "/", -1))),
        expected,
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).isEmpty()


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="must fit"):
        count_tokens(spark, str(tmp_path), 70_000)
