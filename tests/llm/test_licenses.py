"""Tests for license detection using injected notices and a brute-force reference."""

import random
import re

import pyarrow as pa
import pytest

from greenledger.llm.license_notices import NOTICES
from greenledger.llm.licenses import BAND_ROWS, NoticeIndex, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows

INDEX = NoticeIndex(NOTICES, 0.8, 1e-6)


def detect_licenses(texts, index=INDEX) -> list[set[str]]:
    return [
        {match[0] for match in matches}
        for matches in index.matches(pa.array(texts, pa.string()))
    ]


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("before", [0, 1, 7, 130])
def test_detects_notices_at_any_offset_and_distinguishes_similar_licenses(before):
    cases = [
        (name, notice) for name, variants in NOTICES.items() for notice in variants
    ]
    texts = [
        f"{generate_text(name, before)}\n{notice.upper()} {generate_text(notice, before % 3 * 20)}"
        for name, notice in cases
    ]
    assert detect_licenses(texts) == [{name} for name, _ in cases]


def test_detected_licenses_match_brute_force():
    notices = {
        f"L{size}": [generate_text(size, size)] for size in (3, 12, 30, 55, 104, 400)
    }
    rng, texts = random.Random(3), []
    for (notice,) in notices.values():
        for trial in range(40):
            mutated = replace_random_words(
                notice, trial, rng.randint(0, 1 + len(notice.split()) // 8)
            )
            texts.append(
                f"{generate_text(f'a{trial}', trial * 3)} {mutated} {generate_text(f'b{trial}', 9)}"
            )
    reference_shingles = {name: shingles(notice) for name, (notice,) in notices.items()}
    expected = [
        {
            name
            for name, ref in reference_shingles.items()
            if 5 * len(ref - shingles(text)) <= len(ref)
        }
        for text in texts
    ]
    assert 60 < sum(map(len, expected)) < 200
    assert detect_licenses(texts, NoticeIndex(notices, 0.8, 1e-6)) == expected


@pytest.mark.parametrize(
    ("name", "version", "other"), [("MPL-2.0", "2.0", "1.1"), ("GPL-2.0", " 2", " 1")]
)
def test_unknown_license_version_does_not_match(name, version, other):
    assert not any(
        detect_licenses([notice.replace(version, other) for notice in NOTICES[name]])
    )


def test_lsh_bands_meet_target_false_negative_rate():
    assert all(
        (1 - scale.least_similarity**BAND_ROWS) ** scale.bands <= 1e-6
        for scale in INDEX.scales
    )


def test_matches_do_not_span_documents():
    assert (
        detect_licenses(["all rights", "reserved", None, "rights reserved all"])
        == [set()] * 4
    )


def test_handles_edge_case_rows(spark):
    licensed_text = f"All rights reserved. {LONG_TEXT}\nReleased under the MIT License. All rights reserved."
    result_df = scan_licenses(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (20, licensed_text)])
    )
    expected_row = (
        20,
        ["LicenseRef-All-Rights-Reserved", "MIT"],
        [0, 60_003, 60_008],
        [3, 5, 3],
    )
    assert_same_rows(
        result_df.select("doc_id", "licenses", "matches.first_word", "matches.n_words"),
        [expected_row, *((row[0], [], [], []) for row in EDGE_CASE_DOCUMENTS)],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_notice_shorter_than_shingle_size():
    with pytest.raises(ValueError, match="fewer than 3 words"):
        NoticeIndex({"X": ["two words"]}, 0.8, 1e-6)
