"""License notice detection: MinHash LSH over sliding windows, followed by an exact shingle containment check.

A notice is much shorter than the surrounding text, so texts are compared in windows of about the notice's size.
Windows are three strides long and one stride apart, so every span of two strides is fully contained in a window.
This gives a lower bound on the Jaccard similarity of a notice and its window, which determines the number of bands.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, col
from pyspark.sql.pandas.types import from_arrow_type

from greenledger.llm.batches import Words, band_keys, slice_batches_by_bytes, splitmix64
from greenledger.llm.license_notices import NOTICES
from greenledger.operators.arrays import (
    map_batches,
    sizes_to_offsets,
    positions_within_runs,
)

SHINGLE_WORDS = 3
BAND_ROWS = 2
# Maximum factor by which inserted words may lengthen a notice.
MAX_STRETCH = 1.25
# The notice index is broadcast to every executor, so the total length of the notices is capped.
MAX_NOTICE_CHARS = 20_000_000

_VERSION = re.compile(r"\d+(?:\.\d+)+$")
_WINDOWS_PER_BATCH = 1024
_PREFILTER_BITS = 22
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, the sorted `licenses` declared anywhere in its text, and their `matches`.

    A notice matches when one window contains at least `min_containment` of its shingles; the LSH false negative rate
    for such a window is at most `miss_rate`. If the license name ends in a version, as in "MPL-2.0", the version's
    shingles must be present. Case and punctuation are ignored, and `first_word` and `n_words` count alphanumeric runs.
    Overlapping matches are ranked by shingles found minus shingles missing, with ties broken by name.

    Null or empty texts have no matches, and texts are never truncated. Duplicate rows are preserved, empty input gives
    an empty result, and other columns are dropped. No shuffle is needed.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        NoticeIndex(notices, min_containment, miss_rate)
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text"):
            matches = pa.array(index.value.matches(batch["text"]), _MATCHES_TYPE)
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    input_df = docs.select(
        col(key).alias("doc_id"), col(text).cast("string").alias("text")
    )
    scanned = map_batches(
        input_df,
        scan,
        input_df.select("doc_id").schema.add("matches", from_arrow_type(_MATCHES_TYPE)),
    )
    return scanned.select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


class _Notice(NamedTuple):
    license: str
    shingles: frozenset[tuple[str, ...]]
    needed: int
    version: frozenset[tuple[str, ...]]
    hashes: np.ndarray


class _NoticeMatch(NamedTuple):
    """A verified match. Fields are ordered so that the best match sorts first."""

    penalty: int
    license: str
    places: tuple[int, ...]
    containment: float


class NoticeIndex:
    """An LSH index of license notices, with one band table per window size."""

    def __init__(
        self,
        notices: Mapping[str, Sequence[str]],
        min_containment: float,
        miss_rate: float,
    ):
        entries = [
            (name, text) for name, variants in notices.items() for text in variants
        ]
        if not (0 < min_containment <= 1 and 0 < miss_rate < 1):
            raise ValueError("min_containment and miss_rate must lie between 0 and 1")
        if sum(len(text) for _, text in entries) > MAX_NOTICE_CHARS:
            raise ValueError(
                f"The notices have more than {MAX_NOTICE_CHARS} characters; scan for them in parts"
            )

        by_stride = defaultdict(list)
        self._in_a_notice = np.zeros(1 << _PREFILTER_BITS, bool)
        for name, text in entries:
            words, hashes = _hash_shingles(pa.array([text]))
            n_shingles = len(hashes) - SHINGLE_WORDS + 1
            if n_shingles < 1:
                raise ValueError(
                    f"A notice of {name} has fewer than {SHINGLE_WORDS} words"
                )
            shingles = frozenset(_shingles(words, 0, len(hashes)))
            min_overlap = math.ceil(Fraction(str(min_containment)) * len(shingles))
            stride = 1 << (math.ceil(MAX_STRETCH * n_shingles / 2) - 1).bit_length()
            version_parts = "".join(_VERSION.findall(name)).split(".")
            version_shingles = frozenset(
                shingle for shingle in shingles if shingle[-1] in version_parts
            )
            by_stride[stride].append(
                _Notice(
                    name, shingles, min_overlap, version_shingles, hashes[:n_shingles]
                )
            )
            self._in_a_notice[hashes[:n_shingles] >> (32 - _PREFILTER_BITS)] = True
        self.scales = [
            _BandTable(stride, group, miss_rate) for stride, group in by_stride.items()
        ]

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the matches for each text, ordered by position."""
        words, hashes = _hash_shingles(texts)
        cumulative_hits = sizes_to_offsets(
            self._in_a_notice[hashes >> (32 - _PREFILTER_BITS)]
        )
        by_text = defaultdict(set)
        for band_table in self.scales:
            for text_idx, start, notice in band_table.candidates(
                hashes, words.offsets, cumulative_hits
            ):
                end = min(
                    start + band_table.width + SHINGLE_WORDS - 1,
                    words.offsets[text_idx + 1],
                )
                window = enumerate(
                    _shingles(words, start, end), start - words.offsets[text_idx]
                )
                shared = {
                    position: shingle
                    for position, shingle in window
                    if shingle in notice.shingles
                }
                if (
                    overlap := len(set(shared.values()))
                ) >= notice.needed and notice.version.issubset(shared.values()):
                    total = len(notice.shingles)
                    by_text[text_idx].add(
                        _NoticeMatch(
                            total - 2 * overlap,
                            notice.license,
                            tuple(shared),
                            overlap / total,
                        )
                    )
        return [
            _drop_overlapping_matches(by_text[text_idx]) if text_idx in by_text else []
            for text_idx in range(len(texts))
        ]


class _BandTable:
    """An LSH band table for the notices that fit within two strides."""

    def __init__(self, stride: int, notices: list[_Notice], miss_rate: float):
        self.stride = stride
        self.width = 3 * stride
        self._notices = notices
        self.least_similarity = min(
            notice.needed / (self.width + len(notice.shingles) - notice.needed)
            for notice in notices
        )
        self.bands = math.ceil(
            math.log(miss_rate) / math.log1p(-(self.least_similarity**BAND_ROWS))
        )
        self._factors = (
            splitmix64(
                np.arange(1, self.bands * BAND_ROWS + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        keys = np.concatenate(
            [self._band(notice.hashes[None]) for notice in notices]
        ).ravel()
        self._keys, self._owners = np.sort(keys), np.argsort(keys) // self.bands

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray, cumulative_hits: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (text index, window start, notice) for each window and notice that share a band key."""
        window_counts = -(-np.diff(offsets) // self.stride)
        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[text_ids] + positions_within_runs(window_counts) * self.stride
        ends = np.minimum(starts + self.width, offsets[text_ids + 1])
        # Skip the MinHash signature for windows with too few notice shingles to pass the exact check.
        eligible = np.flatnonzero(
            cumulative_hits[ends] - cumulative_hits[starts]
            >= min(n.needed for n in self._notices)
        )
        for batch_start in range(0, len(eligible), _WINDOWS_PER_BATCH):
            batch = eligible[batch_start : batch_start + _WINDOWS_PER_BATCH]
            keys = self._band(
                hashes[
                    np.minimum(
                        starts[batch, None] + np.arange(self.width),
                        ends[batch, None] - 1,
                    )
                ]
            )
            low, high = (
                np.searchsorted(self._keys, keys.ravel(), side)
                for side in ("left", "right")
            )
            window_ids = np.repeat(np.repeat(batch, self.bands), high - low)
            notice_ids = self._owners[
                np.repeat(low, high - low) + positions_within_runs(high - low)
            ]
            for pair in np.unique(
                window_ids * len(self._notices) + notice_ids
            ).tolist():
                window_id, notice_id = divmod(pair, len(self._notices))
                yield int(text_ids[window_id]), int(starts[window_id]), self._notices[
                    notice_id
                ]

    def _band(self, windows: np.ndarray) -> np.ndarray:
        """Compute the band keys for each row of shingle hashes. Multiplying by an odd number permutes the hashes."""
        signatures = np.full(
            (len(windows), len(self._factors)), np.iinfo(np.uint32).max, np.uint32
        )
        for shingles in windows.T:
            np.minimum(signatures, shingles[:, None] * self._factors, out=signatures)
        return band_keys(signatures, BAND_ROWS)


def _hash_shingles(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the texts' lowercase alphanumeric words and a 32-bit hash of the shingle starting at each word."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN ]+", " ")
    )
    return words, splitmix64(words.shingle_hashes(SHINGLE_WORDS)).astype(np.uint32)


def _shingles(words: Words, start: int, end: int) -> Iterator[tuple[str, ...]]:
    tokens = words.distinct.take(words.codes[start:end]).to_pylist()
    return zip(*(tokens[offset:] for offset in range(SHINGLE_WORDS)))


def _drop_overlapping_matches(candidates: Iterable[_NoticeMatch]) -> list[tuple]:
    """Drop matches that have at least half of their shingle positions covered by better matches."""
    covered, selected = set(), []
    for candidate in sorted(candidates):
        if 2 * len(covered.intersection(candidate.places)) < len(candidate.places):
            covered.update(candidate.places)
            first = candidate.places[0]
            last = candidate.places[-1]
            selected.append(
                (
                    candidate.license,
                    candidate.containment,
                    first,
                    last - first + SHINGLE_WORDS,
                )
            )
    return sorted(selected, key=lambda match: match[2])
