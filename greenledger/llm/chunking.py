"""Content-defined chunking of texts, with a cache of the separator offsets in each chunk.

A rolling hash over the last few bytes determines chunk boundaries, so a passage splits into the same chunks regardless
of its position. Duplicates, boilerplate and quotations are therefore scanned for separators only once per task.
"""

from bisect import bisect_left
from collections import OrderedDict
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from greenledger.llm.batches import splitmix64
from greenledger.operators.arrays import sizes_to_offsets

# The average chunk size is about 2 ** CHUNK_BITS bytes.
CHUNK_BITS = 9
CACHE_BYTES = 32 << 20

# The 16-bit rolling hash shifts by one bit per byte, so it depends only on the last 16 bytes.
_WINDOW = 16
_GEAR = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# Approximate Python memory overhead per cache entry and per separator recorded in it.
_ENTRY_BYTES, _END_BYTES = 400, 80


class ChunkSummary(NamedTuple):
    """A chunk's length in code points, and the end offset of each separator in code points and in bytes."""

    chars: int
    char_ends: tuple[int, ...]
    byte_ends: tuple[int, ...]


def content_defined_chunks(
    texts: Sequence[bytes], bits: int = CHUNK_BITS
) -> list[list[bytes]]:
    """Split each UTF-8 text independently into chunks on character boundaries. An empty text has no chunks."""
    joined = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    data = np.frombuffer(joined, np.uint8)
    rolling_hash, span = _GEAR[data], 1
    while span < _WINDOW:
        rolling_hash[span:] += rolling_hash[:-span] << span
        span *= 2
    candidates = np.flatnonzero(rolling_hash[:-1] >> (_WINDOW - bits) == 0) + 1
    candidates = candidates[
        candidates - offsets[np.searchsorted(offsets, candidates, side="right") - 1]
        >= _WINDOW
    ]
    # A run of one repeated character may produce a candidate at every byte, so keep only the first.
    candidates = candidates[np.diff(candidates, prepend=0) >= _WINDOW]
    boundaries = np.union1d(candidates[data[candidates] & 0xC0 != 0x80], offsets)
    chunks = [joined[start:end] for start, end in pairwise(boundaries.tolist())]
    return [
        chunks[first:last]
        for first, last in pairwise(np.searchsorted(boundaries, offsets).tolist())
    ]


class ChunkCache:
    """An LRU cache of chunk summaries, limited to `max_bytes`.

    Entries are keyed by the chunk's bytes, so a hash collision cannot return the wrong summary.
    """

    def __init__(self, separator: str, max_bytes: int = CACHE_BYTES):
        self.separator, self.scanned_bytes = separator, 0
        self._room = max_bytes
        self._summaries: OrderedDict[bytes, ChunkSummary] = OrderedDict()

    def summary(self, chunk: bytes) -> ChunkSummary:
        """Return the chunk's summary, scanning the chunk only on a cache miss."""
        if cached := self._summaries.get(chunk):
            self._summaries.move_to_end(chunk)
            return cached
        self._summaries[chunk] = computed = self._scan(chunk)
        self._room -= _cache_entry_bytes(chunk, computed)
        while self._room < 0:
            self._room += _cache_entry_bytes(*self._summaries.popitem(last=False))
        return computed

    def _scan(self, chunk: bytes) -> ChunkSummary:
        self.scanned_bytes += len(chunk)
        decoded = chunk.decode(errors="surrogateescape")
        return ChunkSummary(
            len(decoded),
            _ends(decoded, self.separator),
            _ends(chunk, self.separator.encode()),
        )


class UnitIndex:
    """An index of a text's delimited units, built from its chunk summaries. The last unit may lack a separator."""

    def __init__(self, chunks: Sequence[bytes], cache: ChunkCache):
        self._summaries = [cache.summary(chunk) for chunk in chunks]
        self._ended = list(
            accumulate(
                (len(summary.char_ends) for summary in self._summaries), initial=0
            )
        )
        self._chars = list(
            accumulate((summary.chars for summary in self._summaries), initial=0)
        )
        self._bytes = list(accumulate(map(len, chunks), initial=0))
        self.count = self._ended[-1] + bool(
            chunks and not chunks[-1].endswith(cache.separator.encode())
        )

    def end_of(self, num_units: int) -> tuple[int, int]:
        """Return the end offset of the first `num_units` units, in code points and in bytes."""
        if num_units == 0:
            return 0, 0
        if num_units > self._ended[-1]:
            return self._chars[-1], self._bytes[-1]
        chunk_idx = bisect_left(self._ended, num_units) - 1
        summary = self._summaries[chunk_idx]
        pos = num_units - self._ended[chunk_idx] - 1
        return (
            self._chars[chunk_idx] + summary.char_ends[pos],
            self._bytes[chunk_idx] + summary.byte_ends[pos],
        )


def _ends[Text: (str, bytes)](text: Text, separator: Text) -> tuple[int, ...]:
    return tuple(
        accumulate(len(part) + len(separator) for part in text.split(separator)[:-1])
    )


def _cache_entry_bytes(chunk: bytes, summary: ChunkSummary) -> int:
    return len(chunk) + _ENTRY_BYTES + _END_BYTES * len(summary.char_ends)
