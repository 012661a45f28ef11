"""Compute exact counts of selected phrases in a single pass over a corpus.

Texts are ASCII-lowercased and split into segments at punctuation and line breaks; a phrase is a word n-gram within a
segment. Hashes are only used to select phrases. Counts are keyed by the phrase text and pre-aggregated within each
batch before Spark merges them, so hash collisions do not affect the counts and frequent phrases do not cause skew.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from greenledger.llm.batches import Words, slice_batches_by_bytes
from greenledger.operators.arrays import map_batches

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
# A filter uses 2 ** FILTER_BITS bits (8 MB) regardless of the number of phrases.
FILTER_BITS = 26

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (string.ascii_lowercase + "\n" * len(PHRASE_DELIMITERS)).encode(),
)
# The seed of Spark's `xxhash64`.
_SPARK_SEED = 42


class TextSegments:
    """Texts in one language, flattened into a word sequence. `room` counts the words from each position to its segment end."""

    def __init__(self, lang: str, texts: list[bytes]):
        normalized = pa.array(
            [b"\n".join(texts).translate(_NORMALIZATION_TABLE)], pa.binary()
        ).view(pa.string())
        self.lang = lang
        self.words = Words.of(pc.split_pattern(normalized, "\n").flatten())
        offsets = self.words.offsets
        self.room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])

    def hashes(self, max_size: int) -> dict[int, np.ndarray]:
        """Hash the phrase starting at each word, for each size. Hashes of phrases that overrun a segment are arbitrary."""
        vocab = self.words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.array(
            [xxhash.xxh64_intdigest(word, _SPARK_SEED) for word in vocab], np.uint64
        )[self.words.codes]
        hashes = {0: np.uint64(xxhash.xxh64_intdigest(self.lang.encode(), _SPARK_SEED))}
        for size in range(max_size):
            hashes[size + 1] = (hashes[size] << np.uint64(1)) ^ np.roll(
                word_hashes, -size
            )
        return hashes

    def count(self, size: int, start_mask: np.ndarray) -> pa.Table:
        """Count each distinct phrase of `size` words that starts at a position selected by `start_mask`."""
        starts = np.flatnonzero(start_mask & (self.room >= size))
        if size == 0:
            return pa.table(
                {"lang": [self.lang], "phrase": [""], "count": [len(starts)]}
            )
        codes = {
            str(offset): self.words.codes[starts + offset] for offset in range(size)
        }
        counts = (
            pa.table(codes)
            .group_by(list(codes), use_threads=False)
            .aggregate([([], "count_all")])
        )
        phrases = pc.binary_join_element_wise(
            *(self.words.distinct.take(counts[offset]) for offset in codes), " "
        )
        return pa.table(
            {
                "lang": pa.repeat(self.lang, len(counts)),
                "phrase": phrases,
                "count": counts["count_all"],
            }
        )


@dataclass(frozen=True)
class PhraseFilter:
    """A fixed-size broadcast bitmap for phrase membership tests, with possible false positives but no false negatives."""

    cells: Broadcast
    bits: int

    @classmethod
    def of(cls, phrases: DataFrame, bits: int = FILTER_BITS) -> Self:
        """Build a filter from each row's `lang` and `words` array. Bits are merged on the executors, 64 per row."""

        def update_hash(acc, word):
            return shiftleft(acc, 1).bitwiseXOR(xxhash64(word))

        slots = phrases.select(
            shiftrightunsigned(
                aggregate("words", xxhash64("lang"), update_hash), 64 - bits
            )
        )
        merged = (
            slots.toDF("slot")
            .groupBy(expr("slot div 64"))
            .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        )
        indices, bitmasks = (column.to_numpy() for column in merged.toArrow().columns)
        bitmap = np.zeros(max(1, 2**bits // 64), "<i8")
        bitmap[indices] = bitmasks
        return cls(
            phrases.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8)), bits
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.cells.destroy()

    def is_empty(self) -> bool:
        """Return whether the filter contains no phrases."""
        return not self.cells.value.any()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the phrase hashes that pass the filter."""
        slots = (hashes >> np.uint64(64 - self.bits)).view(np.int64)
        return (self.cells.value[slots >> 3] >> (slots.astype(np.uint8) & 7) & 1).view(
            bool
        )


def count_phrases(
    texts: DataFrame,
    selector: Callable[[TextSegments], dict[int, np.ndarray]],
    min_count: int,
) -> DataFrame:
    """Return the `count` of each selected `lang` and `phrase` that occurs at least `min_count` times.

    `texts` has a `lang` and a binary `text` column. `selector` returns a mask of start positions for each phrase size,
    and must decide based only on the phrase's own words. The empty phrase starts at every word, so its count is the
    word count.
    """

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text"):
            by_language: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, lang_texts in by_language.items():
                segments = TextSegments(lang, lang_texts)
                for size, start_mask in selector(segments).items():
                    yield from segments.count(size, start_mask).to_batches()

    counts = map_batches(texts, count_batches, "lang string, phrase string, count long")
    return (
        counts.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
