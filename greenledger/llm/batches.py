"""Texts inside a task: Arrow batches of bounded size, split into words without a Python call per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from greenledger.operators.arrays import sizes_to_offsets, slice_batches_by_weight

# What a task works on at a time; a longer text is taken whole, on its own.
SLICE_BYTES = 4 << 20


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """All rows of the batches, in slices that hold about `SLICE_BYTES` in the given text columns."""

    def bytes_of(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )

    return slice_batches_by_weight(batches, bytes_of, SLICE_BYTES)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers; the constants are those of the SplitMix64 generator."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of `rows` neighbouring values; equal values in different bands hash apart."""
    bands = signatures.reshape(
        len(signatures), signatures.shape[1] // rows, rows
    ).astype(np.uint64)
    keys = splitmix64(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for row in range(rows):
        keys = splitmix64(keys + bands[:, :, row])
    return keys.view(np.int64)


@dataclass(frozen=True)
class Words:
    """The words of several texts: text `i` is the `distinct` words at `codes[offsets[i]:offsets[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space; null has no words."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        parts = lists.flatten()
        is_word = pc.binary_length(parts).to_numpy() > 0
        encoded = pc.dictionary_encode(parts)
        offsets = sizes_to_offsets(is_word)[lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    def shingle_hashes(self, width: int) -> np.ndarray:
        """For each word, a hash of the `width` words that start there, or of as many as its text has left."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        known = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        sizes = np.diff(self.offsets)
        # Zeros between the texts keep a shingle from reaching into the next one.
        places = np.arange(len(self.codes)) + np.repeat(
            np.arange(len(sizes)) * width, sizes
        )
        spaced = np.zeros(len(self.codes) + (len(sizes) + 1) * width, np.uint64)
        spaced[places] = known[self.codes]
        hashes = np.zeros(len(spaced) - width, np.uint64)
        for step, factor in enumerate(
            splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        ):
            hashes += spaced[step : step + len(hashes)] * factor
        return hashes[places]
