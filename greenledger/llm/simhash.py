"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts that share most of their shingles have 64-bit fingerprints with a small Hamming distance. Each text is read once
and never shuffled. Fingerprints are deduplicated before the search, so any number of exact copies form a single node.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm.batches import slice_batches_by_bytes
from greenledger.llm.columns import text_or_empty
from greenledger.llm.hamming_search import BITS, MAX_TREE_NODES, hamming_links
from greenledger.operators.arrays import (
    map_batches,
    sizes_to_offsets,
    positions_within_runs,
)
from greenledger.operators.components import components_from_links
from greenledger.sources.workspace import Scratch, materialize

_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_SHINGLES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting settings and the maximum Hamming distance (`radius`) at which two texts are linked.

    `tree_nodes` limits the size of each search tree and does not affect the result.
    """

    shingle_words: int = 4
    seed: int = 42
    radius: int = 4
    tree_nodes: int = MAX_TREE_NODES


def simhash_components(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest key in its connected component).

    Null texts and texts without words get fingerprint zero, which is linked like any other. Rows with duplicate or
    null keys are preserved; a component whose keys are all null has a null ID. Long texts are not truncated, empty
    input produces an empty result, and all other columns are dropped.
    """
    # Materialize every lookup table so Spark can use its size to choose a broadcast join or split a skewed key.
    fingerprints = materialize(simhash_fingerprints(docs, config, key, text))
    with Scratch() as scratch:
        distinct = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        )
        labels = components_from_links(
            hamming_links(distinct, config.radius, scratch, config.tree_nodes), scratch
        )
        labeled = scratch.store(
            distinct.join(
                labels.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        )
        min_doc_ids = scratch.store(
            labeled.groupBy("group").agg(F.min("first").alias("reached"))
        )
        candidate_ids = distinct.union(
            labeled.join(min_doc_ids, "group").select("fingerprint", "reached")
        )
        components = materialize(
            candidate_ids.groupBy("fingerprint").agg(
                F.min("first").alias("component_id")
            )
        )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def simhash_fingerprints(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and its 64-bit `fingerprint` as a long.

    ASCII letters are lowercased. A shingle is a word n-gram joined by single spaces (or all words of a shorter text)
    and is weighted by its frequency. A bit is set if more than half of the shingles' XXH64 hashes have it set, so ties
    give 0. Invalid UTF-8 bytes are hashed unchanged.
    """
    input_df = docs.select(key, text_or_empty(text)).toDF("doc_id", "text")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text"):
            fingerprints = _majority_bits(*_shingle_hashes(batch["text"], config))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return map_batches(
        input_df,
        fingerprint_batches,
        input_df.select("doc_id").schema.add("fingerprint", "long"),
    )


def _shingle_hashes(
    texts: pa.Array, config: SimHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and the shingle count of each text."""
    normalized = [
        b" ".join([*text.split(), b""])
        for text in pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    ]
    buffer = b"".join(normalized)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1
    )
    text_offsets = np.searchsorted(
        word_starts, sizes_to_offsets([len(text) for text in normalized])
    )
    word_counts = np.diff(text_offsets)
    widths = np.minimum(word_counts, config.shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word_idx = np.repeat(
        text_offsets[:-1], shingle_counts
    ) + positions_within_runs(shingle_counts)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(widths, shingle_counts)] - 1

    hashes = np.empty(len(first_word_idx), "<u8")
    for offset in range(0, len(first_word_idx), _SHINGLES_PER_BATCH):
        chunk = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = [
            buffer[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes[chunk] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(config.seed)), np.uint64
        )
    return hashes, shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using per-byte histograms to avoid unpacking every hash."""
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    byte_columns = hashes.view(np.uint8).reshape(-1, BITS // 8).T
    histograms = (
        np.bincount(bin_offsets + col, minlength=256 * len(counts)).reshape(-1, 256)
        for col in byte_columns
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTES for histogram in histograms])
    return (
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
