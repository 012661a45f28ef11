"""Exact prefix-filter signatures for texts in hot LSH buckets, such as texts generated from one template.

Shingles that occur in exactly the same texts form a *phrase*, and phrases are ordered from rare to common. A text's
*slack* is the number of shingles it can leave unmatched and still meet the similarity threshold. So the first phrase
that two similar texts share comes before either has skipped more than its slack, and so do the second and the third.
A *signature* is such a sequence of phrases. It is extended while its expected collision count is high, which keeps
buckets small however large the hot bucket grows. Shingles unique to a text consume its slack, so texts that share
only boilerplate get no signature.
"""

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from greenledger.llm.bag_minhash import build_shingle_bags
from greenledger.llm.batches import Words, splitmix64
from greenledger.operators.arrays import as_lists, sizes_to_offsets, list_lengths
from greenledger.operators.sizing import spread
from greenledger.sources.workspace import ship_library

# Stop extending a signature once its expected number of collisions with other texts is at most this value.
SMALL_COMPANY = 0.25

_BYTES_PER_PART = 1 << 20
_SIGNATURE = pa.struct(
    dict.fromkeys(("node", "size", "bucket"), pa.int64()) | {"active": pa.bool_()}
)
# The multiplier of Knuth's 64-bit linear congruential generator.
_FACTOR = 6364136223846793005


class _Tally(NamedTuple):
    """Per-shingle document frequency (`holders`), minimum text size (`smallest`) and text-set fingerprint (`marks`)."""

    units: np.ndarray
    holders: np.ndarray
    smallest: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Tally":
        return cls(
            *(table[name].combine_chunks().flatten().to_numpy() for name in cls._fields)
        )

    def added_up(self) -> tuple["_Tally", np.ndarray]:
        """Aggregate by shingle, returning the totals and each input entry's index in them."""
        units, inverse = np.unique(self.units, return_inverse=True)
        doc_freqs, fingerprints = np.zeros((2, len(units)), np.int64)
        min_sizes = np.full(len(units), np.iinfo(np.int64).max)
        np.add.at(doc_freqs, inverse, self.holders)
        np.minimum.at(min_sizes, inverse, self.smallest)
        np.add.at(fingerprints, inverse, self.marks)
        return _Tally(units, doc_freqs, min_sizes, fingerprints), inverse

    def as_rows(
        self, indices: np.ndarray, sizes: np.ndarray, range_ids, partition_ids
    ) -> pa.Table:
        lists = {
            name: as_lists(column[indices], sizes)
            for name, column in self._asdict().items()
        }
        return pa.table({"range": range_ids, "part": partition_ids, **lists}).filter(
            sizes > 0
        )


class _SharedPhrases(NamedTuple):
    """A text's shared phrases, rarest first, with their shingle counts (`weights`) and word ranges (`spans`)."""

    weights: np.ndarray
    spans: np.ndarray
    holders: np.ndarray
    smallest: np.ndarray
    marks: np.ndarray


class _Run(NamedTuple):
    """A signature with its expected collisions (`company`), shingles `skipped` so far and total slack (`spare`)."""

    company: float
    signature: int
    next_phrase: int
    skipped: int
    spare: int
    spans: tuple

    def __lt__(self, other: "_Run") -> bool:
        return self.company > other.company


class _PhraseIndex:
    """An index from the shared shingles of a set of texts to their phrases."""

    def __init__(self, totals: _Tally, shingle_words: int):
        self._figures, phrase_ids = np.unique(
            np.column_stack(totals[1:]), axis=0, return_inverse=True
        )
        order = np.argsort(totals.units)
        self._width = shingle_words
        self._units = totals.units[order]
        self._phrase = phrase_ids.ravel()[order]

    def phrases_of(
        self, units: np.ndarray, ordered_shingles: np.ndarray
    ) -> _SharedPhrases:
        """Return a text's phrases, given the units of its shingle bag and its shingles in text order."""
        unique_ids, weights = np.unique(self._look_up(units)[1], return_counts=True)
        positions, phrase_ids = self._look_up(ordered_shingles)
        starts = np.full(len(unique_ids), len(units))
        ends = np.zeros(len(unique_ids), np.int64)
        np.minimum.at(starts, np.searchsorted(unique_ids, phrase_ids), positions)
        np.maximum.at(
            ends, np.searchsorted(unique_ids, phrase_ids), positions + self._width
        )
        return _SharedPhrases(
            weights, np.column_stack([starts, ends]), *self._figures[unique_ids].T
        )

    def _look_up(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.searchsorted(self._units, units)
        matched = np.flatnonzero(
            np.searchsorted(self._units, units, "right") > positions
        )
        return matched, self._phrase[positions[matched]]


def hot_bucket_signatures(
    texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return one row per signature (`bucket`) of each `node` and `text`, with its `size`; at most one row per shingle.

    Two texts whose weighted Jaccard similarity is `threshold` or more share a bucket in which at least one is `active`.

    Texts are hashed into partitions of bounded size. Each partition pre-aggregates its shingle counts, the partial
    counts are merged by hash range, and the totals for shared shingles are sent back to the partition. So a shingle
    that occurs in every text is shuffled once per partition and is never used as a join key.
    """
    num_partitions = math.ceil(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 1) / _BYTES_PER_PART
    )
    texts = spread(
        texts.withColumn("part", pmod(xxhash64("node"), lit(num_partitions))), "part"
    )

    def extract_units(partition: pa.Table) -> list[np.ndarray]:
        return [
            bag.units().view(np.int64)
            for bag in build_shingle_bags(
                partition["text"].combine_chunks(), shingle_words
            )
        ]

    def count_shingles(partition: pa.Table) -> pa.Table:
        bags = extract_units(partition)
        hashes = splitmix64(partition["node"].to_numpy().view(np.uint64) + 1).view(
            np.int64
        )
        sizes = np.array([len(units) for units in bags])
        columns = (
            np.repeat(values, sizes) for values in (np.ones_like(sizes), sizes, hashes)
        )
        stats, _ = _Tally(np.concatenate(bags), *columns).added_up()
        range_ids, counts = np.unique(stats.units % num_partitions, return_counts=True)
        return stats.as_rows(
            np.argsort(stats.units % num_partitions),
            counts,
            range_ids,
            np.full(len(range_ids), partition["part"][0].as_py()),
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        totals, inverse = _Tally.of(partial_counts).added_up()
        is_shared = totals.holders[inverse] > 1
        counts = np.diff(
            sizes_to_offsets(is_shared)[
                sizes_to_offsets(list_lengths(partial_counts["units"].combine_chunks()))
            ]
        )
        return totals.as_rows(
            inverse[is_shared], counts, partial_counts["range"], partial_counts["part"]
        )

    def compute_signatures(partition: pa.Table, totals: pa.Table) -> pa.Table:
        index = _PhraseIndex(_Tally.of(totals), shingle_words)
        words = Words.of(partition["text"].combine_chunks())
        shingles = words.shingle_hashes(shingle_words).view(np.int64)
        arrays = []
        for node, units, start in zip(
            partition["node"].to_pylist(), extract_units(partition), words.offsets
        ):
            signatures = _generate_signatures(
                len(units),
                index.phrases_of(units, shingles[start : start + len(units)]),
                threshold,
            )
            arrays.append(
                pa.array(
                    [(node, len(units), *signature) for signature in signatures],
                    _SIGNATURE,
                )
            )
        return pa.Table.from_struct_array(pa.concat_arrays(arrays))

    ship_library(texts.sparkSession)
    schema = ", ".join(
        ["range long", "part long", *(f"{name} array<long>" for name in _Tally._fields)]
    )
    partial_counts = texts.groupBy("part").applyInArrow(count_shingles, schema)
    totals = (
        spread(partial_counts, "range")
        .groupBy("range")
        .applyInArrow(merge_counts, schema)
    )
    cogrouped = texts.groupBy("part").cogroup(totals.groupBy("part"))
    return cogrouped.applyInArrow(
        compute_signatures, from_arrow_schema(pa.schema(_SIGNATURE))
    )


def _generate_signatures(
    size: int, phrases: _SharedPhrases, threshold: Fraction
) -> Iterator[tuple[int, bool]]:
    """Yield `(signature, active)` for a text of `size` shingles, extending the most collision-prone signatures first.

    An extended signature is still emitted, as inactive, so that it can match texts that did not extend theirs.
    """
    numerator, denominator = threshold.as_integer_ratio()
    # At threshold `t`, a match needs an overlap of `t` times this text's size and `t / (1 + t)` times the combined size.
    max_slack = size - math.ceil(size * threshold)
    slacks = np.minimum(
        max_slack,
        size + (-(size + phrases.smallest) * numerator) // (denominator + numerator),
    ).tolist()
    cum_shingles = sizes_to_offsets(phrases.weights).tolist()
    cum_collisions = sizes_to_offsets(phrases.holders - 1).tolist()
    max_collisions = int(phrases.holders.max(initial=2)) - 1
    hashes = phrases.marks.tolist()
    spans = phrases.spans.tolist()

    def find_prefix_end(run: _Run) -> int:
        return bisect_right(
            cum_shingles, cum_shingles[run.next_phrase] + run.spare - run.skipped
        )

    def extend_run(run: _Run) -> Iterator[_Run]:
        for i in range(run.next_phrase, find_prefix_end(run)):
            skipped = run.skipped + cum_shingles[i] - cum_shingles[run.next_phrase]
            if skipped <= slacks[i]:
                # A phrase that overlaps one already in the run tends to co-occur with it, so it adds no selectivity.
                overlaps = any(
                    start < spans[i][1] and spans[i][0] < end
                    for start, end in run.spans
                )
                selectivity = (
                    1
                    if overlaps
                    else (cum_collisions[i + 1] - cum_collisions[i]) / max_collisions
                )
                signature = (run.signature + hashes[i]) * _FACTOR % 2**63
                slack = min(run.spare, slacks[i])
                yield _Run(
                    run.company * selectivity,
                    signature,
                    i + 1,
                    skipped,
                    slack,
                    (*run.spans, spans[i]),
                )

    num_unshared = size - cum_shingles[-1]
    heap = (
        sorted(extend_run(_Run(max_collisions, 1, 0, num_unshared, max_slack, ())))
        if size
        else []
    )
    for remaining in reversed(range(size)):
        if not heap:
            return
        run = heapq.heappop(heap)
        end = find_prefix_end(run)
        # If the slack covers all remaining phrases, a matching text may share none of them, so do not extend.
        can_extend = (
            end <= len(hashes) and len(heap) + end - run.next_phrase <= remaining
        )
        is_selective = (
            can_extend
            and 2 * (cum_collisions[end] - cum_collisions[run.next_phrase])
            <= max_collisions
        )
        should_extend = is_selective and run.company > SMALL_COMPANY
        for extension in extend_run(run) if should_extend else ():
            heapq.heappush(heap, extension)
        yield run.signature, not should_extend
