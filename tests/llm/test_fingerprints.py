"""Tests for weighted MinHash fingerprints against exact generalised Jaccard similarity and a reference sampler."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from greenledger.llm.fingerprints import SAMPLES, fingerprint, estimate_jaccard
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows

PAIRS_PER_KIND = 60


def make_bag_pair(kind: str, pair_id: int) -> list[Counter]:
    rng = random.Random(f"{kind}{pair_id}")
    words = [f"{kind}{pair_id}w{i}" for i in range(200)]
    if kind == "sets":
        return [Counter(words[:150]), Counter(words[50:])]
    if kind == "weights":
        return [
            Counter({word: rng.randint(1, 9) for word in words[:20]}) for _ in range(2)
        ]
    return [
        Counter({words[0]: weight, **dict.fromkeys(words[1:30], 1)})
        for weight in (30, 300)
    ]


KINDS = ["sets", "weights", "heavy"]
BAGS = [
    bag
    for kind in KINDS
    for pair_id in range(PAIRS_PER_KIND)
    for bag in make_bag_pair(kind, pair_id)
]


@pytest.fixture(scope="module")
def samples(spark) -> np.ndarray:
    """Return the MinHash samples for each bag of words, in `BAGS` order."""
    fingerprints = dict(
        collect_rows(
            fingerprint(
                documents(spark, enumerate(" ".join(bag.elements()) for bag in BAGS))
            )
        )
    )
    return np.array(
        [np.frombuffer(fingerprints[doc_id], np.uint16) for doc_id in range(len(BAGS))]
    )


@pytest.mark.parametrize("kind", range(len(KINDS)), ids=KINDS)
def test_collision_rate_estimates_generalised_jaccard_similarity(samples, kind):
    pair_starts = range(2 * kind * PAIRS_PER_KIND, 2 * (kind + 1) * PAIRS_PER_KIND, 2)
    exact = np.array(
        [
            (BAGS[i] & BAGS[i + 1]).total() / (BAGS[i] | BAGS[i + 1]).total()
            for i in pair_starts
        ]
    )
    estimated = np.array([(samples[i] == samples[i + 1]).mean() for i in pair_starts])
    z_scores = (estimated - exact) / np.sqrt(exact * (1 - exact) / SAMPLES)
    assert abs(z_scores.mean()) < 3.5 / np.sqrt(PAIRS_PER_KIND)
    assert 0.7 < z_scores.std() < 1.3


def test_optimised_sampler_matches_reference_formulas(spark, samples):
    sample_index = 5
    words = sorted(set(itertools.chain(*BAGS)))
    hash_cols = (
        xxhash64(lit(seed), xxhash64("word")) for seed in (~sample_index, sample_index)
    )
    hashes = {
        word: values
        for word, *values in collect_rows(
            create_df(spark, "word string", zip(words)).select("word", *hash_cols)
        )
    }

    def draw_sample(word: str, weight: int) -> tuple:
        fields = (hashes[word][0], *(hashes[word][1] >> shift for shift in (0, 21, 42)))
        u1, u2, u3, u4 = ((field % 2**21 + 0.5) / 2**21 for field in fields)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        beta = -np.log(u1) / r
        step = np.floor(np.log(weight) / r + beta)
        return c / np.exp(r * (step - beta + 1)), word, step

    reference_samples = [
        min(itertools.starmap(draw_sample, bag.items()))[1:] for bag in BAGS
    ]
    expected = [
        left == right for left, right in itertools.batched(reference_samples, 2)
    ]
    assert (
        samples[::2, sample_index] == samples[1::2, sample_index]
    ).tolist() == expected


def test_disabling_pruning_does_not_change_samples(spark, samples):
    docs_df = documents(spark, enumerate(" ".join(bag.elements()) for bag in BAGS))
    unpruned = dict(collect_rows(fingerprint(docs_df, samples=16, hopeless=None)))
    assert [unpruned[doc_id] for doc_id in range(len(BAGS))] == [
        row[:16].tobytes() for row in samples
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "a b a"),
        (21, "b\na  a"),
        (22, "same key"),
        (22, "other words"),
    ]
    result_df = fingerprint(documents(spark, rows), samples=8)
    actual = collect_rows(result_df)
    assert not re.search("Python|InArrow", get_physical_plan(result_df))
    assert Counter(doc_id for doc_id, _ in actual) == Counter(
        doc_id for doc_id, *_ in set(rows)
    )
    fingerprints = dict(actual)
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[20] == fingerprints[21]
    )
    assert len({value for _, value in actual}) == len(actual) - 3 and {
        len(value) for _, value in actual
    } == {16}
    assert fingerprint(documents(spark, []), samples=8).isEmpty()


def test_estimate_jaccard_compares_samples_by_position(spark):
    pairs_df = create_df(
        spark,
        "a binary, b binary",
        [(b"AABB", b"AABC"), (b"AABB", b"BBAA"), (b"AA", None)],
    )
    assert_same_rows(
        pairs_df.select(estimate_jaccard(col("a"), col("b"))), [(0.5,), (0.0,), (0.0,)]
    )
