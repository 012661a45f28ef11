"""Tests that source targets match iterative budget redistribution and copy counts match sampling rates."""

import random
import re
from collections import Counter

import pytest
import xxhash

from greenledger.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, split_words
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def redistribute_shares(sizes: dict, weights: dict, total_share: float = 1.5) -> dict:
    capped, budget = {}, total_share * sum(sizes.values())
    while uncapped_weight := sum(
        weights[source] for source in sizes if source not in capped
    ):
        budget_per_weight = (budget - sum(capped.values())) / uncapped_weight
        targets = {
            source: budget_per_weight * weights[source] for source in sizes
        } | capped
        if not (
            newly_capped := {
                source: 2.0 * size
                for source, size in sizes.items()
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= newly_capped
    return dict.fromkeys(sizes, 0.0) | capped


def test_redistributes_targets_until_none_exceeds_cap(cluster):
    rng = random.Random(8)
    source_names = ["", "Z", "a", "src10", "src2", "é", "￿", "😀"]
    rows = [
        (100 + i, "w " * rng.randint(1, 3000), rng.choice(source_names))
        for i in range(60)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, (20, None, "wordless")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(source for source in sizes if source is not None), None]
    targets = redistribute_shares(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )

    allocation_df = allocate_copies(documents(cluster, rows))
    assert_same_rows(
        allocation_df.select("doc_id", "size", "source_size", "target"),
        [
            (doc_id, len(split_words(text)), sizes[source], targets[source])
            for doc_id, text, source in rows
        ],
    )
    assert allocation_df.filter(
        "copies NOT IN (floor(rate), ceil(rate)) OR copies > 2"
    ).isEmpty()
    assert not re.search("Python|InArrow", get_physical_plan(allocation_df))


def test_mix_approximates_targets_and_is_deterministic(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(least(id % 4, 2)) AS source"
    )
    config = MixConfig({"0": 7, "1": 4, "2": 1}, total_share=0.75)
    row_counts = Counter(collect_rows(mix_sources(docs_df, config)))
    source_counts = Counter(source for *_, source in row_counts.elements())
    assert source_counts == pytest.approx({"0": 13_125, "1": 7500, "2": 1875}, rel=0.05)
    assert row_counts == Counter(
        collect_rows(mix_sources(docs_df.repartition(5), config))
    )
    assert row_counts != Counter(
        collect_rows(
            mix_sources(docs_df, MixConfig(config.weights, config.total_share, seed=1))
        )
    )


def test_computes_targets_for_thousands_of_sources(cluster):
    sizes = {f"host{i:04}": 1 + i * 7 % 40 for i in range(3000)}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    targets = redistribute_shares(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sizes)}
    )
    assert_same_rows(
        allocate_copies(documents(cluster, rows)).select("source", "target"),
        list(targets.items()),
    )


def test_resamples_small_sources_with_skewed_document_sizes(spark):
    rng = random.Random(3)
    docs_df = documents(
        spark,
        [(n, "w " * round(rng.lognormvariate(5, 1)), str(n % 10)) for n in range(500)],
    )

    def compute_max_relative_error(config: MixConfig) -> float:
        sampled_words, targets = Counter(), {}
        for source, word_count, target in collect_rows(
            allocate_copies(docs_df, config).selectExpr(
                "source", "size * copies", "target"
            )
        ):
            sampled_words[source] += word_count
            targets[source] = target
        return max(
            abs(sampled_words[source] / target - 1)
            for source, target in targets.items()
        )

    assert (
        compute_max_relative_error(MixConfig())
        < 0.02
        < compute_max_relative_error(MixConfig(attempts=1))
    )


def chained_hash(*fields: tuple[int, int]) -> int:
    """Compute Spark's `xxhash64` over (integer, byte width) fields and return it as an unsigned value."""
    state = 42
    for value, width in fields:
        state = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), state)
    return state


@pytest.mark.parametrize(
    "mix", [MixConfig(seed=5), MixConfig(attempts=1)], ids=["redrawn", "independent"]
)
def test_copy_counts_match_per_document_sampling(spark, mix):
    rng, expected = random.Random(4), []
    sources = {
        name: {doc_id: rng.randint(1, 90) for doc_id in range(n, 400, 4)}
        for n, name in enumerate("abcd")
    }
    word_counts = {name: sum(sizes.values()) for name, sizes in sources.items()}
    for name, target in redistribute_shares(
        word_counts, dict(zip("abcd", (5, 2, 1, 5)))
    ).items():
        base_copies, fraction = divmod(target / word_counts[name], 1)
        doc_seeds, candidates = {
            doc_id: chained_hash((mix.seed, 4), (doc_id, 8)) for doc_id in sources[name]
        }, []
        for attempt in range(mix.attempts):
            draws = {
                doc_id: chained_hash((seed, 8), (attempt, 4)) / 2**64
                for doc_id, seed in doc_seeds.items()
            }
            copies = {
                doc_id: int(base_copies) + (draw < fraction)
                for doc_id, draw in draws.items()
            }
            error = abs(
                sum(copies[doc_id] * size for doc_id, size in sources[name].items())
                - target
            )
            candidates.append((max(error, mix.tolerance * target), attempt, copies))
        expected += min(candidates)[2].items()
    docs_df = documents(
        spark,
        [
            (doc_id, "w " * size, name)
            for name in sources
            for doc_id, size in sources[name].items()
        ],
    )
    assert_same_rows(allocate_copies(docs_df, mix).select("doc_id", "copies"), expected)


def test_source_within_tolerance_is_not_resampled(spark):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'one' AS source"
    )
    assert_same_rows(
        mix_sources(docs_df, MixConfig(tolerance=0.1)),
        collect_rows(mix_sources(docs_df, MixConfig(attempts=1))),
    )


def test_replicates_rows_unchanged_and_drops_unweighted_sources(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    assert_same_rows(
        mix_sources(docs_df, MixConfig({"odd": 1}, total_share=5)),
        collect_rows(docs_df.filter("source = 'odd'")) * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [])).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))


def test_rejects_zero_attempts():
    with pytest.raises(ValueError, match="attempt"):
        MixConfig(attempts=0)
