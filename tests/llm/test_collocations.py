"""Tests that the branch-and-bound collocation search matches brute force while expanding far fewer phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from greenledger.llm.collocations import (
    CollocationConfig,
    _score,
    mine_collocations,
    search_phrases,
)
from greenledger.sources.workspace import Scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows


def brute_force_collocations(rows, config: CollocationConfig) -> list[tuple]:
    counts_by_lang, results = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, config.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[i:] for i in range(size)))
                )
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase: n
            for phrase, n in counts.items()
            if len(phrase) > 1 and n >= config.min_count
        }
        subsumed = {
            phrase[start : start + size]
            for phrase, count in candidates.items()
            for size in range(2, len(phrase))
            for start in range(len(phrase) - size + 1)
            if 100 * count
            >= config.absorb_percent * counts[phrase[start : start + size]]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            splits = [
                (counts[phrase[:i]], counts[phrase[i:]]) for i in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (2_000_000 * counts[phrase] // sum(s), i, *s)
                for i, s in enumerate(splits)
            )
            scored.append(
                (" ".join(phrase), counts[phrase], left, right, total_words, score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return results


def generate_collocation_rows() -> list[tuple]:
    """Generate texts of common words and fixed phrases, some of which usually follow the most frequent word."""
    rng = random.Random(11)
    common_words = [
        "the",
        "Of",
        "é",
        "É",
        "😀",
        "～",
        "a\xa0b",
        *(f"w{i}" for i in range(25)),
    ]
    phrases = [
        " ".join(f"i{i}x{position}" for position in range(2 + i % 5)) for i in range(30)
    ]
    phrases += [f"the {phrase}" for phrase in phrases[:10] for _ in range(5)] + [
        "la la la la la la"
    ]
    terms = common_words + phrases
    weights = [30 / rank for rank in range(1, len(common_words) + 1)] + [0.4] * len(
        phrases
    )

    def generate_document() -> str:
        separators = rng.choices(
            [" ", "\t", "  ", ". ", "?", "\x0b", "\r\n"], [40, 2, 2, 1, 1, 1, 1], k=80
        )
        return "".join(
            term + separator
            for term, separator in zip(rng.choices(terms, weights, k=80), separators)
        )

    rows = [
        (rng.choice(["en", "en", "", None, "und"]), generate_document())
        for _ in range(200)
    ]
    return [
        *rows,
        *rows[:20],
        *(("odd", text) for text in EDGE_CASE_TEXTS),
        ("mute", None),
        ("mute", "..."),
    ]


def table(spark, rows):
    return add_conflicting_columns(
        create_df(
            spark, "lang string, text string, phrase string, count long", rows
        ).repartition(3)
    )


@pytest.mark.parametrize(
    "wanted",
    [
        CollocationConfig(top=25, min_count=5, first_frontier=8),
        CollocationConfig(top=10**6, min_count=5),
        CollocationConfig(
            top=60,
            min_count=4,
            max_words=5,
            absorb_percent=50,
            first_frontier=40,
            sieve_bits=9,
        ),
        CollocationConfig(top=7, min_count=5, max_words=2),
    ],
    ids=["narrow frontier", "fewer than wanted", "crowded sieve", "pairs only"],
)
def test_collocations_match_brute_force(spark, wanted):
    rows = generate_collocation_rows()
    assert_same_rows(
        mine_collocations(table(spark, rows), wanted),
        brute_force_collocations(rows, wanted),
    )


def test_breaks_ties_at_cutoff_by_count_then_byte_order(cluster):
    rows = (
        [("en", "😀 x. ～ y. b c d e. f g")] * 30
        + [("en", "z1 z2 z3")] * 31
        + [("en", "rare pair")] * 29
    )
    result_df = mine_collocations(
        table(cluster, rows), CollocationConfig(top=4, first_frontier=1)
    )
    assert [row[2] for row in sorted(collect_rows(result_df))] == [
        "z1 z2 z3",
        "b c d e",
        "f g",
        "～ y",
    ]


def test_prunes_prefixes_that_cannot_reach_top_k(spark):
    rows = [("en", text.encode()) for _, text in generate_collocation_rows()[:200]]
    config = CollocationConfig(top=10, min_count=5, first_frontier=20)
    phrases_df = search_phrases(
        create_df(spark, "lang string, text binary", rows), config, Scratch()
    ).dropna(subset="score")
    scored = collect_rows(phrases_df.select("expanded", "score", "bound"))
    assert sum(expanded for expanded, _, _ in scored) < len(scored) / 4
    assert all(score <= bound for _, score, bound in scored)


def test_empty_input_returns_no_rows(spark):
    assert mine_collocations(table(spark, [])).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(2**62 - 1, 2**62, 2**62), (2**61, 2**63 - 1, 2**63 - 1), (1, 1, 2)]
    scores_df = create_df(spark, "a long, l long, r long", counts).select(
        _score(col("l"), col("r"))
    )
    assert_same_rows(
        scores_df,
        [(2_000_000 * count // (left + right),) for count, left, right in counts],
    )
