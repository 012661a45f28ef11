"""Test text statistics against brute force, and learned rules against known concepts and held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from greenledger.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from greenledger.llm.jobs import read_table
from greenledger.llm.quality import (
    filter_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows

SYMBOL_RULE = Rule((Condition("symbol_share", True, 0.1),))


def brute_force_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *(
            "a a a",
            "a a a a",
            "a b c x a b c",
            "a b\nc a\tb c",
            "x\nx\r\nx\n \n \nX",
            "<a> #1 *$% & | é",
        ),
        *(" ".join(unique_words[:count]) for count in (49, 50)),
        *(
            " ".join(
                unique_words[:15] + unique_words[15 : 15 + gap] + unique_words[:15]
            )
            for gap in (29, 30)
        ),
        "spam " * 50_000,
        LONG_TEXT + "\n" + LONG_TEXT[:5000],
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *((100 + i, text) for i, text in enumerate(texts))]
    evaluated = evaluate_quality(documents(spark, rows), [])
    actual = evaluated.select(
        "doc_id",
        *"n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split(),
    )
    assert_same_rows(actual, [(row[0], *brute_force_counts(row[1])) for row in rows])


def test_filter_preserves_passing_rows_without_python_udfs_or_shuffle(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, generate_text(1, 80).replace(" ", "### "), "junk"),
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        filter_quality(docs, [SYMBOL_RULE]),
        docs.filter("doc_id IS NULL OR doc_id IN (5, 10, -11)"),
    )
    plan = get_physical_plan(
        filter_quality(
            create_df(spark, "doc_id long, text string", rows), [SYMBOL_RULE]
        )
    )
    assert plan.count("sort_array") == 1 and not re.search(
        "Exchange|Python|InArrow", plan
    )


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", True, 5.0), Condition("x", False, 7.0))),
        Rule((Condition("x", True, 2.0),)),
    ]
    matches = create_df(spark, "x double", [(2.0,), (5.0,), (7.0,)]).select(
        "x", first_matching_rule(rules, {"x": col("x")})
    )
    assert_same_rows(matches, [(2.0, None), (5.0, "x > 2"), (7.0, "x > 5 and x <= 7")])


@pytest.mark.parametrize("noise", [0.0, 0.05])
def test_sequential_covering_recovers_a_noisy_concept(noise):
    rng = np.random.default_rng(1)
    train, test = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def get_true_labels(features):
        return ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (features["c"] > 0.9)

    rules = learn_rules(train, get_true_labels(train) ^ (rng.random(4000) < noise))
    assert (
        np.any([rule.holds(test) for rule in rules], axis=0) == get_true_labels(test)
    ).mean() > 0.985
    assert len(rules) <= 3 and sum(len(rule.conditions) for rule in rules) <= 6


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_learns_no_rules_from_random_or_constant_features(share):
    rng = np.random.default_rng(2)
    assert (
        learn_rules(
            {"a": rng.random(3000), "b": np.ones(3000)}, rng.random(3000) < share
        )
        == ()
    )


def test_learned_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, table) for table in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    predictions = evaluate_quality(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), rules
    ).filter("NOT base_failed")
    confusion_matrix = Counter(collect_rows(predictions.select("quality", "kept")))
    assert confusion_matrix[0, False] >= 5
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.02 * confusion_matrix.total()
    )


def test_ignores_invalid_labels(spark):
    low_quality_rows = [
        (i, generate_text(i, 60).replace(" ", "### ")) for i in range(100, 120)
    ]
    clean_rows = [(i, generate_text(i, 60)) for i in range(200, 240)]
    labels = [(doc_id, 0) for doc_id, _ in low_quality_rows] * 2 + [
        (doc_id, 1) for doc_id, _ in clean_rows
    ]
    labels += [(200, 0), (0, None), (None, 0), (7, 0)]
    docs = documents(spark, low_quality_rows + clean_rows + EDGE_CASE_DOCUMENTS[:2])
    rules = learn_quality_rules(
        docs, create_df(spark, "doc_id long, quality int", labels), max_examples=50
    )
    assert_same_rows(filter_quality(docs, rules).select("doc_id", "text"), clean_rows)


def test_empty_input_returns_no_rules_or_rows(spark):
    rules = learn_quality_rules(
        documents(spark, []), create_df(spark, "doc_id long, quality int", [])
    )
    assert rules == () and evaluate_quality(documents(spark, []), rules).isEmpty()
