"""Quality filtering: two fixed rules, then a decision list learned from labelled documents."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from greenledger.llm.columns import unused_column_name, flatten_struct
from greenledger.llm.decision_lists import Rule, first_matching_rule, learn_rules
from greenledger.llm.text_statistics import FEATURES, features, with_text_counts

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> tuple[Rule, ...]:
    """Learn ordered rules that reject documents like those whose `label` is 0.

    The fixed rules are applied first, so only documents that pass them are used for training.

    Features are computed on the executors for at most `max_examples` labelled documents, sampled by key hash. This
    bounds the size of both the key broadcast and the feature matrix. Null labels and labels with no matching
    document are ignored, and a key with several labels is bad only if all of them are 0. No rules are returned
    unless both classes are present.
    """
    key_hash = xxhash64("key")
    sampled_labels = (
        labels.select(col(key).alias("key"), (col(label).cast("int") == 0).alias("bad"))
        .dropna()
        .groupBy("key")
        .agg(F.min("bad").alias("bad"))
        .orderBy(key_hash, "key")
        .limit(max_examples)
    )
    examples = docs.select(col(key).alias("key"), col(text).alias("text")).join(
        broadcast(sampled_labels), "key"
    )
    counts = col("counts")
    training_df = with_text_counts(examples, "counts").filter(
        ~_fails_fixed_rules(counts)
    )
    training_df = training_df.select(key_hash, "bad", *features(counts).values())
    rows = (
        training_df.toDF("draw", "bad", *FEATURES)
        .orderBy("draw", *FEATURES)
        .limit(max_examples)
        .collect()
    )
    matrix = np.array([row[1:] for row in rows], float).reshape(
        len(rows), 1 + len(FEATURES)
    )
    rules = learn_rules(dict(zip(FEATURES, matrix[:, 1:].T)), matrix[:, 0] == 1)
    log.info(
        "From %d labelled documents, reject if: %s",
        len(rows),
        "; ".join(map(str, rules)) or "no rule",
    )
    return rules


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Add the counts from `with_text_counts`, plus `base_failed`, `rejected_by` and `kept`, without a shuffle.

    `base_failed` flags texts with fewer than 50 words, including null and empty texts, or with over half their words
    in repeated runs. `rejected_by` is the first matching learned rule, and `kept` is true if neither applies. Each row
    is evaluated independently on its full text, so duplicate rows are preserved and empty input gives an empty
    result. Existing columns with the same names are overwritten.
    """
    result_col = unused_column_name(docs, "verdict")
    return flatten_struct(
        _with_quality_result(docs, result_col, rules, text), result_col
    )


def filter_quality(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with their original columns unchanged."""
    result_col = unused_column_name(docs, "verdict")
    return (
        _with_quality_result(docs, result_col, rules, text)
        .filter(col(result_col)["kept"])
        .drop(result_col)
    )


def _fails_fixed_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _with_quality_result(
    docs: DataFrame, result_col: str, rules: Sequence[Rule], text: str
) -> DataFrame:
    counts = col(result_col)
    base_failed = _fails_fixed_rules(counts)
    matched_rule = first_matching_rule(rules, features(counts))
    result = (
        counts.withField("base_failed", base_failed)
        .withField("rejected_by", matched_rule)
        .withField("kept", ~base_failed & matched_rule.isNull())
    )
    return with_text_counts(docs, result_col, text).withColumn(result_col, result)
