"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from greenledger.functions.numbers import sum_where
from greenledger.llm.columns import (
    WORD,
    count_matches,
    unused_column_name,
    flatten_struct,
)
from greenledger.operators.joins import skew_join
from greenledger.operators.ranking import rank_rows
from greenledger.sources.workspace import Scratch, materialize


@dataclass(frozen=True)
class MixConfig:
    """Target composition and sampling settings for the mixed corpus.

    `weights` is either a mapping from source to weight, where missing sources get weight 0, or a sequence assigned
    round-robin to the sources in code-point order, nulls last. A budget of `total_share` times the corpus word count
    is split across sources by weight. Sampling rates are capped at `max_rate`, and any excess is redistributed to the
    other sources by weight until none exceeds the cap.

    A few long documents can push a small source's sample far from its target. A source whose relative error exceeds
    `tolerance` is therefore resampled, as in rejective sampling. If none of its `attempts` is within tolerance, the
    closest is used. With a single attempt, all draws are independent.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total_share: float = 1.5
    max_rate: float = 2.0
    seed: int = 0
    tolerance: float = 0.005
    attempts: int = 32

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_rate) < 0:
            raise ValueError(
                "A mix needs weights, and neither they nor its share or rate may be negative"
            )
        if self.attempts < 1:
            raise ValueError("A mix needs at least one attempt")


def allocate_copies(
    docs: DataFrame,
    mix: MixConfig = MixConfig(),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add each document's `size` in words and number of `copies`, plus its source's `source_size`, `target` and `rate`.

    `copies` is the integer part of the rate, plus one with probability equal to the fractional part. Sampling hashes
    the seed, the key and the source's attempt number, so it is deterministic. Rows with the same source and key get
    the same result, and rows with a null key are hashed by text. Null text counts as zero words, null is a valid
    source, and a source with no words has rate 0. Duplicate rows are counted separately, texts are never truncated,
    and ties go to the earliest attempt. Empty input gives an empty result. Existing columns with the same names are
    overwritten.
    """
    group_col = unused_column_name(docs, "source")
    plan_col = unused_column_name(docs, "plan")
    size = count_matches(text, WORD)
    doc_hash = xxhash64(lit(mix.seed), key, when(col(key).isNull(), col(text)))
    docs = docs.withColumn(group_col, struct(col(source).cast("string").alias("name")))
    with Scratch() as scratch:
        doc_sizes = scratch.store(
            docs.select(group_col, doc_hash, size).toDF("source", "ticket", "size")
        )
        source_sizes = scratch.store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        rates = _compute_sampling_rates(
            scratch.store(_with_weights(source_sizes, mix.weights)), mix
        )
        plans = materialize(
            _accepted_attempts(doc_sizes, rates, mix).toDF(group_col, plan_col)
        )

    copies = _copies(col(plan_col)["rate"], doc_hash, col(plan_col)["attempt"])
    df = skew_join(docs, plans, group_col).drop(group_col)
    return flatten_struct(
        df.withColumns(
            {
                "size": size,
                "copies": copies,
                plan_col: col(plan_col).dropFields("attempt"),
            }
        ),
        plan_col,
    )


def mix_sources(
    docs: DataFrame,
    mix: MixConfig = MixConfig(),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the mixed corpus, replicating each row as determined by `allocate_copies`. Columns are unchanged."""
    packed = docs.select(key, text, source, struct("*")).toDF(
        "doc_id", "text", "source", "row"
    )
    copies = array_repeat(lit(True), col("copies").cast("int"))
    return allocate_copies(packed, mix).select("row", explode(copies)).select("row.*")


def _with_weights(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    name = col("source.name")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sizes.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    round_robin_weight = lit([float(weight) for weight in weights])[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    return rank_rows(sizes.withColumn("name", name), ["name"]).select(
        *sizes.columns, round_robin_weight.alias("weight")
    )


def _compute_sampling_rates(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Return the `source_size`, `target` and `rate` for each `source`.

    A target is the source's weight times a shared scale factor, limited to the source's cap. Each iteration splits
    the budget left by capped sources among the rest, raising the scale until no new source hits its cap. This is
    Newton's method, so it takes few iterations regardless of the number of sources, and each collects only four sums.
    """
    cap = col("source_size") * float(mix.max_rate)
    weight = col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        sums = (
            count_if(is_capped),
            F.sum("source_size"),
            sum_where(is_capped, "source_size"),
            sum_where(~is_capped, "weight"),
        )
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            *sums
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        scale = (
            mix.total_share * total_words - mix.max_rate * capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped
    target = least(cap, weight * scale)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _accepted_attempts(
    doc_sizes: DataFrame, rates: DataFrame, mix: MixConfig
) -> DataFrame:
    """Return each source with a struct of its statistics and accepted `attempt`, evaluating all attempts in one pass."""
    stat_cols = ("source_size", "target", "rate")
    target = col("target")
    copies_per_attempt = (
        _copies(col("rate"), col("ticket"), lit(attempt))
        for attempt in range(mix.attempts)
    )
    sampled_words = array(
        *(F.sum(col("size") * copies) for copies in copies_per_attempt)
    ).alias("taken")
    errors = transform(
        "taken", lambda words: greatest(F.abs(words - target), target * mix.tolerance)
    )
    best_attempt = (array_position(errors, array_min(errors)) - 1).cast("int")
    totals = (
        skew_join(doc_sizes, rates, "source")
        .groupBy("source", *stat_cols)
        .agg(sampled_words)
    )
    return totals.select("source", struct(*stat_cols, best_attempt.alias("attempt")))


def _copies(rate: Column, doc_hash: Column, attempt: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(doc_hash, attempt), 11) * 2.0**-53
    return floor(rate) + (uniform < rate - floor(rate)).cast("long")
