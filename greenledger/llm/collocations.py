"""Top-k collocation mining per language, using best-first branch and bound.

A phrase that occurs `a` times, split into parts that occur `l` and `r` times, has the Dice score `2a / (l + r)`; the
minimum over all splits is used. Any extension of a prefix occurs at most as often as that prefix, has the same first
word, and has a suffix that occurs at least as often as the extension. So `2 f(prefix) / (f(first word) + f(prefix))`
is an *upper bound* on the score of the prefix and of every phrase that starts with it.

The first pass over the corpus counts all unigrams and bigrams. Each further pass expands the prefixes with the highest
bounds: it counts their one-word extensions on either side, which also shows whether one of them subsumes the prefix.
The search ends when every remaining prefix has a bound below the lowest score in its language's top k.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    get,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from greenledger.llm.columns import text_or_empty
from greenledger.llm.phrase_counts import (
    FILTER_BITS,
    TextSegments,
    PhraseFilter,
    count_phrases,
)
from greenledger.operators.joins import skew_join
from greenledger.sources.workspace import Scratch, materialize

# Scores are integers in millionths, rounded down.
MAX_SCORE = 1_000_000
UNKNOWN_LANGUAGE = "und"

# The frontier size limit grows by this factor on each pass, so the number of passes is logarithmic.
_WIDENING_FACTOR = 8
# Many phrases may tie at a language's cutoff, so they are first ranked within this many hash partitions.
_RANKING_PARTITIONS = 64


@dataclass(frozen=True)
class CollocationConfig:
    """Selection criteria and search settings for collocation mining.

    A candidate has two to `max_words` words and occurs at least `min_count` times. It is subsumed by a longer one that
    contains it and has at least `absorb_percent` percent of its count. `first_frontier` is the number of prefixes per
    language in the first expansion; neither it nor `sieve_bits` changes the result.
    """

    top: int = 2000
    min_count: int = 30
    max_words: int = 4
    absorb_percent: int = 80
    first_frontier: int = 32_000
    sieve_bits: int = FILTER_BITS

    def __post_init__(self) -> None:
        if (
            min(
                self.top,
                self.min_count,
                self.max_words - 1,
                self.first_frontier,
                self.sieve_bits,
            )
            < 1
        ):
            raise ValueError(
                "A phrase has at least two words, and all limits must be positive"
            )


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Return the top non-subsumed phrases per language as `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    `n` is the language's total word count. If splits tie on score, `l` and `r` come from the first. Ranks start at 1
    and are ordered by score, then count, then the phrase's bytes. Overlapping occurrences and duplicate rows are all
    counted. A null language becomes "und", null text is treated as empty, and long texts are not truncated. Empty input
    and languages without candidates produce no rows. Other columns are ignored. Invalid UTF-8 is read as U+FFFD.
    """
    language = coalesce(col(lang).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        language.alias("lang"),
        make_valid_utf8(text_or_empty(text)).cast("binary").alias("text"),
    )
    with Scratch() as scratch:
        phrases = search_phrases(texts, config, scratch)
        candidates = phrases.filter(
            _is_final_candidate(config) & (col("score") >= col("level"))
        )
        for keys in (
            ["lang", pmod(xxhash64("phrase"), lit(_RANKING_PARTITIONS))],
            ["lang"],
        ):
            rank = row_number().over(
                Window.partitionBy(*keys).orderBy(desc("score"), desc("a"), "phrase")
            )
            candidates = candidates.withColumn("rank", rank.cast("long")).filter(
                col("rank") <= config.top
            )
        return materialize(
            candidates.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def search_phrases(
    texts: DataFrame, config: CollocationConfig, scratch: Scratch
) -> DataFrame:
    """Run the search and return every phrase it counted, with its score and `expanded` flag.

    `level` is the score cutoff at or above which the language's results are complete.
    """
    counts = count_phrases(
        texts, _select_unigrams_and_bigrams, config.min_count
    ).withColumn("expanded", lit(False))
    counts = scratch.store(counts)
    frontier_size = config.first_frontier
    bigrams = counts.select("lang", _words().alias("words")).filter(
        F.size("words") == 2
    )
    with PhraseFilter.of(bigrams, config.sieve_bits) as frequent_pairs:
        while True:
            scored = scratch.store(_score_phrases(counts))
            phrases = skew_join(
                scored, scratch.store(_levels(scored, frontier_size, config)), "lang"
            )
            is_next = _is_expandable(config) & (col("bound") >= col("level"))
            with PhraseFilter.of(
                _with_subphrases(phrases.filter(is_next), config), config.sieve_bits
            ) as frontier:
                if frontier.is_empty():
                    return phrases
                selector = partial(
                    _select_extensions, frontier, frequent_pairs, config.max_words
                )
                extensions = count_phrases(
                    texts, selector, config.min_count
                ).withColumn("expanded", lit(False))
                combined = extensions.union(
                    phrases.select("lang", "phrase", "a", col("expanded") | is_next)
                )
                aggregates = (F.max(name).alias(name) for name in ("count", "expanded"))
                counts, previous_counts = (
                    scratch.store(combined.groupBy("lang", "phrase").agg(*aggregates)),
                    counts,
                )
            scratch.free(previous_counts, scored)
            frontier_size *= _WIDENING_FACTOR


def _words() -> Column:
    return split("phrase", " ")


def _is_expandable(config: CollocationConfig) -> Column:
    return (
        col("bound").isNotNull()
        & ~col("expanded")
        & (F.size(_words()) < config.max_words)
    )


def _is_final_candidate(config: CollocationConfig) -> Column:
    is_subsumed = expr(
        f"100BD * inside_longer >= {config.absorb_percent}BD * a"
    ).eqNullSafe(True)
    return col("score").isNotNull() & ~_is_expandable(config) & ~is_subsumed


def _select_unigrams_and_bigrams(pieces: TextSegments) -> dict[int, np.ndarray]:
    return dict.fromkeys((0, 1, 2), pieces.room > 0)


def _select_extensions(
    frontier: PhraseFilter,
    frequent_pairs: PhraseFilter,
    max_words: int,
    pieces: TextSegments,
) -> dict[int, np.ndarray]:
    """Select one-word extensions of frontier phrases, pruning any with a rare bigram since they must be rare too."""
    hashes, masks = pieces.hashes(max_words - 1), {}
    all_frequent = is_frequent = frequent_pairs.passes(hashes[2])
    for size in range(2, max_words):
        all_frequent = all_frequent & np.roll(is_frequent, 1 - size)
        in_frontier = frontier.passes(hashes[size])
        masks[size + 1] = all_frequent & (in_frontier | np.roll(in_frontier, -1))
    return masks


def _with_subphrases(prefixes: DataFrame, config: CollocationConfig) -> DataFrame:
    """Return the `words` of each prefix and of its subphrases, which must also be expanded to score its extensions."""
    spans = [
        (start, size)
        for size in range(2, config.max_words)
        for start in range(1, config.max_words - size + 1)
    ]
    subphrases = array_distinct(
        array(*(F.slice(_words(), start, size) for start, size in spans or [(1, 2)]))
    )
    return prefixes.select("lang", explode(subphrases).alias("words")).filter(
        F.size("words") > 1
    )


def _score_phrases(counts: DataFrame) -> DataFrame:
    """Compute each phrase's count `a`, weakest split, `bound` and highest containing-phrase count (`inside_longer`).

    A phrase that passed a filter as a false positive may have an uncounted part, in which case it has no score yet.
    """
    size = F.size(_words())

    def split_at(pos: Column) -> Column:
        head = F.slice(_words(), 1, pos)
        tail = F.slice(_words(), pos + 1, size)
        return array(array_join(head, " "), array_join(tail, " "))

    parts = posexplode(flatten(transform(sequence(lit(1), size - 1), split_at))).alias(
        "place", "part"
    )
    parts = counts.filter(size > 1).select("lang", "phrase", "count", parts)
    # Both sides are materialized, so Spark can split the skewed join keys of very common words.
    part_counts = parts.join(
        counts.select("lang", "phrase", "count").toDF("lang", "part", "f"),
        ["lang", "part"],
    )
    combined = counts
    for extra_rows in (
        part_counts.select("lang", "phrase", struct("place", "f").alias("side")),
        parts.select(
            "lang", col("part").alias("phrase"), col("count").alias("inside_longer")
        ),
    ):
        combined = combined.unionByName(extra_rows, allowMissingColumns=True)
    stats = combined.groupBy("lang", "phrase").agg(
        F.max("count").alias("a"),
        F.max("expanded").alias("expanded"),
        F.max("inside_longer").alias("inside_longer"),
        sort_array(collect_list("side"))["f"].alias("sides"),
    )

    def score_split(pos: Column) -> Column:
        left = get("sides", 2 * pos)
        right = get("sides", 2 * pos + 1)
        return struct(
            _score(left, right).alias("score"),
            pos.alias("place"),
            left.alias("l"),
            right.alias("r"),
        )

    has_all_parts = (size > 1) & (F.size("sides") == 2 * (size - 1))
    weakest = when(
        has_all_parts, array_min(transform(sequence(lit(0), size - 2), score_split))
    )
    scored = stats.withColumns(
        {
            "cut": weakest,
            "bound": when(has_all_parts, _score(get("sides", 0), col("a"))),
        }
    )
    return scored.select(
        "lang",
        "phrase",
        "a",
        "cut.l",
        "cut.r",
        "cut.score",
        "bound",
        "expanded",
        "inside_longer",
    )


def _score(left: Column, right: Column) -> Column:
    """Compute the Dice score using decimals, since the product may overflow 64 bits."""
    a, left, right = (count.cast("decimal(20, 0)") for count in (col("a"), left, right))
    return call_function("div", 2 * MAX_SCORE * a, left + right)


def _levels(
    scored: DataFrame, frontier_size: int, config: CollocationConfig
) -> DataFrame:
    """Compute each language's word count `n` and score cutoff `level`.

    The cutoff is the highest value reached by `top` final candidates or `frontier_size` expandable prefixes.
    It is read from a histogram, which has at most one row for each possible score.
    """
    level = (
        when(_is_expandable(config), col("bound"))
        .when(_is_final_candidate(config), col("score"))
        .otherwise(0)
    )
    histogram = scored.groupBy("lang", level.alias("level")).agg(
        count_if(_is_final_candidate(config)).alias("survivors"),
        count_if(_is_expandable(config)).alias("open"),
        F.max(when(col("phrase") == "", col("a"))).alias("n"),
    )
    window = Window.partitionBy("lang").orderBy(desc("level"))
    has_enough = (F.sum("survivors").over(window) >= config.top) | (
        F.sum("open").over(window) >= float(frontier_size)
    )
    cutoffs = histogram.withColumn("level", when(has_enough, col("level")).otherwise(0))
    return cutoffs.groupBy("lang").agg(
        F.max("level").alias("level"), F.max("n").alias("n")
    )
