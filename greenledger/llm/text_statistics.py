"""Counts and shares that describe a text, computed within its row by built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    concat,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from greenledger.llm.columns import (
    WORD,
    evaluate_once,
    count_matches,
    unused_column_name,
    text_or_empty,
    split_words,
)

WINDOW_WORDS = 3
SYMBOLS = r"[#*$%&|<>]"

# The features that rules may test, each as one count divided by another.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_text_counts(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add the struct column `name` with counts over the whole text, which are all 0 for null.

    `word_chars` counts the code points in words, and `n_lines` the lines that have a word. `n_dup_lines` are
    those of them that equal an earlier line. `n_repeat_words` are the words in any run of three that the text
    has twice or more, its first occurrence included.
    """
    words, lines, windows = (
        unused_column_name(docs, part) for part in ("words", "lines", "windows")
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(text, SYMBOLS),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col(words), col(windows)),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_upper": count_matches(text, r"\p{Lu}"),
        "n_non_letters": count_matches(text, r"[\x21-\x40\x5B-\x60\x7B-\x7E]"),
    }
    return (
        docs.withColumn(words, evaluate_once(split_words(text)))
        .withColumn(
            lines,
            evaluate_once(
                F.filter(
                    split(text_or_empty(text), "\n"), lambda line: line.rlike(WORD)
                )
            ),
        )
        .withColumn(windows, evaluate_once(_sorted_windows(col(words))))
        .withColumn(
            name,
            evaluate_once(
                struct(
                    *(count.cast("long").alias(key) for key, count in counts.items())
                )
            ),
        )
        .drop(words, lines, windows)
    )


def features(counts: Column) -> dict[str, Column]:
    """The `FEATURES` of a struct of counts; a share of nothing is 0."""
    return {
        name: counts[part] / greatest(counts[whole], lit(1))
        for name, (part, whole) in FEATURES.items()
    }


def _sorted_windows(words: Column) -> Column:
    """A number for each of a text's `n` windows: its hash, rounded to a multiple of `n`, plus its place.

    Sorted, equal windows are neighbours, and the remainder by `n` still tells where each one starts.
    """
    count = size(words) - (WINDOW_WORDS - 1)

    def numbered(place: Column) -> Column:
        hashed = shiftrightunsigned(
            xxhash64(*(words[place + step] for step in range(WINDOW_WORDS))), 2
        )
        return call_function("div", hashed, count) * count + place

    return when(count > 1, sort_array(transform(sequence(lit(0), count - 1), numbered)))


def _count_repeated_words(words: Column, windows: Column) -> Column:
    count = size(windows)

    def start(rank: Column) -> Column:
        return (windows[rank] % count).cast("int") + 1

    def equals_previous(rank: Column) -> Column:
        same_words = F.slice(words, start(rank), WINDOW_WORDS) == F.slice(
            words, start(rank - 1), WINDOW_WORDS
        )
        return (windows[rank] - windows[rank - 1] < count) & same_words

    def covered(rank: Column) -> Column:
        return concat(
            *(
                sequence(start(each), start(each) + (WINDOW_WORDS - 1))
                for each in (rank - 1, rank)
            )
        )

    places = flatten(
        transform(F.filter(sequence(lit(1), count - 1), equals_previous), covered)
    )
    return when(windows.isNull(), 0).otherwise(size(array_distinct(places)))
