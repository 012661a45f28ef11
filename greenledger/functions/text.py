"""String expressions for the registers' free-text fields. Only U+0020 counts as a space."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    lit,
    split_part,
    trim,
    try_element_at,
    upper,
    when,
)

from greenledger.functions import ColumnOrName, to_column


def normalized(text: ColumnOrName) -> Column:
    """Trim and uppercase a string, preserving accents and inner spaces."""
    return upper(trim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or all spaces. Never returns null."""
    return coalesce(trim(text), lit("")) == ""


def is_missing(
    texts: Iterable[ColumnOrName],
    how: Literal["any", "all"] = "any",
    tokens: Sequence[str] = (),
) -> Column:
    """Check whether any (or all) of the strings are blank or in `tokens` after trimming. Never returns null."""
    conditions = (coalesce(trim(text), lit("")).isin("", *tokens) for text in texts)
    return reduce({"any": operator.or_, "all": operator.and_}[how], conditions)


def is_unlisted(text: ColumnOrName, allowed: Sequence[str]) -> Column:
    """Check whether a string is non-blank and not in `allowed` after trimming. Never returns null."""
    return ~is_missing([text], tokens=allowed)


def split_code_label(text: ColumnOrName, separator: str = ":") -> tuple[Column, Column]:
    """Split `code:label` into an uppercase code and label; the label is empty if there is no separator."""
    code, label = (
        upper(split_part(text, lit(separator), lit(part))) for part in (1, 2)
    )
    return code, label


def recode(
    value: ColumnOrName, mapping: Mapping[str, str], keep_other: bool = False
) -> Column:
    """Look up a value in `mapping`; unmapped values become null, or pass through with `keep_other`."""
    lookup = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    mapped = try_element_at(lookup, to_column(value))
    return coalesce(mapped, value) if keep_other else mapped


def fill_tokens(
    text: ColumnOrName, tokens: Sequence[str], default: str, fill_null: bool = False
) -> Column:
    """Replace the listed tokens, and optionally null, with `default`; leave other values unchanged."""
    text = to_column(text)
    should_fill = text.isin(*tokens)
    if fill_null:
        should_fill = text.isNull() | should_fill
    return when(should_fill, default).otherwise(text)


def classify_pattern(
    text: ColumnOrName, rules: Mapping[str, object], default: object
) -> Column:
    """Return the value of the first matching case-sensitive LIKE pattern, or `default` if none match."""
    text = to_column(text)
    return coalesce(
        *(when(text.like(pattern), value) for pattern, value in rules.items()),
        lit(default)
    )


def join_array(items: ColumnOrName, separator: str = "; ") -> Column:
    """Join an array into a string, preserving order and empty items; a null array gives an empty string."""
    return concat_ws(separator, to_column(items).cast("array<string>"))
