"""Numeric parsing and null-safe arithmetic.

Spark's casts also accept `NaN`, `inf`, `1d`, hexadecimal floats and tabs, none of which is a valid
number in the registers, so every parser validates the format first.
"""

import math
import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    replace,
    try_divide,
    when,
)

from greenledger.functions import ColumnOrName, to_column
from greenledger.functions.text import is_blank

HECTARES_PER_KM2 = 100
M2_PER_HECTARE = 10_000

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def _null_if_malformed(text: Column, number: Column, decimal_sep: str) -> Column:
    """Return `number` if `text` is a well-formed finite number using `decimal_sep`, otherwise null.

    The first pattern is a fast path for the common case, which cannot overflow and needs only one cast.
    """
    simple_pattern = rf"\A[0-9]{{1,30}}(?:{decimal_sep}[0-9]*)?\z"
    general_pattern = rf"\A *[+-]?(?:[0-9]+(?:{decimal_sep}[0-9]*)?|{decimal_sep}[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
    return when(text.rlike(simple_pattern), number).when(
        text.rlike(general_pattern) & is_finite(number), number
    )


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a number is neither NaN nor infinite; return null for null input."""
    return F.abs(number) < math.inf


def parse_decimal_point(text: ColumnOrName) -> Column:
    """Parse a finite double such as `12.5` or `1.5E+03`; return null if invalid."""
    text = to_column(text)
    return _null_if_malformed(text, text.try_cast("double"), "[.]")


def parse_decimal_comma(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a finite double with a decimal comma or point; return null if invalid.

    With `strict`, invalid non-blank text raises an error.
    """
    text = to_column(text)
    number = _null_if_malformed(
        text, replace(text, lit(","), lit(".")).try_cast("double"), "[.,]"
    )
    if strict:
        return number.when(
            ~is_blank(text), raise_error(concat(lit("Not a number: "), text))
        )
    return number


def parse_int(text: ColumnOrName, default: int | None = None) -> Column:
    """Parse a 64-bit integer such as `07`; return `default` for anything else, including `1.0`."""
    text = to_column(text)
    number = when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
    return number if default is None else coalesce(number, lit(default))


def try_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Cast a string directly to decimal, rounding half up; return null on malformed input or overflow."""
    number = parse_decimal_point(text)
    digits = when(number == 0, "0").when(number.isNotNull(), to_column(text))
    return digits.try_cast(f"decimal({precision},{scale})")


def area_units(hectares: ColumnOrName) -> tuple[Column, Column]:
    """Convert a `decimal(18,4)` area in hectares to exact square kilometres and square metres."""
    hectares = to_column(hectares)
    # Decimals are much cheaper to multiply than to divide, and this factor is exact.
    km2 = hectares * (1 / Decimal(HECTARES_PER_KM2))
    return km2.cast("decimal(22,8)"), (hectares * M2_PER_HECTARE).cast("decimal(24,4)")


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, strict: bool = False
) -> Column:
    """Divide two columns. Division by zero returns null, or raises an error with `strict`."""
    quotient = try_divide(numerator, denominator)
    if strict:
        return when(
            to_column(denominator) == 0, raise_error("Division by zero")
        ).otherwise(quotient)
    return quotient


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(number, lit(0))


def row_total(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns row-wise, left to right, treating null as zero."""
    return reduce(operator.add, map(or_zero, columns))


def sum_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate: sum `value` over the rows matching `condition`; return zero if none match."""
    return or_zero(F.sum(when(to_column(condition), to_column(value))))


def weighted_sum(weight: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate: sum `weight * value`; return null if every value is null."""
    return F.sum(to_column(weight) * to_column(value))
