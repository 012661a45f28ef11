"""Enrich a table through a chain of lookup joins, and compute the resulting fan-out in advance.

A left join keeps every input row but silently duplicates those with several matches, and each further lookup
compounds the fan-out. `profile_fan_out` computes it from key counts, however large the result, and `check_fan_out`
fails a job that exceeds a limit. A left join also drops unmatched lookup rows; `unmatched_lookup_rows` returns those.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from greenledger.functions.numbers import or_zero
from greenledger.operators.joins import skew_join
from greenledger.sources.store import DataCheckError


@dataclass(frozen=True)
class Lookup:
    """A named lookup table to join on `keys`.

    Set `fans_out` if the number of rows per key is unbounded. The keys are then counted first, and the output rows
    of hot keys are distributed evenly across tasks.
    """

    name: str
    table: DataFrame
    keys: Sequence[str]
    fans_out: bool = False

    def added_columns(self) -> list[str]:
        """Return the non-key columns that the join adds."""
        return self.table.drop(*self.keys).columns


def left_join_chain(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join each lookup in order, returning the columns of `df` followed by those each lookup adds.

    A lookup may join on columns added by an earlier one. Unmatched rows get nulls in its columns, and null keys
    never match. Duplicate column names raise a ValueError, since later references to them would be ambiguous.
    """
    columns = [
        *df.columns,
        *(name for lookup in lookups for name in lookup.added_columns()),
    ]
    if duplicates := [
        name for name, count in Counter(map(str.lower, columns)).items() if count > 1
    ]:
        raise ValueError(
            f"Several tables of the chain have the columns {duplicates}; drop or rename them first"
        )
    for lookup in lookups:
        df = skew_join(
            df, lookup.table, lookup.keys, "left", many_to_many=lookup.fans_out
        )
    return df.select(*columns)


def unmatched_lookup_rows(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the lookup rows with no match in `df`, including those with a null join key."""
    unmatched = skew_join(
        lookup.table, df.select(*lookup.keys).distinct(), lookup.keys, "left_anti"
    )
    return unmatched.select(*lookup.table.columns)


def count_join_matches(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Return each join key combination with its row count (`rows`) and a struct of matches per lookup (`partners`).

    All join keys must be columns of `df`. Every table is pre-aggregated, so only keys and counts are shuffled.
    """
    keys = list(dict.fromkeys(key for lookup in lookups for key in lookup.keys))
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("rows"))
    for idx, lookup in enumerate(lookups):
        lookup_counts = lookup.table.groupBy(*lookup.keys).agg(
            F.count("*").alias(f"_partners_{idx}")
        )
        key_counts = skew_join(key_counts, lookup_counts, lookup.keys, "left")
    match_counts = (
        or_zero(f"_partners_{idx}").alias(lookup.name)
        for idx, lookup in enumerate(lookups)
    )
    return key_counts.select(*keys, "rows", struct(*match_counts).alias("partners"))


def profile_fan_out(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Profile each `step` of `left_join_chain` using `count_join_matches`, without producing the joined rows.

    Of the `rows_in` joined to each `lookup`, `unmatched_rows` have no match and `multiplied_rows` have several.
    `most_partners` is the maximum match count, and `rows_out` is the row count passed to the next step.
    """
    rows_in, steps = col("rows"), []
    for step, lookup in enumerate(lookups, 1):
        match_count = col("partners")[lookup.name]
        rows_out = rows_in * greatest(match_count, lit(1))
        metrics = {
            "rows_in": F.sum(rows_in),
            "unmatched_rows": F.sum(when(match_count == 0, rows_in)),
            "multiplied_rows": F.sum(when(match_count > 1, rows_in)),
            "most_partners": F.max(match_count),
            "rows_out": F.sum(rows_out),
        }
        metric_cols = (or_zero(metric).alias(name) for name, metric in metrics.items())
        steps.append(
            struct(
                lit(step).alias("step"), lit(lookup.name).alias("lookup"), *metric_cols
            )
        )
        rows_in = rows_out
    return (
        count_join_matches(df, lookups)
        .agg(array(*steps).alias("steps"))
        .select(inline("steps"))
    )


def check_fan_out(df: DataFrame, lookups: Sequence[Lookup], max_growth: float) -> None:
    """Raise DataCheckError if the chain would multiply the row count by more than `max_growth`, without running it.

    The error reports the key that produces the most rows and its match count in each lookup. All join keys must be
    columns of `df`. An infinite limit skips the check.
    """
    if not max_growth >= 1:
        raise ValueError("Outer joins keep every row, so max_growth must be at least 1")
    if math.isinf(max_growth):
        return
    key_counts = count_join_matches(df, lookups)
    key_struct = struct(*key_counts.drop("rows", "partners").columns).alias("key")
    # Use doubles, since the product of a few hot key counts can overflow a 64-bit integer.
    factors = (greatest(col("partners")[lookup.name], lit(1)) for lookup in lookups)
    rows_out = math.prod(factors, start=col("rows").cast("double"))
    max_by_rows_out = F.max(
        struct(rows_out.alias("made"), key_struct, "rows", "partners")
    )
    total_in, total_out, worst = key_counts.agg(
        F.sum("rows"), F.sum(rows_out), max_by_rows_out
    ).first()
    if total_in and total_out / total_in > max_growth:
        raise DataCheckError(
            f"The joins would make {total_out:,.0f} rows of {total_in:,}, over {max_growth:g} times as many. Most come from "
            f"{worst.key.asDict()}: {worst.made:,.0f}, from {worst.rows:,} rows with {worst.partners.asDict()} partners"
        )
