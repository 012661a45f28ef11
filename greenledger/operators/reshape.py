"""Operators that change the grain of a table: pivots, exploding delimited lists, and subtotals."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    split,
    struct,
    trim,
    when,
)

Levels = Mapping[str, Sequence[str]]


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key, summing `value_col` for each label in `columns` (output column name to label).

    Keys that have only unlisted labels are kept, with null sums.
    """
    label_index = array_position(lit(list(columns.values())), col(label))
    pivot_values = list(range(1, len(columns) + 1))
    pivoted = (
        df.withColumn("place", label_index)
        .groupBy(*keys)
        .pivot("place", pivot_values)
        .sum(value_col)
    )
    return pivoted.toDF(*keys, *columns)


def zip_explode(
    df: DataFrame, columns: Sequence[str], separator: str = ";"
) -> DataFrame:
    """Explode parallel delimited lists into one row per position, trimming each item.

    The output is truncated to the shortest list. An empty string counts as one empty item, and a null
    list produces no rows.
    """
    arrays = [split(name, re.escape(separator)).alias(name) for name in columns]
    exploded = df.withColumn("_item", explode(arrays_zip(*arrays)))
    unpacked = exploded.withColumns(
        {name: trim(col("_item")[name]) for name in columns}
    )
    return unpacked.drop("_item").dropna(subset=list(columns))


def subtotals(df: DataFrame, levels: Levels, *aggregates: Column) -> DataFrame:
    """Roll up pre-aggregated rows to each named grouping level in `levels`.

    Keys that a level does not use are null. Unlike `rollup`, a level without keys returns its
    grand total row even when the input is empty.
    """
    level_dfs = [
        df.groupBy(*keys).agg(*aggregates).select(lit(level).alias("level"), "*")
        for level, keys in levels.items()
    ]
    combined = reduce(
        lambda acc, level_df: acc.unionByName(level_df, allowMissingColumns=True),
        level_dfs,
    )
    key_cols = ["level", *_level_keys(levels)]
    return combined.select(
        *key_cols, *(name for name in combined.columns if name not in key_cols)
    )


def repeat_per_level(df: DataFrame, levels: Levels) -> DataFrame:
    """Replicate each row once per level, keyed as in `subtotals`, for computing non-additive measures."""
    keys = _level_keys(levels)
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            *(when(lit(k in level_keys), col(k)).alias(k) for k in keys)
        )
        for level, level_keys in levels.items()
    ]
    return df.select(
        inline(array(*grouping_sets)),
        *(name for name in df.columns if name not in keys)
    )


def stack_tables(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union all tables by column name, adding the source table name as the first column."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label), "*") for name, df in tables.items()),
    )


def _level_keys(levels: Levels) -> list[str]:
    return list(dict.fromkeys(key for keys in levels.values() for key in keys))
