"""Ranking, median and top-k operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from greenledger.operators.joins import skew_join
from greenledger.sources.workspace import materialize


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`, globally or per group, with a 1-based `position`.

    In both cases each task selects its local top `k` before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if by:
        return df.withColumn("position", position).filter(col("position") <= k)
    return df.orderBy(*order_by).limit(k).withColumn("position", position)


def cumulative_counts(
    df: DataFrame,
    sort_cols: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute `rows`, `rows_before` and `group_rows` per group and distinct `sort_cols` value, with nulls last.

    The distinct values are range-partitioned evenly, regardless of group boundaries. Running totals
    are computed within each partition and then offset by the totals of the preceding partitions.
    """
    order_by = [
        desc_nulls_last(name) if descending else asc_nulls_last(name)
        for name in sort_cols
    ]
    counts = df.groupBy(*by, *sort_cols).agg(count("*").alias("rows"))
    # Materialize because Spark samples the range boundaries, and both consumers below must see the same ones.
    partitioned = materialize(
        counts.repartitionByRange(*by, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )

    def count_preceding(window) -> Column:
        return F.sum("rows").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("rows")

    group_window = Window.partitionBy(*by)
    partition_counts = partitioned.groupBy(*by, "slice").agg(
        F.sum("rows").alias("rows")
    )
    offsets = partition_counts.select(
        struct(*by, "slice").alias("part"),
        count_preceding(group_window.orderBy("slice")).alias("offset"),
        F.sum("rows").over(group_window).alias("group_rows"),
    )
    rows_before = col("offset") + count_preceding(
        Window.partitionBy("part").orderBy(*order_by)
    )
    return (
        partitioned.withColumn("part", struct(*by, "slice"))
        .join(offsets, "part")
        .select(*by, *sort_cols, "rows", rows_before.alias("rows_before"), "group_rows")
    )


def rank_rows(
    df: DataFrame,
    sort_cols: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add each row's rank within its group as `position` (SQL RANK semantics) and the group size as `group_rows`."""
    ranks = cumulative_counts(df, sort_cols, by, descending).select(
        *by, *sort_cols, (col("rows_before") + 1).alias("position"), "group_rows"
    )
    return skew_join(df, ranks, [*by, *sort_cols], null_safe=True)


def exact_median(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact `median` of each group's non-null values, averaging the middle two for even counts.

    Unlike Spark's built-in `median`, this does not collect a group's values in a single task's memory.
    """
    counts = cumulative_counts(df.filter(col(value_col).isNotNull()), [value_col], by)
    rows_before = col("rows_before")
    midpoint = col("group_rows") / 2
    middle_values = counts.filter(
        (rows_before <= midpoint) & (midpoint <= rows_before + col("rows"))
    )
    return middle_values.groupBy(*by).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `sort_cols` values. Nulls sort lowest."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*non_key_cols), struct(*sort_cols))
    return (
        df.groupBy(*keys)
        .agg(latest_row.alias("winner"))
        .select(*keys, "winner.*")
        .select(*df.columns)
    )
