"""Generic data quality checks and profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    when,
)

from greenledger.functions.numbers import or_zero, sum_where
from greenledger.functions.text import is_blank, is_missing
from greenledger.operators.joins import skew_join
from greenledger.sources.workspace import materialize


def key_audit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether `keys` is a primary key, with counts of blank and duplicate keys."""
    counts = df.groupBy(*keys).count().select(is_missing(keys).alias("blank"), "count")
    has_key = ~col("blank")
    is_duplicate = has_key & (col("count") > 1)
    return counts.agg(
        or_zero(F.sum("count")).alias("row_count"),
        sum_where("blank", "count").alias("blank_key_rows"),
        count_if(has_key).alias("distinct_keys"),
        count_if(is_duplicate).alias("repeated_keys"),
        sum_where(is_duplicate, "count").alias("rows_with_repeated_key"),
    ).withColumn(
        "is_primary_key", (col("blank_key_rows") == 0) & (col("repeated_keys") == 0)
    )


def find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the blank or duplicate keys, each with its `count`."""
    return df.groupBy(*keys).count().filter(is_missing(keys) | (col("count") > 1))


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicate keys with their row count (`records`) and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("records"), *aggregates)
        .filter(col("records") > 1)
    )


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Null keys are never considered duplicates."""
    return skew_join(
        df, duplicate_keys(df, keys).select(*keys), keys, "left_semi"
    ).select(*df.columns)


def missing_profile(df: DataFrame, sentinels: Sequence[str]) -> DataFrame:
    """Count the null, blank, sentinel and populated values in each string column."""

    def build_column_counts(name: str) -> Column:
        value = trim(name)
        counts = array(
            count(name), count_if(value == ""), count_if(value.isin(*sentinels))
        )
        return struct(lit(name).alias("column_name"), counts.alias("counts"))

    totals = df.agg(
        count("*").alias("total"),
        array(*map(build_column_counts, df.columns)).alias("per_column"),
    )
    non_null_count, blank_count, sentinel_count = (col("counts")[i] for i in range(3))
    return totals.select("total", inline("per_column")).select(
        "column_name",
        (col("total") - non_null_count).alias("null_rows"),
        blank_count.alias("blank_rows"),
        sentinel_count.alias("sentinel_rows"),
        (non_null_count - blank_count - sentinel_count).alias("filled_rows"),
    )


def paired_missing_counts(
    df: DataFrame, first_col: str, second_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows in which both, only one or neither of two columns is blank."""
    first_missing = is_blank(first_col)
    second_missing = is_blank(second_col)
    return df.groupBy(*by).agg(
        count_if(first_missing & second_missing).alias("both_missing"),
        count_if(first_missing & ~second_missing).alias(f"only_{first_col}_missing"),
        count_if(~first_missing & second_missing).alias(f"only_{second_col}_missing"),
        count_if(~first_missing & ~second_missing).alias("neither_missing"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the `row_count` of each distinct `value` per column in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def domain_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `value_counts` with each column's `cardinality`, which excludes nulls and empty strings."""
    counts = materialize(value_counts(df, columns))
    cardinalities = counts.groupBy("column_name").agg(
        count_if(col("value") != "").alias("cardinality")
    )
    # Safe to broadcast: one row per profiled column, regardless of table size.
    return counts.join(broadcast(cardinalities), "column_name")


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the non-null values that account for at least `min_share` of a string column, with exact counts.

    The first pass builds a Misra-Gries summary of `2 / min_share` candidates per column, which
    has no false negatives. The second pass counts the candidates and collapses all other values
    into one group, so the long tail of rare values is never shuffled.
    """
    summary = df.stat.freqItems(list(columns), min_share / 2).first()
    candidates = {
        name: when(
            col(name).isin([value for value in values if value is not None]), col(name)
        )
        for name, values in zip(columns, summary)
    }
    counts = value_counts(df.withColumns(candidates), columns)
    totals = counts.withColumn(
        "table_rows", F.sum("row_count").over(Window.partitionBy("column_name"))
    )
    return totals.filter(
        col("value").isNotNull() & (col("row_count") / col("table_rows") >= min_share)
    )


def audit_functional_dependency(df: DataFrame, left: str, right: str) -> DataFrame:
    """Check for a functional dependency between two columns in both directions.

    Returns each distinct pair of non-null values with its row count (`records`), the number of `right` values
    for its `left` value (`partners_of_left`), and vice versa (`partners_of_right`).
    """
    pairs = materialize(
        df.groupBy(left, right).agg(count("*").alias("records")).dropna()
    )
    audited = pairs
    for join_key, count_col in (
        (left, "partners_of_left"),
        (right, "partners_of_right"),
    ):
        audited = skew_join(
            audited, pairs.groupBy(join_key).agg(count("*").alias(count_col)), join_key
        )
    return audited


def diff_selections(
    df: DataFrame, columns: Sequence[str], filters: Mapping[str, Column]
) -> DataFrame:
    """Return the symmetric difference of the rows matching two named filters; an empty result means equal sets.

    Each distinct row matched by only one filter is labeled with that filter's name in `side`.
    This is equivalent to a null-safe EXCEPT in both directions, but needs only one scan and one shuffle.
    """
    (first_name, first_filter), (second_name, second_filter) = filters.items()
    membership = (
        df.filter(first_filter | second_filter)
        .groupBy(*columns)
        .agg(
            (count_if(first_filter) > 0).alias("in_first"),
            (count_if(second_filter) > 0).alias("in_second"),
        )
    )
    side = when(col("in_first"), first_name).otherwise(second_name)
    return membership.filter(col("in_first") != col("in_second")).select(
        side.alias("side"), *columns
    )


def reconcile_keys(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return the rows of two tables whose key is missing from the other, labeled with their table's name in `side`."""
    (left_name, left), (right_name, right) = tables.items()

    def anti_join(name: str, df: DataFrame, other: DataFrame) -> DataFrame:
        unmatched = skew_join(df, other.select(key).distinct(), key, "left_anti")
        return unmatched.select(lit(name).alias("side"), "*")

    return anti_join(left_name, left, right).unionByName(
        anti_join(right_name, right, left), allowMissingColumns=True
    )
