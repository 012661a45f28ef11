"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from greenledger.operators.sizing import (
    fits_broadcast,
    needs_shuffle,
    inputs_fit_broadcast,
)
from greenledger.operators.tiled_joins import (
    JoinType,
    sliced_join,
    tiled_join,
    drop_null_keys,
)
from greenledger.sources.workspace import materialize

# The ratio of output to input rows above which a task's output is worth redistributing.
_FAN_OUT_THRESHOLD = 64


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
    *,
    null_safe: bool = False,
    many_to_many: bool = False,
) -> DataFrame:
    """Compute `rows.join(lookup, on, how)` without sending all rows of a hot key to one task.

    A small enough lookup is broadcast, so `rows` is not shuffled at all.
    Otherwise the hot keys of `rows` are split into slices assigned round-robin to tasks, and the matching
    lookup rows are replicated to each slice. The lookup should have few rows per key. If it can also have hot
    keys, set `many_to_many`: hot keys are then identified by output row count, and their output is distributed
    across tasks regardless of input partitioning. With `null_safe`, null keys match each other.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if many_to_many and how not in ("inner", "left"):
        raise ValueError(
            "For a semi or anti join, pass the lookup's distinct keys instead of many_to_many"
        )
    if null_safe:
        key_struct = struct(*keys)
        rows = rows.withColumn("_packed", key_struct)
        lookup = lookup.withColumn("_packed", key_struct).drop(*keys)
        return skew_join(rows, lookup, "_packed", how, many_to_many=many_to_many).drop(
            "_packed"
        )
    if many_to_many:
        return _fan_out_join(rows, lookup, keys, how)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    # Skip skew handling: a stream cannot be sampled, and no key in a small table can overload a task.
    if rows.isStreaming or inputs_fit_broadcast(rows):
        return rows.join(lookup, keys, how)
    if inputs_fit_broadcast(lookup):
        # Spark estimates a join of small tables as the product of their sizes; materialize to get the actual size.
        lookup = materialize(lookup)
        if fits_broadcast(lookup):
            return rows.join(broadcast(lookup), keys, how)
    return sliced_join(_ensure_rereadable(rows), lookup, keys, how)


def find_new_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows not in `existing`, using null-safe equality, like `rows.subtract(existing)`.

    Duplicates are combined before the shuffle. If `rows` is small, its hashes are broadcast to prefilter
    `existing`, which then needs only a scan rather than a full shuffle.
    """
    rows, existing = (
        df.select(struct(*rows.columns).alias("row")) for df in (rows, existing)
    )
    hashes = rows.select(xxhash64("row").alias("hash"))
    if fits_broadcast(hashes) and not inputs_fit_broadcast(existing):
        existing = existing.join(
            broadcast(hashes), xxhash64("row") == col("hash"), "left_semi"
        )
    return rows.distinct().join(existing, "row", "left_anti").select("row.*")


def _fan_out_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: JoinType
) -> DataFrame:
    """Use a broadcast join if the lookup is small and has no hot keys, and a tiled join otherwise."""
    lookup = _ensure_rereadable(drop_null_keys(lookup, keys))
    hot_keys = (
        lookup.groupBy(struct(*keys)).count().filter(col("count") > _FAN_OUT_THRESHOLD)
    )
    if fits_broadcast(lookup) and hot_keys.isEmpty():
        return rows.join(broadcast(lookup), keys, how)
    return tiled_join(_ensure_rereadable(rows), lookup, keys, how)


def _ensure_rereadable(df: DataFrame) -> DataFrame:
    """Materialize `df` if it needs a shuffle, so that rereading it is cheap and returns rows in the same order."""
    return materialize(df) if needs_shuffle(df) else df
