"""Skew-aware joins that balance output rows across tasks.

A join key's output size is the product of its row counts on both sides. When that is a significant fraction of the
per-task load, the key is salted on both sides to form a grid of small, nearly square tiles. Tiles are numbered in
descending size and assigned to tasks round-robin, so any two tasks differ by at most one tile. Hash partitioning a few
large tiles would risk collisions. The remaining keys are numerous enough to balance under hash partitioning.

A row's salt is a hash of its position within its partition. Unlike a hash of its values, this also spreads duplicate
rows. Inputs must have a deterministic row order across task retries, as materialized tables do.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import wraps
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from greenledger.operators.sizing import shuffle_partitions
from greenledger.sources.workspace import Scratch, materialize

HOT_KEY_SAMPLE = 0.01
# Divisors of the per-task load that give the maximum tile size and the hot key threshold, respectively.
_TILES_PER_SHARE = 8
_KEYS_PER_SHARE = 32
# Below this row count, explicit partition assignment is not worth the overhead.
_MIN_TILE_ROWS = 256
_WORKING_COLUMNS = (
    "_key",
    "_grid",
    "_down",
    "_across",
    "_tile",
    "_one_of_several",
    "_matched",
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def _avoid_column_collisions(
    join: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Wrap a join to temporarily rename input columns that collide with its internal columns."""

    @wraps(join)
    def wrapper(
        rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType
    ) -> DataFrame:
        collisions = (
            name
            for name in (*rows.columns, *lookup.columns)
            if name.lower() in _WORKING_COLUMNS
        )
        temp_names = {name: f"{name}_{uuid.uuid4().hex}" for name in collisions}
        renamed_inputs = (df.withColumnsRenamed(temp_names) for df in (rows, lookup))
        joined = join(*renamed_inputs, [temp_names.get(key, key) for key in keys], how)
        return joined.withColumnsRenamed(
            {temp_name: name for name, temp_name in temp_names.items()}
        )

    return wrapper


@_avoid_column_collisions
def tiled_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"],
) -> DataFrame:
    """Return `rows.join(lookup, keys, how)` with the output balanced across the session's shuffle partitions.

    Either side may have hot keys. Key frequencies are computed first, so both inputs are read twice.
    """
    key = _composite_join_key(rows, lookup, keys)
    lookup = drop_null_keys(lookup, keys)
    is_left = col("_ours")
    all_keys = rows.select(key.alias("_key"), lit(True).alias("_ours")).union(
        lookup.select(key, lit(False))
    )
    grids = _plan_tile_grids(
        all_keys.groupBy("_key").agg(
            count_if(is_left).alias("ours"), count_if(~is_left).alias("theirs")
        )
    )
    tiled_lookup = (
        _repartition_by_tile(lookup, key, grids, "across", "down")
        .drop("_one_of_several")
        .withColumn("_matched", lit(True))
    )
    joined = _repartition_by_tile(rows, key, grids, "down", "across").join(
        tiled_lookup, [*keys, "_tile"], how
    )
    # Left rows are only replicated for keys present in the lookup, so unmatched replicas are safe to drop.
    return joined.filter("_matched OR _one_of_several IS NOT TRUE").drop(
        "_tile", "_matched", "_one_of_several"
    )


@_avoid_column_collisions
def sliced_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    """Return `rows.join(lookup, keys, how)` for a lookup with few rows per key, balancing `rows` across tasks.

    Only `rows` is salted, so the lookup is read once. Hot keys are detected from a sample of `rows`, which affects
    partitioning but never the result. Falls back to a regular join when there are no hot keys.
    """
    key = _composite_join_key(rows, lookup, keys)
    lookup = drop_null_keys(lookup, keys)
    sampled = (
        rows.select(key.alias("_key")).sample(HOT_KEY_SAMPLE, seed=0).groupBy("_key")
    )
    grids = _plan_tile_grids(
        sampled.agg((count("*") / HOT_KEY_SAMPLE).alias("ours"), lit(1).alias("theirs"))
    )
    if grids.isEmpty():
        return rows.join(lookup, list(keys), how)
    salted_rows = _repartition_by_tile(rows, key, grids, "down", "across")
    replicated_lookup = _repartition_by_tile(lookup, key, grids, "across", "down")
    return salted_rows.join(replicated_lookup, [*keys, "_tile"], how).drop(
        "_tile", "_one_of_several"
    )


def drop_null_keys(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any join key, since they can never match."""
    for key in keys:
        lookup = lookup.filter(col(key).isNotNull())
    return lookup


def _composite_join_key(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> Column:
    """Build a struct of the join keys cast to common types, as equal numbers of different widths hash differently."""
    common_schema = rows.select(*keys).union(lookup.select(*keys)).schema
    return struct(
        *(
            col(name).cast(field.dataType).alias(name)
            for name, field in zip(keys, common_schema)
        )
    )


def _plan_tile_grids(key_counts: DataFrame) -> DataFrame:
    """Return a `_grid` per hot `_key`: left (`down`) and right (`across`) salt bucket counts and the `first` tile ID.

    `key_counts` holds each key's left (`ours`) and right (`theirs`) row counts. There are at most `_KEYS_PER_SHARE`
    hot keys per task, which bounds the size of the numbering window and the broadcast.
    """
    left_count, right_count = (
        greatest(name, lit(1)).cast("double") for name in ("ours", "theirs")
    )
    load, num_tiles, left_buckets, right_buckets = map(
        col, ("load", "parts", "down", "across")
    )
    tile_size_window = Window.partitionBy(isnull("_key")).orderBy(
        -load / (left_buckets * right_buckets), "_key"
    )
    with Scratch() as scratch:
        # Low-volume keys only contribute to the total, so aggregate them into a single row.
        key_loads = key_counts.groupBy(
            when(left_count * right_count > _MIN_TILE_ROWS, col("_key")).alias("_key")
        )
        key_loads = scratch.store(
            key_loads.agg(
                F.sum(left_count * right_count).alias("load"),
                F.max(left_count / right_count).alias("shape"),
            )
        )
        rows_per_task = (
            key_loads.agg(F.sum(load)).first()[0] or 0
        ) / shuffle_partitions(key_counts)
        return materialize(
            key_loads.filter(
                col("_key").isNotNull() & (load > rows_per_task / _KEYS_PER_SHARE)
            )
            .withColumn(
                "parts",
                ceil(load / max(rows_per_task / _TILES_PER_SHARE, _MIN_TILE_ROWS)),
            )
            .withColumn(
                "down",
                _clamp(F.round(sqrt(num_tiles * col("shape"))), lit(1), num_tiles).cast(
                    "long"
                ),
            )
            .withColumn("across", ceil(num_tiles / left_buckets))
            .withColumn(
                "first",
                F.sum(left_buckets * right_buckets).over(tile_size_window)
                - left_buckets * right_buckets,
            )
            .select("_key", struct("down", "across", "first").alias("_grid"))
        )


def _repartition_by_tile(
    df: DataFrame, key: Column, grids: DataFrame, salt_axis: str, replica_axis: str
) -> DataFrame:
    """Salt hot key rows along `salt_axis`, replicate them along `replica_axis`, and repartition by `_tile`."""
    grid = col("_grid")
    num_partitions = shuffle_partitions(df)
    tile_id = grid["first"] + col("_down") * grid["across"] + col("_across")
    return (
        df.join(broadcast(grids), key == col("_key"), "left")
        .withColumn(
            f"_{salt_axis}",
            pmod(xxhash64(monotonically_increasing_id()), grid[salt_axis]),
        )
        .withColumn(
            f"_{replica_axis}", explode_outer(sequence(lit(0), grid[replica_axis] - 1))
        )
        .withColumn(
            "_tile",
            coalesce(tile_id, pmod(xxhash64(key), lit(num_partitions))).cast("int"),
        )
        .withColumn("_one_of_several", grid[replica_axis] > 1)
        .drop("_key", "_grid", "_down", "_across")
        .repartitionById(num_partitions, "_tile")
    )


def _clamp(value: Column, lower: Column, upper: Column) -> Column:
    return least(greatest(value, lower), upper)
