"""Bitmap pre-filtering to avoid shuffling a large table for a join that matches few of its rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

# Maximum number of 64-bit rows in the bitmap, which bounds the broadcast size.
_CELLS = 1 << 20


def split_by_key_bitmap(
    df: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys` on column `on` and rows that definitely do not.

    The keys, including null, are hashed into a bitmap. False positives increase as the bitmap fills up, so the first
    DataFrame still needs the exact join.
    """
    cell = pmod(xxhash64(on), lit(_CELLS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({on}) >>> 58))")
    bitmap = keys.groupBy(cell.alias("_cell")).agg(bit_or(bit_mask).alias("_marks"))
    joined = df.join(broadcast(bitmap), cell == col("_cell"), "left")
    is_candidate = coalesce(col("_marks").bitwiseAND(bit_mask), lit(0)) != 0
    return joined.filter(is_candidate).select(*df.columns), joined.filter(
        ~is_candidate
    ).select(*df.columns)
