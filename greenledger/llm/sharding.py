"""Size-bounded sharding using extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows whose hash starts with its prefix. Only buckets over the size limit are split on the next
bit, so as the corpus grows, a shard either stays intact or splits in two, and no row moves between existing shards.
A bucket ID is its prefix with a leading 1 bit: the root is 1, and bucket `n` splits into `2n` and `2n + 1`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from greenledger.llm.columns import unused_column_name, text_or_empty, flatten_struct
from greenledger.operators.joins import skew_join
from greenledger.sources.workspace import Scratch, materialize

SHARD_BYTES = 16 << 20
HASH_BITS = 62
# Number of additional hash bits examined per pass for buckets that still exceed the size limit.
BITS_PER_PASS = 8


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each row's UTF-8 text size (`n_bytes`), its `shard_id` and that shard's statistics.

    The statistics are `depth` (prefix length in bits), `shard_bytes`, `shard_docs` and `oversized`. Rows are hashed
    on both key and text, so hot or null keys do not cause skew. Each shard holds at most `max_bytes` unless it cannot
    be split: a single text over the limit, or duplicates of the same key and text that together exceed it, get their
    own shard, flagged `oversized`. Null text counts as zero bytes, and empty input produces no shards. Existing
    columns with the same names are overwritten.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    address = shiftrightunsigned(xxhash64(key, text), 64 - HASH_BITS) + (1 << HASH_BITS)
    text_bytes = octet_length(text_or_empty(text)).cast("long")
    slot_col = unused_column_name(docs, "slot")
    shard_col = unused_column_name(docs, "shard")

    with Scratch() as scratch:
        entries = scratch.store(
            docs.select(address.alias("address"), text_bytes.alias("bytes"))
        )
        total_bytes = entries.agg(F.sum("bytes")).first()[0] or 0
        directory_bits = (
            min(total_bytes // max_bytes, entries.count())
        ).bit_length() + 1
        shards = _split_until_fit(entries, max_bytes, directory_bits, scratch)
        directory = materialize(
            _build_shard_directory(shards, directory_bits).toDF(slot_col, shard_col)
        )

    assigned = skew_join(
        docs.withColumn(slot_col, _bucket(address, directory_bits)), directory, slot_col
    )
    assigned = assigned.filter(
        _bucket(address, col(shard_col)["depth"]) == col(shard_col)["shard_id"]
    )
    return flatten_struct(
        assigned.drop(slot_col).withColumn("n_bytes", text_bytes), shard_col
    )


def write_shards(assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write the output of `assign_shards` to a new directory, one key-sorted Parquet file per `shard_id` partition.

    Oversized shards are written by multiple tasks and may therefore have multiple files.
    """
    salt = when(col("oversized"), spark_partition_id())
    partitioned = assigned.repartition("shard_id", salt).sortWithinPartitions(
        "shard_id", key
    )
    partitioned.write.partitionBy("shard_id").parquet(path)


def _bucket(address: Column, depth: Column | int) -> Column:
    """Return the ID of the bucket that contains a hash address at the given `depth`."""
    return call_function("shiftright", address, lit(HASH_BITS) - depth)


def _split_until_fit(
    entries: DataFrame, max_bytes: int, initial_bits: int, scratch: Scratch
) -> DataFrame:
    """Split buckets until they fit in `max_bytes` or cannot be split further, and return the leaf buckets.

    Each pass computes bucket sizes for several depths at once. Only rows in buckets that are still too large at
    the deepest level go through another pass.
    """
    too_large = col("shard_bytes") > max_bytes
    must_split = too_large & (col("low") < col("high"))
    shards, top, bottom = [], 0, initial_bits
    while True:
        buckets = scratch.store(_bucket_stats(entries, top, bottom))
        parents = buckets.filter(must_split)
        unsplit = buckets.filter(~must_split)
        children = parents.select(
            explode(array(*(2 * col("shard_id") + i for i in (0, 1)))).alias("shard_id")
        )
        shards += [
            unsplit.filter(col("depth") == top),
            unsplit.join(children, "shard_id", "left_semi"),
        ]
        pending = parents.filter(col("depth") == bottom)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, shards).withColumn(
                "oversized", too_large
            )
        entries = entries.join(
            pending, _bucket(col("address"), bottom) == col("shard_id"), "left_semi"
        )
        top = bottom + 1
        bottom = min(bottom + BITS_PER_PASS, HASH_BITS)


def _bucket_stats(entries: DataFrame, top: int, bottom: int) -> DataFrame:
    """Compute the byte size, row count and address range of each bucket at depths `top` through `bottom`."""
    deepest = entries.groupBy(_bucket(col("address"), bottom)).agg(
        F.sum("bytes").alias("shard_bytes"),
        count("*").alias("shard_docs"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    ancestors = deepest.withColumn("depth", explode(sequence(lit(top), lit(bottom))))
    agg_funcs = {"shard_bytes": F.sum, "shard_docs": F.sum, "low": F.min, "high": F.max}
    return ancestors.groupBy(
        _bucket(col("low"), col("depth")).alias("shard_id"), "depth"
    ).agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))


def _build_shard_directory(shards: DataFrame, bits: int) -> DataFrame:
    """Build a lookup table from each hash prefix of length `bits` to its shards.

    Shallower shards span multiple slots. Deeper shards share a slot, so that two large texts with nearly identical
    hashes do not repeatedly double the directory size.
    """
    suffix_bits = lit(HASH_BITS) - col("depth")
    min_address = call_function("shiftleft", col("shard_id"), suffix_bits)
    max_address = min_address + (
        call_function("shiftleft", lit(1).cast("long"), suffix_bits) - 1
    )
    slots = explode(sequence(_bucket(min_address, bits), _bucket(max_address, bits)))
    return shards.select(
        slots, struct("shard_id", "depth", "shard_bytes", "shard_docs", "oversized")
    )
