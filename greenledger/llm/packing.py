"""Build training sequences using dataset decomposition (Pouransari et al., 2024).

Each document is split into power-of-two pieces following the binary representation of its length. Each piece is one
sequence, so sequences need no padding and never cross document boundaries. Sequences are bucketed by length, and
each batch holds a fixed number of tokens from a single bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    col,
    concat,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from greenledger.llm.columns import unused_column_name
from greenledger.llm.scans import prefix_scan
from greenledger.llm.tokenizing import ID_BYTES
from greenledger.operators.sizing import shuffle_partitions
from greenledger.sources.workspace import materialize

MAX_LENGTH = 4096
BATCH_TOKENS = 1 << 19


def split_into_pieces(tokenized: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Split the output of `tokenize` into pieces of `max_length` tokens, and the remainder into decreasing powers of two.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`.
    Each token belongs to exactly one piece. Duplicate rows are split independently, a null `doc_id` stays null, and
    rows with null or empty `ids` produce no pieces. Empty input gives an empty result, and other columns are dropped.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    doc_tokens = col("doc_tokens")
    full_lengths = array_repeat(
        lit(max_length), floor(doc_tokens / max_length).cast("int")
    )
    full_pieces = transform(
        full_lengths, lambda length, index: array(index.cast("long") * length, length)
    )
    powers_of_two = array(
        *(lit(max_length >> shift) for shift in range(1, max_length.bit_length()))
    ).cast("array<long>")
    remainder_pieces = transform(
        F.filter(powers_of_two, lambda length: doc_tokens.bitwiseAND(length) != 0),
        lambda length: array(doc_tokens - doc_tokens % (2 * length), length),
    )
    start = col("piece")[0]
    length = col("piece")[1]
    return (
        tokenized.select(
            "doc_id",
            "ids",
            (octet_length("ids") / ID_BYTES).cast("long").alias("doc_tokens"),
        )
        .withColumn("piece", explode(concat(full_pieces, remainder_pieces)))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            substring(
                "ids",
                (start * ID_BYTES + 1).cast("int"),
                (length * ID_BYTES).cast("int"),
            ).alias("ids"),
        )
    )


def bucket_by_length(
    pieces: DataFrame, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Bucket the output of `split_into_pieces` by length, one sequence per piece, in a random order set by `seed`.

    Adds `bucket` (log2 of the length), `sequence_id` (consecutive from 0, in bucket order), `offset` (the piece's
    position in its sequence, always 0) and `batch` (from 0 within each bucket; all but the last hold `batch_tokens`).
    Existing columns with these names are overwritten and all others are preserved. Duplicate pieces get adjacent
    IDs, and the numbering is independent of input partitioning.
    """
    hash_col = unused_column_name(pieces, "draw")
    shard_col = unused_column_name(pieces, "lane")
    pieces = materialize(pieces).withColumns(
        {
            "bucket": bit_count(col("length") - 1),
            hash_col: xxhash64(lit(seed), "doc_id", "start"),
        }
    )
    # Shard each bucket by the leading bits of the hash to distribute its numbering across all tasks.
    numbered = prefix_scan(
        pieces.withColumn(
            shard_col,
            shiftright(hash_col, 64 - shuffle_partitions(pieces).bit_length()),
        ),
        by=["bucket"],
        span=shard_col,
        order=[hash_col, "doc_id", "start", "doc_tokens"],
        sums={"sequence_id": lit(1)},
    )
    # There is one bucket per bit of the length, so this collects at most 64 rows.
    bucket_sizes = dict(pieces.groupBy("bucket").count().dropna().collect())
    bucket_offsets = [
        sum(count for other, count in bucket_sizes.items() if other < bucket)
        for bucket in range(64)
    ]
    index_in_bucket = col("sequence_id")
    return numbered.drop(hash_col, shard_col).withColumns(
        {
            "sequence_id": array(*map(lit, bucket_offsets))[col("bucket")]
            + index_in_bucket,
            "offset": lit(0).cast("long"),
            "batch": floor(
                index_in_bucket / greatest(floor(batch_tokens / col("length")), lit(1))
            ),
        }
    )
